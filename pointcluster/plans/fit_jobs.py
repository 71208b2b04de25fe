"""Clustering jobs over the edge readings and the saved centroid sets.

Every job takes a Spark session and the folder holding the tables, reads the
tables it needs, and returns a DataFrame. Fits run exactly ten rounds with no
early stop; empty clusters vanish and the rest are renumbered in id order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.functions.geometry import CentroidSet
from pointcluster.operators.assign import assign_to_models
from pointcluster.operators.sampling import hash_sample, sample_centroids
from pointcluster.plans.common import (
    K,
    ROUNDS,
    SEED,
    global_fit,
    load_readings,
    saved_models,
    utc_date,
)
from pointcluster.plans.grouped import fit_per_group
from pointcluster.plans.kmeans import CachedPoints, fit, fit_table, lloyd, starting_centroids, trace_table
from pointcluster.plans.kmeans_sql import (
    READINGS_SQL,
    SETS_AS_SAVED_SQL,
    SETS_START_SQL,
    global_fit_sql,
    hash_sql,
    lloyd_sql,
    nearest_sql,
    readings_points_sql,
    sample_start_sql,
    sets_points_sql,
)
from pointcluster.plans.models import published_models, upsert_models
from pointcluster.session import run_dir
from pointcluster.sources.tables import table, usable

SET_FIT_SCHEMA = "set_name string, cluster_id int, cx double, cy double, n bigint"

# Costs are float sums whose last digits depend on summation order, so costs
# this close (relative) are one tie, which goes to the lowest seed.
COST_TIE_TOLERANCE = 1e-9

_FINAL = "SELECT cid AS cluster_id, cx, cy, n FROM c10"

SAMPLE_CENTROIDS_SQL = f"""
SELECT CAST(rn - 1 AS INTEGER) AS cluster_id, reading_id AS point_id, x AS cx, y AS cy FROM (
  SELECT reading_id, x, y, row_number() OVER (ORDER BY {hash_sql(42, 'reading_id')}, reading_id) AS rn
  FROM ({READINGS_SQL})
) WHERE rn <= 3
"""

ASSIGN_CLUSTERS_SQL = (
    "WITH p AS (" + sets_points_sql() + "), c AS (" + SETS_AS_SAVED_SQL + ")"
    + "SELECT g AS set_name, pid AS reading_id, cid AS cluster_id, d AS distance FROM ("
    + nearest_sql("p", "c") + ")"
)

KMEANS_FIT_SQL = global_fit_sql(_FINAL)

KMEANS_TRACE_SQL = global_fit_sql(
    " UNION ALL ".join(f"SELECT {i} AS iteration, cid AS cluster_id, cx, cy FROM c{i}" for i in range(11))
)

KMEANS_FIT_LARGE_K_SQL = global_fit_sql(_FINAL, k=64)

KMEANS_FIT_ON_SAMPLE_SQL = lloyd_sql(
    readings_points_sql() + f" WHERE {hash_sql(42, 'reading_id')} < 0.01 * 4503599627370496",
    sample_start_sql(3),
    10,
    _FINAL,
)

SAMPLE_POINTS_FRACTION_SQL = f"""
SELECT reading_id, x, y FROM ({READINGS_SQL}) WHERE {hash_sql(42, 'reading_id')} < 0.01 * 4503599627370496
"""

KMEANS_STEP_SQL = lloyd_sql(
    sets_points_sql(), SETS_START_SQL, 1, "SELECT g AS set_name, cid AS cluster_id, cx, cy, n FROM c1"
)

KMEANS_FIT_FROM_INITIAL_SQL = lloyd_sql(
    sets_points_sql(), SETS_START_SQL, 10, "SELECT g AS set_name, cid AS cluster_id, cx, cy, n FROM c10"
)

REFRESH_SAVED_MODELS_SQL = KMEANS_FIT_FROM_INITIAL_SQL

EVENTS_VALUE_CLUSTERS_SQL = lloyd_sql(
    """
SELECT 0 AS g, row_number() OVER () AS pid, event_id AS hid, x, y FROM (
  SELECT event_id, value AS x,
         TRY_CAST(regexp_extract(props, '"k"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1) AS DOUBLE) AS y
  FROM events)
WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
""",
    sample_start_sql(3, 42, "x, y"),
    10,
    _FINAL,
)

KMEANS_FIT_PER_DEVICE_SQL = lloyd_sql(
    readings_points_sql("device_id"),
    sample_start_sql(3),
    10,
    "SELECT g AS device_id, cid AS cluster_id, cx, cy, n FROM c10",
)

KMEANS_FIT_PER_DAY_SQL = lloyd_sql(
    readings_points_sql("DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER)"),
    sample_start_sql(3),
    10,
    "SELECT g AS event_date, cid AS cluster_id, cx, cy, n FROM c10",
)

KMEANS_K_SWEEP_SQL = lloyd_sql(
    f"SELECT k.g, r.reading_id AS pid, r.reading_id AS hid, r.x, r.y FROM ({READINGS_SQL}) r "
    "CROSS JOIN (SELECT CAST(range AS INTEGER) AS g FROM range(1, 11)) k",
    f"""
SELECT g, CAST(rn - 1 AS INTEGER) AS cid, x AS cx, y AS cy FROM (
  SELECT g, x, y, row_number() OVER (PARTITION BY g ORDER BY {hash_sql(42, 'hid')}, hid) AS rn FROM p
) WHERE rn <= g
""",
    10,
    "SELECT CAST(f.g AS INTEGER) AS k, CAST(any_value(nc.clusters) AS INTEGER) AS clusters, sum(f.d * f.d) AS cost "
    "FROM (" + nearest_sql("p", "c10") + ") f JOIN (SELECT g, count(*) AS clusters FROM c10 GROUP BY g) nc "
    "ON f.g = nc.g GROUP BY f.g",
)

KMEANS_MULTI_START_SQL = lloyd_sql(
    f"SELECT s.g, r.reading_id AS pid, r.reading_id AS hid, r.x, r.y FROM ({READINGS_SQL}) r "
    "CROSS JOIN (SELECT CAST(range AS INTEGER) AS g FROM range(1, 9)) s",
    """
SELECT g, CAST(rn - 1 AS INTEGER) AS cid, x AS cx, y AS cy FROM (
  SELECT g, x, y, row_number() OVER (
    PARTITION BY g ORDER BY ('0x' || substr(md5(CAST(g AS VARCHAR) || ':' || CAST(hid AS VARCHAR)), 1, 13))::BIGINT, hid
  ) AS rn FROM p
) WHERE rn <= 3
""",
    10,
    ", costs AS (SELECT CAST(f.g AS INTEGER) AS seed, CAST(any_value(nc.clusters) AS INTEGER) AS clusters, "
    "sum(f.d * f.d) AS cost FROM (" + nearest_sql("p", "c10") + ") f "
    "JOIN (SELECT g, count(*) AS clusters FROM c10 GROUP BY g) nc ON f.g = nc.g GROUP BY f.g) "
    "SELECT seed, clusters, cost, seed = (SELECT min(seed) FROM costs "
    f"WHERE cost <= (SELECT min(cost) FROM costs) * (1 + {COST_TIE_TOLERANCE})) AS best FROM costs",
)

KMEANS_COST_TRACE_SQL = global_fit_sql(
    " UNION ALL ".join(
        f"SELECT {i} AS iteration, CAST((SELECT count(*) FROM c{i}) AS INTEGER) AS clusters, sum(d * d) AS cost "
        f"FROM ({nearest_sql('p', f'c{i}')})"
        for i in range(11)
    )
)


def sample_centroids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k=3 seed-42 starting centroids drawn from the readings."""
    pts = load_readings(spark, tables_dir)
    return sample_centroids(pts, K, SEED, "reading_id").select("cluster_id", "point_id", "cx", "cy")


def assign_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading labelled with its nearest centroid in each saved set, with the distance."""
    names, models = saved_models(spark, tables_dir)
    pts = load_readings(spark, tables_dir).select("reading_id", "x", "y")
    out = assign_to_models(pts, [(n,) for n in names], models, ["set_name"])
    return out.select("set_name", "reading_id", "cluster_id", "distance")


def _set_fits(spark: SparkSession, tables_dir: str, rounds: int) -> DataFrame:
    names, models = saved_models(spark, tables_dir)
    starts = [CentroidSet.from_points(zip(m.cx, m.cy)) for m in models]
    with CachedPoints(load_readings(spark, tables_dir), most_centroids=max((s.k for s in starts), default=0)) as pts:
        fits = lloyd(pts, starts, rounds)
    rows = [
        (name, i, cx, cy, f.counts.get(i))
        for name, f in zip(names, fits)
        for i, cx, cy in zip(f.final.ids, f.final.cx, f.final.cy)
    ]
    return spark.createDataFrame(rows, SET_FIT_SCHEMA)


def kmeans_step_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One k-means round from each saved centroid set; all sets share one pass."""
    return _set_fits(spark, tables_dir, 1)


def kmeans_fit_from_initial_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten rounds from each saved centroid set as it is; sets with equal or far centroids lose clusters."""
    return _set_fits(spark, tables_dir, ROUNDS)


def refresh_saved_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit every saved set and upsert it into a copy of the saved-set table.

    The copy is a versioned table in a fresh run folder; the refitted sets
    appear all at once, each in place of its earlier centroids.
    """
    path = f"{run_dir(spark, 'saved-models')}/centroid_sets"
    saved = table(spark, tables_dir, "centroid_sets").select(
        "set_name", F.col("cluster_id").cast("int").alias("cluster_id"), "cx", "cy", F.lit(None).cast("bigint").alias("n")
    )
    upsert_models(spark, path, saved)
    upsert_models(spark, path, _set_fits(spark, tables_dir, ROUNDS))
    return published_models(spark, path).select("set_name", "cluster_id", "cx", "cy", "n")


def kmeans_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings, k=3, ten rounds from the seed-42 sample: the final centroids."""
    return fit_table(spark, fit(load_readings(spark, tables_dir), K, ROUNDS, SEED, "reading_id"))


def kmeans_trace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k=3 fit's centroids at the start and after each of the ten rounds."""
    return trace_table(spark, fit(load_readings(spark, tables_dir), K, ROUNDS, SEED, "reading_id"))


def kmeans_fit_large_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vector quantisation: k=64, ten rounds; assignment runs in the NumPy kernel."""
    return fit_table(spark, fit(load_readings(spark, tables_dir), 64, ROUNDS, SEED, "reading_id"))


def kmeans_fit_on_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The k=3 fit on the 1% hash sample of the readings, a cheap stand-in for the full fit."""
    pts = hash_sample(load_readings(spark, tables_dir), 0.01, SEED, "reading_id")
    return fit_table(spark, fit(pts, K, ROUNDS, SEED, "reading_id"))


def sample_points_fraction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible 1% sample of the readings by their id hash."""
    return hash_sample(load_readings(spark, tables_dir), 0.01, SEED, "reading_id").select("reading_id", "x", "y")


def events_points(events: DataFrame) -> DataFrame:
    """Points of the events table: id event_id, x = value, y = the number under "k" in props.

    Rows without a finite value or a numeric "k" are left out; rows sharing
    an event_id all count.
    """
    k = F.from_json(F.col("props"), "k double")["k"]
    return usable(events.select(F.col("event_id"), F.col("value").cast("double").alias("x"), k.alias("y")))


def events_value_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three groups of the events by value and props.k: k=3, ten rounds, seed 42."""
    pts = events_points(table(spark, tables_dir, "events"))
    return fit_table(spark, fit(pts, K, ROUNDS, SEED, "event_id", tie_cols=("x", "y")))


def kmeans_k_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits for k = 1 to 10 with their final cost; all ten models share each pass."""
    with CachedPoints(load_readings(spark, tables_dir), extra=("reading_id",)) as pts:
        top = starting_centroids(pts, 10, SEED, "reading_id")
        starts = [CentroidSet.from_points(list(zip(top.cx, top.cy))[:k]) for k in range(1, 11)]
        fits = lloyd(pts, starts, ROUNDS, with_costs=True)
    rows = [(k, f.final.k, f.costs[-1] if f.costs else 0.0) for k, f in zip(range(1, 11), fits)]
    return spark.createDataFrame(rows, "k int, clusters int, cost double")


def kmeans_multi_start_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k=3 fits from seeds 1 to 8 with their cost; the lowest cost is best.

    Costs within a relative :data:`COST_TIE_TOLERANCE` of the lowest count as
    tied with it, and a tie goes to the lowest seed.
    """
    seeds = list(range(1, 9))
    with CachedPoints(load_readings(spark, tables_dir), extra=("reading_id",)) as pts:
        starts = [starting_centroids(pts, K, s, "reading_id") for s in seeds]
        fits = lloyd(pts, starts, ROUNDS, with_costs=True)
    costs = [f.costs[-1] if f.costs else 0.0 for f in fits]
    lowest = min(costs)
    best = min(i for i in range(len(seeds)) if costs[i] <= lowest * (1 + COST_TIE_TOLERANCE))
    rows = [(s, f.final.k, c, i == best) for i, (s, f, c) in enumerate(zip(seeds, fits, costs))]
    return spark.createDataFrame(rows, "seed int, clusters int, cost double, best boolean")


def kmeans_cost_trace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cost of the readings against the k=3 fit's centroids at the start and after each round."""
    with CachedPoints(load_readings(spark, tables_dir), extra=("reading_id",)) as pts:
        f = global_fit(pts, with_costs=True)
    rows = [(i, m.k, c) for i, (m, c) in enumerate(zip(f.history, f.costs))]
    return spark.createDataFrame(rows, "iteration int, clusters int, cost double")


def kmeans_fit_per_device_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A separate k=3, ten-round model for every device's readings, all fitted together."""
    return fit_per_group(load_readings(spark, tables_dir, ["device_id"]), ["device_id"], K, ROUNDS, SEED, "reading_id")


def kmeans_fit_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A separate k=3, ten-round model for each UTC event date, all fitted together."""
    pts = load_readings(spark, tables_dir, ["event_time"]).withColumn("event_date", utc_date(F.col("event_time")))
    return fit_per_group(pts, ["event_date"], K, ROUNDS, SEED, "reading_id")
