"""Jobs that evaluate clusterings: costs, separation, spread, outliers and examples.

The global model is the k=3, ten-round fit of all readings from the seed-42
sample. Once fitted, its three centroids are literals, so labelling every
reading with them is a narrow, codegen-compiled step, and every statistic
below is a map-side partial aggregate followed by a small final one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointcluster.functions.geometry import (
    DISTANCE_STATS_SCHEMA,
    FARTHEST_SCHEMA,
    CentroidSet,
    distance,
    distance_stats_function,
    farthest_function,
)
from pointcluster.operators.assign import assign_to_models
from pointcluster.plans.common import cache, global_fit, load_readings, saved_models, utc_date
from pointcluster.plans.kmeans_sql import (
    READINGS_SQL,
    SETS_AS_SAVED_SQL,
    global_fit_sql,
    lloyd_sql,
    nearest_sql,
    sample_start_sql,
    sets_points_sql,
)
from pointcluster.session import run_dir

TOP_FARTHEST = 100
# Quantile of a cluster's distances beyond which a reading is an outlier.
OUTLIER_QUANTILE = 0.99

_FINAL_LABELS = "(" + nearest_sql("p", "c10") + ")"

LABEL_POINTS_FINAL_SQL = global_fit_sql(
    f"SELECT pid AS reading_id, cid AS cluster_id, d AS distance FROM {_FINAL_LABELS}"
)

CLUSTERING_COST_SQL = (
    "WITH p AS (" + sets_points_sql() + "), c AS (" + SETS_AS_SAVED_SQL + ") "
    "SELECT g AS set_name, count(*) AS n, sum(d * d) AS cost, avg(d) AS mean_distance, max(d) AS max_distance "
    "FROM (" + nearest_sql("p", "c") + ") GROUP BY g"
)

FARTHEST_POINTS_TOPK_SQL = (
    "WITH p AS (" + sets_points_sql() + "), c AS (" + SETS_AS_SAVED_SQL + ") "
    "SELECT set_name, CAST(rank AS INTEGER) AS rank, reading_id, cluster_id, distance FROM ("
    "SELECT g AS set_name, row_number() OVER (PARTITION BY g ORDER BY d DESC, pid) AS rank, pid AS reading_id, "
    "cid AS cluster_id, d AS distance FROM (" + nearest_sql("p", "c") + ")) WHERE rank <= 100"
)

SIMPLIFIED_SILHOUETTE_SQL = global_fit_sql(
    """
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, count(*) AS n, avg(s) AS mean_s FROM (
  SELECT a.cid AS cluster_id,
         CASE WHEN (SELECT count(*) FROM c10) < 2 THEN NULL
              WHEN a.d = 0 AND b.b = 0 THEN 0.0
              ELSE (b.b - a.d) / greatest(a.d, b.b) END AS s
  FROM (""" + nearest_sql("p", "c10") + """) a
  JOIN (SELECT p.pid, list_sort(list(sqrt((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy))))[2] AS b
        FROM p JOIN c10 c ON p.g = c.g GROUP BY p.pid) b ON a.pid = b.pid
) GROUP BY ROLLUP (cluster_id)
"""
)

DEVICE_CLUSTER_MIX_SQL = lloyd_sql(
    "SELECT 0 AS g, reading_id AS pid, reading_id AS hid, x, y, device_id FROM (" + READINGS_SQL + ")",
    sample_start_sql(3),
    10,
    """
SELECT device_id, cluster_id, n, n / sum(n) OVER (PARTITION BY device_id) AS share FROM (
  SELECT p.device_id, f.cid AS cluster_id, count(*) AS n
  FROM (""" + nearest_sql("p", "c10") + """) f JOIN p ON f.pid = p.pid GROUP BY 1, 2)
""",
)

CLUSTER_DAILY_MIX_SQL = lloyd_sql(
    "SELECT 0 AS g, reading_id AS pid, reading_id AS hid, x, y, "
    "DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS event_date FROM ("
    + READINGS_SQL
    + ")",
    sample_start_sql(3),
    10,
    """
SELECT event_date, cluster_id, n, n / sum(n) OVER (PARTITION BY event_date) AS share FROM (
  SELECT p.event_date, f.cid AS cluster_id, count(*) AS n
  FROM (""" + nearest_sql("p", "c10") + """) f JOIN p ON f.pid = p.pid GROUP BY 1, 2)
""",
)

DEVICE_DRIFT_DAILY_SQL = global_fit_sql(
    """
, m AS (
  SELECT device_id, DATE '1970-01-01' + CAST(floor(epoch_us(event_time) / 86400000000) AS INTEGER) AS event_date,
         count(*) AS n, avg(x) AS mean_x, avg(y) AS mean_y
  FROM (""" + READINGS_SQL + """) GROUP BY 1, 2
)
SELECT m.device_id, m.event_date, m.n, m.mean_x, m.mean_y, c.cid AS cluster_id,
       sqrt((m.mean_x - c.cx) * (m.mean_x - c.cx) + (m.mean_y - c.cy) * (m.mean_y - c.cy)) AS distance
FROM m CROSS JOIN c10 c
QUALIFY row_number() OVER (PARTITION BY m.device_id, m.event_date ORDER BY distance, c.cid) = 1
"""
)

CLUSTER_REPRESENTATIVES_SQL = global_fit_sql(
    "SELECT cid AS cluster_id, pid AS reading_id, x, y, d AS distance FROM ("
    + nearest_sql("p", "c10")
    + ") QUALIFY row_number() OVER (PARTITION BY cid ORDER BY d, pid) = 1"
)


def fit_and_label(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> tuple[CentroidSet, DataFrame]:
    """Fit the global model and label every reading with its final centroid.

    Returns the final model and the labelled readings ``(reading_id, x, y,
    *extra, cluster_id, distance)``. The readings are cached only while the
    model is fitted; the labelling is a fresh narrow plan over the readings.
    """
    readings = load_readings(spark, tables_dir, extra)
    pts = cache(readings)
    try:
        model = global_fit(pts).final
    finally:
        pts.unpersist()
    return model, assign_to_models(readings, [()], [model])


def label_points_final_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading labelled with its nearest final centroid, written as a table."""
    _, labelled = fit_and_label(spark, tables_dir)
    path = f"{run_dir(spark, 'labelled-readings')}/labels"
    labelled.select("reading_id", "cluster_id", "distance").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _set_name(names: list[str]) -> F.Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.col("model") + 1)


def clustering_cost_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved set: readings, total squared error, mean and largest distance to the nearest centroid.

    Every Arrow batch is labelled against all sets at once and sends only one
    row of totals per set to the final aggregate.
    """
    names, models = saved_models(spark, tables_dir)
    pts = load_readings(spark, tables_dir).select("x", "y")
    totals = (
        pts.mapInPandas(distance_stats_function(models), DISTANCE_STATS_SCHEMA)
        .groupBy("model")
        .agg(F.sum("n").alias("n"), F.sum("sd2").alias("cost"), F.sum("sd").alias("sd"), F.max("dmax").alias("max_distance"))
    )
    return totals.select(
        _set_name(names).alias("set_name"),
        "n",
        "cost",
        (F.col("sd") / F.col("n")).alias("mean_distance"),
        "max_distance",
    )


def farthest_points_topk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved set, the 100 readings farthest from their nearest centroid (ties by reading_id).

    Each Arrow batch keeps its own 100 farthest per set, so at most 100 rows
    per set and batch reach the final ranking, a ``row_number() <= 100``
    window that also runs a partial group limit before its shuffle.
    """
    names, models = saved_models(spark, tables_dir)
    pts = load_readings(spark, tables_dir).select("reading_id", "x", "y")
    tops = pts.mapInPandas(farthest_function(models, TOP_FARTHEST, "reading_id"), FARTHEST_SCHEMA)
    w = Window.partitionBy("model").orderBy(F.col("distance").desc(), F.col("point_id"))
    ranked = tops.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= TOP_FARTHEST)
    return ranked.select(
        _set_name(names).alias("set_name"),
        F.col("rank").cast("int").alias("rank"),
        F.col("point_id").alias("reading_id"),
        "cluster_id",
        "distance",
    )


def for_every_cluster(per_cluster: DataFrame, model: CentroidSet) -> DataFrame:
    """Add the clusters that no reading is nearest to, with ``n`` 0 and nulls; rows without a cluster stay."""
    clusters = per_cluster.sparkSession.createDataFrame([(i,) for i in model.ids], "cluster_id int")
    # At most k rows and one more, so this join is tiny.
    return per_cluster.join(clusters, "cluster_id", "full").fillna(0, ["n"])


def simplified_silhouette(labelled: DataFrame, model: CentroidSet) -> DataFrame:
    """Centroid-based silhouette of labelled points, per cluster and overall (null cluster_id).

    For each point, a is the distance to its centroid and b the least
    distance to any other; s = (b - a) / max(a, b), 0 when both are 0, null
    with a single centroid.
    """
    x, y = F.col("x"), F.col("y")
    dists = F.sort_array(F.array(*[distance(x, y, F.lit(cx), F.lit(cy)) for cx, cy in zip(model.cx, model.cy)]))
    a = F.col("distance")
    if model.k > 1:
        b = F.element_at(dists, 2)
        s = F.when((a == 0) & (b == 0), F.lit(0.0)).otherwise((b - a) / F.greatest(a, b))
    else:
        s = F.lit(None).cast("double")
    scored = labelled.select("cluster_id", s.alias("s"))
    out = scored.rollup("cluster_id").agg(F.count(F.lit(1)).alias("n"), F.avg("s").alias("mean_s"))
    return for_every_cluster(out.select(F.col("cluster_id").cast("int").alias("cluster_id"), "n", "mean_s"), model)


def simplified_silhouette_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well separated the final k=3 clusters are, per cluster and overall (null cluster_id)."""
    model, labelled = fit_and_label(spark, tables_dir)
    return simplified_silhouette(labelled, model)


def distance_quantiles(labelled: DataFrame, model: CentroidSet) -> DataFrame:
    """Per cluster: exact count and approximate median and 90th percentile of the distance.

    ``percentile_approx`` keeps a small mergeable summary per partition; with
    accuracy 10,000 its rank error is at most n / 10,000.
    """
    q = F.percentile_approx("distance", [0.5, 0.9], 10_000)
    out = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return for_every_cluster(out.select("cluster_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")), model)


def approx_distance_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, median and 90th percentile of the readings' distance to their centroid, per final k=3 cluster."""
    model, labelled = fit_and_label(spark, tables_dir)
    return distance_quantiles(labelled, model)


def device_cluster_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each device's readings spread over the final clusters: count and share."""
    _, labelled = fit_and_label(spark, tables_dir, ["device_id"])
    counts = labelled.groupBy("device_id", "cluster_id").agg(F.count(F.lit(1)).alias("n"))
    # The window runs over at most k rows per device.
    share = F.col("n") / F.sum("n").over(Window.partitionBy("device_id"))
    return counts.withColumn("share", share)


def cluster_representatives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per final cluster, the reading nearest its centroid (ties by smallest reading_id)."""
    _, labelled = fit_and_label(spark, tables_dir)
    best = F.min(F.struct("distance", "reading_id", "x", "y")).alias("best")
    return labelled.groupBy("cluster_id").agg(best).select(
        "cluster_id", "best.reading_id", "best.x", "best.y", "best.distance"
    )


def cluster_daily_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per UTC event date and final k=3 cluster, and each cluster's share of the day.

    Shows how the mix of clusters moves over time; clock resets form their
    own 1970 dates.
    """
    _, labelled = fit_and_label(spark, tables_dir, ["event_time"])
    counts = labelled.groupBy(utc_date(F.col("event_time")).alias("event_date"), "cluster_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    # The window runs over at most k rows per date.
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("event_date")))


def outlier_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings farther from their final centroid than their cluster's 99th-percentile distance.

    The threshold per cluster is ``percentile_approx`` (rank error at most
    n / 10,000); the thresholds (k rows) are broadcast back to the readings.
    Returns ``(reading_id, cluster_id, distance, threshold)``.
    """
    _, labelled = fit_and_label(spark, tables_dir)
    thresholds = labelled.groupBy("cluster_id").agg(
        F.percentile_approx("distance", OUTLIER_QUANTILE, 10_000).alias("threshold")
    )
    joined = labelled.join(F.broadcast(thresholds), "cluster_id")
    return joined.where(F.col("distance") > F.col("threshold")).select("reading_id", "cluster_id", "distance", "threshold")


def device_drift_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC event date: the mean reading and its nearest final k=3 centroid.

    A sensor that drifts shows its daily mean moving away from every cluster,
    so the distance grows from day to day. The per-(device, day) means are a
    map-side partial aggregate; their labelling uses the three final centroids
    as literals.
    """
    readings = load_readings(spark, tables_dir, ["device_id", "event_time"])
    pts = cache(readings)
    try:
        model = global_fit(pts).final
    finally:
        pts.unpersist()
    means = readings.groupBy("device_id", utc_date(F.col("event_time")).alias("event_date")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean_x"), F.avg("y").alias("mean_y")
    )
    labelled = assign_to_models(means, [()], [model], x="mean_x", y="mean_y")
    return labelled.select("device_id", "event_date", "n", "mean_x", "mean_y", "cluster_id", "distance")
