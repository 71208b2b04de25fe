"""Jobs that follow single devices: how they move between clusters, and one model made of all their models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointcluster.functions.geometry import CentroidSet, nearest_expression
from pointcluster.operators.assign import assign_to_models
from pointcluster.plans.common import K, ROUNDS, SEED, cache, global_fit, load_readings, written
from pointcluster.plans.grouped import fit_per_group
from pointcluster.plans.kmeans import CENTROIDS_SCHEMA, starting_centroids
from pointcluster.plans.kmeans_sql import global_fit_sql, nearest_sql

CLUSTER_TRANSITIONS_SQL = global_fit_sql(
    "SELECT from_cluster, to_cluster, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY from_cluster) AS share FROM ("
    "SELECT l.cid AS from_cluster, lead(l.cid) OVER (PARTITION BY e.device_id ORDER BY e.event_time, l.pid) AS to_cluster FROM ("
    + nearest_sql("p", "c10")
    + ") l JOIN (SELECT DISTINCT reading_id, device_id, event_time FROM edge_points) e ON e.reading_id = l.pid"
    ") WHERE to_cluster IS NOT NULL GROUP BY from_cluster, to_cluster"
)


def transitions(labelled: DataFrame) -> DataFrame:
    """Moves between clusters from each reading of a device to its next one.

    ``labelled`` has ``device_id``, ``event_time``, ``reading_id`` (which orders
    readings of one time) and ``cluster_id``. Returns ``from_cluster``,
    ``to_cluster``, the moves ``n`` and their ``share`` of all from that cluster.

    A device's readings are handled minute by minute, so a device that sends a
    third of all readings is spread over many tasks; then the last reading of
    each minute is joined to the first of the device's next one.
    """
    minute = F.floor(F.unix_micros("event_time") / F.lit(60_000_000))
    rows = labelled.select("device_id", minute.alias("minute"), F.struct("event_time", "reading_id", "cluster_id").alias("r"))
    inside = Window.partitionBy("device_id", "minute").orderBy("r")
    moves = rows.select(F.col("r.cluster_id").alias("from_cluster"), F.lead("r").over(inside)["cluster_id"].alias("to_cluster"))
    ends = rows.groupBy("device_id", "minute").agg(F.min("r").alias("first"), F.max("r").alias("last"))
    between = Window.partitionBy("device_id").orderBy("minute")
    joins = ends.select(F.col("last.cluster_id").alias("from_cluster"), F.lead("first").over(between)["cluster_id"].alias("to_cluster"))
    counts = moves.unionByName(joins).where("to_cluster IS NOT NULL").groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("from_cluster")))


def cluster_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How devices move between the final k=3 clusters, from one reading to the next."""
    pts = written(load_readings(spark, tables_dir, ["device_id", "event_time"]), "readings")
    labelled = assign_to_models(pts, [()], [global_fit(pts).final])
    return transitions(labelled)


def fit_weighted(points: DataFrame, start: CentroidSet, max_iter: int = ROUNDS, weight: str = "n") -> DataFrame:
    """K-means rounds over weighted points ``x``, ``y``: ``cluster_id``, ``cx``, ``cy`` and ``n``, the cluster's weight.

    Every centroid becomes the weighted mean of its points; empty clusters
    vanish and the rest are renumbered in order. Only the totals of the at most
    k clusters reach the driver.
    """
    model, weights = start, [None] * start.k
    for _ in range(max_iter if start.k else 0):
        best = nearest_expression(F.col("x"), F.col("y"), model)["cluster_id"]
        w = F.col(weight)
        totals = points.groupBy(best.alias("c")).agg(F.sum(w * F.col("x")).alias("x"), F.sum(w * F.col("y")).alias("y"), F.sum(w).alias("w"))
        rows = sorted(totals.collect())
        model, weights = CentroidSet.from_points((r.x / r.w, r.y / r.w) for r in rows), [r.w for r in rows]
    return points.sparkSession.createDataFrame(list(zip(model.ids, model.cx, model.cy, weights)), CENTROIDS_SCHEMA)


def merge_device_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One k=3 model fitted over the centroids of every device's own k=3 model, each weighing its readings."""
    pts = cache(load_readings(spark, tables_dir, ["device_id"]))
    try:
        start = starting_centroids(pts, K, SEED, "reading_id")
        models = fit_per_group(pts, ["device_id"], K, ROUNDS, SEED, "reading_id")
    finally:
        pts.unpersist()
    centroids = cache(models.select(F.col("cx").alias("x"), F.col("cy").alias("y"), "n"))
    try:
        return fit_weighted(centroids, start)
    finally:
        centroids.unpersist()
