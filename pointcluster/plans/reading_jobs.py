"""Jobs that clean and profile the edge readings before clustering.

Delivery is at least once, so a reading can arrive several times; its copies
are equal in every column and every job counts it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.operators.points import OK, as_points, coordinate_status
from pointcluster.plans.common import load_readings
from pointcluster.plans.kmeans_sql import READINGS_SQL
from pointcluster.session import run_dir
from pointcluster.sources.sinks import write_points_text
from pointcluster.sources.tables import distinct_readings, table

# Seconds after which a reading counts as late.
LATE_AFTER_SECONDS = 3600.0

DEDUPE_EDGE_POINTS_SQL = "SELECT DISTINCT * FROM edge_points"

VALIDATE_EDGE_POINTS_SQL = """
SELECT reading_id,
       CASE WHEN any_value(x) IS NULL OR any_value(y) IS NULL THEN 'missing'
            WHEN NOT (isfinite(any_value(x)) AND isfinite(any_value(y))) THEN 'non_finite'
            ELSE 'ok' END AS status
FROM edge_points GROUP BY reading_id
"""

POINT_STATS_PER_DEVICE_SQL = f"""
SELECT device_id, count(*) AS n, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
       avg(x) AS mean_x, avg(y) AS mean_y
FROM ({READINGS_SQL}) GROUP BY device_id
"""

LATE_READINGS_REPORT_SQL = """
SELECT device_id, count(*) AS readings, count(*) FILTER (WHERE delay > 3600) AS late, max(delay) AS max_delay_seconds
FROM (
  SELECT DISTINCT reading_id, device_id, (epoch_us(arrival_time) - epoch_us(event_time)) / 1000000.0 AS delay
  FROM edge_points)
GROUP BY device_id
"""

AS_POINTS_SQL = "SELECT reading_id AS point_id, x, y FROM edge_points"


def dedupe_edge_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading_id, every column as delivered."""
    return distinct_readings(table(spark, tables_dir, "edge_points"))


def validate_readings(edge_points: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write distinct 'ok' readings to a clean table and the rest, with a reason, to quarantine.

    Both tables come from one pass: the status is computed once, the result
    cached, and each table is a filter of it.
    """
    checked = distinct_readings(edge_points).withColumn("status", coordinate_status())
    checked = checked.persist()
    try:
        checked.where(F.col("status") == OK).drop("status").write.mode("overwrite").parquet(clean_path)
        checked.where(F.col("status") != OK).write.mode("overwrite").parquet(quarantine_path)
    finally:
        checked.unpersist()


def validate_edge_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every distinct reading: 'ok', 'missing' (a null) or 'non_finite'."""
    base = run_dir(spark, "validated-readings")
    clean, quarantine = f"{base}/clean", f"{base}/quarantine"
    validate_readings(table(spark, tables_dir, "edge_points"), clean, quarantine)
    ok = spark.read.parquet(clean).select("reading_id", F.lit(OK).alias("status"))
    return ok.unionByName(spark.read.parquet(quarantine).select("reading_id", "status"))


def point_stats_per_device_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: count, coordinate ranges and means of its usable readings."""
    pts = load_readings(spark, tables_dir, ["device_id"])
    return pts.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
    )


def late_readings_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: distinct readings, those arriving over an hour late, and the worst delay."""
    rows = distinct_readings(table(spark, tables_dir, "edge_points"), ["device_id", "event_time", "arrival_time"])
    delay = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        rows.withColumn("delay", delay)
        .groupBy("device_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("delay") > LATE_AFTER_SECONDS, 1)).alias("late"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def approx_distinct_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: readings, and an estimate of its distinct (x, y) pairs (HyperLogLog++, 1% error).

    Adding 0.0 turns -0.0 into 0.0 before hashing, so the two count as one.
    """
    pts = load_readings(spark, tables_dir, ["device_id"])
    pair = F.struct((F.col("x") + F.lit(0.0)).alias("x"), (F.col("y") + F.lit(0.0)).alias("y"))
    return pts.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct(pair, 0.01).alias("distinct_points")
    )


def as_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings table as a point set with an id, every row kept as it is."""
    return as_points(table(spark, tables_dir, "edge_points"), "x", "y", "reading_id")


def write_points_text_job(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write every reading with non-null coordinates as ``(x,y)`` text; return the lines read back.

    The output replaces what ``path`` held; without a path it goes to a new folder.
    """
    path = path or f"{run_dir(spark, 'points-text')}/points"
    write_points_text(table(spark, tables_dir, "edge_points").select("x", "y"), path)
    return spark.read.text(path)
