"""Synthetic uniform points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.functions.hashing import HASH_RANGE


def _uniform(seed: int, axis: str) -> F.Column:
    text = F.concat(F.lit(f"{seed}:{axis}:"), F.col("id").cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint") / F.lit(float(HASH_RANGE))


def generate_points(spark: SparkSession, n: int, seed: int = 42, num_partitions: int | None = None) -> DataFrame:
    """``n`` independent uniform points in [0, 1)^2 with ids 0 to n-1.

    Each coordinate is the first 13 hex digits of md5('<seed>:x:<id>') (or
    ``:y:``) over 2^52, so the points depend only on the seed and the id, never
    on partitioning, and any engine with md5 can repeat them.
    """
    ids = spark.range(0, max(int(n), 0), numPartitions=num_partitions)
    return ids.select(F.col("id").alias("point_id"), _uniform(seed, "x").alias("x"), _uniform(seed, "y").alias("y"))
