"""Centroid update: the cloud phase of a k-means round.

Each cluster's centroid becomes the mean of its points. Only clusters that
hold points survive; they are sorted by their old id and renumbered from 0,
so ``{0, 2}`` becomes ``{0, 1}`` and the number of clusters can only fall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def renumber(clusters: DataFrame, group_cols: list[str] | None = None, old_id: str = "cluster_id") -> DataFrame:
    """Replace ``old_id`` by its dense rank from 0 within each group.

    The input has at most k rows per group, so this window is small.
    """
    group_cols = group_cols or []
    w = Window.partitionBy(*group_cols).orderBy(old_id) if group_cols else Window.orderBy(old_id)
    return clusters.withColumn(old_id, (F.row_number().over(w) - 1).cast("int"))


def update_centroids(
    assigned: DataFrame, group_cols: list[str] | None = None, x: str = "x", y: str = "y", cluster_col: str = "cluster_id"
) -> DataFrame:
    """Mean x and y per cluster, renumbered densely: ``(*group_cols, cluster_id, cx, cy, n)``.

    Rows with a null cluster id are skipped. The aggregate is partial then
    final, so each input partition sends at most one row per cluster.
    """
    group_cols = group_cols or []
    sums = (
        assigned.where(F.col(cluster_col).isNotNull())
        .groupBy(*group_cols, F.col(cluster_col).alias("cluster_id"))
        .agg(F.avg(x).alias("cx"), F.avg(y).alias("cy"), F.count(F.lit(1)).alias("n"))
    )
    return renumber(sums, group_cols).select(*group_cols, "cluster_id", "cx", "cy", "n")
