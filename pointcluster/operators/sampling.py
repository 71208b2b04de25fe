"""Seeded, partition-independent sampling of points.

Starting centroids are the k rows with the smallest seeded hash of their id
(ties by id), so the draw is uniform without replacement, repeatable, and
independent of partitioning and row order. Equal coordinates can be drawn
twice, as rows are drawn, not values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointcluster.functions.hashing import hash_fraction_filter, seeded_hash


def _order(seed, id_col: str | None, tie_cols: tuple[str, ...]):
    if id_col is None:
        return [F.rand(seed)]
    return [seeded_hash(seed, id_col), F.col(id_col), *[F.col(c) for c in tie_cols]]


def sample_centroids(
    points: DataFrame,
    k: int,
    seed: int = 42,
    id_col: str | None = "point_id",
    x: str = "x",
    y: str = "y",
    tie_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Draw ``k`` rows as starting centroids ``(cluster_id, [point_id,] cx, cy)``.

    The k smallest rows by ``(hash, id, *tie_cols)`` become clusters 0 to k-1
    in that order; with fewer rows, all of them. The plan is a top-k
    (``TakeOrderedAndProject``): each partition keeps its own k best, so only
    k rows per partition move. Without an id, rows are ordered by
    ``rand(seed)``, which repeats only for the same partitioning.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = _order(seed, id_col, tie_cols)
    keep = [F.col(x).alias("cx"), F.col(y).alias("cy")]
    if id_col is not None:
        keep.insert(0, F.col(id_col).alias("point_id"))
    ranked = points.select(*keep, *[o.alias(f"__o{i}") for i, o in enumerate(order)])
    okeys = [f"__o{i}" for i in range(len(order))]
    top = ranked.orderBy(*okeys).limit(k)
    # A window over the k chosen rows only, to number them in draw order.
    numbered = top.withColumn("cluster_id", (F.row_number().over(Window.orderBy(*okeys)) - 1).cast("int"))
    return numbered.select("cluster_id", *[c for c in ("point_id", "cx", "cy") if c in numbered.columns])


def sample_centroids_per_group(
    points: DataFrame,
    group_cols: list[str],
    k: int,
    seed: int = 42,
    id_col: str = "point_id",
    x: str = "x",
    y: str = "y",
) -> DataFrame:
    """The ``k`` smallest-hash rows of every group: ``(*group_cols, cluster_id, cx, cy)``.

    ``row_number() <= k`` over a window per group is planned with a partial
    window group limit before the shuffle, so each partition sends at most k
    rows per group, however large or skewed a group is.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group_cols).orderBy(seeded_hash(seed, id_col), F.col(id_col))
    ranked = points.select(*group_cols, id_col, x, y).withColumn("__rn", F.row_number().over(w))
    return ranked.where(F.col("__rn") <= k).select(
        *group_cols,
        (F.col("__rn") - 1).cast("int").alias("cluster_id"),
        F.col(x).alias("cx"),
        F.col(y).alias("cy"),
    )


def hash_sample(points: DataFrame, fraction: float, seed: int = 42, id_col: str = "point_id") -> DataFrame:
    """Rows whose seeded id hash is below ``fraction * 2^52``.

    A pure filter: no shuffle, independent of partitioning and row order, and
    a larger fraction gives a superset.
    """
    return points.where(hash_fraction_filter(seed, id_col, fraction))
