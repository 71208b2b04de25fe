"""Nearest-centroid assignment: the edge phase of a k-means round.

Centroid tables are small: at most k rows per model. They are counted before
they are collected, and the collected models travel with the tasks (as
literals or in a UDF closure), so the points are labelled where they are
stored, with no shuffle and no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.functions.geometry import CentroidSet, nearest

# Most centroids, over all models, that a job ships to its tasks. Larger
# tables would need a partitioned join instead (see plans.grouped).
MAX_SHIPPED_CENTROIDS = 1_000_000


def collect_models(
    centroids: DataFrame, key_cols: list[str] | None = None, max_centroids: int = MAX_SHIPPED_CENTROIDS
) -> tuple[list[tuple], list[CentroidSet]]:
    """Collect a centroid table into models, after checking its size.

    ``centroids`` has ``(*key_cols, cluster_id, cx, cy)``. Returns the model
    keys (sorted) and one :class:`CentroidSet` per key, in cluster-id order.
    """
    key_cols = key_cols or []
    n = centroids.count()
    if n > max_centroids:
        raise ValueError(f"{n} centroids exceed the shipped-model limit of {max_centroids}")
    rows = centroids.select(*key_cols, "cluster_id", "cx", "cy").collect()
    grouped: dict[tuple, list] = {}
    for r in rows:
        key = tuple(r[c] for c in key_cols)
        grouped.setdefault(key, []).append((r["cluster_id"], r["cx"], r["cy"]))
    keys = sorted(grouped, key=lambda t: tuple((v is None, v) for v in t))
    return keys, [CentroidSet.from_rows(grouped[key]) for key in keys]


def _key_lookup(keys: list[tuple], key_cols: list[str], index: F.Column) -> list[F.Column]:
    """Columns giving each key column's value for a model index."""
    out = []
    for j, c in enumerate(key_cols):
        values = F.array(*[F.lit(key[j]) for key in keys])
        out.append(F.element_at(values, index + 1).alias(c))
    return out


def assign_to_models(
    points: DataFrame,
    keys: list[tuple],
    models: list[CentroidSet],
    key_cols: list[str] | None = None,
    x: str = "x",
    y: str = "y",
) -> DataFrame:
    """Label every point with its nearest centroid in each model.

    Adds the key columns, ``cluster_id`` and ``distance``; a point gets one row
    per model. Null or non-finite points get a null cluster_id and distance.
    """
    key_cols = key_cols or []
    if len(models) == 1:
        best = nearest(F.col(x), F.col(y), models)
        out = points.withColumn("__best", best)
        lits = [F.lit(keys[0][j]).alias(c) for j, c in enumerate(key_cols)]
        return out.select(
            *points.columns,
            *lits,
            F.col("__best.cluster_id").alias("cluster_id"),
            F.col("__best.distance").alias("distance"),
        )
    # One row per (point, model), made by a generator in the same stage.
    per_model = points.withColumn("__m", F.explode(F.sequence(F.lit(0), F.lit(len(models) - 1))))
    best = nearest(F.col(x), F.col(y), models, F.col("__m"))
    out = per_model.withColumn("__best", best)
    return out.select(
        *points.columns,
        *_key_lookup(keys, key_cols, F.col("__m")),
        F.col("__best.cluster_id").alias("cluster_id"),
        F.col("__best.distance").alias("distance"),
    )


def assign_clusters(
    points: DataFrame, centroids: DataFrame, key_cols: list[str] | None = None, x: str = "x", y: str = "y"
) -> DataFrame:
    """Label each point with its nearest centroid by Euclidean distance.

    ``centroids`` is ``(*key_cols, cluster_id, cx, cy)``; with key columns every
    point is labelled once per model. The lowest cluster id wins ties.
    Returns the points' columns plus the key columns, ``cluster_id`` and
    ``distance``; null or non-finite points get a null cluster_id.
    """
    keys, models = collect_models(centroids, key_cols)
    if not models:
        return points.select(
            *points.columns,
            *[F.lit(None).alias(c) for c in (key_cols or [])],
            F.lit(None).cast("int").alias("cluster_id"),
            F.lit(None).cast("double").alias("distance"),
        ).where(F.lit(False))
    return assign_to_models(points, keys, models, key_cols, x, y)
