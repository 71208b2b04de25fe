"""Euclidean nearest-centroid search.

The distance is ``sqrt((x-cx)*(x-cx) + (y-cy)*(y-cy))`` in doubles, and the
nearest centroid is the first minimum in cluster-id order, so equal centroids
and exact ties go to the lowest id. The square root is kept on purpose: two
different squared distances can round to the same root, and that tie must go
to the lower id too.

Two interchangeable kernels compute it:

* a JVM expression (``least`` over the distances, then the first id at that
  distance) that stays inside whole-stage codegen, for a few centroids;
* a NumPy kernel run in Arrow batches, whose cost barely grows with k, for
  many centroids. Both do the same IEEE operations in the same order, so they
  agree bit for bit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from pointcluster.functions.numbers import is_finite

# A single model with up to this many centroids is assigned by a JVM
# expression; larger models, and several models in one pass, use the NumPy
# kernel. The expression grows with the square of the number of centroids, the
# kernel's cost barely grows at all.
EXPRESSION_MAX_CENTROIDS = 4

# Distances worked out at once by the NumPy kernel. So few stay in the
# processor's cache, however many centroids there are.
CHUNK_DISTANCES = 1 << 15

# With so many centroids, a fit sorts its points by place and labels them in patches.
MANY_CENTROIDS = 48
PATCH_POINTS = 256


@dataclass(frozen=True)
class CentroidSet:
    """One model: centroids in cluster-id order."""

    ids: tuple[int, ...]
    cx: tuple[float, ...]
    cy: tuple[float, ...]

    @property
    def k(self) -> int:
        return len(self.ids)

    @staticmethod
    def from_rows(rows) -> "CentroidSet":
        """Build from (cluster_id, cx, cy) tuples, sorted by cluster_id."""
        rows = sorted(rows, key=lambda r: r[0])
        return CentroidSet(
            tuple(int(r[0]) for r in rows),
            tuple(float(r[1]) for r in rows),
            tuple(float(r[2]) for r in rows),
        )

    @staticmethod
    def from_points(points) -> "CentroidSet":
        """Build from (cx, cy) pairs, numbered from 0 in order."""
        points = list(points)
        return CentroidSet(
            tuple(range(len(points))),
            tuple(float(p[0]) for p in points),
            tuple(float(p[1]) for p in points),
        )


def distance(x: Column, y: Column, cx: Column, cy: Column) -> Column:
    """Euclidean distance, with the operations in the fixed order."""
    dx = x - cx
    dy = y - cy
    return F.sqrt(dx * dx + dy * dy)


def nearest_expression(x: Column, y: Column, model: CentroidSet) -> Column:
    """``struct(distance, cluster_id)`` of the nearest centroid, as a JVM expression.

    ``least`` gives the smallest distance and a ``when`` chain in id order
    picks the first centroid at that distance, so ties go to the lowest id.
    Null when the point is null or not finite.
    """
    ds = [distance(x, y, F.lit(cx), F.lit(cy)) for cx, cy in zip(model.cx, model.cy)]
    best = F.least(*ds) if len(ds) > 1 else ds[0]
    cid = F.lit(model.ids[-1])
    for i in range(len(ds) - 2, -1, -1):
        cid = F.when(ds[i] == best, F.lit(model.ids[i])).otherwise(cid)
    out = F.struct(best.alias("distance"), cid.cast("int").alias("cluster_id"))
    return F.when(is_finite(x) & is_finite(y), out)


def nearest_numpy(x: np.ndarray, y: np.ndarray, cx: np.ndarray, cy: np.ndarray):
    """Index of the nearest centroid and its distance for each point.

    Returns ``(index, distance)``; non-finite points get index -1 and NaN.
    """
    n = len(x)
    idx = np.full(n, -1, dtype=np.int64)
    dist = np.full(n, np.nan)
    if n == 0 or len(cx) == 0:
        return idx, dist
    finite = np.isfinite(x) & np.isfinite(y)
    rows = max(CHUNK_DISTANCES // len(cx), 1)
    for s in range(0, n, rows):
        e = min(n, s + rows)
        dx = x[s:e, None] - cx[None, :]
        dy = y[s:e, None] - cy[None, :]
        d = np.sqrt(dx * dx + dy * dy)
        # argmin returns the first minimum, which is the lowest cluster id.
        best = np.argmin(d, axis=1)
        idx[s:e] = best
        dist[s:e] = d[np.arange(e - s), best]
    idx[~finite] = -1
    dist[~finite] = np.nan
    return idx, dist


def nearest_by_patches(x: np.ndarray, y: np.ndarray, cx: np.ndarray, cy: np.ndarray):
    """:func:`nearest_numpy`, faster for many centroids if points in a row lie close together (see :func:`place_code`).

    A patch of points is compared only with the centroids that can be nearest:
    if it reaches r around its middle, and the centroid nearest to the middle
    is d away, no point's nearest centroid is more than d + 2r from the middle.
    """
    idx, dist = np.empty(len(x), np.int64), np.empty(len(x))
    for s in range(0, len(x), PATCH_POINTS):
        px, py = x[s : s + PATCH_POINTS], y[s : s + PATCH_POINTS]
        mx, my = (px.min() + px.max()) / 2, (py.min() + py.max()) / 2
        away = np.hypot(cx - mx, cy - my)
        with np.errstate(invalid="ignore"):
            reach = away.min() + 2 * np.hypot(px - mx, py - my).max()
        # A little more, for rounding. Where a number overflows or is missing, all centroids stay.
        near = np.flatnonzero(~(away > reach * (1 + 1e-9) + (abs(mx) + abs(my)) * 1e-12 + 1e-150))
        best, dist[s : s + PATCH_POINTS] = nearest_numpy(px, py, cx[near], cy[near])
        idx[s : s + PATCH_POINTS] = np.where(best < 0, -1, near[best])
    return idx, dist


@F.arrow_udf(LongType())
def place_code(x: pa.Array, y: pa.Array) -> pa.Array:
    """A number by which to sort points so that those in a row lie close together: the bits of x and y in turn."""

    def spread(values: pa.Array) -> np.ndarray:
        bits = values.to_numpy(zero_copy_only=False).astype(np.float64).view(np.int64)
        # Negative numbers count backwards. The first 32 bits are exact to a millionth.
        bits = (np.where(bits < 0, ~bits, bits ^ np.int64(-1 << 63)).view(np.uint64)) >> np.uint64(32)
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            bits = (bits | bits << np.uint64(shift)) & np.uint64(mask)
        return bits

    return pa.array((spread(x) << np.uint64(1) | spread(y)).view(np.int64))


def _model_arrays(models: list[CentroidSet]):
    return [
        (np.asarray(m.ids, dtype=np.int64), np.asarray(m.cx, dtype=np.float64), np.asarray(m.cy, dtype=np.float64))
        for m in models
    ]


def nearest_udf(models: list[CentroidSet]):
    """A pandas UDF ``(x, y, model_index) -> struct(cluster_id, distance)``.

    The models are small (checked by the caller) and travel in the UDF's
    closure, like a broadcast value.
    """
    arrays = _model_arrays(models)

    @pandas_udf("cluster_id int, distance double")
    def _nearest(x: pd.Series, y: pd.Series, m: pd.Series) -> pd.DataFrame:
        xv = x.to_numpy(dtype=np.float64, na_value=np.nan)
        yv = y.to_numpy(dtype=np.float64, na_value=np.nan)
        mv = m.to_numpy(dtype=np.int64)
        cid = np.full(len(xv), -1, dtype=np.int64)
        dist = np.full(len(xv), np.nan)
        for mi in np.unique(mv):
            sel = mv == mi
            ids, cx, cy = arrays[int(mi)]
            i, d = nearest_numpy(xv[sel], yv[sel], cx, cy)
            ok = i >= 0
            c = np.full(len(i), -1, dtype=np.int64)
            c[ok] = ids[i[ok]]
            cid[sel] = c
            dist[sel] = d
        valid = cid >= 0
        return pd.DataFrame(
            {
                "cluster_id": pd.Series(np.where(valid, cid, 0), dtype="Int32").mask(~valid),
                "distance": pd.Series(dist).mask(~valid),
            }
        )

    return _nearest


def nearest(x: Column, y: Column, models: list[CentroidSet], model_index: Column | None = None) -> Column:
    """``struct(distance, cluster_id)`` of the nearest centroid of a model.

    ``model_index`` picks the model per row (0 when there is one model). The
    JVM expression is used for one small model, the NumPy kernel otherwise.
    """
    if model_index is None:
        model_index = F.lit(0)
    if len(models) == 1 and models[0].k <= EXPRESSION_MAX_CENTROIDS:
        return nearest_expression(x, y, models[0])
    r = nearest_udf(models)(x.cast("double"), y.cast("double"), model_index.cast("int"))
    return F.when(r["cluster_id"].isNotNull(), F.struct(r["distance"].alias("distance"), r["cluster_id"].alias("cluster_id")))


def round_stats_function(models: list[CentroidSet], x_col: str = "x", y_col: str = "y"):
    """A ``mapInPandas`` function giving partial cluster sums per Arrow batch.

    Each batch of points is assigned to every model, and only per
    (model, cluster) totals leave the Python worker: model, cluster_id, sum of
    x, sum of y, count and sum of squared distances. This is the edge half of a
    round; a shuffle of these few rows and a final sum are the cloud half.
    """
    arrays = _model_arrays(models)

    def _stats(batches):
        for pdf in batches:
            xv = pdf[x_col].to_numpy(dtype=np.float64, na_value=np.nan)
            yv = pdf[y_col].to_numpy(dtype=np.float64, na_value=np.nan)
            parts = []
            for mi, (ids, cx, cy) in enumerate(arrays):
                k = len(ids)
                i, d = (nearest_by_patches if k >= MANY_CENTROIDS else nearest_numpy)(xv, yv, cx, cy)
                ok = i >= 0
                if not ok.any():
                    continue
                ii = i[ok]
                n = np.bincount(ii, minlength=k)
                sx = np.bincount(ii, weights=xv[ok], minlength=k)
                sy = np.bincount(ii, weights=yv[ok], minlength=k)
                sd = np.bincount(ii, weights=d[ok] * d[ok], minlength=k)
                used = n > 0
                parts.append(
                    pd.DataFrame(
                        {
                            "model": np.full(int(used.sum()), mi, dtype=np.int32),
                            "cluster_id": ids[used].astype(np.int32),
                            "sx": sx[used],
                            "sy": sy[used],
                            "n": n[used].astype(np.int64),
                            "sd2": sd[used],
                        }
                    )
                )
            if parts:
                yield pd.concat(parts, ignore_index=True)

    return _stats


ROUND_STATS_SCHEMA = "model int, cluster_id int, sx double, sy double, n bigint, sd2 double"


DISTANCE_STATS_SCHEMA = "model int, n bigint, sd2 double, sd double, dmax double"


def distance_stats_function(models: list[CentroidSet], x_col: str = "x", y_col: str = "y"):
    """A ``mapInPandas`` function giving, per Arrow batch and model, distance totals.

    Emits one row per model: points labelled, sum of squared distances, sum of
    distances and the largest distance to the nearest centroid.
    """
    arrays = _model_arrays(models)

    def _stats(batches):
        for pdf in batches:
            xv = pdf[x_col].to_numpy(dtype=np.float64, na_value=np.nan)
            yv = pdf[y_col].to_numpy(dtype=np.float64, na_value=np.nan)
            rows = []
            for mi, (_, cx, cy) in enumerate(arrays):
                i, d = nearest_numpy(xv, yv, cx, cy)
                d = d[i >= 0]
                if len(d):
                    rows.append((mi, len(d), float(np.sum(d * d)), float(np.sum(d)), float(np.max(d))))
            if rows:
                yield pd.DataFrame(rows, columns=["model", "n", "sd2", "sd", "dmax"])

    return _stats


FARTHEST_SCHEMA = "model int, point_id bigint, cluster_id int, distance double"


def farthest_function(models: list[CentroidSet], top: int, id_col: str, x_col: str = "x", y_col: str = "y"):
    """A ``mapInPandas`` function keeping, per Arrow batch and model, the ``top`` farthest points.

    Points are ordered by distance to their nearest centroid, largest first,
    then by id; the overall top rows are among the union of these batch tops.
    """
    arrays = _model_arrays(models)

    def _top(batches):
        for pdf in batches:
            ids = pdf[id_col].to_numpy(dtype=np.int64)
            xv = pdf[x_col].to_numpy(dtype=np.float64, na_value=np.nan)
            yv = pdf[y_col].to_numpy(dtype=np.float64, na_value=np.nan)
            parts = []
            for mi, (cids, cx, cy) in enumerate(arrays):
                i, d = nearest_numpy(xv, yv, cx, cy)
                ok = np.nonzero(i >= 0)[0]
                order = ok[np.lexsort((ids[ok], -d[ok]))][:top]
                parts.append(
                    pd.DataFrame(
                        {
                            "model": np.full(len(order), mi, dtype=np.int32),
                            "point_id": ids[order],
                            "cluster_id": cids[i[order]].astype(np.int32),
                            "distance": d[order],
                        }
                    )
                )
            if parts:
                yield pd.concat(parts, ignore_index=True)

    return _top
