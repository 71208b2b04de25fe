"""Lloyd's k-means with a fixed number of rounds.

A fit caches its points once, draws the starting centroids, and runs exactly
``max_iter`` rounds with no convergence test. A round is one Spark job over
the cached points: each point takes its nearest centroid where it is stored,
a partial aggregate sums x, y and the count per cluster in the same stage, and
only those per-cluster totals (at most k rows per partition) are shuffled and
at most k rows reach the driver. The next round's plan is built afresh from
the cached points and the new centroids as literals, so plans never grow.

Several models over the same points (saved centroid sets, seeds, values of k)
share each pass over the data: every batch of points is assigned to every
model and only per (model, cluster) totals leave it.

Algorithm: S. P. Lloyd, "Least squares quantization in PCM", IEEE
Transactions on Information Theory 28(2), 1982.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.functions.geometry import (
    EXPRESSION_MAX_CENTROIDS,
    MANY_CENTROIDS,
    ROUND_STATS_SCHEMA,
    CentroidSet,
    nearest_expression,
    place_code,
    round_stats_function,
)
from pointcluster.functions.numbers import is_finite
from pointcluster.operators.assign import assign_clusters, collect_models
from pointcluster.operators.sampling import sample_centroids
from pointcluster.operators.update import update_centroids

CENTROIDS_SCHEMA = "cluster_id int, cx double, cy double, n bigint"
TRACE_SCHEMA = "iteration int, cluster_id int, cx double, cy double"


@dataclass
class ClusterTotals:
    """One cluster's totals from one pass: sums of x, y, count, squared distances."""

    sx: float
    sy: float
    n: int
    sd2: float


@dataclass
class Fit:
    """The history of one fitted model.

    ``history[i]`` is the model after round i (``history[0]`` is the start),
    ``counts`` the points per cluster of the last round's update (keyed by
    the new ids), and ``costs[i]`` the sum of squared distances of the points
    to ``history[i]``, when costs were asked for.
    """

    history: list[CentroidSet]
    counts: dict[int, int] = field(default_factory=dict)
    costs: list[float] = field(default_factory=list)

    @property
    def final(self) -> CentroidSet:
        return self.history[-1]


def pass_totals(points: DataFrame, models: list[CentroidSet], x: str = "x", y: str = "y") -> list[dict[int, ClusterTotals]]:
    """Assign the points to every model in one pass; per model, totals by cluster id.

    One small model runs as a JVM expression with a codegen partial aggregate;
    otherwise a NumPy kernel in Arrow batches emits per-batch totals. Either
    way at most (clusters) rows per partition are shuffled and collected.
    """
    out: list[dict[int, ClusterTotals]] = [dict() for _ in models]
    if not models:
        return out
    pts = points.select(F.col(x).alias("x"), F.col(y).alias("y"))
    if len(models) == 1 and models[0].k <= EXPRESSION_MAX_CENTROIDS:
        best = nearest_expression(F.col("x"), F.col("y"), models[0])
        rows = (
            pts.select("x", "y", best.alias("b"))
            .where(F.col("b").isNotNull())
            .groupBy(F.col("b.cluster_id").alias("cluster_id"))
            .agg(
                F.sum("x").alias("sx"),
                F.sum("y").alias("sy"),
                F.count(F.lit(1)).alias("n"),
                F.sum(F.col("b.distance") * F.col("b.distance")).alias("sd2"),
            )
            .collect()
        )
        for r in rows:
            out[0][r["cluster_id"]] = ClusterTotals(r["sx"], r["sy"], r["n"], r["sd2"])
        return out
    rows = (
        pts.mapInPandas(round_stats_function(models), ROUND_STATS_SCHEMA)
        .groupBy("model", "cluster_id")
        .agg(F.sum("sx").alias("sx"), F.sum("sy").alias("sy"), F.sum("n").alias("n"), F.sum("sd2").alias("sd2"))
        .collect()
    )
    for r in rows:
        out[r["model"]][r["cluster_id"]] = ClusterTotals(r["sx"], r["sy"], r["n"], r["sd2"])
    return out


def update_from_totals(totals: dict[int, ClusterTotals]) -> tuple[CentroidSet, dict[int, int]]:
    """Means of the non-empty clusters, sorted by old id and renumbered from 0."""
    ids = sorted(totals)
    model = CentroidSet.from_points((totals[i].sx / totals[i].n, totals[i].sy / totals[i].n) for i in ids)
    return model, {new: totals[old].n for new, old in enumerate(ids)}


def lloyd(
    points: DataFrame,
    starts: list[CentroidSet],
    max_iter: int,
    x: str = "x",
    y: str = "y",
    with_costs: bool = False,
) -> list[Fit]:
    """Run exactly ``max_iter`` rounds from each start, all models in one pass per round.

    The points should be cached by the caller. With ``with_costs`` every
    model's cost is recorded before each round and once more at the end.
    """
    fits = [Fit([s]) for s in starts]
    active = [i for i, s in enumerate(starts) if s.k > 0]
    for _ in range(max(max_iter, 0)):
        totals = pass_totals(points, [fits[i].final for i in active], x, y)
        for i, t in zip(active, totals):
            if with_costs:
                fits[i].costs.append(float(sum(c.sd2 for c in t.values())))
            model, counts = update_from_totals(t)
            fits[i].history.append(model)
            fits[i].counts = counts
    if with_costs:
        totals = pass_totals(points, [fits[i].final for i in active], x, y)
        for i, t in zip(active, totals):
            fits[i].costs.append(float(sum(c.sd2 for c in t.values())))
    return fits


class CachedPoints:
    """Context manager that caches ``(x, y)`` of a point set for a fit.

    The pass that fills the cache also checks the coordinates: a null or
    non-finite point raises ``ValueError``, because it would silently join or
    poison a cluster. An already cached input is used as it is and left cached.
    For fits of ``most_centroids`` that are many, points that lie close together
    are kept next to each other.
    """

    def __init__(self, points: DataFrame, x: str = "x", y: str = "y", extra: tuple[str, ...] = (), most_centroids: int = 0):
        self.source = points
        self.by_place = most_centroids >= MANY_CENTROIDS
        self.x, self.y, self.extra = x, y, extra
        self.df: DataFrame | None = None
        self._owned = False

    def __enter__(self) -> DataFrame:
        cols = list(dict.fromkeys([*self.extra, self.x, self.y]))
        if self.source.is_cached:
            self.df = self.source
        else:
            kept = self.source.select(*cols)
            if self.by_place:
                code = place_code(F.col(self.x).cast("double"), F.col(self.y).cast("double"))
                kept = kept.withColumn("__place", code).sortWithinPartitions("__place").drop("__place")
            self.df = kept.persist(StorageLevel.MEMORY_AND_DISK)
            self._owned = True
        bad = (
            self.df.agg(F.count(F.when(~(is_finite(F.col(self.x)) & is_finite(F.col(self.y))) | F.col(self.x).isNull() | F.col(self.y).isNull(), 1)).alias("bad"))
            .collect()[0]["bad"]
        )
        if bad:
            self.__exit__(None, None, None)
            raise ValueError(f"{bad} points have a null or non-finite coordinate")
        return self.df

    def __exit__(self, *exc) -> None:
        if self._owned and self.df is not None:
            self.df.unpersist()
            self._owned = False


def starting_centroids(
    points: DataFrame, k: int, seed: int, id_col: str | None, x: str = "x", y: str = "y", tie_cols: tuple[str, ...] = ()
) -> CentroidSet:
    """Collect the ``k`` seeded starting centroids (at most k rows)."""
    rows = sample_centroids(points, k, seed, id_col, x, y, tie_cols).collect()
    return CentroidSet.from_points((r["cx"], r["cy"]) for r in sorted(rows, key=lambda r: r["cluster_id"]))


def fit(
    points: DataFrame,
    k: int = 3,
    max_iter: int = 10,
    seed: int = 42,
    id_col: str | None = None,
    initial: CentroidSet | DataFrame | None = None,
    x: str = "x",
    y: str = "y",
    with_costs: bool = False,
    tie_cols: tuple[str, ...] = (),
) -> Fit:
    """Fit one k-means model and return its whole history.

    The start is ``initial`` when given (a :class:`CentroidSet` or a
    ``(cluster_id, cx, cy)`` table), else the k seeded rows of
    :func:`sample_centroids`. Empty input gives an empty model.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    extra = tuple(c for c in ([id_col] if id_col else []) + list(tie_cols))
    with CachedPoints(points, x, y, extra, k if initial is None else 0) as cached:
        if initial is None:
            start = starting_centroids(cached, k, seed, id_col, x, y, tie_cols)
        elif isinstance(initial, CentroidSet):
            start = initial
        else:
            # A centroid table is small by nature; its size is checked before it is collected.
            _, models = collect_models(initial.select("cluster_id", "cx", "cy"))
            start = CentroidSet.from_points(zip(models[0].cx, models[0].cy)) if models else CentroidSet((), (), ())
        return lloyd(cached, [start], max_iter, x, y, with_costs)[0]


def fit_table(spark: SparkSession, f: Fit) -> DataFrame:
    """The final centroids ``(cluster_id, cx, cy, n)``; n is null without rounds."""
    m = f.final
    rows = [(i, cx, cy, f.counts.get(i) if len(f.history) > 1 else None) for i, cx, cy in zip(m.ids, m.cx, m.cy)]
    return spark.createDataFrame(rows, CENTROIDS_SCHEMA)


def trace_table(spark: SparkSession, f: Fit) -> DataFrame:
    """The centroids at the start and after every round ``(iteration, cluster_id, cx, cy)``."""
    rows = [
        (it, i, cx, cy) for it, m in enumerate(f.history) for i, cx, cy in zip(m.ids, m.cx, m.cy)
    ]
    return spark.createDataFrame(rows, TRACE_SCHEMA)


def kmeans_fit(
    points: DataFrame,
    k: int = 3,
    max_iter: int = 10,
    seed: int = 42,
    id_col: str | None = None,
    initial: CentroidSet | DataFrame | None = None,
) -> DataFrame:
    """Sample k starting centroids, run exactly ``max_iter`` rounds, return the centroids.

    ``(cluster_id, cx, cy, n)`` with n the points averaged in the last round.
    Empty clusters vanish, so there can be fewer than k rows.
    """
    return fit_table(points.sparkSession, fit(points, k, max_iter, seed, id_col, initial))


def kmeans_trace(
    points: DataFrame,
    k: int = 3,
    max_iter: int = 10,
    seed: int = 42,
    id_col: str | None = None,
    initial: CentroidSet | DataFrame | None = None,
) -> DataFrame:
    """The centroids at the start (iteration 0) and after each round, as a table."""
    return trace_table(points.sparkSession, fit(points, k, max_iter, seed, id_col, initial))


def kmeans_step(points: DataFrame, centroids: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """One round from given centroids: assign beside the data, then average.

    ``centroids`` is ``(cluster_id, cx, cy)``; returns ``(cluster_id, cx, cy, n)``
    with empty clusters dropped and the rest renumbered from 0. The plan is a
    narrow labelling step, a partial aggregate, one shuffle of at most k rows
    per partition and a final aggregate.
    """
    return update_centroids(assign_clusters(points, centroids, x=x, y=y), x=x, y=y)
