"""Geometric medians: centres that far-off points hardly move."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pointcluster.operators.assign import assign_to_models
from pointcluster.plans.common import cache, global_fit, load_readings, written

#: Search passes end when the next step would be shorter than this.
STEP = 1e-4
PASSES = 100


def _pull(r: Row) -> tuple[float, float]:
    """The slope of the total distance at a tried place, less what points lying right there hold back."""
    slope = math.hypot(r.gx, r.gy)
    left = max(0.0, 1 - r.here / slope) if slope > 1e-9 * r.n else 0.0
    return r.gx * left, r.gy * left


def _newton(r: Row) -> tuple[float, float] | None:
    """The step to where the slope would vanish, if the total distance bends in every direction."""
    gx, gy = _pull(r)
    det = r.hxx * r.hyy - r.hxy * r.hxy
    if det <= 1e-12 * (r.hxx + r.hyy) ** 2:
        return None
    return (r.hxy * gy - r.hyy * gx) / det, (r.hxy * gx - r.hxx * gy) / det


def _is_median(r: Row) -> bool:
    gx, gy = _pull(r)
    step = _newton(r)
    return (gx, gy) == (0, 0) or math.hypot(gx, gy) <= 1e-7 * r.n and (step is None or math.hypot(*step) <= STEP)


def _next_tries(r: Row) -> set[tuple[float, float]]:
    """Places to try after ``r``: a reweighted mean, which is always better, a Newton step, and the nearest point."""
    gx, gy = _pull(r)
    tries = {(r.px - gx / r.weight, r.py - gy / r.weight), (r.near_x, r.near_y)}
    step = _newton(r)
    return tries | {(r.px + step[0], r.py + step[1])} if step else tries


def _totals(points: DataFrame, group: str, places: DataFrame) -> DataFrame:
    """For each place ``(group, px, py)``, the totals over its group's points that judge it and lead to better ones."""
    dx, dy = F.col("px") - F.col("x"), F.col("py") - F.col("y")
    d = F.sqrt(dx * dx + dy * dy)
    off = F.col("d") > 0

    def total(value: F.Column, name: str) -> F.Column:
        return F.coalesce(F.sum(F.when(off, value)), F.lit(0.0)).alias(name)

    placed = points.select(group, "x", "y").join(F.broadcast(places), group)
    return placed.withColumn("dx", dx).withColumn("dy", dy).withColumn("d", d).groupBy(group, "px", "py").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(~off, 1)).alias("here"),
        total(F.col("d"), "distance"),
        total(1 / F.col("d"), "weight"),
        total(F.col("dx") / F.col("d"), "gx"),
        total(F.col("dy") / F.col("d"), "gy"),
        total(F.col("dy") * F.col("dy") / F.pow("d", F.lit(3)), "hxx"),
        total(-F.col("dx") * F.col("dy") / F.pow("d", F.lit(3)), "hxy"),
        total(F.col("dx") * F.col("dx") / F.pow("d", F.lit(3)), "hyy"),
        # Two plain numbers instead of a struct, which would have all points sorted. Both are of the same point.
        F.min_by("x", F.when(off, F.col("d"))).alias("near_x"),
        F.min_by("y", F.when(off, F.col("d"))).alias("near_y"),
    )


def geometric_medians(points: DataFrame, group: str) -> DataFrame:
    """The place with the least sum of distances to each group's points.

    Returns ``group``, ``n``, ``median_x``, ``median_y`` and ``mean_distance``.
    ``points`` has ``group``, ``x`` and ``y``, should be cached, and is read
    once a pass. Only some totals for each group reach the driver, so there
    have to be few groups. Where several places are equally good (an even
    number of points in a line), one of them is given.
    """
    spark = points.sparkSession
    means = points.groupBy(group).agg(F.avg("x"), F.avg("y")).collect()
    tries = [tuple(r) for r in means]
    best: dict[object, Row] = {}
    kinds = f"`{group}` {points.schema[group].dataType.simpleString()}"
    for _ in range(PASSES):
        if not tries:
            break
        places = spark.createDataFrame(tries, f"{kinds}, px double, py double")
        open_groups = {}
        for r in _totals(points, group, places).collect():
            known = best.get(r[group])
            # Close to the median, totals differ by rounding only; a place known to be the median wins.
            if known is None or (not _is_median(r), r.distance) < (not _is_median(known), known.distance):
                best[r[group]] = r
            open_groups[r[group]] = best[r[group]]
        tries = [(g, *place) for g, r in open_groups.items() if not _is_median(r) for place in _next_tries(r)]
    rows = [(g, r.n, r.px, r.py, r.distance / r.n) for g, r in best.items()]
    return spark.createDataFrame(rows, f"{kinds}, n long, median_x double, median_y double, mean_distance double")


def cluster_medians_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geometric median of each final k=3 cluster; a cluster that no reading is nearest to has n 0."""
    pts = written(load_readings(spark, tables_dir), "readings")
    model = global_fit(pts).final
    labelled = cache(assign_to_models(pts, [()], [model]).select("cluster_id", "x", "y"))
    try:
        medians = geometric_medians(labelled, "cluster_id")
    finally:
        labelled.unpersist()
    clusters = spark.createDataFrame([(i,) for i in model.ids], "cluster_id int")
    return clusters.join(medians, "cluster_id", "left").fillna(0, ["n"])
