"""k-means rounds, fits and their edge cases, on small point sets built here."""

from __future__ import annotations

import math
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointcluster.functions import geometry
from pointcluster.functions.geometry import CentroidSet, nearest_expression, nearest_numpy
from pointcluster.operators.assign import assign_clusters, assign_to_models
from pointcluster.operators.sampling import sample_centroids, sample_centroids_per_group
from pointcluster.operators.update import update_centroids
from pointcluster.plans.kmeans import fit, kmeans_fit, kmeans_trace, lloyd, pass_totals

FOUR = [(1.0, 2.0), (2.0, 3.0), (8.0, 7.0), (9.0, 8.0)]


def _f(v):
    return None if v is None else float(v)


def points(spark, pts, with_id=True):
    if with_id:
        rows = [(i, _f(x), _f(y)) for i, (x, y) in enumerate(pts)]
        return spark.createDataFrame(rows, "point_id long, x double, y double")
    return spark.createDataFrame([(_f(x), _f(y)) for x, y in pts], "x double, y double")


def centroids(spark, pts):
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, "cluster_id int, cx double, cy double")


def test_four_point_demo_reaches_the_two_means(spark):
    rows = kmeans_fit(points(spark, FOUR), k=2, max_iter=10, seed=42, id_col="point_id").collect()
    assert sorted((r.cx, r.cy) for r in rows) == [(1.5, 2.5), (8.5, 7.5)]
    assert sorted(r.n for r in rows) == [2, 2]


def test_every_start_pair_of_the_demo_converges(spark):
    df = points(spark, FOUR)
    for a in range(4):
        for b in range(4):
            if a != b:
                f = fit(df, 2, 10, initial=CentroidSet.from_points([FOUR[a], FOUR[b]]))
                assert sorted(zip(f.final.cx, f.final.cy)) == [(1.5, 2.5), (8.5, 7.5)]


def test_trace_from_a_given_start(spark):
    start = CentroidSet.from_points([FOUR[0], FOUR[1]])
    rows = kmeans_trace(points(spark, FOUR), k=2, max_iter=10, initial=start).collect()
    it = {(r.iteration, r.cluster_id): (r.cx, r.cy) for r in rows}
    assert it[(0, 0)] == (1.0, 2.0) and it[(0, 1)] == (2.0, 3.0)
    assert it[(1, 0)] == (1.0, 2.0) and it[(1, 1)] == pytest.approx((19 / 3, 6.0))
    assert it[(10, 0)] == (1.5, 2.5) and it[(10, 1)] == (8.5, 7.5)
    assert len(rows) == 22


@pytest.mark.parametrize("kernel", ["expression", "numpy"])
def test_exact_tie_goes_to_the_lowest_id(spark, kernel):
    pts = points(spark, [(1.0, 0.0)], with_id=False)
    model = CentroidSet.from_points([(2.0, 0.0), (0.0, 0.0)])
    if kernel == "expression":
        out = assign_to_models(pts, [()], [model])
    else:
        # A second model forces the NumPy kernel.
        out = assign_to_models(pts, [(0,), (1,)], [model, CentroidSet.from_points([(0.0, 0.0)])], ["m"])
        out = out.where(F.col("m") == 0)
    assert out.collect()[0].cluster_id == 0


def test_tie_made_by_the_square_root_still_goes_to_the_lowest_id(spark):
    pts = points(spark, [(0.0, 0.0)], with_id=False)
    cents = centroids(spark, [(1.0, 2.0**-26), (1.0, 0.0)])
    assert assign_clusters(pts, cents).collect()[0].cluster_id == 0
    idx, _ = nearest_numpy(np.array([0.0]), np.array([0.0]), np.array([1.0, 1.0]), np.array([2.0**-26, 0.0]))
    assert idx[0] == 0


def test_empty_cluster_vanishes_and_ids_close_up(spark):
    pts = points(spark, [(0, 0), (1, 0), (10, 0), (11, 0)], with_id=False)
    cents = centroids(spark, [(0, 0), (100, 100), (10, 0)])
    labels = [r.cluster_id for r in assign_clusters(pts, cents).orderBy("x").collect()]
    assert labels == [0, 0, 2, 2]
    rows = update_centroids(assign_clusters(pts, cents)).orderBy("cluster_id").collect()
    assert [(r.cluster_id, r.cx, r.cy, r.n) for r in rows] == [(0, 0.5, 0.0, 2), (1, 10.5, 0.0, 2)]


def test_equal_centroids_leave_the_later_one_empty(spark):
    pts = points(spark, [(0, 0), (0, 0), (10, 10), (12, 10)], with_id=False)
    cents = centroids(spark, [(0, 0), (0, 0), (10, 10)])
    labels = [r.cluster_id for r in assign_clusters(pts, cents).orderBy("x").collect()]
    assert labels == [0, 0, 2, 2]
    rows = update_centroids(assign_clusters(pts, cents)).orderBy("cluster_id").collect()
    assert [(r.cx, r.cy) for r in rows] == [(0.0, 0.0), (11.0, 10.0)]


def test_one_cluster_k_above_n_no_rounds_and_no_points(spark):
    df = points(spark, FOUR)
    assert [(r.cx, r.cy) for r in kmeans_fit(df, k=1, id_col="point_id").collect()] == [(5.0, 5.0)]
    assert sorted((r.cx, r.cy) for r in sample_centroids(df, 9, id_col="point_id").collect()) == sorted(FOUR)
    start = sorted((r.cx, r.cy) for r in sample_centroids(df, 2, id_col="point_id").collect())
    none = kmeans_fit(df, k=2, max_iter=0, id_col="point_id").collect()
    assert sorted((r.cx, r.cy) for r in none) == start and all(r.n is None for r in none)
    empty = df.where(F.lit(False))
    assert kmeans_fit(empty, k=3, id_col="point_id").count() == 0


def test_bad_k_and_bad_points_raise(spark):
    with pytest.raises(ValueError):
        kmeans_fit(points(spark, FOUR), k=0)
    for bad in [(math.nan, 0.0), (None, 0.0)]:
        df = points(spark, FOUR + [bad])
        labels = assign_clusters(df, centroids(spark, FOUR[:2])).where(F.col("point_id") == 4).collect()
        assert labels[0].cluster_id is None
        with pytest.raises(ValueError):
            kmeans_fit(df, k=2, id_col="point_id")


def test_sample_does_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    pts = [(rng.uniform(0, 100), rng.uniform(0, 100)) for _ in range(500)]
    df = points(spark, pts)
    a = sample_centroids(df, 5, seed=42, id_col="point_id").collect()
    b = sample_centroids(df.repartition(7), 5, seed=42, id_col="point_id").collect()
    assert a == b
    ids = [r.point_id for r in a]
    assert len(set(ids)) == 5


def test_both_kernels_agree(spark):
    rng = random.Random(11)
    # Two-decimal points on a grid of round centroids, so exact midpoints occur.
    pts = [(round(rng.uniform(0, 40), 2), round(rng.uniform(0, 40), 2)) for _ in range(3000)]
    pts += [(5.0, 5.0), (10.0, 10.0), (15.0, 5.0)]
    df = points(spark, pts, with_id=False)
    grid = CentroidSet.from_points([(10.0 * i, 10.0 * j) for i in range(4) for j in range(4)])
    expr = df.select(nearest_expression(F.col("x"), F.col("y"), grid).alias("b")).select("b.cluster_id", "b.distance")
    got = [(r.cluster_id, r.distance) for r in expr.collect()]
    idx, dist = nearest_numpy(
        np.array([p[0] for p in pts]), np.array([p[1] for p in pts]), np.array(grid.cx), np.array(grid.cy)
    )
    assert got == list(zip(idx.tolist(), dist.tolist()))
    a = pass_totals(df, [grid])[0]
    b = pass_totals(df, [grid, CentroidSet.from_points([(0.0, 0.0)])])[0]
    assert {i: t.n for i, t in a.items()} == {i: t.n for i, t in b.items()}


def test_round_properties(spark):
    rng = random.Random(5)
    pts = [(rng.gauss(c, 3), rng.gauss(c, 3)) for c in (0, 20, 40) for _ in range(200)]
    df = points(spark, pts, with_id=False)
    f = lloyd(df, [CentroidSet.from_points(pts[:5])], 6, with_costs=True)[0]
    assert sum(f.counts.values()) == len(pts)
    for before, after in zip(f.history, f.history[1:]):
        assert after.k <= before.k and list(after.ids) == list(range(after.k))
    for a, b in zip(f.costs, f.costs[1:]):
        assert b <= a * (1 + 1e-12)


def test_per_group_sample_uses_a_partial_group_limit(spark):
    df = spark.createDataFrame([("a", i, float(i), 0.0) for i in range(50)], "g string, point_id long, x double, y double")
    plan = sample_centroids_per_group(df, ["g"], 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_sampling_plan_is_a_top_k(spark):
    df = points(spark, FOUR)
    plan = sample_centroids(df, 2, id_col="point_id")._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_assignment_does_not_shuffle_and_a_round_aggregates_before_it_does(spark):
    df = points(spark, FOUR)
    model = CentroidSet.from_points(FOUR[:2])
    assigned = assign_to_models(df, [()], [model])
    assert "Exchange" not in assigned._jdf.queryExecution().executedPlan().toString()
    best = nearest_expression(F.col("x"), F.col("y"), model)
    rnd = df.select("x", best.alias("b")).groupBy("b.cluster_id").agg(F.sum("x"))
    plan = rnd._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange") < plan.rindex("partial_sum")


def test_generated_points_are_seeded_and_uniform(spark):
    from pointcluster.sources.generate import generate_points

    rows = generate_points(spark, 10_000, seed=42).orderBy("point_id").collect()
    assert (rows[0].x, rows[0].y) == (0.03887309277581452, 0.5485385265486498)
    assert (rows[1].x, rows[1].y) == (0.8875963192842318, 0.7642397072755729)
    assert all(0.0 <= r.x < 1.0 and 0.0 <= r.y < 1.0 for r in rows)
    again = generate_points(spark, 10_000, seed=42, num_partitions=3).orderBy("point_id").collect()
    assert again == rows
    assert generate_points(spark, 0).count() == 0


def test_one_composed_round_equals_a_fit_round(spark):
    from pointcluster.plans.kmeans import kmeans_step

    rng = random.Random(2)
    pts = [(rng.uniform(0, 30), rng.uniform(0, 30)) for _ in range(300)]
    df = points(spark, pts)
    start = pts[:4]
    got = sorted((r.cluster_id, r.cx, r.cy, r.n) for r in kmeans_step(df, centroids(spark, start)).collect())
    f = fit(df, 4, 1, initial=CentroidSet.from_points(start))
    want = sorted((i, cx, cy, f.counts[i]) for i, cx, cy in zip(f.final.ids, f.final.cx, f.final.cy))
    assert [(a, n) for a, _, _, n in got] == [(a, n) for a, _, _, n in want]
    for g, w in zip(got, want):
        assert g[1] == pytest.approx(w[1]) and g[2] == pytest.approx(w[2])


def test_upsert_replaces_refitted_sets_wholly_and_keeps_the_rest(spark, scratch):
    from pointcluster.plans.models import published_models, upsert_models, write_version

    def published():
        sets = published_models(spark, path).select("set_name", "cluster_id", "cx", "cy", "n")
        return sorted((tuple(r) for r in sets.collect()), key=lambda r: r[:2])

    path = f"{scratch}/models"
    schema = "set_name string, cluster_id int, cx double, cy double, n long"
    # Two made-up saved sets.
    saved = [("a", 0, 0.0, 0.0, None), ("a", 1, 5.0, 5.0, None), ("a", 2, 9.0, 9.0, None), ("b", 0, 1.0, 1.0, None)]
    refitted = spark.createDataFrame([("a", 0, 2.0, 2.0, 7)], schema)
    upsert_models(spark, path, spark.createDataFrame(saved, schema))
    assert published() == saved
    # A refit that stops before it is published changes nothing for readers.
    write_version(refitted, path)
    assert published() == saved
    upsert_models(spark, path, refitted)
    assert published() == [("a", 0, 2.0, 2.0, 7), ("b", 0, 1.0, 1.0, None)]


def test_fit_without_ids_samples_with_a_seeded_random_order(spark):
    rng = random.Random(8)
    pts = [(rng.gauss(c, 1), rng.gauss(c, 1)) for c in (0, 30) for _ in range(100)]
    df = points(spark, pts, with_id=False).coalesce(2)
    a = sorted((r.cx, r.cy) for r in sample_centroids(df, 2, seed=5, id_col=None).collect())
    b = sorted((r.cx, r.cy) for r in sample_centroids(df, 2, seed=5, id_col=None).collect())
    assert a == b and len(a) == 2
    rows = kmeans_fit(df, k=2, max_iter=10, seed=5).collect()
    assert sum(r.n for r in rows) == len(pts)


def test_memory_of_labelling_does_not_grow_with_the_centroids():
    x, y = np.random.default_rng(3).normal(size=(2, 10_000))
    tracemalloc.start()
    found, _ = nearest_numpy(x, y, x[:500], y[:500])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[:500].tolist() == list(range(500))
    assert peak < 4_000_000


def test_patches_find_the_nearest_of_many_centroids(monkeypatch):
    """Made-up points, some not finite; sorted ones are compared with few of the centroids."""
    draw = np.random.default_rng(4)
    x, y = np.sort(draw.normal(0, 50, 4000)), draw.integers(0, 4, 4000) / 4
    x[::997], y[5] = np.nan, np.inf
    cx, cy = np.round(draw.normal(0, 50, 300)), np.zeros(300)
    want = geometry.nearest_numpy(x, y, cx, cy)
    compared = []
    plain = geometry.nearest_numpy
    monkeypatch.setattr(geometry, "nearest_numpy", lambda *a: compared.append(len(a[0]) * len(a[2])) or plain(*a))
    for points in ((x, y), (x[::-1], y[::-1])):
        got = geometry.nearest_by_patches(*points, cx, cy)
        step = 1 if points[0] is x else -1
        assert np.array_equal(got[0][::step], want[0]) and np.array_equal(got[1][::step], want[1], equal_nan=True)
    x, y = np.sort(draw.normal(0, 50, 4096)), np.zeros(4096)
    compared.clear()
    assert np.array_equal(geometry.nearest_by_patches(x, y, cx, cy)[0], plain(x, y, cx, cy)[0])
    assert sum(compared) < len(x) * len(cx) / 2
