"""Every job against its SQL statement in DuckDB, and checks for jobs SQL cannot state."""

from __future__ import annotations

import hashlib
import math
import os

import pytest
from pyspark.sql import functions as F

from pointcluster.functions.geometry import CentroidSet
from pointcluster.operators.assign import assign_to_models
from pointcluster.plans import evaluation_jobs, fit_jobs, reading_jobs
from pointcluster.plans.common import load_readings
from pointcluster.sources.tables import table


def test_events_flagship_centroids(spark, data_root):
    rows = fit_jobs.events_value_clusters_job(spark, os.path.join(data_root, "sf0.01")).orderBy("cluster_id").collect()
    got = [(round(r.cx, 6), round(r.cy, 6), r.n) for r in rows]
    assert got == [(31.489159, 24.196481, 4092), (31.378947, 74.844541, 4149), (134.884412, 50.415577, 1759)]


def test_distance_quantiles_are_within_their_rank_error(spark, small_tables):
    got = {r.cluster_id: r for r in evaluation_jobs.approx_distance_quantiles_job(spark, small_tables).collect()}
    exact = evaluation_jobs.label_points_final_job(spark, small_tables)
    by_cluster: dict[int, list[float]] = {}
    for r in exact.collect():
        by_cluster.setdefault(r.cluster_id, []).append(r.distance)
    assert set(got) == set(by_cluster)
    for cid, ds in by_cluster.items():
        ds.sort()
        n = len(ds)
        assert got[cid].n == n
        for q, v in ((0.5, got[cid].p50), (0.9, got[cid].p90)):
            ranks = [i + 1 for i, d in enumerate(ds) if d == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_point_estimates_are_within_five_percent(spark, odd_tables):
    got = {r.device_id: r for r in reading_jobs.approx_distinct_points_job(spark, odd_tables).collect()}
    pts = load_readings(spark, odd_tables, ["device_id"]).select("device_id", (F.col("x") + 0.0).alias("x"), (F.col("y") + 0.0).alias("y"))
    exact = {r.device_id: r for r in pts.groupBy("device_id").agg(F.count("*").alias("n"), F.countDistinct("x", "y").alias("d")).collect()}
    assert set(got) == set(exact)
    for dev, r in exact.items():
        assert got[dev].n == r.n
        assert abs(got[dev].distinct_points - r.d) <= 0.05 * r.d


def _plain_fit(lines):
    """Starting and final centroids of ``{line_id: (x, y)}``: three lines by hash, then ten rounds."""
    first = sorted(lines, key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest()[:13], i))[:3]
    start = cents = [lines[i] for i in first]
    for _ in range(10):
        near = [[] for _ in cents]
        for x, y in lines.values():
            dists = [math.sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy)) for cx, cy in cents]
            near[dists.index(min(dists))].append((x, y))
        cents = [(math.fsum(p[0] for p in pts) / len(pts), math.fsum(p[1] for p in pts) / len(pts)) for pts in near if pts]
    return start, cents


def test_clusters_without_readings_are_reported(spark):
    model = CentroidSet((0, 1, 2), (0.0, 10.0, 500.0), (0.0, 0.0, 0.0))
    points = spark.createDataFrame([(1, 1.0, 0.0), (2, 9.0, 0.0), (3, 8.0, 0.0)], "reading_id long, x double, y double")
    labelled = assign_to_models(points, [()], [model])
    quantiles = {tuple(r) for r in evaluation_jobs.distance_quantiles(labelled, model).collect()}
    assert quantiles == {(0, 1, 1.0, 1.0), (1, 2, 1.0, 2.0), (2, 0, None, None)}
    silhouette = {r.cluster_id: (r.n, r.mean_s) for r in evaluation_jobs.simplified_silhouette(labelled, model).collect()}
    assert silhouette.keys() == {0, 1, 2, None} and silhouette[2] == (0, None) and silhouette[None][0] == 3


@pytest.mark.parametrize("job", [reading_jobs.write_points_text_job])
def test_writing_again_replaces_the_folder(spark, small_tables, odd_tables, scratch, job):
    job(spark, odd_tables, f"{scratch}/points")
    again = job(spark, small_tables, f"{scratch}/points")
    assert sorted(r.value for r in again.collect()) == sorted(r.value for r in job(spark, small_tables).collect())


def test_outliers_are_exactly_the_readings_beyond_a_valid_threshold(spark, small_tables):
    got = evaluation_jobs.outlier_readings_job(spark, small_tables).collect()
    labels = evaluation_jobs.label_points_final_job(spark, small_tables).collect()
    by_cluster: dict[int, list] = {}
    for r in labels:
        by_cluster.setdefault(r.cluster_id, []).append(r)
    thresholds = {r.cluster_id: r.threshold for r in got}
    for cid, rs in by_cluster.items():
        ds = sorted(r.distance for r in rs)
        n = len(ds)
        if cid not in thresholds:
            # No reading beyond the threshold: the threshold is the largest distance.
            continue
        th = thresholds[cid]
        ranks = [i + 1 for i, d in enumerate(ds) if d == th]
        assert ranks and min(abs(k - math.ceil(0.99 * n)) for k in ranks) <= 0.01 * n + 1e-9
        want = sorted(r.reading_id for r in rs if r.distance > th)
        assert sorted(r.reading_id for r in got if r.cluster_id == cid) == want
