"""Lasting shifts, nearest devices, suspect labels and geometric medians against SQL and plain Python."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest
from oracle import compare_rows, duckdb_rows

from pointcluster.plans import change_jobs, median_jobs, neighbour_jobs
from pointcluster.plans.common import load_readings
from pointcluster.plans.neighbours import with_neighbours


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (change_jobs.reading_change_points_job, change_jobs.READING_CHANGE_POINTS_SQL),
        (neighbour_jobs.nearest_devices_job, neighbour_jobs.NEAREST_DEVICES_SQL),
    ],
)
def test_jobs_equal_their_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    got = job(spark, tables)
    columns, want = duckdb_rows(tables, sql)
    assert got.columns == columns and want and compare_rows(rows(got), want) is None


def test_suspect_labels_equal_their_sql(spark, small_tables):
    """The SQL compares all pairs of readings, which only suits the small tables."""
    got = neighbour_jobs.suspect_labels_job(spark, small_tables)
    columns, want = duckdb_rows(small_tables, neighbour_jobs.SUSPECT_LABELS_SQL)
    assert got.columns == columns and want and compare_rows(rows(got), want) is None


def test_planted_shifts(spark):
    """Readings made up for the test: one device moves after 300 readings, one is steady with outliers, one is stuck."""
    draw, start = random.Random(5), datetime(2026, 3, 1)
    said = []
    for i in range(500):
        at = start + timedelta(seconds=i)
        said.append(("moves", at, i, draw.gauss(0 if i < 300 else 4, 1), 7.0))
        said.append(("steady", at, 1000 + i, draw.gauss(0, 1) + 1e6 * (i % 97 == 0), draw.gauss(3, 1)))
    said.append(("once", start, 5000, 1.0, 1.0))
    df = spark.createDataFrame(said, "device_id string, event_time timestamp, reading_id long, x double, y double")
    found = {(r.device_id, r.axis): r for r in change_jobs.change_points(df).collect()}
    assert len(found) == 4 and [k for k, r in found.items() if r.shifted] == [("moves", "x")]
    moved, stuck = found["moves", "x"], found["moves", "y"]
    assert abs((moved.changed_at - start).total_seconds() - 300) <= 3 and abs(moved.level_after - 4) < 0.3
    assert (stuck.statistic, stuck.changed_at, stuck.level_before, stuck.p_value) == (0, start + timedelta(seconds=1), 7.0, 1.0)
    assert change_jobs.change_points(df.where("false")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 4, 400])
def test_nearest_places(spark, n):
    """Dense knots, far-off places and many places at one point."""
    draw = random.Random(n)
    spread = [1e-6, 1.0, 1e5]
    places = [(f"p{i}", 3.0, 3.0) if i % 3 == 0 else (f"p{i}", *(draw.gauss(3, draw.choice(spread)) for _ in "xy")) for i in range(n)]
    want = []
    for a, ax, ay in places:
        near = sorted((math.sqrt((ax - x) * (ax - x) + (ay - y) * (ay - y)), b) for b, x, y in places if b != a)
        want += [(a, i + 1, b, d) for i, (d, b) in enumerate(near[:5])]
    got = neighbour_jobs.nearest_places(spark.createDataFrame(places, "id string, x double, y double"), "id")
    assert sorted(rows(got)) == sorted(want)


def test_neighbours_across_tiles(spark):
    """Made-up places in tiles of about 20: on a lattice with many equal distances, in a line, and far off."""
    draw = random.Random(3)
    spots = [(draw.randint(0, 20) / 4, draw.randint(0, 20) / 4) for _ in range(300)] + [(0.1, i / 7) for i in range(60)] + [(1e7, -1e7), (2e7, 0.0), (-1e300, 3.0)]
    places = [(i, *spot) for i, spot in enumerate(draw.sample(spots, len(spots)))]
    found = with_neighbours(spark.createDataFrame(places, "id long, x double, y double"), "id", 6, tile=20)
    got = {r.id: [(n.distance, n.neighbor_id) for n in r.answer] for r in found.collect()}
    assert got == {a: sorted((math.sqrt((ax - x) * (ax - x) + (ay - y) * (ay - y)), b) for b, x, y in places if b != a)[:6] for a, ax, ay in places}


def _total(points, x, y):
    return sum(math.hypot(x - a, y - b) for a, b in points)


def test_medians_of_odd_groups(spark):
    """Few, repeated and collinear points, where the median may be a point itself or anywhere on a line."""
    draw = random.Random(1)
    groups = [[(1.0, 2.0)] * 3, [(0.0, 0.0), (4.0, 4.0)], [(0.0, 0.0), (1.0, 1.0), (9.0, 9.0)], [(0.0, 0.0)] * 5 + [(9.0, 1.0)] * 4]
    groups += [[(float(draw.randint(0, 4)), float(draw.randint(0, 4))) for _ in range(draw.randint(3, 9))] for _ in range(30)]
    groups += [[(draw.gauss(0, 1), draw.gauss(0, 1)) for _ in range(200)] + [(1e6, 1e6)] * 9]
    said = [(g, *p) for g, points in enumerate(groups) for p in points]
    found = median_jobs.geometric_medians(spark.createDataFrame(said, "g int, x double, y double").cache(), "g").collect()
    assert len(found) == len(groups)
    for r in found:
        points = groups[r.g]
        least = _total(points, r.median_x, r.median_y)
        assert r.n == len(points) and math.isclose(r.mean_distance, least / r.n, rel_tol=1e-9, abs_tol=1e-9)
        # The total distance is convex, so no better place nearby means none anywhere.
        for step in (1e-3, 1e-1):
            for turn in range(16):
                x, y = r.median_x + step * math.cos(turn * math.pi / 8), r.median_y + step * math.sin(turn * math.pi / 8)
                assert _total(points, x, y) >= least * (1 - 1e-13)
        assert all(_total(points, *p) >= least * (1 - 1e-9) for p in points)


def test_medians_do_not_sort_the_points(spark, capsys):
    points = spark.range(9).selectExpr("1 AS g", "id * 1.0D AS x", "0.0D AS y")
    median_jobs._totals(points, "g", spark.createDataFrame([(1, 4.5, 0.0)], "g int, px double, py double")).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Sort" not in plan


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_cluster_medians(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = median_jobs.cluster_medians_job(spark, tables).collect()
    assert sorted(r.cluster_id for r in got) == list(range(len(got)))
    assert sum(r.n for r in got) == load_readings(spark, tables).count()


def _outvoted(points, voters):
    found = set()
    for pid, x, y, label in points:
        near = sorted((math.hypot(x - a, y - b), other, said) for other, a, b, said in points if other != pid)[:voters]
        said = [n[2] for n in near]
        found |= {(pid, label, s, said.count(s)) for s in set(said) if s != label and 2 * said.count(s) > len(near)}
    return found


@pytest.mark.parametrize("n", [0, 1, 2, 4, 300])
def test_suspect_labels_of_stuck_sensors(spark, n):
    """Readings made up for the test: half lie at one point, where labels are mixed."""
    draw = random.Random(n)
    points = [(i, *((0.0, 0.0) if i % 2 else (draw.randint(-9, 9) / 2, draw.randint(-9, 9) / 2)), "oak" if draw.random() < 0.8 else "elm") for i in range(n)]
    got = rows(neighbour_jobs.suspect_labels(spark.createDataFrame(points, "reading_id long, x double, y double, label string"), 5))
    assert len(got) == len(set(got)) and set(got) == _outvoted(points, 5)
