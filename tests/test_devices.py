"""Device jobs, dense regions, tiles and combined sources against plain Python versions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from oracle import compare_rows, duckdb_rows

from pointcluster.plans import device_jobs, region_jobs
from pointcluster.plans.common import load_readings
from pointcluster.sources.tables import table


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_transitions_equal_their_sql(spark, small_tables):
    got = device_jobs.cluster_transitions_job(spark, small_tables)
    columns, want = duckdb_rows(small_tables, device_jobs.CLUSTER_TRANSITIONS_SQL)
    assert got.columns == columns and compare_rows(rows(got), want) is None
    pts = load_readings(spark, small_tables, ["device_id"])
    assert sum(r.n for r in got.collect()) == pts.count() - pts.select("device_id").distinct().count()


def test_transitions_of_one_busy_device(spark):
    """Readings made up for the test: most in a few minutes of one device, with equal times."""
    draw, start = random.Random(3), datetime(2026, 3, 1)
    said = [("hub" if i % 9 else f"d{i % 4}", start + timedelta(seconds=draw.choice([0, 1, 59, 60, 61, 3600]) * draw.randint(0, 3)), i, draw.randint(0, 2)) for i in range(900)]
    want, last = Counter(), {}
    for device, _, _, cluster in sorted(said):
        if device in last:
            want[last[device], cluster] += 1
        last[device] = cluster
    df = spark.createDataFrame(said, "device_id string, event_time timestamp, reading_id long, cluster_id int")
    assert {(r.from_cluster, r.to_cluster): r.n for r in device_jobs.transitions(df).collect()} == want
    assert device_jobs.transitions(df.where("false")).count() == 0


def _hash(i):
    import hashlib

    return int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:13], 16), i


def _lloyd(points, start):
    """Ten rounds over (x, y, weight)."""
    model, weights = start, []
    for _ in range(10):
        sums = defaultdict(lambda: [0.0, 0.0, 0])
        for x, y, w in points:
            d = [math.sqrt((x - a) * (x - a) + (y - b) * (y - b)) for a, b in model]
            s = sums[d.index(min(d))]
            s[0], s[1], s[2] = s[0] + w * x, s[1] + w * y, s[2] + w
        model = [(sums[i][0] / sums[i][2], sums[i][1] / sums[i][2]) for i in sorted(sums)]
        weights = [sums[i][2] for i in sorted(sums)]
    return [(x, y, n) for (x, y), n in zip(model, weights)]


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_merged_device_models(spark, request, folder):
    tables = request.getfixturevalue(folder)
    readings = load_readings(spark, tables, ["device_id"]).collect()
    starts, devices = {r.reading_id: (r.x, r.y) for r in readings}, defaultdict(dict)
    for r in readings:
        devices[r.device_id][r.reading_id] = (r.x, r.y)

    def start(found):
        return [found[i] for i in sorted(found, key=_hash)[:3]]

    centroids = [c for found in devices.values() for c in _lloyd([(*p, 1) for p in found.values()], start(found))]
    want = [(i, *c) for i, c in enumerate(_lloyd(centroids, start(starts)))]
    got = rows(device_jobs.merge_device_models_job(spark, tables))
    assert compare_rows(got, want) is None and sum(r[3] for r in got) == len(readings)


def test_linked_regions():
    cells = {(0, 0): 5, (1, 1): 5, (2, 0): 1, (-5, -5): 11, (9, 9): 4, (9, 10): 7, (-8, 0): 11}
    assert region_jobs.linked_regions(cells) == {(-8, 0): 0, (-5, -5): 1, (0, 0): 2, (1, 1): 2, (2, 0): 2, (9, 9): 3, (9, 10): 3}
    assert region_jobs.linked_regions({}) == {}


@pytest.mark.parametrize("folder", ["small_tables", "odd_tables"])
def test_dense_regions(spark, request, folder):
    tables = request.getfixturevalue(folder)
    readings = load_readings(spark, tables).collect()
    cell = {r.reading_id: (math.floor(r.x / 5), math.floor(r.y / 5)) for r in readings}
    dense = {c for c, n in Counter(cell.values()).items() if 1000 * n >= len(readings)}
    region = {c: {c} for c in dense}
    for a in dense:
        for b in dense:
            if max(abs(a[0] - b[0]), abs(a[1] - b[1])) == 1 and region[a] is not region[b]:
                joined = region[a] | region[b]
                for c in joined:
                    region[c] = joined
    held = Counter(cell.values())
    order = sorted({min(g): g for g in region.values()}.items(), key=lambda g: (-sum(held[c] for c in g[1]), g[0]))
    number = {c: i for i, (_, group) in enumerate(order) for c in group}
    got = dict(rows(region_jobs.dense_regions_job(spark, tables)))
    assert got == {i: number.get(c) for i, c in cell.items()}


def test_tiles(spark, small_tables):
    points = [(r.x, r.y) for r in load_readings(spark, small_tables).collect()] + [(-3.25, 7.5)] * 1500

    def split(level, i, j, inside):
        if len(inside) <= 1000 or level == 16:
            return [(level, i * 1024 / 2**level, j * 1024 / 2**level, len(inside))] if inside else []
        half = defaultdict(list)
        for x, y in inside:
            half[math.floor(x * 2 ** (level + 1) / 1024), math.floor(y * 2 ** (level + 1) / 1024)].append((x, y))
        return [t for (a, b), part in half.items() for t in split(level + 1, a, b, part)]

    first = defaultdict(list)
    for x, y in points:
        first[math.floor(x / 1024), math.floor(y / 1024)].append((x, y))
    want = [t for (i, j), inside in first.items() for t in split(0, i, j, inside)]
    got = rows(region_jobs.tiles(spark.createDataFrame(points, "x double, y double")))
    assert sorted(got) == sorted(want) and (16, -3.25, 7.5, 1500) in got
    assert sum(r.n for r in region_jobs.reading_tiles_job(spark, small_tables).collect()) == len(points) - 1500
