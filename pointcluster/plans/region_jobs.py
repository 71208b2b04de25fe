"""Jobs that map where readings lie: dense regions of any shape, and tiles of about equal load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.plans.common import load_readings, written

#: Side of the cells of the density map, and the share of all readings (one in so many) that makes a cell dense.
CELL = 5.0
DENSE_ONE_IN = 1000
#: Most readings in a tile that could be split, the side of the largest tiles, and the level that is never split.
TILE_READINGS = 1000
TILE_SIDE = 1024.0
TILE_LEVELS = 16


def linked_regions(cells: dict[tuple[int, int], int]) -> dict[tuple[int, int], int]:
    """Number the groups of cells that touch at a side or corner, largest total first, then by smallest cell."""
    left, regions = set(cells), []
    while left:
        found = [left.pop()]
        for i, j in found:
            near = {(i + di, j + dj) for di in (-1, 0, 1) for dj in (-1, 0, 1)} & left
            left -= near
            found.extend(near)
        regions.append(found)
    regions.sort(key=lambda region: (-sum(cells[c] for c in region), min(region)))
    return {cell: number for number, region in enumerate(regions) for cell in region}


def dense_regions(points: DataFrame, id_col: str, cell: float = CELL, one_in: int = DENSE_ONE_IN) -> DataFrame:
    """Label points with the dense region they lie in: ``id_col``, ``region_id`` (null outside all regions).

    A square cell is dense if it holds at least one in ``one_in`` of all points,
    so there are at most that many dense cells, and they are linked on the
    driver. ``points`` is read twice.
    """
    placed = points.select(id_col, F.floor(F.col("x") / cell).alias("i"), F.floor(F.col("y") / cell).alias("j"))
    counts = placed.groupBy("i", "j").agg(F.count(F.lit(1)).alias("n"))
    total = points.count()
    dense = {(r.i, r.j): r.n for r in counts.where(F.col("n") * one_in >= total).collect()}
    rows = [(i, j, region) for (i, j), region in linked_regions(dense).items()]
    regions = points.sparkSession.createDataFrame(rows, "i long, j long, region_id int")
    return placed.join(F.broadcast(regions), ["i", "j"], "left").select(id_col, "region_id")


def dense_regions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with the region of dense 5 x 5 cells that it lies in, regions numbered by size."""
    return dense_regions(written(load_readings(spark, tables_dir), "readings"), "reading_id")


def tiles(points: DataFrame, most: int = TILE_READINGS, side: float = TILE_SIDE, levels: int = TILE_LEVELS) -> DataFrame:
    """Square tiles that hold all points, each split into quarters while it holds more than ``most``.

    Returns ``level``, ``min_x``, ``min_y`` and ``n`` of every tile with a point.
    Tiles of the last level are never split, so equal points end there. The
    points are counted once in the smallest tiles; larger ones add these up. A
    tile stays if its points are few enough and those of the tile around it
    are not.
    """
    smallest = side / 2**levels
    counts = points.groupBy(F.floor(F.col("x") / smallest).alias("i"), F.floor(F.col("y") / smallest).alias("j")).agg(F.count(F.lit(1)).alias("n"))
    each = counts.select("i", "j", "n", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level"))

    def up(column: str, by: F.Column) -> F.Column:
        return F.call_function("shiftright", F.col(column), by)

    above = F.lit(levels) - F.col("level")
    every = each.groupBy("level", up("i", above).alias("i"), up("j", above).alias("j")).agg(F.sum("n").alias("n"))
    every = written(every, "tile-counts")
    split = every.where(F.col("n") > most).select((F.col("level") + 1).alias("level"), F.col("i").alias("pi"), F.col("j").alias("pj"))
    small = every.where((F.col("n") <= most) | (F.col("level") == levels)).withColumn("pi", up("i", F.lit(1))).withColumn("pj", up("j", F.lit(1)))
    inner = small.join(split, ["level", "pi", "pj"], "left_semi")
    outer = small.where("level = 0").select(inner.columns)
    width = F.lit(side) / F.pow(F.lit(2.0), F.col("level"))
    return inner.unionByName(outer).select("level", (F.col("i") * width).alias("min_x"), (F.col("j") * width).alias("min_y"), "n")


def reading_tiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiles over all readings, none with more than 1,000 if it can be split."""
    return tiles(load_readings(spark, tables_dir))
