"""When a device's readings shifted to a new level for good, by Pettitt's rank test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointcluster.plans.common import load_readings, utc_date, written
from pointcluster.plans.kmeans_sql import READINGS_SQL

#: A shift counts if chance alone would bring it about less often than this.
SURE = 0.001
SERIES = ["device_id", "axis"]

READING_CHANGE_POINTS_SQL = f"""
WITH r AS (
  SELECT device_id, event_time, reading_id, unnest(['x', 'y']) AS axis, unnest([x, y]) AS v
  FROM ({READINGS_SQL}) WHERE year(event_time) <> 1970
), k AS (
  SELECT *, count(*) OVER (PARTITION BY device_id, axis) AS n,
         row_number() OVER (PARTITION BY device_id, axis ORDER BY event_time, reading_id) AS i,
         2 * rank() OVER (PARTITION BY device_id, axis ORDER BY v) + count(*) OVER (PARTITION BY device_id, axis, v) - 1 AS twice_rank
  FROM r
), u AS (
  SELECT *, abs(sum(twice_rank) OVER (PARTITION BY device_id, axis ORDER BY i) - twice_rank - (i - 1) * (n + 1)) AS s FROM k
), c AS (
  SELECT device_id, axis, n, i, event_time, CAST(s AS BIGINT) AS s,
         least(1.0, 2 * exp(-6.0 * CAST(s AS DOUBLE) * s / (CAST(n AS DOUBLE) * n * n + CAST(n AS DOUBLE) * n))) AS p
  FROM u WHERE i > 1 QUALIFY row_number() OVER (PARTITION BY device_id, axis ORDER BY s DESC, i) = 1
)
SELECT device_id, axis, c.n, c.s AS statistic, c.event_time AS changed_at, median(k.v) FILTER (k.i < c.i) AS level_before,
       median(k.v) FILTER (k.i >= c.i) AS level_after, c.p AS p_value, c.p < {SURE} AS shifted
FROM c JOIN k USING (device_id, axis) GROUP BY device_id, axis, c.n, c.s, c.event_time, c.p
"""


def with_earlier_totals(rows: DataFrame, keys: list[str], order: list[str], columns: list[str], name: str) -> DataFrame:
    """Add ``<column>_before``: the column's total over the earlier rows of the same keys.

    Rows are dealt out by ranges of keys and order, so a key with very many
    rows is spread over tasks. Each range is summed by itself, and starts from
    the totals of the key's ranges before it.
    """
    placed = written(rows.repartitionByRange(*keys, *order).withColumn("range", F.spark_partition_id()), name)
    earlier = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys, "range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    def before(column: str, window) -> F.Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    totals = placed.groupBy(*keys, "range").agg(*[F.sum(c).alias(c) for c in columns])
    starts = totals.select(*keys, "range", *[before(c, earlier).alias(f"{c}_start") for c in columns])
    summed = placed.select("*", *[before(c, inside).alias(f"{c}_inside") for c in columns]).join(starts, [*keys, "range"])
    return summed.select(*rows.columns, *[(F.col(f"{c}_start") + F.col(f"{c}_inside")).alias(f"{c}_before") for c in columns])


def change_points(readings: DataFrame) -> DataFrame:
    """The likeliest lasting shift of each device and axis with two readings or more.

    ``readings`` has ``device_id``, ``event_time``, ``reading_id``, ``x`` and
    ``y``, and is read several times. Coordinates count by their ranks, so
    single outliers move nothing. A series is split where the ranks before it
    differ most from average ones; the levels are the medians on either side.
    ``p_value`` is the chance of such a split in a series without any shift.
    """
    axes = F.array(*[F.struct(F.lit(a).alias("axis"), F.col(a).alias("value")) for a in ("x", "y")])
    rows = readings.select("device_id", "event_time", "reading_id", F.inline(axes))

    values = rows.groupBy(*SERIES, "value").agg(F.count(F.lit(1)).alias("n"))
    ranks = with_earlier_totals(values, SERIES, ["value"], ["n"], "values").select(
        *SERIES, "value", (2 * F.col("n_before") + F.col("n") + 1).alias("twice_rank")
    )
    ranked = rows.join(ranks, [*SERIES, "value"]).select(*SERIES, "event_time", "reading_id", "twice_rank", F.lit(1).alias("row"))
    summed = with_earlier_totals(ranked, SERIES, ["event_time", "reading_id"], ["twice_rank", "row"], "ranks")
    # A reading stands for the split right before it.
    sizes = rows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"))
    apart = F.abs(F.col("twice_rank_before") - F.col("row_before") * (F.col("n") + 1))
    split = F.max(F.struct(apart.alias("statistic"), (-F.col("row_before")).alias("t"), F.struct("event_time", "reading_id").alias("first")))
    best = summed.where("row_before > 0").join(sizes, SERIES).groupBy(*SERIES, "n").agg(split.alias("split"))
    best = written(best.select(*SERIES, "n", "split.statistic", (-F.col("split.t")).alias("t"), "split.first"), "splits")

    after = F.struct("event_time", "reading_id") >= F.col("first")
    sides = rows.join(best, SERIES).groupBy(*SERIES, after.alias("after"), "value").agg(F.count(F.lit(1)).alias("rows"))
    placed = with_earlier_totals(sides, [*SERIES, "after"], ["value"], ["rows"], "sides").join(best, SERIES)
    size = F.when(F.col("after"), F.col("n") - F.col("t")).otherwise(F.col("t"))

    def holds(place: F.Column) -> F.Column:
        return ((F.col("rows_before") <= place) & (place < F.col("rows_before") + F.col("rows"))).cast("int")

    half = F.col("value") * (holds(F.floor((size - 1) / 2)) + holds(F.floor(size / 2))) / 2
    n, s = F.col("n").cast("double"), F.col("statistic").cast("double")
    p_value = F.least(F.lit(1.0), 2 * F.exp(-6 * s * s / (n * n * n + n * n)))
    return (
        placed.groupBy(*SERIES, "n", "statistic", F.col("first.event_time").alias("changed_at"))
        .agg(F.sum(F.when(~F.col("after"), half)).alias("level_before"), F.sum(F.when(F.col("after"), half)).alias("level_after"))
        .withColumn("p_value", p_value)
        .withColumn("shifted", F.col("p_value") < SURE)
    )


def reading_change_points_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each device's x and y shifted for good; readings dated 1970 come from reset clocks and are left out."""
    readings = load_readings(spark, tables_dir, ["device_id", "event_time"])
    return change_points(written(readings.where(F.year(utc_date(F.col("event_time"))) != 1970), "readings"))
