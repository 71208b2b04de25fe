"""The tables the jobs read, and the clean point sets derived from them.

Tables are Parquet files named ``<table>.parquet`` in one folder. Readers
select only the columns a job needs, so the scan prunes the rest and pushes the
null filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from pointcluster.functions.numbers import is_finite


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def usable(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Rows whose x and y are non-null and finite.

    The null checks reach the Parquet scan as pushed filters; finiteness is
    checked right above it in the same codegen stage.
    """
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull() & is_finite(F.col(x)) & is_finite(F.col(y)))


def distinct_readings(edge_points: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per reading_id, with the columns asked for (all by default).

    Copies of a reading are equal in every column, so the readings are grouped
    by reading_id together with their other non-floating columns, and the
    floating ones (x, y) are taken with ``first``: every aggregate buffer is
    fixed-width, so this is a hash aggregate that combines copies map-side
    before it shuffles, and x and y pass through untouched (-0.0 and NaN
    included, which grouping on them would normalize).
    """
    cols = list(columns or edge_points.columns)
    if "reading_id" not in cols:
        cols = ["reading_id", *cols]
    picked = edge_points.select(*cols)
    floats = [f.name for f in picked.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    keys = [c for c in cols if c not in floats]
    if not floats:
        return picked.distinct()
    return picked.groupBy(*keys).agg(*[F.first(c).alias(c) for c in floats]).select(*cols)


def readings(edge_points: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Usable readings: finite x and y, one row per reading_id.

    This is the input of every clustering job. ``columns`` lists extra columns
    to keep besides reading_id, x and y.
    """
    extra = [c for c in (columns or []) if c not in ("reading_id", "x", "y")]
    return distinct_readings(usable(edge_points.select("reading_id", "x", "y", *extra)))


def centroid_sets(df: DataFrame) -> DataFrame:
    """Saved centroid sets, one row per (set_name, cluster_id)."""
    return df.select("set_name", F.col("cluster_id").cast("int").alias("cluster_id"), "cx", "cy").dropDuplicates(
        ["set_name", "cluster_id"]
    )
