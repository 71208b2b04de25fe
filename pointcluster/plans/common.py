"""Inputs shared by the jobs: usable readings, saved models, the global fit."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.functions.geometry import CentroidSet
from pointcluster.operators.assign import collect_models
from pointcluster.plans.kmeans import Fit, fit
from pointcluster.session import run_dir
from pointcluster.sources.tables import centroid_sets, readings, table

SEED = 42
K = 3
ROUNDS = 10


def load_readings(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    """Usable readings ``(reading_id, x, y, *extra)``: finite coordinates, one per reading_id."""
    return readings(table(spark, tables_dir, "edge_points"), extra)


def cache(df: DataFrame) -> DataFrame:
    """Persist a DataFrame that several passes of one job read (memory, spilling to disk)."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write what several later steps read to a fresh run folder, and read it back."""
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_models(spark: SparkSession, tables_dir: str) -> tuple[list[str], list[CentroidSet]]:
    """All saved centroid sets, by set_name, after checking the table's size."""
    keys, models = collect_models(centroid_sets(table(spark, tables_dir, "centroid_sets")), ["set_name"])
    return [k[0] for k in keys], models


def saved_model(spark: SparkSession, tables_dir: str, set_name: str) -> CentroidSet:
    """One saved centroid set."""
    sets = centroid_sets(table(spark, tables_dir, "centroid_sets")).where(F.col("set_name") == set_name)
    _, models = collect_models(sets.drop("set_name"))
    if not models:
        raise ValueError(f"no saved centroid set named {set_name!r}")
    return models[0]


def global_fit(cached_readings: DataFrame, with_costs: bool = False) -> Fit:
    """The k=3, ten-round fit of all readings from the seed-42 sample."""
    return fit(cached_readings, K, ROUNDS, SEED, "reading_id", with_costs=with_costs)


def utc_date(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: F.Column) -> F.Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)
