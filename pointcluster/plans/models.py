"""The saved centroid-set table: whole versions, published in one step.

Under the table's folder, every version of all sets has a folder of its own,
and ``versions`` lists the finished ones. Readers take the newest version
listed there. A new version is listed only once it is complete, so a stop at
any moment leaves readers with every set as it was.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSIONS = "version bigint, folder string"


def _newest(spark: SparkSession, path: str) -> tuple[int, str] | None:
    try:
        versions = spark.read.schema(_VERSIONS).parquet(f"{path}/versions")
    except AnalysisException:
        # Nothing was published yet.
        return None
    row = versions.orderBy(F.desc("version"), "folder").first()
    return (row["version"], row["folder"]) if row else None


def published_models(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the saved sets."""
    newest = _newest(spark, path)
    if newest is None:
        raise ValueError(f"no models were published in {path}")
    return spark.read.parquet(f"{path}/{newest[1]}")


def write_version(models: DataFrame, path: str) -> str:
    """Write all sets to a new folder of the table, not yet seen by readers; returns its name."""
    folder = f"sets-{uuid.uuid4().hex[:12]}"
    models.write.parquet(f"{path}/{folder}")
    return folder


def upsert_models(spark: SparkSession, path: str, fitted: DataFrame, key: str = "set_name") -> None:
    """Publish a version in which each set in ``fitted`` replaces the one of its name.

    A set is replaced wholly, so clusters that vanished are gone; sets not in
    ``fitted`` stay as they were. One writer at a time.
    """
    newest = _newest(spark, path)
    models = fitted
    if newest is not None:
        others = published_models(spark, path).join(fitted.select(key).distinct(), key, "left_anti")
        models = fitted.unionByName(others)
    version = (newest[0] + 1 if newest else 0, write_version(models, path))
    spark.createDataFrame([version], _VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")
