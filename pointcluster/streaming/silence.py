"""Silent devices, flagged from the arrival stream.

Every reading is a sign of life. The clock is the latest arrival of any device,
so a device counts as silent as soon as others have moved the clock on by more
than the allowed gap since its own last reading.

Each micro-batch keeps what it found in folders named after its batch id: when
every device was last heard, the silences that ended, and those still going on.
It starts from the folder of the batch before, so a batch that is run again
after a stop replaces its own folders and nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pointcluster.streaming.readings import AVAILABLE_NOW, start_with_checkpoint

#: Seconds without a reading after which a device is silent.
MAX_GAP_SECONDS = 3600
_SEEN = "device_id string, last_seen timestamp"
_SILENCES = "device_id string, silent_since timestamp, resumed_at timestamp"


def _longer_than(start: str, end: str, seconds: int) -> F.Column:
    return F.unix_micros(end) - F.unix_micros(start) > seconds * 1_000_000


def note_arrivals(batch: DataFrame, batch_id: int, out: str, max_gap: int = MAX_GAP_SECONDS) -> None:
    """Record the silences that one micro-batch of ``device_id`` and ``arrival_time`` ends or begins."""
    spark = batch.sparkSession
    seen = spark.read.schema(_SEEN).parquet(f"{out}/seen/batch_id={batch_id - 1}") if batch_id else spark.createDataFrame([], _SEEN)
    # Readings of one span are never further apart than the gap, so its first and last say all; copies combine map-side.
    span = F.floor(F.unix_micros("arrival_time") / F.lit(max_gap * 1_000_000))
    heard = batch.groupBy("device_id", span.alias("span")).agg(F.min("arrival_time").alias("first"), F.max("arrival_time").alias("last"))
    heard = heard.select("device_id", "first", "last").unionByName(seen.select("device_id", F.col("last_seen").alias("first"), F.col("last_seen").alias("last")))
    heard = heard.persist()
    try:
        before = F.lag("last").over(Window.partitionBy("device_id").orderBy("first", "last"))
        gaps = heard.select("device_id", before.alias("silent_since"), F.col("first").alias("resumed_at"))
        gaps.where(_longer_than("silent_since", "resumed_at", max_gap)).write.mode("overwrite").parquet(f"{out}/ended/batch_id={batch_id}")
        clock = heard.agg(F.max("last")).first()[0]
        latest = heard.groupBy("device_id").agg(F.max("last").alias("last_seen")).withColumn("clock", F.lit(clock).cast("timestamp"))
        silent = latest.where(_longer_than("last_seen", "clock", max_gap))
        silent = silent.select("device_id", F.col("last_seen").alias("silent_since"), F.lit(None).cast("timestamp").alias("resumed_at"))
        silent.write.mode("overwrite").parquet(f"{out}/silent/batch_id={batch_id}")
        # Written last: readers and the next batch go by it.
        latest.drop("clock").write.mode("overwrite").parquet(f"{out}/seen/batch_id={batch_id}")
    finally:
        heard.unpersist()


def watch_silence(
    stream: DataFrame, out: str, checkpoint: str, max_gap: int = MAX_GAP_SECONDS, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Start the query that keeps the silences of all devices under ``out``.

    The readings have to arrive in the order of ``arrival_time``, however they
    are cut into batches.
    """

    def note(batch: DataFrame, batch_id: int) -> None:
        note_arrivals(batch, batch_id, out, max_gap)

    return start_with_checkpoint(stream.select("device_id", "arrival_time").writeStream.foreachBatch(note), checkpoint, trigger)


def silences(spark: SparkSession, out: str) -> DataFrame:
    """All silences so far: ``device_id``, ``silent_since`` and ``resumed_at``, null while the device is silent."""
    newest = spark.read.schema(_SEEN + ", batch_id long").parquet(f"{out}/seen").agg(F.max("batch_id")).first()[0]
    if newest is None:
        return spark.createDataFrame([], _SILENCES)
    kinds = _SILENCES + ", batch_id long"
    ended = spark.read.schema(kinds).parquet(f"{out}/ended").where(F.col("batch_id") <= newest)
    silent = spark.read.schema(kinds).parquet(f"{out}/silent").where(F.col("batch_id") == newest)
    return ended.unionByName(silent).drop("batch_id")
