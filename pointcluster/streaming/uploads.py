"""Uploaded files, released for staging once all the lines their device declared are there.

The manifest and the lines arrive as two streams, either of which may run
ahead. Each micro-batch keeps what it found in folders named after its batch
id: the lines that came, the lines it released, and what is known of every
file. It starts from what the batch before knew, so a batch that is run again
after a stop replaces its own folders and no release is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pointcluster.plans.common import utc_hour
from pointcluster.streaming.readings import AVAILABLE_NOW, start_with_checkpoint

_LINES = "file_name string, line_no long, line string, received_at timestamp"
_FILES = (
    "file_name string, listed boolean, declared_lines long, uploaded_at timestamp, "
    "received_lines long, first_batch long, complete_at timestamp"
)


def _passing(counts: DataFrame, order: str) -> DataFrame:
    """Per file, the row of ``counts`` (``order``, ``n``) in which the line numbered ``wanted`` lies, and its number there."""
    so_far = F.sum("n").over(Window.partitionBy("file_name").orderBy(order))
    found = counts.withColumn("so_far", so_far).where((F.col("so_far") >= F.col("wanted")) & (F.col("so_far") - F.col("n") < F.col("wanted")))
    return found.select("file_name", order, (F.col("wanted") - F.col("so_far") + F.col("n")).alias("wanted"))


def times_of_last_declared(lines: DataFrame, files: DataFrame) -> DataFrame:
    """When the ``declared_lines``-th line of each file was received: ``file_name``, ``filled_at``.

    The hour is looked up first and the moment within that hour second, so a
    file that grew for months is never ordered as a whole.
    """
    timed = lines.select("file_name", "received_at", utc_hour(F.col("received_at")).alias("hour"))
    hours = timed.groupBy("file_name", "hour").agg(F.count(F.lit(1)).alias("n"))
    hour = _passing(hours.join(files.select("file_name", F.col("declared_lines").alias("wanted")), "file_name"), "hour")
    moments = timed.join(hour, ["file_name", "hour"]).groupBy("file_name", "received_at", "wanted").agg(F.count(F.lit(1)).alias("n"))
    return _passing(moments, "received_at").select("file_name", F.col("received_at").alias("filled_at"))


def note_uploads(batch: DataFrame, batch_id: int, out: str) -> None:
    """Take in one micro-batch of manifest rows and lines, and release the files that it completes."""
    spark = batch.sparkSession
    came = batch.persist()
    try:
        came.where(~F.col("listed")).select("file_name", "line_no", "line", F.col("at").alias("received_at")).write.mode("overwrite").parquet(
            f"{out}/lines/batch_id={batch_id}"
        )
        news = came.groupBy("file_name").agg(
            F.max("listed").alias("listed"),
            F.max("declared_lines").alias("declared_lines"),
            F.max(F.when(F.col("listed"), F.col("at"))).alias("uploaded_at"),
            F.count(F.when(~F.col("listed"), 1)).alias("received_lines"),
            F.min(F.when(~F.col("listed"), F.lit(batch_id).cast("long"))).alias("first_batch"),
            F.lit(None).cast("timestamp").alias("complete_at"),
        )
        known = spark.read.schema(_FILES).parquet(f"{out}/files/batch_id={batch_id - 1}") if batch_id else spark.createDataFrame([], _FILES)
        latest = {"received_lines": F.sum, "first_batch": F.min}
        files = known.unionByName(news).groupBy("file_name").agg(
            *[latest.get(c, F.max)(c).alias(c) for c in known.columns if c != "file_name"]
        )
        files = files.persist()
        full = F.col("listed") & F.col("complete_at").isNull() & (F.col("received_lines") >= F.col("declared_lines"))
        ready = files.where(full)
        # Only batches since the first line of a file released now are read again.
        since = ready.agg(F.min("first_batch")).first()[0]
        lines = spark.read.schema(_LINES + ", batch_id long").parquet(f"{out}/lines")
        lines = lines.where(F.col("batch_id").between(batch_id if since is None else since, batch_id))
        held = lines.join(ready.select("file_name"), "file_name", "left_semi")
        before = files.where(F.col("complete_at").isNotNull()).select("file_name")
        more = lines.where(F.col("batch_id") == batch_id).join(before, "file_name", "left_semi")
        held.unionByName(more).drop("batch_id").write.mode("overwrite").parquet(f"{out}/released/batch_id={batch_id}")

        filled = times_of_last_declared(held, ready)
        complete_at = F.when(full, F.greatest("uploaded_at", "filled_at")).otherwise(F.col("complete_at"))
        # Written last: readers and the next batch go by it.
        files.join(filled, "file_name", "left").withColumn("complete_at", complete_at).select(*known.columns).write.mode("overwrite").parquet(
            f"{out}/files/batch_id={batch_id}"
        )
        files.unpersist()
    finally:
        came.unpersist()


def release_complete_uploads(manifest: DataFrame, lines: DataFrame, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Start the query that releases complete files under ``out``.

    ``manifest`` streams ``file_name``, ``uploaded_at`` and ``declared_lines``
    of the files to watch for, ``lines`` streams ``file_name``, ``line_no``,
    ``line`` and ``received_at``. Lines of files that no manifest row names are
    held back for as long as none does.
    """
    listed = manifest.select(
        "file_name", F.col("uploaded_at").alias("at"), "declared_lines", F.lit(True).alias("listed"),
        F.lit(None).cast("long").alias("line_no"), F.lit(None).cast("string").alias("line"),
    )
    arrived = lines.select(
        "file_name", F.col("received_at").alias("at"), F.lit(None).cast("long").alias("declared_lines"), F.lit(False).alias("listed"),
        "line_no", "line",
    )

    def note(batch: DataFrame, batch_id: int) -> None:
        note_uploads(batch, batch_id, out)

    return start_with_checkpoint(listed.unionByName(arrived).writeStream.foreachBatch(note), checkpoint, trigger)


def _newest(spark: SparkSession, out: str) -> int:
    return spark.read.schema("file_name string, batch_id long").parquet(f"{out}/files").agg(F.max("batch_id")).first()[0]


def uploads(spark: SparkSession, out: str) -> DataFrame:
    """All listed files so far: ``file_name``, ``declared_lines``, ``received_lines`` and ``complete_at`` (null while lines are missing)."""
    files = spark.read.schema(_FILES).parquet(f"{out}/files/batch_id={_newest(spark, out)}")
    return files.where("listed").select("file_name", "declared_lines", "received_lines", "complete_at")


def released_lines(spark: SparkSession, out: str) -> DataFrame:
    """The lines of all complete files, each once: ``file_name``, ``line_no``, ``line`` and ``received_at``."""
    released = spark.read.schema(_LINES + ", batch_id long").parquet(f"{out}/released")
    return released.where(F.col("batch_id") <= _newest(spark, out)).drop("batch_id")
