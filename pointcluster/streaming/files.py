"""Streaming queries over arriving CSV lines and staged text files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pointcluster.functions.text import tuple_text
from pointcluster.sources.csv_lines import points_from_csv_lines
from pointcluster.sources.tuples import classify_tuple_lines, split_failed_files
from pointcluster.streaming.readings import AVAILABLE_NOW, start_with_checkpoint


def stage_csv_lines(stream: DataFrame, out: str, checkpoint: str, trigger: dict = AVAILABLE_NOW) -> StreamingQuery:
    """Append each kept CSV line once as ``(file_name, line_no, value)`` with ``value`` the ``(x,y)`` text.

    A stateless query into Spark's file sink, whose commit log makes each
    line appear once however often the query stops and restarts.
    """
    kept = points_from_csv_lines(stream.select("file_name", "line_no", "line"))
    staged = kept.select("file_name", "line_no", tuple_text(F.col("x"), F.col("y")).alias("value"))
    return start_with_checkpoint(staged.writeStream.format("parquet").option("path", out), checkpoint, trigger)


def parse_tuple_files(
    stream: DataFrame, clean: str, quarantine: str, failed_files: str, checkpoint: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Parse staged files that arrive whole; files holding a bad line go to ``quarantine`` whole.

    Each micro-batch holds whole files, so failing files are found within the
    batch; outputs are folders keyed by batch id. ``quarantine`` gets every
    line of a failing file with its status, ``failed_files`` one row per such
    file with its first bad line.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        judged = classify_tuple_lines(batch).persist()
        try:
            good, failed = split_failed_files(judged)
            held = judged.join(failed.select("file_name"), "file_name", "left_semi")
            good.select("file_name", "line_no", "x", "y").write.mode("overwrite").parquet(f"{clean}/batch_id={batch_id}")
            held.select("file_name", "line_no", "line", "status").write.mode("overwrite").parquet(
                f"{quarantine}/batch_id={batch_id}"
            )
            failed.write.mode("overwrite").parquet(f"{failed_files}/batch_id={batch_id}")
        finally:
            judged.unpersist()

    return start_with_checkpoint(stream.writeStream.foreachBatch(write_batch), checkpoint, trigger)
