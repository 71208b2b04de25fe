"""Line deduplication: lines that many documents share stay in one document only.

Long lines are compared by a 128-bit hash of their normalised text. Each
document counts once per hash, and counting starts before the shuffle, so a
line that every document holds costs one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.llm.common import BLANKS, ascii_lower, digest, stored, text_of

DROP_SHARED_LINES_SQL = r"""
WITH l AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents
), k AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM l
), shared AS (
  SELECT key, max(doc_id) AS holder FROM k WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
  SELECT k.*, shared.key IS NOT NULL AND doc_id <> holder AS gone FROM k LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop every line found in at least ``min_docs`` documents, except in the document with the largest id.

    Lines are compared trimmed and with A-Z in lower case, and only if that
    leaves ``min_chars`` characters. Returns one row per document: ``doc_id``,
    ``n_lines`` before dropping, ``n_dropped`` and the remaining ``text``. A
    null or empty text is one empty line. Ids are taken to be unique; a row
    without an id keeps all its lines and makes no line shared. An empty table
    gives an empty result; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"))
    lines = rows.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.select("doc_id", "pos", ascii_lower(F.btrim("line", F.lit(BLANKS))).alias("line"))
    keys = stored(
        lines.where(F.char_length("line") >= min_chars).select("doc_id", "pos", digest(F.col("line")).alias("key")),
        "line-keys",
    )
    per_doc = keys.select("doc_id", "key").distinct()
    shared = per_doc.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("holder"))
    shared = shared.where(F.col("docs") >= min_docs).select(F.col("key.a").alias("a"), F.col("key.b").alias("b"), "holder")
    hits = keys.select("doc_id", "pos", F.col("key.a").alias("a"), F.col("key.b").alias("b")).join(shared, ["a", "b"])
    gone = hits.where("doc_id <> holder").groupBy("doc_id").agg(F.collect_list("pos").alias("gone"))
    # The join takes the lines already split, so that picking lines by position does not split the text again.
    split = rows.select("doc_id", F.split("text", "\n").alias("lines")).join(gone, "doc_id", "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    return split.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(
            F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.transform(left, lambda i: F.get("lines", i))), "\n"
        ).alias("text"),
    )


def shared_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, the shared lines it loses, and the digest of what is left."""
    left = drop_shared_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
