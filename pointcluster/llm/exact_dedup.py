"""Exact deduplication by content-defined chunk recipes.

A text is cut where its own content says so (the end of a sentence or line
after at least 1,024 characters), every chunk gets a 128-bit identifier, and a
document becomes the ordered list of its chunks' identifiers, about a
hundredth of its size. Documents are equal when their lists are. Chunk texts
move once, to prove that no identifier stands for two different chunks;
documents never do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.llm.common import digest, stored, text_of

_CHUNK = r"(?s).{1023,8191}?[\n.!?]|.{1,8192}"

MARK_COPIES_SQL = """
WITH d AS (SELECT doc_id, coalesce(text, '') AS t FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(t) AS text_sha256
FROM d WINDOW same AS (PARTITION BY t)
"""


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_CHUNK), F.lit(0))


def _verified_seed(docs: DataFrame, text_col: str, identify: Callable[[Column, int], Column]) -> int:
    """The first seed whose identifiers each stand for one chunk text only."""
    seed = 0
    while True:
        parts = docs.select(F.explode(_chunks(text_of(text_col))).alias("chunk"))
        named = parts.select(identify(F.col("chunk"), seed).alias("id"), "chunk")
        clashes = named.distinct().groupBy("id").count().where("count > 1")
        if clashes.isEmpty():
            return seed
        seed += 1


def mark_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    identify: Callable[[Column, int], Column] = digest,
) -> DataFrame:
    """Group equal texts and keep the one with the largest id.

    Returns one row per input row: the id, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256``. A null text equals an
    empty one. Rows without an id are kept only if no copy has an id. Equal rows
    with one id are marked alike. An empty table gives an empty result; other
    columns are ignored.
    """
    seed = _verified_seed(docs, text_col, identify)
    text = text_of(text_col)
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.transform(_chunks(text), lambda c: identify(c, seed)).alias("recipe"),
            F.sha2(text, 256).alias("text_sha256"),
        ),
        "recipes",
    )
    groups = rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.where("group_size > 1")
    # Joining on a hash of the list deals both sides anew, so Spark can split the partition of a large group.
    keyed = rows.withColumn("key", F.xxhash64("recipe"))
    groups = groups.select(F.xxhash64("recipe").alias("key"), F.col("recipe").alias("r"), "keep_id", "group_size")
    found = keyed.join(groups, (keyed["key"] == groups["key"]) & (keyed["recipe"] == groups["r"]), "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without their exact copies, all columns as they are.

    Of equal texts, the one with the largest id stays. Rows that share both id
    and text count as one row. Rows without an id stay, one for each text. An
    empty table gives an empty result.
    """
    marked = stored(mark_copies(docs).select("doc_id", "kept", "group_size"), "copies")
    # An id can have several texts; it is gone if none of them stays.
    ids = marked.groupBy(F.col("doc_id").alias("marked_id")).agg(F.max("kept").alias("stays"), F.count("*").alias("rows"))
    same = docs["doc_id"].eqNullSafe(F.col("marked_id"))
    left = docs.join(ids.where("rows > 1 OR (NOT stays AND marked_id IS NOT NULL)"), same, "left_anti")
    repeated = docs.join(ids.where("rows > 1 AND (stays OR marked_id IS NULL)"), same, "left_semi")
    return left.unionByName(repeated.dropDuplicates(["doc_id", "text"]))


def exact_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return mark_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
