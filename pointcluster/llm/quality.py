"""Quality rules: a repetition rule, then a log-likelihood ratio of hashed n-grams.

Every text is cut into runs of letters and digits and runs of other signs.
Single runs and pairs of neighbours are hashed into a fixed number of buckets,
and the buckets are counted once over trusted documents and once over all
documents. A document's score is the mean, over its n-grams, of the log of the
bucket's share in the trusted text over its share in all text. Documents under
a fixed score are rejected; no chance is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointcluster.llm.common import BLANKS, stored, text_of, words_of

#: Buckets of the two multinomials: the size of the model, whatever the corpus.
BUCKETS = 1 << 16
#: The score under which a document is rejected.
MIN_SCORE = -0.5
#: Trusted documents that describe the target, at most; their ids go to every executor.
MAX_TRUSTED = 20_000
_WINDOW = 8

BASE_COUNTS_SQL = r"""
WITH d AS (
  SELECT doc_id, coalesce(text, '') AS t,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
), windows AS (
  SELECT doc_id, i, count(*) OVER (PARTITION BY doc_id, w[i:i + 7]) AS found
  FROM (SELECT doc_id, w, unnest(range(1, len(w) - 6)) AS i FROM d WHERE len(w) >= 8)
), repeated AS (
  SELECT doc_id, count(DISTINCT p) AS n FROM (
    SELECT doc_id, unnest(range(i, i + 8)) AS p FROM windows WHERE found >= 2) GROUP BY doc_id
), lines AS (
  SELECT doc_id, sum(n - 1) AS n FROM (
    SELECT doc_id, line, count(*) AS n FROM (SELECT doc_id, unnest(string_split(t, chr(10))) AS line FROM d)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id, line) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, length(array_to_string(w, '')) AS word_chars,
       length(regexp_replace(t, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       coalesce(lines.n, 0)::BIGINT AS n_dup_lines, coalesce(repeated.n, 0) AS n_repeat_words,
       len(w) < 20 OR 100 * coalesce(repeated.n, 0) > 30 * len(w) AS base_failed
FROM d LEFT JOIN repeated USING (doc_id) LEFT JOIN lines USING (doc_id)
"""


def _runs(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"), F.lit(0))


def _buckets(runs: Column, buckets: int) -> Column:
    """The bucket of every run, then of every pair of neighbouring runs."""

    def bucket(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(buckets)).cast("int")

    pairs = F.greatest(F.size(runs) - 1, F.lit(0))
    return F.concat(
        F.transform(runs, lambda r: bucket(r)),
        F.zip_with(F.slice(runs, 1, pairs), F.slice(runs, 2, pairs), lambda a, b: bucket(a, b)),
    )


def _grams(docs: DataFrame, buckets: int, *columns: str) -> DataFrame:
    """One row with a bucket for each n-gram of each document."""
    runs = docs.select(*columns, _runs(text_of()).alias("runs"))
    return runs.select(*columns, F.explode(_buckets(F.col("runs"), buckets)).alias("bucket"))


def log_ratios(docs: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Per ``bucket`` the log ``ratio`` of its share in the trusted documents over its share in all.

    Every document counts. Shares are smoothed by one n-gram per bucket, so an
    empty table or no trusted document gives ratios of 0.
    """
    trusted = trusted_ids.select("doc_id", F.lit(1).alias("trusted"))
    grams = _grams(docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left"), buckets, "trusted")
    counts = grams.groupBy("bucket").agg(F.count("trusted").alias("t"), F.count("*").alias("n"))
    every = docs.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"), F.lit(1).alias("t"), F.lit(1).alias("n"))
    counts = counts.unionByName(every).groupBy("bucket").agg(F.sum("t").alias("t"), F.sum("n").alias("n"))
    whole = Window.partitionBy()
    share = F.log(F.sum("n").over(whole) / F.sum("t").over(whole))
    return counts.select("bucket", (F.log(F.col("t") / F.col("n")) + share).alias("ratio"))


def base_counts(docs: DataFrame) -> DataFrame:
    """Per document: words, their characters, signs of markup, repeated lines and repeated words.

    ``n_repeat_words`` counts the words inside any eight-word window that the
    text holds at least twice. A null text has no words. The text stays beside
    the counts; other columns are left out.
    """
    step = docs.select("doc_id", text_of().alias("text"))
    step = step.select("*", words_of(F.col("text")).alias("words"), F.split("text", "\n").alias("lines"))
    starts = F.when(F.size("words") >= _WINDOW, F.sequence(F.lit(1), F.size("words") - _WINDOW + 1)).otherwise(F.array())
    step = step.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter("lines", lambda x: F.btrim(x, F.lit(BLANKS)) != "").alias("lines"),
        F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, _WINDOW))).alias("windows"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    places = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    step = step.select(
        *step.columns[:5],
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(repeats, places).alias("places"),
    )
    twice = F.filter(
        "places", lambda e, i: (F.get("places", i - 1)["h"] == e["h"]) | (F.get("places", i + 1)["h"] == e["h"])
    )
    covered = F.aggregate(
        F.array_sort(F.transform(twice, lambda e: e["i"])),
        F.struct(F.lit(-_WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(_WINDOW), i - s["last"])).alias("n")),
    )["n"]
    step = step.select(*step.columns[:6], F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return step.withColumn("base_failed", failed)


def score_quality(
    docs: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS, min_score: float = MIN_SCORE
) -> DataFrame:
    """Judge every document: the base counts, its ``score`` and whether it is ``kept``.

    ``docs`` has ``doc_id`` and ``text``, ``trusted_ids`` the ``doc_id`` of good
    documents. A text without words fails the base rule and scores 0. An empty
    table gives an empty result.
    """
    # The model has one row per bucket, so every executor can hold it; a document's n-grams are summed where they are.
    ratios = F.broadcast(log_ratios(docs, trusted_ids, buckets))
    scores = _grams(docs, buckets, "doc_id").join(ratios, "bucket").groupBy("doc_id").agg(F.avg("ratio").alias("score"))
    scores = scores.withColumnRenamed("doc_id", "scored_id")
    rows = base_counts(docs).drop("text")
    rows = rows.join(scores, rows["doc_id"].eqNullSafe(scores["scored_id"]), "left").drop("scored_id")
    rows = rows.withColumn("score", F.coalesce("score", F.lit(0.0)))
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= min_score))


def trusted_documents(labels: DataFrame, most: int = MAX_TRUSTED) -> DataFrame:
    """Ids of up to ``most`` documents labelled good and not toxic, drawn by a hash of the id."""
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, all columns as they are.

    Rows that share an id, or have none, all stay if one of them passes. An
    empty table gives an empty result.
    """
    # Written first: a filter pushed into the counts would work them out again for every use.
    verdicts = stored(score_quality(docs, trusted_documents(labels)).select("doc_id", "kept"), "verdicts")
    kept = verdicts.where("kept").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality verdict on every document, learned from the labelled good ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), trusted_documents(labels))
