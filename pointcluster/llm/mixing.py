"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a budget in words. A budget of several times the source's
size takes every document that many times; what remains is filled with the
documents of the smallest exponential keys, whose rate is the document's
quality weight (Efraimidis and Spirakis). The keys come from a hash of the
document's id, so a rerun takes the same documents.

Keys are sorted in narrow ranges: running totals over the ranges of a source
come first, so that no task sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointcluster.llm.common import WORD, stored, text_of

#: A source is repeated at most so many times.
MAX_EPOCHS = 3
_RANGE_ROWS = 2_000


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Budgets for sources: shares by weight, none above ``max_epochs`` times its source's size.

    ``sizes`` has one row per source: ``source``, ``source_size`` and
    ``weight``. The budgets add up to all sizes; what a full source can't take
    goes to the others by weight. The result adds ``target``.
    """
    cap = max_epochs * F.col("source_size")
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    after = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rows = sizes.withColumn("cap", cap.cast("double")).withColumn("total", F.sum("source_size").over(everything))
    # Were the sources before this one full and the rest not, the rest would get so much per unit of weight.
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    rows = rows.withColumn("level", level)
    fits = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level")))
    rows = rows.withColumn("fit", fits.over(everything)["level"])
    target = F.least("cap", F.coalesce(F.col("fit") * F.col("weight"), F.col("cap")))
    return rows.select(*sizes.columns, target.alias("target"))


def _sampling_key(weight: Column) -> Column:
    """An exponential variable with the weight as its rate, squeezed into 0 to 1 in the same order."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 11) + 1) / F.lit(float(1 << 53))
    return 1 - F.exp(F.log(uniform) / weight)


def mix(docs: DataFrame, quality: DataFrame | None = None, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Sources weigh 1, 2, 3, 1,
    2, 3 and so on in code-point order, a null source last. ``quality`` may
    give a positive ``weight`` by ``doc_id``; other documents weigh 1. Returns
    one row per document: ``doc_id``, ``source``, its ``size`` in words,
    ``source_size``, ``target`` and ``taken``, a multiple of ``size``. Texts
    without words have size 0 and are never missed. Equal keys are ordered by
    id. An empty table gives an empty result.
    """
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), F.regexp_count(text_of(), F.lit(WORD)).cast("long").alias("size"))
    if quality is None:
        rows = rows.withColumn("weight", F.lit(1.0))
    else:
        best = quality.groupBy("doc_id").agg(F.max("weight").cast("double").alias("weight"))
        rows = rows.join(best, "doc_id", "left").withColumn("weight", F.coalesce(F.when(F.col("weight") > 0, F.col("weight")), F.lit(1.0)))
    rows = stored(rows.withColumn("key", _sampling_key(F.col("weight"))).drop("weight"), "mix-rows")

    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    targets = source_targets(sizes.withColumn("weight", place % 3 + 1), max_epochs)
    targets = stored(
        targets.select(F.xxhash64("source").alias("s"), F.col("source").alias("name"), "source_size", "target", F.ceil(F.col("n_docs") / _RANGE_ROWS).alias("ranges")),
        "mix-targets",
    )

    rows = rows.join(targets, rows["source"].eqNullSafe(targets["name"])).drop("name")
    rows = rows.withColumn("range", F.least(F.floor(F.col("key") * F.col("ranges")), F.col("ranges") - 1))
    ranges = rows.groupBy("s", "range").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("s").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("s", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("s", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(ranges, ["s", "range"])

    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - epochs * F.col("source_size")
    # The document that crosses the budget is taken if most of it fits.
    chosen = F.col("before") + F.col("inside") + F.col("size") / 2 <= rest
    taken = F.col("size") * (epochs + F.when(chosen & (epochs < max_epochs), 1).otherwise(0))
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def label_weights(labels: DataFrame) -> DataFrame:
    """Sampling weights from labels: good documents count double, bad or toxic ones half."""
    bad = (F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    return labels.select("doc_id", F.when(bad, 0.5).when(F.col("quality") == 1, 2.0).otherwise(1.0).alias("weight"))


def mixed_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, all columns as they are.

    Rows that share an id, or have none, are all taken as often as the one of
    them that the mix takes most. An empty table gives an empty result.
    """
    taken = mix(docs, label_weights(labels)).where("taken > 0")
    times = taken.groupBy(F.col("doc_id").alias("__taken_id")).agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("__times"))
    found = docs.join(times, docs["doc_id"].eqNullSafe(times["__taken_id"]))
    return found.withColumn("__times", F.explode(F.sequence(F.lit(1), F.col("__times")))).select(docs.columns)


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document when all sources are mixed to their target weights."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet"), label_weights(labels))
