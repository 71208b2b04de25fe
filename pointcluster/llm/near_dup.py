"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct word shingles. Its sketch holds 150
registers of one byte: each is the logarithm, to the base 1.08 and cut off at
both ends, of the smallest of the shingles' exponential hash values. Sketches
of a union are the larger registers, and similar sets agree in many of them.

Documents whose registers agree in one of 30 bands are candidates. The
likelihood of the registers, given both set sizes, rules out most pairs. Bitmaps
of the sets, which show how many shingles they differ in at least, rule out most
of those that are only a little too far apart. The full sets decide about the rest. A band's group of up to 16 documents is
compared in full. In a larger one every document is compared with the most
central document, then the group is split by further registers, and so on until
the parts are small; a group of thousands costs a few comparisons for each
document instead of every pair.

Texts from one template can be too far from the most central document and still
have partners among themselves. So where a large group is not linked into one,
its documents are also joined on the shingles they share, rare ones first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pointcluster.llm.common import stored, text_of
from pointcluster.llm.components import components

BAND = 5
BANDS = 30
REGISTERS = BAND * BANDS
#: Base of the registers, and the register value that stands for an exponential value of 1.
BASE = 1.08
OFFSET = 40
SMALL_GROUP = 16
#: Registers that the members of a group share, at each splitting of large groups.
_LENGTHS = (BAND, 8, 14, 26, 50, 98, REGISTERS)
#: Sizes of one class differ by this factor at most.
_CLASS = 1.05
#: Pairs with a lower likeliest similarity are not verified; five standard errors under 0.8.
_SLACK = 0.16
#: Bits of a set's bitmap; sets of up to about a thousand shingles hardly clash in it.
_BITS = 1024

_ODD = np.random.default_rng(7).integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.random.default_rng(8).integers(0, 1 << 63, 65, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_hashes(text: str | None, words: int, seen: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; ``seen`` remembers word hashes."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    if len(seen) > 1_000_000:
        seen.clear()
    for w in set(parts).difference(seen):
        seen[w] = xxhash.xxh3_64_intdigest(w)
    h = np.fromiter(map(seen.__getitem__, parts), np.uint64, len(parts))
    size = min(words, len(h))
    total = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        total = _scramble(total + h[i : len(h) - size + 1 + i] * _MIX[i % 64])
    return np.unique(total)


def registers(hashes: np.ndarray) -> bytes:
    """The sketch of a set of hashes."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), 2048):
        part = hashes[start : start + 2048]
        np.minimum(least, (_ODD[:, None] * part[None, :]).min(axis=1), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64 * (1 - 2.0**-52))
    return np.clip(np.floor(OFFSET - np.log(exponential) / np.log(BASE)), 0, 255).astype(np.uint8).tobytes()


def bitmap(hashes: np.ndarray) -> bytes:
    """A bit for every remainder of the hashes, set if an odd number of them has it.

    Two sets differ in at least as many hashes as their bitmaps differ in bits.
    """
    counts = np.bincount((hashes % np.uint64(_BITS)).astype(np.int64), minlength=_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in batches:
            sets = [shingle_hashes(t, words, seen) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([registers(s) if len(s) else b"" for s in sets], pa.binary()),
                    pa.array([bitmap(s) if len(s) else b"" for s in sets], pa.binary()),
                ],
                ["id", "n", "digest", "regs", "bits"],
            )

    return docs.mapInArrow(sketch, "id long, n long, digest binary, regs binary, bits binary")


def _step(x: Column) -> Column:
    """Probability that one register is larger, for a share ``x`` of the union that only one set has."""
    return -F.log(1 - x * (BASE - 1) / BASE) / float(np.log(BASE))


@F.pandas_udf(StructType([StructField(name, IntegerType()) for name in ("more", "less", "apart")]))
def _compare(a: pd.Series, b: pd.Series, bits_a: pd.Series, bits_b: pd.Series) -> pd.DataFrame:
    """In how many registers the first set is larger and smaller, and in how many bits the bitmaps differ."""
    left = np.frombuffer(b"".join(a), np.uint8).reshape(-1, REGISTERS)
    right = np.frombuffer(b"".join(b), np.uint8).reshape(-1, REGISTERS)
    one, other = (np.frombuffer(b"".join(bits), np.uint64).reshape(-1, _BITS // 64) for bits in (bits_a, bits_b))
    apart = np.bitwise_count(one ^ other).sum(axis=1, dtype=np.int32)
    return pd.DataFrame({"more": (left > right).sum(axis=1), "less": (left < right).sum(axis=1), "apart": apart})


def _log_likelihood(similarity: float) -> Column:
    """Of the compared registers, if the sets of sizes ``na`` and ``nb`` have this Jaccard similarity."""
    u, v = F.col("na") / (F.col("na") + F.col("nb")), F.col("nb") / (F.col("na") + F.col("nb"))
    more, less = (_step(F.greatest(x - y * similarity, F.lit(1e-9))) for x, y in ((u, v), (v, u)))
    same = REGISTERS - F.col("c.more") - F.col("c.less")
    return F.col("c.more") * F.log(more) + F.col("c.less") * F.log(less) + same * F.log(F.greatest(1 - more - less, F.lit(1e-9)))


def _candidates(sketches: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a``, ``b`` that share a band or its extension, without those that can't be similar by size.

    Also returns ``key`` and ``id`` of the bands' large groups, which are not compared in full.
    """
    large: DataFrame | None = None
    live = sketches.select("id", "n", "regs", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
    pairs: list[DataFrame] = []
    for length in _LENGTHS:
        ring = F.concat("regs", "regs")
        key = F.xxhash64("band", F.substring(ring, F.col("band") * BAND + 1, F.lit(length)))
        keyed = live.select("id", "n", "band", key.alias("key"))
        groups = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
        rows = stored(keyed.join(groups, "key"), "bands")
        few = rows.where(F.col("size") <= SMALL_GROUP)
        found = few.select("key", F.col("id").alias("a"), F.col("n").alias("na")).join(
            few.select("key", F.col("id").alias("b"), F.col("n").alias("nb")), "key"
        )
        many = rows.where(F.col("size") > SMALL_GROUP)
        large = many.select("key", "id") if large is None else large
        ranked = many.groupBy("id", "n").agg(F.sum("size").alias("rank"), F.collect_list(F.struct("key", "band")).alias("at"))
        members = ranked.select("id", "n", "rank", F.explode("at.key").alias("key"))
        hubs = members.groupBy("key").agg(F.max(F.struct("rank", (-F.col("id")).alias("minus"), "n")).alias("hub"))
        hubs = hubs.select(F.col("key").alias("k"), (-F.col("hub.minus")).alias("b"), F.col("hub.n").alias("nb"))
        stars = many.join(hubs, F.col("key") == F.col("k")).select("key", F.col("id").alias("a"), F.col("n").alias("na"), "b", "nb")
        found = found.where("a < b").unionByName(stars.where("a <> b"))
        fits = F.least("na", "nb") >= similarity * F.greatest("na", "nb")
        found = found.where(fits).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        pairs.append(stored(found.distinct(), "pairs"))
        if many.isEmpty():
            break
        live = ranked.join(sketches.select("id", "regs"), "id").select("id", "n", "regs", F.explode("at.band").alias("band"))
    return reduce(DataFrame.unionByName, pairs).distinct(), large


def _divided(large: DataFrame, groups: DataFrame) -> DataFrame:
    """``id`` and ``component`` of the documents in large groups that the links found so far leave in several components."""
    named = large.join(groups, F.col("id") == F.col("node"), "left").select("key", "id", F.coalesce("component", "id").alias("component"))
    several = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return stored(named.join(several.select("key"), "key", "left_semi").select("id", "component").distinct(), "divided")


def _size_class(n: Column) -> Column:
    return F.floor(F.log(n) / float(np.log(_CLASS)) + 1e-9).cast("int")


def _partner_classes(sets: DataFrame, percent: int) -> DataFrame:
    """A row for each class of sizes that a similar set can have: ``pair`` of classes and ``least``.

    ``least`` is how many shingles a set shares with any similar one of that
    class: the smaller the other, the fewer.
    """
    lowest, highest = F.ceil(F.col("n") * percent / 100 - 1e-6), F.floor(F.col("n") * 100 / percent + 1e-6)
    classes = F.explode(F.sequence(_size_class(lowest), _size_class(highest)))
    rows = sets.withColumn("own", _size_class(F.col("n"))).withColumn("other", classes)
    smallest = F.greatest(lowest.cast("double"), F.pow(F.lit(_CLASS), F.col("other")) - 1e-6)
    least = F.ceil(percent / (100 + percent) * (F.col("n") + smallest) - 1e-6)
    return rows.select(sets.columns + ["own", F.struct(F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).alias("pair"), least.alias("least")])


def _pairs_by_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that join all similar documents of different components, from their full sets.

    ``sets`` has ``id``, ``n``, ``component`` and the ``hashes``. Two similar
    sets have so much in common that they share one of their rarest shingles,
    about a ninth of each if they are equally large, and rarer ones than a
    whole template has. How many of them count depends on both sizes, so sets
    are grouped by a shingle and the pair of their size classes.

    The documents of a small group are compared in full. In a larger one all
    are compared with the smallest: two similar ones are both similar to it, or
    they share a shingle that it lacks, by which they are grouped anew. Once
    that no longer halves the documents left, these are compared in full too.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                found = [np.frombuffer(h, np.int64) for h in part["hashes"].to_pylist()]
                at = np.repeat(np.arange(len(found)), [len(h) for h in found])
                columns = [part[c].take(pa.array(at)) for c in ("id", "n", "component")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(found))], ["id", "n", "component", "shingle"])

    each = sets.mapInArrow(explode, "id long, n long, component long, shingle long")
    counts = each.groupBy("shingle").agg(F.count("*").alias("held"), F.min("component").alias("low"), F.max("component").alias("high"))
    useful = each.join(counts.where("low < high").select("shingle", "held"), "shingle")
    ranked = useful.groupBy("id", "n", "component").agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("useful"))
    ranked = stored(ranked, "ranked-shingles")
    # Shingles that no other component has count as the rarest.
    first = F.slice("useful", 1, F.greatest(F.size("useful") - F.col("least") + 1, F.lit(0)).cast("int"))
    about = ["id", "n", "component", "own", "pair", "least"]
    rows = _partner_classes(ranked, percent).select(*about, F.explode(first["shingle"]).alias("s"))
    rows = rows.select(*about, F.xxhash64("s", "pair").alias("key"))
    # All that a pair shares is held by many, unless a small group has found the pair.
    common = ranked.select("id", F.filter("useful", lambda s: s["held"] > SMALL_GROUP)["shingle"].alias("common"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        names = {"id": name, "n": f"n{name}", "component": f"c{name}", "own": f"own{name}"}
        return rows.select(*(F.col(c).alias(names.get(c, c)) for c in rows.columns))

    def matched(one: DataFrame, other: DataFrame, key: str) -> DataFrame:
        """Pairs of a group, one document from each of its two size classes."""
        both = side(one, "a").join(side(other.drop("pair"), "b"), key)
        return both.where((F.col("a") < F.col("b")) & ((F.col("pair.low") == F.col("pair.high")) | (F.col("owna") != F.col("ownb"))))

    pairs: list[DataFrame] = []
    before = float("inf")
    while True:
        smallest = F.min(F.struct("n", "id", "component")).alias("hub")
        spread = [F.min("component").alias("low"), F.max("component").alias("high"), F.min("own").alias("from"), F.max("own").alias("to")]
        groups = rows.groupBy("key", F.col("pair").alias("p")).agg(F.count("*").alias("size"), smallest, *spread)
        groups = groups.where("low < high AND (p.low = p.high OR from < to)").select("key", "size", "hub")
        rows = stored(rows.join(groups, "key"), "shingle-groups")
        few = rows.where(F.col("size") <= SMALL_GROUP).select("key", "id", "n", "component", "own", "pair")
        found = matched(few, few, "key").select("a", "na", "ca", "b", "nb", "cb")
        many = stored(rows.where(F.col("size") > SMALL_GROUP).select(*about, "hub").distinct(), "hubs")
        left = many.select("id").distinct().count()
        stuck = 2 * left > before
        before = left
        hub = [F.col("hub.id").alias("b"), F.col("hub.n").alias("nb"), F.col("hub.component").alias("cb")]
        found = found.unionByName(many.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("component").alias("ca"), *hub))
        if stuck:
            keyed = many.select(F.xxhash64("hub.id", "pair").alias("h"), "id", "n", "component", "own", "pair").distinct()
            found = found.unionByName(matched(keyed, keyed, "h").select("a", "na", "ca", "b", "nb", "cb"))
        fits = 100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")
        found = found.where(fits & (F.col("ca") != F.col("cb")))
        pairs.append(stored(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs"))
        if stuck or not left:
            return reduce(DataFrame.unionByName, pairs).distinct()
        hubs = common.select(F.col("id").alias("h"), F.col("common").alias("held_by_hub"))
        both = many.select(*about, F.col("hub.id").alias("h")).join(common, "id").join(hubs, "h")
        both = both.withColumn("rest", F.array_except("common", "held_by_hub"))
        # So many of the shared shingles have to lie outside the smallest document.
        outside = F.greatest(F.col("least") - (F.size("common") - F.size("rest")), F.lit(1))
        rest = F.slice("rest", 1, F.greatest(F.size("rest") - outside + 1, F.lit(0)).cast("int"))
        rows = both.select(*about, "h", F.explode(rest).alias("s"))
        rows = stored(rows.select(*about, F.xxhash64("h", "s", "pair").alias("key")), "shingle-keys")


def _shared(sets: DataFrame) -> DataFrame:
    """``shared``: how many hashes the sorted sets ``sa`` and ``sb`` have in common."""

    @F.pandas_udf("long")
    def count(a: pd.Series, b: pd.Series) -> pd.Series:
        one = (np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), True).size for x, y in zip(a, b))
        return pd.Series(one, dtype="int64")

    return sets.withColumn("shared", count("sa", "sb"))


def _sets(texts: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``id`` and the sorted ``hashes`` of the wanted documents."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in batches:
            sets = [shingle_hashes(t, words, seen).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "hashes"])

    # Merged at any size: the list of wanted documents grows with the corpus.
    return stored(texts.join(wanted.hint("merge"), "id", "left_semi").mapInArrow(hashes, "id long, hashes binary"), "sets")


def _links(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar: ruled out by their registers or bitmaps, or confirmed on the full sets."""
    similarity = percent / 100
    a = sketches.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col("regs").alias("ra"), F.col("bits").alias("ba"))
    b = sketches.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col("regs").alias("rb"), F.col("bits").alias("bb"))
    judged = pairs.join(a, "a").join(b, "b").select("a", "b", "na", "nb", _compare("ra", "rb", "ba", "bb").alias("c"))
    # The likelihood has one peak, so it rises at this similarity if and only if the likeliest one lies above.
    likely = _log_likelihood(similarity - _SLACK + 0.001) >= _log_likelihood(similarity - _SLACK)
    # Similar sets differ in no more shingles than this.
    close = (100 + percent) * F.col("c.apart") <= (100 - percent) * (F.col("na") + F.col("nb"))
    pairs = stored(judged.where(likely & close).select("a", "b", "na", "nb"), "likely-pairs")

    sets = _sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), words)
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("sa")), "a")
    both = both.join(sets.select(F.col("id").alias("b"), F.col("hashes").alias("sb")), "b")
    near = 100 * F.col("shared") >= percent * (F.col("na") + F.col("nb") - F.col("shared"))
    return stored(_shared(both).where(near).select("a", "b"), "near-pairs")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` percent.

    ``docs`` has a unique ``doc_id`` and ``text``. Texts are cut at ASCII
    blanks, with A-Z in lower case; a text of fewer words than a shingle is one
    shingle. Returns one row per document: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id it is linked to, over any number of links,
    or its own) and ``kept`` for that smallest one. Null texts and texts without
    words have no shingles and no links. Rows without an id come back with a
    null component and are kept. An empty table gives an empty result.
    """
    similarity = percent / 100
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), text_of().alias("text"))
    rows = stored(_sketches(texts, words), "sketches")
    filled = rows.where("n > 0 AND id IS NOT NULL")
    # Documents with equal sets are one class, named by its smallest id.
    classes = filled.groupBy("digest").agg(F.min(F.struct("id", "n", "regs", "bits")).alias("first"))
    sketches = stored(classes.select("first.*"), "classes")

    pairs, large = _candidates(sketches, similarity)
    links = _links(pairs, sketches, texts, words, percent)
    groups = components(links)
    divided = _divided(large, groups)
    if not divided.isEmpty():
        sets = _sets(texts, divided.select("id"), words).join(divided, "id").join(sketches.select("id", "n"), "id")
        more = _links(_pairs_by_shingles(sets, percent), sketches, texts, words, percent)
        if not more.isEmpty():
            groups = components(links.unionByName(more))

    first = classes.select(F.col("digest").alias("d"), F.col("first.id").alias("node")).join(groups, "node", "left")
    first = first.select("d", F.coalesce("component", "node").alias("component"), F.xxhash64("d").alias("k"))
    # Joining on a hash of the digest deals both sides anew, so Spark can split the partition of a large class.
    keyed = rows.withColumn("key", F.when(F.col("n") > 0, F.xxhash64("digest")))
    found = keyed.join(first, (F.col("key") == F.col("k")) & (F.col("digest") == F.col("d")), "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate group, all columns as they are."""
    gone = near_duplicates(docs, words, percent).where(~F.col("kept")).select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=4)
