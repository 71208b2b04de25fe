"""Phrases whose words keep company more often than chance, mined by Toivonen's method.

A sample of the documents proposes phrases that may be frequent. One pass over
all documents then counts, exactly, every phrase whose parts were all proposed:
the proposals themselves and their negative border, the shortest phrases beyond
them. If phrases of the border turn out frequent, longer phrases around them may
have been overlooked. They join the proposals, and a further pass counts every
phrase around them whose other parts were proposed or are counted in this pass
too. So that pass finds all that was left, whatever the sample held.

The proposals travel as a bitmap of fixed size. Phrases that share a bit with a
proposal are counted for nothing, but none is missed.

Most phrases are rare, and counting each of them would cost more than all else.
So before anything is proposed, the phrases of all documents are dealt into
buckets, whose number grows with the texts. A phrase is at most as frequent as
its bucket is full, so those in buckets below the threshold are left out.

Words are numbers: polynomial hashes of their bytes, all worked out at once from
running totals over the text. That no number stands for two words is checked; if
one does, other numbers are taken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointcluster.llm.common import stored, text_of

#: Most words in a phrase.
LONGEST = 5
#: The language of documents without one.
NO_LANGUAGE = "und"
#: Bits of the proposals' bitmap, as a power of two: 8 MB.
_BITS = 26
#: The sample holds a phrase at the threshold about so many times, and proposes what it holds at least so often.
_EXPECTED, _PROPOSED = 12, 2
#: Buckets of all phrases, as powers of two: those counted together, and the most there are (128 MB as a bitmap).
_PART, _WIDEST = 16, 30
_BLOCK = 1 << 19
_STRETCH = 1 << 18

_MIX = 0x9E3779B97F4A7C15
#: A-Z in lower case, a tab as a space, and a byte that no text holds for what ends a piece.
_END = 0xFF
_PLAIN = bytes(_END if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else 32 if c == 9 else c for c in range(256))


class _Words(NamedTuple):
    """Words in a row: a number for each, a second one to tell words with equal numbers apart, its piece, language and place."""

    ids: np.ndarray
    others: np.ndarray
    pieces: np.ndarray
    languages: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


@lru_cache(2)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _blocks(batches: Iterator[pa.RecordBatch], numbers: dict[str, int]) -> Iterator[tuple[bytes, list[int], list[int]]]:
    """Texts, one after the other, with the end and the language number of each. Long texts are cut between words."""
    texts: list[bytes] = []
    languages: list[int] = []
    held = 0
    for batch in batches:
        binary = batch["text"].cast(pa.binary())
        for language, text in zip(batch["lang"].to_pylist(), binary):
            text = text.as_py().translate(_PLAIN) + b"\xff"
            start = 0
            while start < len(text):
                stop = len(text) if len(text) - start <= _BLOCK else text.find(b" ", start + _BLOCK) + 1 or len(text)
                texts.append(text[start:stop])
                languages.append(numbers.setdefault(language, len(numbers)))
                held += stop - start
                start = stop
                if held >= _BLOCK:
                    yield b"".join(texts), list(accumulate(map(len, texts))), languages
                    texts, languages, held = [], [], 0
    if texts:
        yield b"".join(texts), list(accumulate(map(len, texts))), languages


def _words(text: bytes, ends: list[int], languages: list[int], piece: int, seed: int, bits: int) -> _Words:
    """The words of a block, whose first piece has the number ``piece``."""
    data = np.frombuffer(text, np.uint8)
    ended = data == _END
    solid = np.zeros(len(data) + 2, np.int8)
    solid[1:-1] = ~ended & (data != 32)
    edges = np.diff(solid)
    starts, stops = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
    room = 1 << max(len(data), _BLOCK).bit_length()
    powers, inverse = _powers(_MIX, room), _powers(pow(_MIX, -1, 1 << 64), room)
    found = []
    for part in range(2):
        values = np.random.default_rng([seed, part]).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        totals = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=totals[1:])
        found.append((totals[stops] - totals[starts]) * inverse[starts])
    ids, others = found
    spoken = np.repeat(np.array(languages, np.int32), np.diff(np.searchsorted(starts, [0, *ends])))
    return _Words(ids >> np.uint64(64 - bits), others, piece + np.cumsum(ended)[starts], spoken, starts, stops)


def _stretches(batches: Iterator[pa.RecordBatch], seed: int, bits: int) -> Iterator[tuple[_Words, bytes, list[str]]]:
    """All words in long stretches, with the text that they lie in and the names of the languages.

    The last four words of a stretch start the next one, so that phrases that
    begin before them are whole. After the last stretch come four words that
    belong to no piece.
    """
    numbers: dict[str, int] = {}
    parts: list[_Words] = []
    texts: list[bytes] = []
    piece = held = size = 0

    def joined() -> _Words:
        return _Words(*map(np.concatenate, zip(*parts)))

    for text, ends, languages in _blocks(batches, numbers):
        words = _words(text, ends, languages, piece, seed, bits)
        parts.append(words._replace(starts=words.starts + size, stops=words.stops + size))
        texts.append(text)
        piece, held, size = piece + text.count(b"\xff"), held + len(words.ids), size + len(text)
        if held >= _STRETCH:
            words, whole = joined(), b"".join(texts)
            yield words, whole, list(numbers)
            last = _Words(*(column[1 - LONGEST :] for column in words))
            texts = [whole[a:b] for a, b in zip(last.starts, last.stops)]
            stops = np.cumsum([len(text) for text in texts])
            parts, held, size = [last._replace(starts=stops - last.stops + last.starts, stops=stops)], LONGEST - 1, int(stops[-1])
    if parts:
        none = np.zeros(LONGEST - 1, np.int64)
        parts.append(_Words(none.astype(np.uint64), none.astype(np.uint64), none - 1, none.astype(np.int32), none, none))
        yield joined(), b"".join(texts), list(numbers)


def _mixed(before: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The hash of a phrase from that of its words but the last; an empty phrase has its language's."""
    mixed = (before ^ ids) * np.uint64(_MIX)
    return mixed ^ (mixed >> np.uint64(32))


def _language_hashes(names: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(name) for name in names], np.uint64)


def _phrases(words: _Words, names: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, the hash of the phrase that starts at each word, and whether it lies in one piece."""
    mixed = _language_hashes(names)[words.languages]
    for length in range(1, LONGEST + 1):
        n = len(words.ids) - length + 1
        mixed = _mixed(mixed[:n], words.ids[length - 1 :])
        yield length, mixed, (words.pieces[:n] == words.pieces[length - 1 :]) & (words.pieces[:n] >= 0)


def _bucket(mixed: np.ndarray, bits: int = _BITS) -> np.ndarray:
    return ((mixed * np.uint64(_MIX)) >> np.uint64(64 - bits)).astype(np.int32)


def _has(bitmap: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    buckets = _bucket(mixed, len(bitmap).bit_length() + 2)
    return (bitmap[buckets >> 3] >> (buckets & 7).astype(np.uint8) & 1).view(bool)


def _bitmap(buckets: DataFrame) -> np.ndarray:
    """One bit per bucket, set for those in the column ``bucket``. The driver gets 2^20 short rows at most."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bucket") % 64)
    rows = buckets.groupBy(F.floor(F.col("bucket") / 64).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (_BITS - 6), np.int64)
    bitmap[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _possible(docs: DataFrame, seed: int, bits: int, min_count: int) -> np.ndarray:
    """The bitmap of buckets that hold at least ``min_count`` phrases of two words or more, over all documents."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About a fifth of the threshold falls into a bucket by chance.
    width = min(max((2 * size // min_count).bit_length(), _PART), _WIDEST)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _, names in _stretches(batches, seed, bits):
            first = len(words.ids) - LONGEST + 1
            found = [_bucket(mixed[:first][whole[:first]], width) for length, mixed, whole in _phrases(words, names) if length > 1]
            buckets = np.sort(np.concatenate(found))
            # More than the threshold tells nothing new.
            buckets = buckets[np.append(np.ones(min(min_count, len(buckets)), bool), buckets[min_count:] != buckets[:-min_count])]
            ends = np.searchsorted(buckets, np.arange((1 << width - _PART) + 1) << _PART).astype(np.int32)
            places = pa.py_buffer((buckets & (1 << _PART) - 1).astype(np.uint16))
            binary = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(2 * ends), places])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(ends) - 1, dtype=np.int32)), binary], ["part", "places"])

    def fill(rows: pa.Table) -> pa.Table:
        held = np.zeros(1 << _PART, np.int64)
        for places in rows["places"]:
            held += np.bincount(np.frombuffer(places.as_buffer(), np.uint16), minlength=1 << _PART)
        full = np.packbits(held >= min_count, bitorder="little").tobytes()
        return pa.table({"part": rows["part"][:1], "full": pa.array([full], pa.binary())})

    dealt = docs.select("lang", "text").mapInArrow(deal, "part int, places binary")
    rows = dealt.groupBy("part").applyInArrow(fill, "part int, full binary").toArrow()
    bitmap = np.zeros((1 << width - _PART, 1 << _PART - 3), np.uint8)
    for part, full in zip(rows["part"].to_pylist(), rows["full"]):
        bitmap[part] = np.frombuffer(full.as_buffer(), np.uint8)
    return bitmap.reshape(-1)


def _proposals(docs: DataFrame, seed: int, bits: int, min_count: int, possible: np.ndarray) -> np.ndarray:
    """The bitmap of possible phrases that a sample of the documents holds more than once."""
    shared = docs.sparkSession.sparkContext.broadcast(possible)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _, names in _stretches(batches, seed, bits):
            first = len(words.ids) - LONGEST + 1
            for length, mixed, whole in _phrases(words, names):
                if length < LONGEST:
                    mixed = mixed[:first][whole[:first]]
                    mixed = mixed[_has(shared.value, mixed)] if length > 1 else mixed
                    buckets, counts = np.unique(_bucket(mixed), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(counts.astype(np.int32))], ["bucket", "n"])

    every = max(int(min_count / _EXPECTED), 1)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("lang", "text")
    return _bitmap(sample.mapInArrow(count, "bucket int, n int").groupBy("bucket").agg(F.sum("n").alias("n")).where(F.col("n") >= _PROPOSED))


def _counts(docs: DataFrame, seed: int, bits: int, possible: np.ndarray, before: np.ndarray | None, now: np.ndarray) -> DataFrame:
    """How often each possible phrase occurs whose parts are all in the bitmap ``now``.

    A ``phrase`` is the sequence of its words' numbers. Single words are counted
    as well, with the ``word``, and the empty phrase stands for all words.

    With a bitmap ``before``, phrases whose parts are all in that one, single
    words and the empty phrase are left out: they have been counted. The parts
    of the others may also be phrases that this pass counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast((possible, before, now))

    def grouped(words: _Words, at: np.ndarray, mixed: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """One place of each distinct phrase among those at these places, and how many hold it."""
        at = at[np.argsort(mixed[at])]
        new = np.ones(len(at), bool)
        new[1:] = words.languages[at[1:]] != words.languages[at[:-1]]
        for i in range(length):
            new[1:] |= words.ids[at[1:] + i] != words.ids[at[:-1] + i]
        if length == 1:
            new[1:] |= words.others[at[1:]] != words.others[at[:-1]]
        first = np.flatnonzero(new)
        return at[first], np.diff(np.append(first, len(at)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        able, old, new = shared.value
        for words, text, names in _stretches(batches, seed, bits):
            first = len(words.ids) - LONGEST + 1

            def rows(at: np.ndarray, length: int, counts: np.ndarray, spelled: pa.Array | None = None) -> pa.RecordBatch:
                phrases = words.ids[at[:, None] + np.arange(length)]
                ends = np.arange(len(at) + 1, dtype=np.int32) * (8 * length)
                binary = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(phrases))])
                spelled = pa.nulls(len(at), pa.string()) if spelled is None else spelled
                language = pa.array(names, pa.string()).take(pa.array(words.languages[at]))
                return pa.RecordBatch.from_arrays([language, spelled, binary, pa.array(counts)], ["lang", "word", "phrase", "n"])

            in_old = in_new = np.empty(0, bool)
            for length, mixed, whole in _phrases(words, names):
                if length > 1:
                    wanted = whole & in_new[:-1] & in_new[1:]
                    if old is not None:
                        wanted &= ~(in_old[:-1] & in_old[1:])
                    wanted[wanted] = _has(able, mixed[wanted])
                    at, counts = grouped(words, np.flatnonzero(wanted[:first]), mixed, length)
                    yield rows(at, length, counts)
                elif old is None:
                    _, at, counts = np.unique(words.languages[:first], return_index=True, return_counts=True)
                    yield rows(at, 0, counts)
                    at, counts = grouped(words, np.arange(first), mixed, 1)
                    spelled = [text[a:b] for a, b in zip(words.starts[at].tolist(), words.stops[at].tolist())]
                    yield rows(at, 1, counts, pa.array(spelled, pa.binary()).cast(pa.string()))
                in_new = _has(new, mixed)
                if old is not None:
                    in_old = _has(old, mixed)
                    in_new = in_new | wanted if length > 1 else in_new

    found = docs.select("lang", "text").mapInArrow(count, "lang string, word string, phrase binary, n long")
    return found.groupBy("lang", "word", "phrase").agg(F.sum("n").alias("n"))


def _missing(phrases: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """The buckets of phrases that are not in the bitmap and could be part of a longer one."""
    shared = phrases.sparkSession.sparkContext.broadcast(bitmap)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = batch["lang"].dictionary_encode()
            hashes = _language_hashes(named.dictionary.to_pylist())[named.indices.to_numpy()]
            ids = [np.frombuffer(phrase, np.uint64) for phrase in batch["phrase"].to_pylist()]
            lengths = np.array([len(i) for i in ids])
            for length in range(1, LONGEST):
                at = np.flatnonzero(lengths == length)
                mixed = reduce(_mixed, np.array([ids[i] for i in at], np.uint64).reshape(-1, length).T, hashes[at])
                yield pa.RecordBatch.from_arrays([pa.array(_bucket(mixed[~_has(shared.value, mixed)]))], ["bucket"])

    return phrases.select("lang", "phrase").mapInArrow(find, "bucket int")


def _length(phrase: str = "phrase") -> Column:
    return (F.octet_length(phrase) / 8).cast("int")


def _all_bits(seed: int) -> int:
    return 64


def frequent_phrases(docs: DataFrame, min_count: int = 100, id_bits: Callable[[int], int] = _all_bits) -> DataFrame:
    """Every phrase of up to five words that a language's texts hold at least ``min_count`` times.

    ``docs`` has ``doc_id``, ``lang`` and ``text``. Returns ``lang``, ``phrase``
    (its words' numbers, eight bytes each), ``word`` (for single words) and
    ``n``, its exact count. The empty phrase counts all words of a language.
    ``id_bits`` gives the bits of a word's number at the n-th attempt to have
    none that stands for two words.
    """
    seed = 0
    while True:
        possible = _possible(docs, seed, id_bits(seed), min_count)
        proposed = _proposals(docs, seed, id_bits(seed), min_count, possible)
        # All words are kept, to compare their numbers.
        found = stored(_counts(docs, seed, id_bits(seed), possible, None, proposed).where((F.col("n") >= min_count) | (_length() <= 1)), "phrases")
        names = found.where("word IS NOT NULL").select("phrase", "word").distinct()
        if names.groupBy("phrase").count().where("count > 1").isEmpty():
            break
        seed += 1
    found = found.where((F.col("n") >= min_count) | (_length() == 0))
    missing = _bitmap(_missing(found.where(_length() > 0), proposed))
    if missing.any():
        more = _counts(docs, seed, id_bits(seed), possible, proposed, proposed | missing)
        found = found.unionByName(more.where(F.col("n") >= min_count))
    return found


def collocations(
    docs: DataFrame,
    min_count: int = 100,
    contained_percent: int = 100,
    most: int = 2000,
    id_bits: Callable[[int], int] = _all_bits,
) -> DataFrame:
    """The phrases of each language that hold together best.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line
    breaks; words lie between spaces and tabs. A phrase has two to five words
    of one piece and occurs ``a`` >= ``min_count`` times. Cut in two parts that
    occur ``l`` and ``r`` times among the language's ``n`` words, it scores
    ``1000 * a * n / (l * r)``, rounded down; the cut with the lowest score
    counts, the first on ties. Phrases are dropped if a longer one around them
    occurs at least ``contained_percent`` percent as often.

    Returns the first ``most`` of each ``lang`` by score, count and text, with
    their ``rank``. A null language is ``und``. Null and empty texts have no
    words; every row counts, ids may repeat or be null. An empty table gives an
    empty result; other columns are ignored. ``min_count`` should grow with the
    corpus: the proposals' bitmap serves some ten million phrases well.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), text_of().alias("text"))
    found = stored(frequent_phrases(texts, min_count, id_bits), "frequent-phrases")
    totals = found.where(F.octet_length("phrase") == 0).select("lang", F.col("n").alias("total"))
    parts = found.where(_length() > 0).select("lang", "phrase", "n")
    longer = found.where(_length() > 1).select("lang", "phrase", F.col("n").alias("a"))

    def part(start: Column, length: Column) -> Column:
        return F.substring("phrase", 8 * start + 1, 8 * length)

    # Phrases inside a longer one that occurs about as often.
    inner = longer.where(_length() > 2).withColumn("size", F.explode(F.sequence(F.lit(2), _length() - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(0), _length() - F.col("size"))))
    around = inner.select("lang", part(F.col("start"), F.col("size")).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = longer.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < contained_percent * F.col("a"), F.lit(True)))

    cuts = kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), _length() - 1)).alias("k"))
    cuts = cuts.select("*", part(F.lit(0), F.col("k")).alias("first"), part(F.col("k"), _length() - F.col("k")).alias("rest"))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]).join(totals, "lang")
    a, total, left, right = (F.col(c).cast("decimal(18,0)") for c in ("a", "total", "l", "r"))
    over = cuts.select("*", (F.lit(1000).cast("decimal(4,0)") * a * total).cast("decimal(38,0)").alias("above"), (left * right).cast("decimal(38,0)").alias("below"))
    scored = over.withColumn("score", F.expr("above div below"))
    best = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # The texts of the phrases, word by word.
    words = found.where("word IS NOT NULL").select("lang", F.col("phrase").alias("id"), "word")
    spelled = best.select("lang", "phrase", F.explode(F.sequence(F.lit(0), _length() - 1)).alias("i"))
    spelled = spelled.withColumn("id", part(F.col("i"), F.lit(1))).join(words, ["lang", "id"]).groupBy("lang", "phrase")
    spelled = spelled.agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("i", "word"))), lambda w: w["word"]), " ").alias("text"))
    rows = best.join(spelled, ["lang", "phrase"]).select("lang", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")

    order = (F.col("score").desc(), F.col("a").desc(), "phrase")
    # A language may hold most phrases: its best are first found among parts of them.
    spread = F.pmod(F.xxhash64("phrase"), F.lit(64))
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", spread).orderBy(*order))).where(F.col("rank") <= most)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    return rows.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
