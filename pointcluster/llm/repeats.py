"""Remove passages of 50 bytes and more that an earlier document already holds.

Every 50-byte string of the corpus is compared with every other, in two steps
of the same kind: first inside a batch of documents, then across the corpus.
Strings are sorted by a polynomial hash, so that equal ones lie together; the smallest document id of each run of equal hashes keeps
the string, and the bytes themselves confirm every match.

For the second step a string goes to the bucket of the smallest hash among its
8-byte parts. Neighbouring strings mostly share it and travel as one snippet, a
few bytes for each string. A batch sends a string once, however often it holds
it. Parts that a sample of the texts holds often come last in the order of
hashes, so that no bucket fills with the surroundings of a common phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.llm.common import packed_texts, text_of, unpacked_text

LENGTH = 50
_PART = 8
#: Strings that a batch or a bucket sorts at once, about.
_BATCH_BYTES = 3_000_000
#: Positions that are hashed at once.
_STRETCH = 1 << 17
#: Documents in the sample that shows which parts are common, about, and the bits of a part's hash that are looked up.
_SAMPLE, _COMMON_BITS = 2000, 20


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(28))


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on that has as many, as one number."""
    found = np.empty(max(len(data) - 7, 0), np.uint64)
    for i in range(min(8, len(found))):
        own = found[i::8]
        own[:] = data[i : i + 8 * len(own)].view(np.uint64)
    return found


def _eights_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each of these positions on, as one number."""
    return np.lib.stride_tricks.sliding_window_view(data, 8)[at].view(np.uint64).ravel()


def _string_hashes(eights: np.ndarray, length: int) -> np.ndarray:
    """The hash of the string from every position on, put together from the hashes of its parts."""
    found, width, base = _scramble(eights), 8, 0x9E3779B97F4A7C15
    while width < length:
        step = min(width, length - width)
        found = found[:-step] * np.uint64(base) + found[step:]
        width, base = width + step, base - 2
    return _scramble(found)


def _part_ranks(eights: np.ndarray, length: int, common: np.ndarray) -> np.ndarray:
    """The smallest hash among the parts of the string from every position on; common parts have high ones."""
    parts = _scramble(eights)
    found = parts >> np.uint64(1) | common[parts >> np.uint64(64 - _COMMON_BITS)].astype(np.uint64) << np.uint64(63)
    width = _PART
    while width < length:
        step = min(width - _PART + 1, length - width)
        found, width = np.minimum(found[:-step], found[step:]), width + step
    return found


def _of_strings(data: np.ndarray, at: np.ndarray, length: int, value: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """A value for each string, from those that ``value`` gives for all positions of a stretch. ``at`` is in order."""
    found = np.empty(len(at), np.uint64)
    for start in range(0, len(data), _STRETCH):
        a, b = np.searchsorted(at, [start, start + _STRETCH])
        if a < b:
            found[a:b] = value(_eights(data[start : start + _STRETCH + length - 1]))[at[a:b] - start]
    return found


def _ranked(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal hashes together, and where each group starts in it.

    The position replaces the hash's lowest bits, which makes plain sorting do;
    the bytes are compared later anyway.
    """
    bits = np.uint64(max(len(hashes) - 1, 1).bit_length())
    if bits > 22:
        order = np.argsort(hashes)
        ranked = hashes[order]
    else:
        ranked = np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64))
        order = (ranked & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        ranked >>= bits
    return order, np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))


def repeated_strings(data: np.ndarray, at: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings starting at ``at`` (in order) also belong to a smaller ``owner``."""
    found = np.zeros(len(at), bool)
    if not len(at):
        return found
    order, starts = _ranked(_of_strings(data, at, length, lambda eights: _string_hashes(eights, length)))
    sizes = np.diff(np.append(starts, len(order)))
    # Only strings that are not alone need a closer look.
    many = np.flatnonzero(sizes > 1)
    members, sizes = order[_spans(starts[many], sizes[many])], sizes[many]
    if not len(members):
        return found
    steps = [*range(0, length - 8, 8), length - 8]

    def settle(members: np.ndarray, sizes: np.ndarray) -> None:
        least = np.minimum.reduceat(owner[members], np.cumsum(sizes) - sizes)
        found[members] = owner[members] > np.repeat(least, sizes)

    settle(members, sizes)
    edges = np.cumsum(sizes) - sizes
    leaders = np.repeat(members[edges], sizes)
    differs = np.zeros(len(members), bool)
    for step in steps:
        differs |= _eights_at(data, at[members] + step) != _eights_at(data, at[leaders] + step)
    if differs.any():
        # Different strings share a hash: theirs are sorted by the bytes instead.
        mixed = members[np.repeat(np.logical_or.reduceat(differs, edges), sizes)]
        columns = np.stack([_eights_at(data, at[mixed] + step) for step in steps])
        ranks = np.lexsort(columns)
        columns = columns[:, ranks]
        starts = np.flatnonzero(np.append(True, (columns[:, 1:] != columns[:, :-1]).any(axis=0)))
        settle(mixed[ranks], np.diff(np.append(starts, len(ranks))))
    return found


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given stretches, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _runs(flags: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches of true flags with equal keys."""
    if not len(flags):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.concatenate([[True], flags[1:] != flags[:-1]])
    for key in keys:
        cut[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(cut)
    lengths = np.diff(np.concatenate([starts, [len(flags)]]))
    return starts[flags[starts]], lengths[flags[starts]]


def _rows(bucket: int, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, text: np.ndarray | None) -> pa.RecordBatch:
    """One row with the packed columns of many stretches; without a text they are verdicts."""
    codec = pa.Codec("zstd", compression_level=3)
    body = b"" if text is None else text.tobytes()
    head = np.stack([ids, starts, lengths]).astype(np.int64).tobytes()
    values = [[bucket], [len(head)], [codec.compress(head, asbytes=True)], [len(body)], [codec.compress(body, asbytes=True)]]
    types = (pa.int32(), pa.int64(), pa.binary(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], _PACKED_NAMES)


_PACKED_NAMES = ["bucket", "head_size", "head", "body_size", "body"]
_PACKED = "bucket int, head_size long, head binary, body_size long, body binary"


def _unpacked(head_size: int, head: bytes, body_size: int, body: bytes) -> tuple[np.ndarray, np.ndarray]:
    codec = pa.Codec("zstd")
    rows = np.frombuffer(codec.decompress(head, head_size, asbytes=True), np.int64).reshape(3, -1)
    return rows, np.frombuffer(codec.decompress(body, body_size, asbytes=True) if body_size else b"", np.uint8)


def _search_batch(ids: list[int], texts: list[bytes], length: int, buckets: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Settle what the batch settles itself, and send one copy of every other string to its bucket."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    first = np.cumsum(sizes) - sizes
    doc = np.repeat(np.arange(len(ids)), np.maximum(sizes - length + 1, 0))
    if not len(doc):
        return
    at = _spans(first[sizes >= length], (sizes - length + 1)[sizes >= length])
    owner = np.array(ids, np.int64)
    done = repeated_strings(data, at, owner[doc], length)
    starts, lengths = _runs(done, doc)
    if len(starts):
        yield _rows(ids[0] % buckets, owner[doc[starts]], at[starts] - first[doc[starts]], lengths, None)
    parts = _of_strings(data, at, length, lambda eights: _part_ranks(eights, length, common))
    starts, lengths = _runs(~done, doc, parts)
    bucket = (parts[starts] >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    for b in range(buckets):
        own = order[edges[b] : edges[b + 1]]
        if len(own):
            s, n = starts[own], lengths[own]
            yield _rows(b, owner[doc[s]], at[s] - first[doc[s]], n, data[_spans(at[s], n + length - 1)])


def _common_parts(texts: DataFrame) -> np.ndarray:
    """Which hashes belong to parts that are common in the beginnings of a sample of the documents."""
    every = max(texts.count() // _SAMPLE, 1)
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select(F.substring("text", 1, 4000).alias("text")).limit(2 * _SAMPLE)
    data = np.frombuffer("".join(sample.toArrow()["text"].to_pylist()).encode(), np.uint8)
    counts = np.bincount((_scramble(_eights(data)) >> np.uint64(64 - _COMMON_BITS)).astype(np.int64), minlength=1 << _COMMON_BITS)
    return counts > max(len(data) // 100_000, 4)


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where strings start that a smaller document also holds: ``doc_id``, ``start``, ``n`` starts in a row."""
    spark = docs.sparkSession
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    common = spark.sparkContext.broadcast(_common_parts(texts))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        texts: list[bytes] = []
        held = 0
        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(i)
                texts.append(text.encode())
                held += len(texts[-1])
                if held > _BATCH_BYTES:
                    yield from _search_batch(ids, texts, length, buckets, common.value)
                    ids, texts, held = [], [], 0
        yield from _search_batch(ids, texts, length, buckets, common.value)

    def settle(group: pa.Table) -> pa.Table:
        packs = [_unpacked(*row) for row in zip(*(group[c].to_pylist() for c in _PACKED_NAMES[1:]))]
        settled = [p[0] for p in packs if not len(p[1])]
        packs = [p for p in packs if len(p[1])]
        if packs:
            ids, starts, lengths = np.concatenate([p[0] for p in packs], axis=1)
            sizes = lengths + length - 1
            first = np.cumsum(sizes) - sizes
            snippet = np.repeat(np.arange(len(ids)), lengths)
            at = _spans(first, lengths)
            found = repeated_strings(np.concatenate([p[1] for p in packs]), at, ids[snippet], length)
            s, n = _runs(found, snippet)
            settled.append(np.stack([ids[snippet[s]], starts[snippet[s]] + at[s] - first[snippet[s]], n]))
        return pa.table(list(np.concatenate(settled, axis=1)), ["doc_id", "start", "n"])

    kind = "doc_id long, start long, n long"
    return texts.mapInArrow(search, _PACKED).groupBy("bucket").applyInArrow(settle, kind)


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte of a ``length``-byte string that also starts in a document with a smaller id.

    Strings are judged on the texts as given, as UTF-8 bytes. Returns one row
    per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches
    removed) and the ``kept`` bytes, which may no longer be valid UTF-8. Ids are
    taken to be unique; a row without one keeps all its bytes. Null, empty and
    shorter texts lose nothing. An empty table gives an empty result; other
    columns are ignored.
    """
    found = repeated_passages(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("found"))
    rows = packed_texts(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text")))
    rows = rows.join(found, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for size, packed, spans in zip(*(batch[c].to_pylist() for c in ("size", "packed", "found"))):
                data = np.frombuffer(unpacked_text(size, packed), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                if spans:
                    np.add.at(depth, [s["start"] for s in spans], 1)
                    np.add.at(depth, [s["start"] + s["n"] + length - 1 for s in spans], -1)
                gone = np.cumsum(depth)[:-1] > 0
                out.append((len(data), int(gone.sum()), len(_runs(gone)[0]), data[~gone].tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if out:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.select("doc_id", "size", "packed", "found").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its bytes, those removed as repeats of earlier documents, and the digest of the rest."""
    left = drop_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
