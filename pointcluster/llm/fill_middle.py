"""Fill-in-the-middle training texts: prefix, middle and suffix in another order, behind markers.

A text is cut at the ends of its units, a unit being a word with the blanks
before it. Where units end is found eight UTF-8 bytes at a time: a batch of
texts is viewed as 64-bit words, arithmetic marks the bytes that end a unit,
and a running total of the marks in each word leads to the word, then to the
byte, in which the n-th unit ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.llm.common import text_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts are handled in groups of about so many bytes; a longer text is a group of its own.
_GROUP_BYTES = 1 << 23

_EACH = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)


def _bytes(value: int) -> np.uint64:
    return np.uint64(value) * _EACH


def blank_bytes(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a space or one of 0x09 to 0x0D, in 64-bit words."""
    low = words & ~_HIGH
    space = ~((low ^ _bytes(0x20)) + _bytes(0x7F))
    control = (low + _bytes(0x80 - 0x09)) ^ (low + _bytes(0x80 - 0x0E))
    return (space | control) & ~words & _HIGH


class Marks:
    """Marked bytes (those with the high bit set) in 64-bit words, to be counted and found by number."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.before = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def count(self, at: np.ndarray) -> np.ndarray:
        """Marks in the bytes before these places."""
        earlier = (np.uint64(1) << (8 * (at & 7)).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 3] + np.bitwise_count(self.words[at >> 3] & earlier)

    def find(self, n: np.ndarray) -> np.ndarray:
        """The places of the n-th marks, counted from 1."""
        word = np.searchsorted(self.before, n) - 1
        left = (n - self.before[word]).astype(np.uint64)
        so_far = (self.words[word] >> np.uint64(7)) * _EACH  # each byte holds the marks up to itself
        reached = ((so_far | _HIGH) - left * _EACH) & _HIGH
        return 8 * word + 8 - np.bitwise_count(reached)


def _cut(data: np.ndarray, ends: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut neighbouring texts, of which ``ends`` holds the first start and all ends.

    ``draws`` has two rows of random numbers. Returns the units of each text,
    where its middle and suffix start, and the characters before these places.
    """
    words = np.zeros(len(data) // 8 + 1, np.uint64)
    words.view(np.uint8)[: len(data)] = data
    starts, stops = ends[:-1], ends[1:]
    blank = blank_bytes(words)
    following = blank >> np.uint64(8)
    following[:-1] |= blank[1:] << np.uint64(56)
    unit_ends = ~blank & following & _HIGH
    unit_ends.view(np.uint8)[stops[stops > starts] - 1] = 0x80
    units = Marks(unit_ends)
    first = units.count(starts)
    n = units.count(stops) - first
    cuts = np.sort(draws % (n + 1), axis=0)
    places = [np.where(cut > 0, units.find(np.maximum(first + cut, 1)) + 1, starts) for cut in cuts] if len(data) else [starts, starts]
    characters = Marks(~(words & ~(words << np.uint64(1))) & _HIGH)
    return n, *places, *(characters.count(place) - characters.count(starts) for place in places)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Bring ``percent`` of the texts into fill-in-the-middle order, ``suffix_first`` percent of them suffix first.

    Returns one row per input row: ``doc_id``; ``n``, the text's units; ``form``;
    ``prefix_chars`` and ``middle_chars``; and the new ``text``. The form is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``, an unchanged text, without lengths. All choices come from a hash
    of the seed and the id, so reruns and repeated rows agree; rows without an
    id share one choice. Texts that are empty, null or hold a marker stay plain.
    An empty table gives an empty result; other columns are ignored.
    """
    text, drawn = F.col("text"), F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring("drawn", 8 * i + 1, 8), 16, 10).cast("long")

    plain = (text == "") | (draw(2) % 100 >= percent)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain |= F.contains(text, F.lit(marker))
    form = F.when(plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select("doc_id", text_of().alias("text"), drawn.alias("drawn"))
    rows = rows.select("doc_id", "text", form.alias("form"), draw(0).alias("one"), draw(1).alias("other"))
    p, s, m = (marker.encode() for marker in (PREFIX, SUFFIX, MIDDLE))

    def reorder(part: pa.RecordBatch, ends: np.ndarray, data: np.ndarray) -> pa.RecordBatch:
        draws = np.stack([part["one"].to_numpy(), part["other"].to_numpy()])
        n, middles, suffixes, before_middle, before_suffix = _cut(data, ends, draws)
        whole, texts = data.tobytes(), []
        forms = part["form"].to_pylist()
        for how, start, middle, suffix, end in zip(forms, ends.tolist(), middles.tolist(), suffixes.tolist(), ends[1:].tolist()):
            if how == "plain":
                texts.append(whole[start:end])
            elif how == "psm":
                texts.append(b"".join((p, whole[start:middle], s, whole[suffix:end], m, whole[middle:suffix])))
            else:
                texts.append(b"".join((s, whole[suffix:end], p, whole[start:middle], m, whole[middle:suffix])))
        unused = np.array([how == "plain" for how in forms], bool)
        lengths = (pa.array(x, pa.int64(), mask=unused) for x in (before_middle, before_suffix - before_middle))
        columns = [part["doc_id"], pa.array(n, pa.int64()), part["form"], *lengths, pa.array(texts, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    def reorder_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["text"]
            _, offsets, data = column.buffers()
            ends = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
            data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
            start = 0
            while start < len(batch):
                stop = max(start + 1, int(np.searchsorted(ends, ends[start] + _GROUP_BYTES, "right")) - 1)
                part = ends[start : stop + 1]
                yield reorder(batch.slice(start, stop - start), part - part[0], data[part[0] : part[-1]])
                start = stop

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(reorder_all, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, text string")


def restored_text(text: Column, form: Column) -> Column:
    """The original text of a row of ``fill_in_middle``."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    psm = F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2))
    spm = F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(text)


def fill_in_middle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with half of them in fill-in-the-middle order: lengths, and digests of the new and the restored text."""
    found = fill_in_middle(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )
