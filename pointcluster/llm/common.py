"""Pieces the text operators share: word and line rules, and tables written between steps."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcluster.session import run_dir

#: Characters between words, and the pattern of a word.
BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_of(column: str = "text") -> Column:
    """The text, with a null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """Array of a text's words; empty for a text without any."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; ``lower`` does that, and fast, where the text is all ASCII."""
    plain = F.char_length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def digest(value: Column, seed: int = 0) -> Column:
    """A 128-bit hash of a value as two longs, for keys that stand for a text."""
    return F.struct(
        F.xxhash64(F.lit(2 * seed), value).alias("a"), F.xxhash64(F.lit(2 * seed + 1), value).alias("b")
    )


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and Spark
    knows the table's size when it plans them.
    """
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed_texts(rows: DataFrame) -> DataFrame:
    """Texts compressed for a shuffle: ``text`` becomes ``size`` (in bytes) and ``packed``; other columns stay."""
    others = [c for c in rows.columns if c != "text"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=3)
        for batch in batches:
            texts = [t.encode() for t in batch["text"].to_pylist()]
            packed = pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), sizes, packed], [*others, "size", "packed"])

    kinds = "".join(f"{c} {rows.schema[c].dataType.simpleString()}, " for c in others)
    return rows.mapInArrow(pack, f"{kinds}size long, packed binary")


def unpacked_text(size: int, packed: bytes) -> bytes:
    """The UTF-8 bytes of a text from ``packed_texts``."""
    return pa.Codec("zstd").decompress(packed, size, asbytes=True) if size else b""
