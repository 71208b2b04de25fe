"""Token files: documents as byte-level BPE ids, compressed, in the order of their ids.

A file set is a Parquet table with a row per block of documents: their ids and
places in the block, the block's rANS checkpoint and words, a checksum, and the
frequency table, which all blocks cut from the same stretch of text share.
Any block can be read alone. Blocks are numbered in the order of their texts.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pointcluster.llm.common import text_of
from pointcluster.llm.rans import decode_block, encode_block, frequency_table
from pointcluster.session import run_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
_BLOCK = 1 << 18
_STRETCH = 1 << 21

# White space as the tokenizer's own pattern sees it; a part is never joined with its neighbours by it.
_BLANK = r"[^\S\x1c-\x1f]"
_SOLID = r"[\S\x1c-\x1f]"
_PARTS = re.compile(rf" ?{_SOLID}+|{_BLANK}+(?!{_SOLID})|{_BLANK}")
# Latin letters that end at punctuation, where the tokenizer's pattern always ends a part too.
_LETTERS = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~].*)", re.DOTALL)

# Parts that the tokenizer's pattern leaves whole: letters, digits or signs only. An apostrophe may start an ending.
_WHOLE = re.compile(r" ?(?:[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+)")

_BLOCKS = (
    "block long, doc_ids array<long>, starts array<long>, symbols binary, frequencies binary, "
    "n long, checkpoint binary, words binary, crc32 long"
)


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level BPE writes for each byte: itself if it is printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class WordTokenizer:
    """A byte-level BPE tokenizer that encodes each distinct word once.

    Strings of special tokens in a text become these tokens, as the tokenizer's
    library has it, or ordinary text if ``special_tokens`` is false.
    """

    def __init__(self, path: str, special_tokens: bool = True) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_tokens
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()] if special_tokens else []
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}

    def _encode_words(self, words: list[str]) -> None:
        """Words that are one part for the tokenizer go straight to its merges; it cuts the others itself."""
        merge, letters, space = self.tokenizer.model.tokenize, self.letters, self.letters[32]
        rest = []
        for word in words:
            if _WHOLE.fullmatch(word):
                spelled = word.replace(" ", space) if word.isascii() else word.encode().decode("latin-1").translate(letters)
                found = merge(spelled)
                self.known[word] = array("I", [token.id for token in found]).tobytes()
            else:
                rest.append(word)
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as the tokenizer gives them for the whole of it."""
        if self.special.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        parts = _PARTS.findall(text)
        if len(self.known) > 1_000_000:
            self.known.clear()
        fresh = set(parts).difference(self.known)
        # Without its punctuation, a word is often known already.
        split = {part: found.groups() for part in fresh if (found := _LETTERS.fullmatch(part))}
        self._encode_words(list(fresh.difference(split).union(*split.values()).difference(self.known)))
        for part, (letters, rest) in split.items():
            self.known[part] = self.known[letters] + self.known[rest]
        return np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.uint32)


@lru_cache(1)
def load_tokenizer(path: str, special_tokens: bool = True) -> WordTokenizer:
    """The tokenizer of a file, kept by each worker for its next tasks."""
    return WordTokenizer(path, special_tokens)


def _blocks(doc_ids: list[int], tokens: list[np.ndarray]) -> Iterator[dict]:
    """The blocks of one stretch of documents, with their shared table."""
    if not doc_ids:
        return
    symbols, frequencies = frequency_table(np.concatenate(tokens))
    shared = {"symbols": symbols.tobytes(), "frequencies": frequencies.tobytes()}
    start = held = 0
    for i in range(len(tokens)):
        held += len(tokens[i])
        if held >= _BLOCK or i == len(tokens) - 1:
            ids = np.concatenate(tokens[start : i + 1])
            checkpoint, words = encode_block(ids, symbols, frequencies)
            yield shared | {
                "doc_ids": doc_ids[start : i + 1],
                "starts": [0, *accumulate(len(t) for t in tokens[start:i])],
                "n": len(ids),
                "checkpoint": checkpoint,
                "words": words,
                "crc32": zlib.crc32(ids.tobytes()),
            }
            start, held = i + 1, 0


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID, special_tokens: bool = True) -> None:
    """Encode every text, end it with ``end_id`` and write a file set to ``path``, in ascending ``doc_id`` order.

    Null texts are empty: they have the end id only. Rows without a document id
    come first; every row is a document of its own, also if its id repeats.
    Strings of special tokens become these tokens unless ``special_tokens`` is
    false. An empty table gives an empty file set; other columns are ignored.
    The tokenizer file has to be at the same path on every machine.
    """
    names = [c.split()[0] for c in _BLOCKS.split(", ")]
    longs, binary = pa.list_(pa.int64()), pa.binary()
    schema = pa.schema(list(zip(names, (pa.int64(), longs, longs, binary, binary, pa.int64(), binary, binary, pa.int64()))))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = load_tokenizer(tokenizer_path, special_tokens), np.array([end_id], np.uint32)
        numbers = count(TaskContext.get().partitionId() << 32)  # partitions are in the order of the ids
        doc_ids: list[int] = []
        tokens: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                doc_ids.append(doc_id)
                tokens.append(np.concatenate([tokenizer.encode(text), end]))
                held += len(tokens[-1])
                if held >= _STRETCH:
                    for block in _blocks(doc_ids, tokens):
                        yield pa.RecordBatch.from_pylist([block | {"block": next(numbers)}], schema)
                    doc_ids, tokens, held = [], [], 0
        for block in _blocks(doc_ids, tokens):
            yield pa.RecordBatch.from_pylist([block | {"block": next(numbers)}], schema)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers), and its place.

    The place is ``at`` tokens into its ``block``.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tables = (np.frombuffer(row[c], np.uint32) for c in ("symbols", "frequencies"))
                ids = decode_block(row["n"], row["checkpoint"], row["words"], *tables)
                if zlib.crc32(ids.tobytes()) != row["crc32"]:
                    raise ValueError(f"damaged block {row['block']}")
                parts = [part.tobytes() for part in np.split(ids, row["starts"][1:])]
                columns = ([row["block"]] * len(parts), row["starts"], row["doc_ids"])
                columns = [*(pa.array(c, pa.int64()) for c in columns), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["block", "at", "doc_id", "ids"])

    return spark.read.schema(_BLOCKS).parquet(path).mapInArrow(decode, "block long, at long, doc_id long, ids binary")


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Where each document starts in the file set's sequence of tokens, and a checksum of its ids.

    The running total goes over blocks, one short row each.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(path).select("block", "n")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    docs = read_token_files(spark, path).select(
        "block", "at", "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    return docs.join(blocks, "block").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files; from these, each document's place, length and checksum."""
    path = f"{run_dir(spark, 'tokens')}/files"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), path)
    return token_offsets(spark, path)
