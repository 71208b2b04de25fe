"""Language identification by error-correcting output codes.

Every language has a codeword. For each bit of the codewords, a binary
classifier tells the languages with that bit from those without it: the summed
log-ratios of a text's letter n-grams between the two groups. The text gets the
language whose codeword fits all these answers at the smallest total loss, so a
few wrong answers do no harm.

The classifiers are learned from counts of hashed n-grams per language, gathered
from all training texts in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcluster.llm.common import text_of

#: Buckets of the n-gram counts: the model holds so many numbers for each bit.
BUCKETS = 1 << 13
#: Longest n-grams, in letters.
LONGEST = 3
#: What a text without letters is taken for.
UNDETERMINED = "und"
#: Texts under this score are flagged as ambiguous.
CLEAR_SCORE = 0.9
_SMOOTHING = 0.1
_STRETCH = 1 << 20
_GROUP = 128
_MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(1)
def _letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _buckets(pieces: list[str], owners: list[int], buckets: int) -> np.ndarray:
    """``owner * buckets + bucket`` for all n-grams of letters within words, whose ends count as a letter."""
    pieces = [piece.lower() for piece in pieces]
    codes = np.frombuffer((" " + " ".join(pieces) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.array([0, *owners]), [1, *(len(piece) + 1 for piece in pieces)])
    letter = _letters()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[0] = True
    codes, owner = np.where(letter, codes, 0)[kept].astype(np.uint64), owner[kept]
    found = []
    mixed = np.zeros(len(codes), np.uint64)
    for n in range(1, LONGEST + 1):
        mixed = (mixed[: len(codes) - n + 1] + codes[n - 1 :] + np.uint64(n)) * _MIX
        mixed ^= mixed >> np.uint64(31)
        inside = codes > 0 if n == 1 else np.ones(len(mixed), bool)
        for i in range(1, n - 1):
            inside &= codes[i : len(codes) - n + 1 + i] > 0
        found.append(owner[n - 1 :][inside] * buckets + (mixed[inside] % np.uint64(buckets)).astype(np.int64))
    return np.concatenate(found)


def gram_counts(texts: list[str], owners: Sequence[int], n_owners: int, buckets: int = BUCKETS) -> np.ndarray:
    """Hashed n-gram counts of the texts of each owner, one row per owner. Long texts are read in stretches."""
    counts = np.zeros(n_owners * buckets)
    pieces: list[str] = []
    whose: list[int] = []
    held = 0
    for owner, text in zip(owners, texts):
        for start in range(0, len(text), _STRETCH):
            pieces.append(text[start : start + _STRETCH])
            whose.append(owner)
            held += len(pieces[-1])
            if held >= _STRETCH:
                counts += np.bincount(_buckets(pieces, whose, buckets), minlength=len(counts))
                pieces, whose, held = [], [], 0
    if pieces:
        counts += np.bincount(_buckets(pieces, whose, buckets), minlength=len(counts))
    return counts.reshape(n_owners, buckets)


def codewords(n: int) -> np.ndarray:
    """A row of bits, 1 or -1, for each of ``n`` languages.

    Up to four languages get every way to split them into two groups. More get
    rows of a Hadamard matrix, any two of which differ in half of their bits.
    """
    if n <= 4:
        splits = np.arange(1, 1 << max(n - 1, 0))
        return np.where(splits >> np.arange(n)[:, None] & 1, 1, -1)
    size = 1 << (n - 1).bit_length()
    return 1 - 2 * (np.bitwise_count(np.arange(n)[:, None] & np.arange(1, size)).astype(int) & 1)


@dataclass
class LanguageModel:
    """The languages, their codewords, and each bit's weights per bucket."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def judge(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of counts, the number of its language and a score from 0 to 1.

        The score is what a softmax over the codewords' losses gives the
        language, with losses taken per bit in which two codewords differ.
        """
        if len(self.languages) < 2:
            return np.zeros(len(counts), int), np.ones(len(counts))
        margins = counts @ self.weights
        losses = np.stack([np.logaddexp(0, -margins * code).sum(axis=1) for code in self.codes], axis=1)
        losses -= losses.min(axis=1, keepdims=True)
        apart = (self.codes.shape[1] + 1) / 2
        return losses.argmin(axis=1), 1 / np.exp(-losses / apart).sum(axis=1)


def learn_languages(docs: DataFrame, buckets: int = BUCKETS) -> LanguageModel:
    """Learn the languages in ``lang`` from all texts that have one.

    Rows without a language or without letters teach nothing. The driver gets
    one number per language and bucket, whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            named = batch["lang"].dictionary_encode()
            languages = named.dictionary.to_pylist()
            counts = gram_counts(batch["text"].to_pylist(), named.indices.to_pylist(), len(languages), buckets)
            for language, found in zip(languages, counts):
                totals[language] = totals.get(language, 0) + found
        for language, found in totals.items():
            at = np.flatnonzero(found)
            columns = [pa.array([language] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(found[at].astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

    texts = docs.where("lang IS NOT NULL").select(F.col("lang").cast("string").alias("lang"), text_of().alias("text"))
    grams = texts.mapInArrow(count, "lang string, bucket int, n long")
    rows = grams.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    place = {language: i for i, language in enumerate(languages)}
    counts = np.full((len(languages), buckets), _SMOOTHING)
    counts[[place[x] for x in rows["lang"].to_pylist()], rows["bucket"].to_numpy()] += rows["n"].to_numpy()
    shares = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    sides = [np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0)) for bit in codes.T]
    # Every letter is in one n-gram of each length, so their ratios say the same thing several times.
    return LanguageModel(languages, codes, np.array(sides).reshape(-1, buckets).T / LONGEST)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every text: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Only the text is looked at, all of it. A text that is null or has no letter
    is ``und`` with score 0, and so is every text if the model knows no
    language. Ties go to the first language by name. Repeated rows are judged
    alike; ids may be null. An empty table gives an empty result; other columns
    are ignored.
    """
    buckets = len(model.weights)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _GROUP):
                part = batch.slice(start, _GROUP)
                counts = gram_counts(part["text"].to_pylist(), range(len(part)), len(part), buckets)
                which, scores = model.judge(counts)
                known = counts.any(axis=1) & bool(model.languages)
                names = [model.languages[i] if ok else UNDETERMINED for i, ok in zip(which, known)]
                scores = np.where(known, scores, 0.0)
                columns = [part["doc_id"], pa.array(names, pa.string()), pa.array(scores), pa.array(scores < CLEAR_SCORE)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "ambiguous"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", text_of().alias("text"))
    return rows.mapInArrow(judge, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def language_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents, learned from three quarters of those that name theirs.

    The other quarter, chosen by a checksum of the id, is held out to measure
    how often the prediction is right.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
