"""Exact token counts of texts, without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word; one pass over
the word's ends carries the best segmentation and gives its length. Words are
counted once for each worker.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pointcluster.llm.common import text_of
from pointcluster.llm.piece_model import load_model

MODEL = "piece_bpe_32k.model"


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``n_tokens``: how many pieces the SentencePiece model cuts each text into.

    The counts are those of the model's own library. Null and empty texts have
    none. Every row is counted by itself, ids may repeat or be null. An empty
    table gives an empty result. The model file has to be at the same path on
    every machine.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(model_path)
        for batch in batches:
            counts = [model.count(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_of().alias("text")).mapInArrow(count, f"doc_id {kind}, n_tokens long")


def token_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
