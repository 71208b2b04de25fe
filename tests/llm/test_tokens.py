"""Tokenizers against their own libraries, and round trips."""

import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pointcluster.llm import token_files
from pointcluster.llm.rans import decode_block, encode_block, frequency_table

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def test_token_files(spark, odd_docs, texts, scratch):
    path = os.path.join(FOLDER, token_files.TOKENIZER)
    token_files.write_token_files(odd_docs, path, f"{scratch}/files")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: list(np.frombuffer(r.ids, np.uint32)) for r in token_files.read_token_files(spark, f"{scratch}/files").collect()}
    assert got == {i: [*library.encode(t, add_special_tokens=False).ids, 2] for i, t in texts.items()}
    start = 0
    for row in sorted(token_files.token_offsets(spark, f"{scratch}/files").collect()):
        assert (row.start, row.n_tokens) == (start, len(got[row.doc_id]))
        start += row.n_tokens


def test_every_row_of_a_repeated_id_is_a_document(spark, scratch):
    # Made-up texts, long enough for blocks of their own, and one with the string of a special token.
    long = "some words and 123 numbers, it's 'twas! " * 30_000
    rows = [(7, long), (7, long), (7, "a <|endoftext|> b"), (None, long), (None, long + "x"), (None, None), (9, "end")]
    path = os.path.join(FOLDER, token_files.TOKENIZER)
    for i, special_tokens in enumerate((True, False)):
        files = f"{scratch}/files{i}"
        token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, files, special_tokens=special_tokens)
        library = Tokenizer.from_file(path)
        library.encode_special_tokens = not special_tokens
        want = [(doc_id, np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], np.uint32).tobytes()) for doc_id, text in rows]
        found = token_files.read_token_files(spark, files).collect()
        assert sorted((str(r.doc_id), bytes(r.ids)) for r in found) == sorted((str(i), ids) for i, ids in want)
        places = sorted((r.start, r.n_tokens, r.doc_id) for r in token_files.token_offsets(spark, files).collect())
        assert len(places) == len(rows) and [r[0] for r in places] == [sum(p[1] for p in places[:j]) for j in range(len(rows))]
        assert [r[2] for r in places] == [None, None, None, 7, 7, 7, 9]


@pytest.mark.parametrize("n", [1, 1023, 1024, 5000])
def test_rans_round_trip(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(0, 50_000).astype(np.uint32)
    table = frequency_table(ids)
    assert np.array_equal(decode_block(n, *encode_block(ids, *table), *table), ids)
