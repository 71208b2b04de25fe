"""Deduplication against brute force over the same rows."""

import hashlib
import tracemalloc
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from pointcluster.llm import near_dup
from pointcluster.llm.exact_dedup import drop_copies, mark_copies
from pointcluster.llm.line_dedup import drop_shared_lines
from pointcluster.llm.near_dup import drop_near_duplicates, near_duplicates
from pointcluster.llm.repeats import drop_repeats, repeated_strings


def test_exact_copies(odd_docs, texts):
    got = {r.doc_id: r for r in mark_copies(odd_docs).collect()}
    for i, text in texts.items():
        same = [j for j, other in texts.items() if other == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(same), len(same), i == max(same))
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    left = drop_copies(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == len(set(texts.values()))


def test_clashing_identifiers_are_replaced(odd_docs, texts):
    def weak(chunk, seed):  # every chunk of one length has the same first identifier
        return F.char_length(chunk).cast("long") if seed == 0 else F.xxhash64(chunk)

    docs = odd_docs.unionByName(odd_docs.where("doc_id = 7").selectExpr("99 AS doc_id", "'Two One' AS text", "* EXCEPT (doc_id, text)"))
    got = {r.doc_id: r.keep_id for r in mark_copies(docs, identify=weak).collect()}
    assert got[99] == 99 and got[7] == 7


def _linked(texts, words, percent):
    sets = {}
    for i, text in texts.items():
        parts = text.encode().lower().split()
        sets[i] = {tuple(parts[j : j + words]) for j in range(max(1, len(parts) - words + 1))} if parts else set()
    group = {i: i for i in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_near_duplicates(odd_docs, texts):
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(odd_docs, words=4).collect()}
    assert got == _linked(texts, 4, 80)
    assert drop_near_duplicates(odd_docs).columns == odd_docs.columns


def test_a_large_group_of_near_duplicates(spark):
    """Sixty texts that each change other words of one base: more than a band compares in full."""
    words = [f"w{i}" for i in range(200)]
    texts = {0: " ".join(words)}
    for i in range(1, 60):
        texts[i] = " ".join(f"new{i}" if j % 59 == i - 1 and j < 59 * (1 + i % 4) else w for j, w in enumerate(words))
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), words=4)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == _linked(texts, 4, 80)


def test_documents_a_little_too_far_apart_are_not_compared_in_full(spark, monkeypatch):
    compared = []

    def stored(df, name, write=near_dup.stored):
        table = write(df, name)
        if name == "likely-pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(near_dup, "stored", stored)
    base = [f"w{i}" for i in range(150)]
    # Each changes three words of its own, so any two have 123 of 171 shingles in common.
    texts = [(i, " ".join(f"own{i}" if j % 50 == 4 * i else w for j, w in enumerate(base))) for i in range(12)]
    got = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words=4).collect()
    assert all(r.kept for r in got)
    assert compared and not any(compared)


def test_pairs_within_a_template(spark):
    """Texts of one template are 77% alike, too few to link; every second has a partner that it shares 80% with."""
    template = " ".join(f"t{i}" for i in range(264))
    texts = {}
    for i in range(1200):
        own = [f"p{i // 2}x{j}" if i < 600 and j < 6 else f"o{i}x{j}" for j in range(39)]
        texts[i] = f"{template} {' '.join(own)}"
    assert [v[1] for v in _linked({i: texts[i] for i in (0, 1, 2, 3, 600, 601)}, 4, 80).values()] == [0, 0, 2, 2, 600, 601]
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), words=4)
    assert {r.doc_id: r.component_id for r in got.collect()} == {i: i - i % 2 if i < 600 else i for i in texts}


def test_templates_within_a_template(spark):
    """Six variants of a template, each with many texts: what the smallest text lacks is itself held by many."""
    template = " ".join(f"t{i}" for i in range(200))
    texts = {}
    for i in range(240):
        variant = " ".join(f"v{i % 6}x{j}" for j in range(30))
        own = " ".join(f"p{i // 12 if i % 12 in (0, 6) else -i}x{j}" if j < 25 else f"o{i}x{j}" for j in range(45 + i % 5))
        texts[i] = f"{template} {variant} {own}"
    want = _linked(texts, 4, 80)
    assert any(not kept for _, _, kept in want.values())
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), words=4)
    assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == want


def test_shared_lines(odd_docs, texts):
    got = {r.doc_id: r for r in drop_shared_lines(odd_docs).collect()}
    for i, text in texts.items():
        lines = text.split("\n")
        left = [x for x in lines if len(x.strip()) < 40 or not 11 <= i < 16]
        assert (got[i].n_lines, got[i].n_dropped, got[i].text) == (len(lines), len(lines) - len(left), "\n".join(left))


def test_repeated_passages(odd_docs, texts):
    got = {r.doc_id: r for r in drop_repeats(odd_docs).collect()}
    first = {}
    for i, text in sorted(texts.items()):
        data = text.encode()
        gone = bytearray(len(data))
        for j in range(len(data) - 49):
            if first.setdefault(data[j : j + 50], i) < i:
                gone[j : j + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(data, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (len(data), sum(gone), kept)
        assert got[i].n_spans == sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))


def test_strings_are_matched_in_little_memory():
    data = np.random.default_rng(5).integers(97, 123, 3_000_000, dtype=np.uint8)
    data[288_000:289_000] = data[:1_000]
    at = np.flatnonzero(np.arange(len(data) - 49) % 72 < 23)  # snippets of 23 strings each
    first = {}
    want = [first.setdefault(data[i : i + 50].tobytes(), i) < i for i in at]
    tracemalloc.start()
    found = repeated_strings(data, at, at, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == want and any(want)
    assert peak < 45 * len(at)


def test_empty_tables(odd_docs):
    none = odd_docs.where("doc_id < 0")
    for found in (mark_copies(none), near_duplicates(none), drop_shared_lines(none), drop_repeats(none)):
        assert found.count() == 0
