"""Phrase mining against plain counting of all phrases."""

import random
import re
from collections import Counter

from pointcluster.llm import collocations as module
from pointcluster.llm.collocations import collocations


def _plain_version(rows, min_count, most=2000, contained_percent=100):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < min_count:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, *words[:k]], counts[lang, *words[k:]]
            cuts.append((1000 * a * total[lang] // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.append((lang, words, a, left, right, total[lang], score))
    frequent = {(lang, *words): a for lang, words, a, *_ in found}
    around = Counter()
    for (lang, *words), a in frequent.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                around[lang, *words[i : i + k]] = max(a, around[lang, *words[i : i + k]])
    kept = [f for f in found if (f[0], *f[1]) not in around or 100 * around[f[0], *f[1]] < contained_percent * f[2]]
    kept = sorted((lang, -score, -a, " ".join(words).encode(), left, right, n) for lang, words, a, left, right, n, score in kept)
    places = Counter()
    out = []
    for lang, score, a, phrase, left, right, n in kept:
        places[lang] += 1
        if places[lang] <= most:
            out.append((lang, places[lang], phrase.decode(), -a, left, right, n, -score))
    return out


def _rows():
    """Made-up texts with phrases of all lengths, in clumps and spread out."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(30)] + ["É", "日本", "x-y", "a\x00b", "ÀB"]
    phrases = [draw.choices(words, k=draw.randint(2, 7)) for _ in range(40)]
    rows = []
    for i in range(600):
        parts = [w for _ in range(draw.randint(0, 12)) for w in (draw.choice(phrases) if draw.random() < 0.5 else draw.choices(words, k=3))]
        ends = [draw.choice([" ", " ", " ", " ", "\t", "  ", ". ", "\n", ",", "\r\x0b"]) for _ in parts]
        rows.append((draw.choice(["en", "en", "de", None]), "".join(a.title() + b if draw.random() < 0.2 else a + b for a, b in zip(parts, ends))))
    rows += [("en", None), ("de", ""), ("fr", " . "), ("en", "only here twice " * 400), ("en", "Tie one. tie one, TIE ONE " * 30), ("es", "the same line. " * 50)]
    return rows


def test_equals_the_plain_version(spark):
    rows = _rows()
    docs = spark.createDataFrame([(None if i % 50 == 7 else i // 2, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string")
    docs = docs.selectExpr("*", "1 AS n", "'p' AS phrase", "2 AS bucket")
    for min_count, most, percent in ((10, 2000, 100), (15, 9, 80)):
        got = sorted(tuple(r) for r in collocations(docs, min_count, percent, most).collect())
        want = _plain_version(rows, min_count, most, percent)
        assert got == sorted(want) and len(want) > 9
    assert collocations(docs.where("false")).count() == 0


def test_phrases_the_sample_lacks(spark, monkeypatch):
    """The sample proposes nothing, so a second pass has to find all longer phrases."""
    rows = _rows()
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string")
    monkeypatch.setattr(module, "_EXPECTED", 1e-6)
    passes = []
    counted = module._counts
    monkeypatch.setattr(module, "_counts", lambda *args: passes.append(1) or counted(*args))
    assert sorted(tuple(r) for r in collocations(docs, 20).collect()) == sorted(_plain_version(rows, 20))
    assert len(passes) == 2


def test_clashing_word_numbers_are_replaced(spark):
    def few_at_first(seed):
        return 2 if seed == 0 else 64

    rows = [("en", "one two six. ten two six. one two ten")] * 5
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, lang string, text string")
    assert sorted(tuple(r) for r in collocations(docs, 5, id_bits=few_at_first).collect()) == sorted(_plain_version(rows, 5))


def test_rare_phrases_are_not_counted(spark, monkeypatch):
    """Made-up texts that each stand there five times: only the phrase in all of them is worth counting."""
    draw = random.Random(3)
    texts = [" ".join(draw.choices([f"w{i}" for i in range(50)], k=40)) + ". ever the same" for _ in range(100)]
    docs = spark.createDataFrame([(i, "en", text) for i, text in enumerate(texts * 5)], "doc_id long, lang string, text string")
    counted = []
    counts = module._counts
    monkeypatch.setattr(module, "_counts", lambda *args: counted.append(counts(*args)) or counted[-1])
    assert [r["phrase"] for r in collocations(docs, 100).collect()] == ["ever the same"]
    assert sum(rows.where("octet_length(phrase) > 8").count() for rows in counted) < 20
