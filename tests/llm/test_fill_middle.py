"""Fill-in-the-middle texts against a plain version with regular expressions."""

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pointcluster.llm.fill_middle import Marks, blank_bytes, fill_in_middle, restored_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def _plain_version(doc_id, text):
    units = UNIT.findall(text)
    drawn = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, whether, how = (int(drawn[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or whether % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if how % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_the_plain_version(spark, odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    mixed = ["", " ", "a", " a", "a ", "\t\n a b \r", "é 日本 𝄞 x", "a\x0e\x1cb \x08c", "<S", "x <P> y", "end <", "P> or\n\nM> ", "w " * 70_000]
    rows += [(100 + i, mixed[i % len(mixed)] * (1 + i // 40)) for i in range(400)]
    rows += [(None, "no id at all"), (None, "no id at all"), (100, "a repeated id"), (-5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n", "'f' AS form", "2 AS drawn")
    found = fill_in_middle(docs).withColumn("restored", restored_text(F.col("text"), F.col("form"))).collect()
    got = sorted((tuple(r) for r in found), key=repr)
    want = sorted(((i, *_plain_version(i, t or ""), t or "") for i, t in rows), key=repr)
    assert got == want and {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.where("false")).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.binary(min_size=1, max_size=99))
def test_marked_bytes(data):
    words = np.zeros(len(data) // 8 + 1, np.uint64)
    words.view(np.uint8)[: len(data)] = np.frombuffer(data, np.uint8)
    marks = Marks(blank_bytes(words))
    want = [i for i, byte in enumerate(data) if byte in b" \t\n\x0b\x0c\r"]
    assert marks.find(np.arange(1, len(want) + 1)).tolist() == want
    assert marks.count(np.arange(len(data))).tolist() == [sum(i < at for i in want) for at in range(len(data))]
