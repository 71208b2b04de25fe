"""Python workers import the package, so its folder has to be on their path before Spark starts."""

import os
from pathlib import Path

import pytest

_ROOT = str(Path(__file__).resolve().parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([_ROOT, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, empty, short, repeated and very long texts, with columns named like the operators' own."""
    base = " ".join(f"w{i}" for i in range(300))
    rows = [
        (1, base, "b"),
        (2, base, None),
        (3, base.replace("w150", "other"), "a"),
        (4, None, "a"),
        (5, "", "a"),
        (6, " \n\t ", None),
        (7, "One Two", "c"),
        (8, "one two", "c"),
        (9, "x" * 30_000, "c"),
        (10, "é日本 " * 9_000, "c"),
        (11, "A line of more than forty characters, held by many.\nown 11", "a"),
    ]
    rows += [(i, f"own {i}\n  a LINE of more than forty characters, held by many. ", "a") for i in range(12, 17)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.selectExpr("*", "'k' AS key", "1 AS size", "0 AS id", "'n' AS n", "1.5 AS score")


@pytest.fixture(scope="session")
def texts(odd_docs):
    return {r.doc_id: r.text or "" for r in odd_docs.collect()}
