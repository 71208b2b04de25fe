"""Line rules of the CSV and (x,y) readers, and the (x,y) writer's number format."""

from __future__ import annotations

import math
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointcluster.functions.text import _java_text, java_texts

# Labelled CSV lines made up for the test, with the result each must give (None: dropped).
CSV_CASES = [
    ("x,y,label", None),
    ("1.0,2.0,a", (1.0, 2.0)),
    (" 3 , 4 ,b", (3.0, 4.0)),
    ("1e3,-.5,c", (1000.0, -0.5)),
    ("5,6,d,,", (5.0, 6.0)),
    ("7,8, ", (7.0, 8.0)),
    ("1d,2f,e", (1.0, 2.0)),
    ("1.0,2.0,a", (1.0, 2.0)),
    ("1,2,", None),
    ("1,2", None),
    ("1,2,a,b", None),
    ('1,2,"a,b"', None),
    ('"1","2",a', None),
    ("1,oops,a", None),
    (",2,a", None),
    ("inf,2,a", None),
    ("", None),
    ("NaN,2,a", (math.nan, 2.0)),
    ("0x1.8p4,+2,a", (24.0, 2.0)),
    ("1_000,2,a", None),
    ("１,2,a", None),
    ("1,2,a\r", (1.0, 2.0)),
    ("\t-Infinity ,1.,a", (-math.inf, 1.0)),
    ("nan,1,a", None),
]

# (x,y) lines made up for the test, and their results: a point, "origin" for (0, 0), or "bad".
TUPLE_CASES = [
    ("(1.0,2.0)", (1.0, 2.0)),
    ("( 3 , 4 )", (3.0, 4.0)),
    ("5,6", (5.0, 6.0)),
    ("(7,8", (7.0, 8.0)),
    ("(1,2,)", (1.0, 2.0)),
    ("(1.0E7,1.0E-4)", (1e7, 1e-4)),
    ("(1,2,3)", "origin"),
    ("(1,)", "origin"),
    ("(,)", "origin"),
    ("junk", "origin"),
    ("", "origin"),
    ("()", "origin"),
    ("(a,b)", "bad"),
    ("(,2)", "bad"),
    (" (1,2)", "bad"),
    ("(1,2) ", "bad"),
    ("((1,2))", "bad"),
    ("(+1d,NaN)", (1.0, math.nan)),
]


def _same(a, b):
    return (math.isnan(a) and math.isnan(b)) or a == b


@pytest.mark.parametrize(
    "value,text",
    [
        (1.0, "1.0"),
        (12.5, "12.5"),
        (3.0, "3.0"),
        (-0.0, "-0.0"),
        (0.0, "0.0"),
        (1e7, "1.0E7"),
        (1e-4, "1.0E-4"),
        (0.001, "0.001"),
        (9999999.999, "9999999.999"),
        (2.5e-4, "2.5E-4"),
        (1.25473e7, "1.25473E7"),
        (8.339e-4, "8.339E-4"),
        (1e23, "1.0E23"),
        (123456789.0, "1.23456789E8"),
        (100.0, "100.0"),
        (math.nan, "NaN"),
        (math.inf, "Infinity"),
        (-math.inf, "-Infinity"),
    ],
)
def test_java_number_text(value, text):
    assert _java_text(value) == text


def test_java_number_text_reads_back_exactly():
    rng = random.Random(7)
    for _ in range(20000):
        v = struct.unpack("<d", rng.getrandbits(64).to_bytes(8, "little"))[0]
        if math.isnan(v):
            continue
        assert float(_java_text(v).replace("E", "e")) == v


def test_label_normalization(spark):
    from pointcluster.functions.labels import normalize_label

    # Made-up labels: blanks, tabs, case, composed and decomposed accents.
    cases = [
        ("  Forêt\t", "forêt"),
        ("forêt", "forêt"),
        ("RIDGE", "ridge"),
        ("ridge\t", "ridge"),
        ("", None),
        ("\t \r", None),
        (None, None),
        ("n/a", "n/a"),
        ("Ünknown ", "ünknown"),
    ]
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, label string")
    got = {r.i: r.n for r in df.select("i", normalize_label(F.col("label")).alias("n")).collect()}
    assert [got[i] for i in range(len(cases))] == [w for _, w in cases]
    assert got[0] != got[1]


def _random_token(rng):
    """A random JVM double literal and the value it denotes."""
    sign = rng.choice(["", "+", "-"])
    kind = rng.random()
    if kind < 0.05:
        word = rng.choice(["NaN", "Infinity"])
        return sign + word, float(("-" if sign == "-" else "") + ("nan" if word == "NaN" else "inf"))
    suffix = rng.choice(["", "", "d", "D", "f", "F"])
    if kind < 0.2:
        whole = "".join(rng.choice("0123456789abcdefABCDEF") for _ in range(rng.randint(0, 5)))
        frac = "".join(rng.choice("0123456789abcdef") for _ in range(rng.randint(0, 5)))
        if not whole and not frac:
            whole = "1"
        mant = whole + ("." + frac if frac or rng.random() < 0.5 else "")
        exp = rng.randint(-30, 30)
        text = f"{sign}0{rng.choice('xX')}{mant}{rng.choice('pP')}{exp}"
        return text + suffix, float.fromhex(f"{sign}0x{mant or '0'}p{exp}")
    whole = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 12)))
    frac = "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 12)))
    if not whole and not frac:
        whole = "0"
    mant = whole + ("." + frac if frac or (whole and rng.random() < 0.3) else "")
    exp = f"{rng.choice('eE')}{rng.choice(['', '+', '-'])}{rng.randint(0, 330)}" if rng.random() < 0.4 else ""
    text = sign + mant + exp
    return text + suffix, float(text)


def test_numbers_parse_to_the_nearest_double(spark):
    from pointcluster.functions.numbers import java_double

    rng = random.Random(1234)
    # Made-up tokens in the JVM literal grammar, some with blanks around them.
    cases = [_random_token(rng) for _ in range(3000)]
    padded = [(rng.choice(["", " ", "\t", "\x00"]) + t + rng.choice(["", " ", "\r"]), v) for t, v in cases]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(padded)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", java_double(F.col("t")).alias("v")).collect()}
    for i, (t, want) in enumerate(padded):
        assert got[i] is not None, t
        assert (math.isnan(got[i]) and math.isnan(want)) or got[i] == want, (t, got[i], want)


@pytest.mark.parametrize(
    "token",
    ["inf", "-inf", "nan", "NAN", "infinity", "INFINITY", "1_000", "１２", "1e", "e5", ".", "+", "-", "0x1.8",
     "0x", "1.2.3", "--1", "+-1", "1d5", "1 2", "1,5", "0x1p", "NaNd", "Infinityf", "1ee5", "0b101", "", " ", "1e+"],
)
def test_near_miss_tokens_are_not_numbers(spark, token):
    from pointcluster.functions.numbers import java_double

    df = spark.createDataFrame([(token,)], "t string")
    assert df.select(java_double(F.col("t")).alias("v")).collect()[0].v is None


def test_batches_of_numbers_print_like_single_ones():
    rng = np.random.default_rng(7)
    values = np.concatenate([
        rng.uniform(-1000, 1000, 2000),
        np.round(rng.uniform(-1000, 1000, 2000), 2),
        rng.integers(-10**8, 10**8, 500).astype(float),
        10.0 ** rng.uniform(-320, 308, 500),
        [0.0, -0.0, 1e-3, 9.999e-4, 1e7, 9999999.0, 9999999.999, np.nan, np.inf, -np.inf, 5e-324],
    ])
    assert java_texts(values).to_pylist() == [_java_text(float(v)) for v in values]
