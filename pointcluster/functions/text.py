"""Line splitting and ``(x,y)`` text, with the JVM's string rules.

``String.split(",")`` on the JVM drops trailing empty fields and Spark's
``split`` keeps them, so trailing commas are removed first. Parentheses are
stripped once each, before any trimming, as the staged-text reader does.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def split_fields(col: Column) -> Column:
    """Split at every comma, without quoting, dropping trailing empty fields."""
    return F.split(F.rtrim(col, F.lit(",")), ",", -1)


def strip_parens(col: Column) -> Column:
    """Remove one leading ``(`` and then one trailing ``)``, if present."""
    opened = F.when(col.startswith("("), col.substr(F.lit(2), F.length(col))).otherwise(col)
    return F.when(opened.endswith(")"), opened.substr(F.lit(1), F.length(opened) - 1)).otherwise(opened)


def field(fields: Column, i: int) -> Column:
    """The i-th field (0-based) of a split line, or null when it is missing."""
    return F.get(fields, i)


def _java_text(v: float) -> str:
    """One double as ``Double.toString`` prints it, with shortest round-trip digits.

    Plain notation for zero and 0.001 <= |v| < 10^7, else ``d.dddE<exp>``; at
    least one digit after the point; NaN, Infinity and -Infinity as such.
    """
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0.0:
        return "-0.0" if math.copysign(1.0, v) < 0 else "0.0"
    sign = "-" if v < 0 else ""
    # repr gives the shortest digits that read back to the same double.
    mantissa, _, exp_text = repr(abs(v)).partition("e")
    int_part, _, frac_part = mantissa.partition(".")
    digits = (int_part + frac_part).lstrip("0")
    # Decimal exponent of the first significant digit.
    lead_zeros = len(int_part + frac_part) - len((int_part + frac_part).lstrip("0"))
    exp10 = (int(exp_text) if exp_text else 0) + len(int_part) - 1 - lead_zeros
    digits = digits.rstrip("0") or "0"
    a = abs(v)
    if 1e-3 <= a < 1e7:
        if exp10 >= 0:
            whole = digits[: exp10 + 1].ljust(exp10 + 1, "0")
            frac = digits[exp10 + 1:] or "0"
        else:
            whole = "0"
            frac = "0" * (-exp10 - 1) + digits
        return f"{sign}{whole}.{frac}"
    frac = digits[1:] or "0"
    return f"{sign}{digits[0]}.{frac}E{exp10}"


def java_texts(values: np.ndarray) -> pa.Array:
    """Format doubles as :func:`_java_text` does.

    Arrow's own cast gives the same digits in plain notation, but for the
    ``.0`` of whole numbers; only values outside that range are formatted one by one.
    """
    texts = pa.array(values).cast(pa.string())
    texts = pc.if_else(pa.array(values == np.trunc(values)), pc.binary_join_element_wise(texts, "0", "."), texts)
    size = np.abs(values)
    others = ~((size == 0) | ((size >= 1e-3) & (size < 1e7)))
    if others.any():
        texts = pc.replace_with_mask(texts, others, pa.array([_java_text(float(v)) for v in values[others]], pa.string()))
    return texts


@pandas_udf(StringType())
def _tuple_text_udf(x: pd.Series, y: pd.Series) -> pd.Series:
    both = pc.binary_join_element_wise(java_texts(x.to_numpy("float64")), java_texts(y.to_numpy("float64")), ",")
    return pc.binary_join_element_wise("(", both, ")", "").to_pandas()


def tuple_text(x: Column, y: Column) -> Column:
    """The ``(x,y)`` line for a point, with no blanks (null if x or y is null).

    Digits are the shortest that read back to the same double; the JVM of this
    runtime does not promise that, so the text is made in an Arrow batch UDF.
    """
    return F.when(x.isNotNull() & y.isNotNull(), _tuple_text_udf(x, y))
