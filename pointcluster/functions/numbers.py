"""Number tokens as the JVM's ``Double.parseDouble`` reads them.

Spark's cast from string to double already parses like the JVM (suffixes,
hexadecimal floats, NaN, Infinity), but it also accepts ``inf``, ``nan`` and
``infinity`` in any case. A token is therefore first checked against the JVM's
grammar and only then cast, so everything stays a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the JVM's String.trim removes: every code point up to U+0020.
BLANK_CHARS = "".join(chr(c) for c in range(0x21))

# The JVM floating-point literal grammar, ASCII digits only: an optional sign,
# then NaN, Infinity, a decimal with optional exponent and f/F/d/D suffix, or a
# hexadecimal float with a binary exponent.
JAVA_NUMBER = (
    r"\A[+-]?(?:NaN|Infinity"
    r"|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)\z"
)


def trim_blanks(col: Column) -> Column:
    """Remove leading and trailing characters up to U+0020, like ``String.trim``."""
    return F.btrim(col, F.lit(BLANK_CHARS))


def java_double(col: Column) -> Column:
    """The double a JVM would parse from the text, or null if it is not a number.

    NaN and the infinities are kept; the value is the nearest double.
    """
    token = trim_blanks(col)
    return F.when(token.rlike(JAVA_NUMBER), token.try_cast("double"))


def is_finite(col: Column) -> Column:
    """True for a finite double, false for NaN and the infinities, null for null."""
    return F.abs(col) < F.lit(float("inf"))
