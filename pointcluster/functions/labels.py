"""Device label cleaning."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pointcluster.functions.numbers import trim_blanks


def normalize_label(col: Column) -> Column:
    """Trim characters up to U+0020 and lower-case by Unicode rules.

    Composed and decomposed forms stay different. Null, and text that is empty
    after trimming, give null, so a null result means "unlabeled".
    """
    t = F.lower(trim_blanks(col))
    return F.when(F.length(t) > 0, t)


@F.arrow_udf(StringType())
def composed(text: pa.Array) -> pa.Array:
    """Text with letters and their accents composed (NFC), for which Spark has no function."""
    said = text.dictionary_encode()
    return pa.array([unicodedata.normalize("NFC", t) for t in said.dictionary.to_pylist()], pa.string()).take(said.indices)
