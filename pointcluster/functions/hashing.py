"""Seeded, partition-independent hashes of row ids.

A row's hash is the first 13 hex digits of the lower-case md5 of
``'<seed>:<id>'``, read as a 52-bit integer. Ordering by it draws a uniform,
repeatable sample that does not depend on partitioning or row order, and the
same value can be recomputed by any engine with md5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 52
HASH_RANGE = 1 << HASH_BITS


def seeded_hash(seed: int | str, id_col: Column | str) -> Column:
    """52-bit integer hash of ``'<seed>:<id>'`` (BIGINT)."""
    idc = F.col(id_col) if isinstance(id_col, str) else id_col
    text = F.concat(F.lit(f"{seed}:"), idc.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint")


def hash_fraction_filter(seed: int | str, id_col: Column | str, fraction: float) -> Column:
    """True for rows whose hash is below ``fraction * 2^52``.

    A larger fraction selects a superset, and the choice of a row never
    depends on other rows.
    """
    return seeded_hash(seed, id_col) < F.lit(fraction * HASH_RANGE)
