"""Point sets: building them, previewing them and checking them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcluster.functions.numbers import is_finite

OK = "ok"
MISSING = "missing"
NON_FINITE = "non_finite"


def as_points(df: DataFrame, x: str, y: str, id_col: str | None = None) -> DataFrame:
    """A point set ``([point_id,] x, y)`` from two numeric columns of any table.

    Every row is kept as it is, repeated rows, nulls, NaN and infinities
    included; the result is a bag.
    """
    cols = [F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")]
    if id_col is not None:
        cols.insert(0, F.col(id_col).cast("bigint").alias("point_id"))
    return df.select(*cols)


def preview_points(points: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """At most ``n`` rows: the first ``n`` in ``order_by`` order, else any ``n``.

    With an order this is a top-n (``TakeOrderedAndProject``): every partition
    keeps its own first n, so only n rows per partition reach the final merge.
    An empty input gives an empty table.
    """
    if order_by:
        return points.orderBy(*order_by).limit(n)
    return points.limit(n)


def coordinate_status(x: str = "x", y: str = "y"):
    """'missing' if x or y is null, else 'non_finite' for NaN or an infinity, else 'ok'."""
    return (
        F.when(F.col(x).isNull() | F.col(y).isNull(), F.lit(MISSING))
        .when(~(is_finite(F.col(x)) & is_finite(F.col(y))), F.lit(NON_FINITE))
        .otherwise(F.lit(OK))
    )
