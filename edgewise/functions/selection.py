"""Exact order statistics without sorting or collecting the whole column.

:func:`kth_smallest` cuts the column's range into intervals, counts the values
in each, and goes on with the interval that holds the wanted rank.  A pass is
one distributed count that returns at most some ``FAN_OUT`` rows, and the
number of passes depends on the range alone, not on how many values there are.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_OUT = 4096


def kth_smallest(df: DataFrame, column: str, k: int) -> int:
    """The ``k``-th smallest (1-based) non-null value of an integer column.

    Duplicates count separately, as in SQL's ``percentile_disc``.
    """
    x = F.col(column)
    lo, hi, n = df.agg(F.min(x), F.max(x), F.count(x)).first()
    if not 1 <= k <= n:
        raise ValueError(f"k={k} is outside 1..{n}")
    while lo < hi:
        width = (hi - lo) // FAN_OUT + 1
        start = x - F.pmod(x, F.lit(width))
        counts = (df.where(x.between(F.lit(lo), F.lit(hi))).groupBy(start.alias("start")).count()
                  .orderBy("start").collect())
        for start, count in counts:
            if k <= count:
                break
            k -= count
        lo, hi = max(lo, start), min(hi, start + width - 1)
    return lo


def discrete_quantile(df: DataFrame, column: str, fraction: float) -> int | None:
    """The smallest value ``c`` with at least ``fraction`` of rows ``<= c``.

    Returns None on an empty column.  Only the one column is kept (persisted)
    while the passes run, and it is released before returning.
    """
    values = (df.select(column).where(F.col(column).isNotNull())
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        n = values.count()
        if n == 0:
            return None
        return kth_smallest(values, column, max(1, math.ceil(fraction * n - 1e-9)))
    finally:
        values.unpersist()
