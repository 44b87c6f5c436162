"""Bounded, newest-first buffers kept as array columns.

A mart row carries the last ``cap`` values of a series, newest first, so that
the next session needs only the previous session's row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def newest_first(value: Column | str, window, cap: int) -> Column:
    """Newest-first array of the last ``cap`` values over an ordered window,
    NULL values kept as elements (``collect_list`` alone would drop them)."""
    frame = window.rowsBetween(-(cap - 1), 0)
    collected = F.collect_list(F.struct(_as_col(value).alias("v"))).over(frame)
    return F.transform(F.reverse(collected), lambda s: s["v"])


def prepend_trim(value: Column | str, previous: Column | str, cap: int) -> Column:
    """Prepend today's value to yesterday's buffer and keep ``cap`` elements.

    A missing previous buffer counts as empty.
    """
    prev = F.coalesce(_as_col(previous), F.array().cast("array<double>"))
    return F.slice(F.concat(F.array(_as_col(value).cast("double")), prev), 1, cap)


def head_mean(buffer: Column | str, n: int) -> Column:
    """Mean of the ``n`` newest elements; NULL when the buffer is shorter than
    ``n`` or one of those elements is NULL."""
    buf = _as_col(buffer)
    total = F.aggregate(F.slice(buf, 1, n), F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(buf) >= n, total / F.lit(float(n)))


def head_squared_deviations(buffer: Column | str, n: int) -> Column:
    """Sum of squared deviations of the ``n`` newest elements from their own
    mean; NULL under the same conditions as :func:`head_mean`."""
    buf = _as_col(buffer)
    mean = head_mean(buf, n)
    ssd = F.aggregate(
        F.slice(buf, 1, n), F.lit(0.0), lambda acc, x: acc + F.pow(x - mean, F.lit(2.0))
    )
    return F.when(F.size(buf) >= n, ssd)
