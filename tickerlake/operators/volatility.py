"""Daily returns, return buffers and annualised volatility.

A return needs bars on a session and on the session before it; a missing
bar or close makes two returns NULL and restarts the return buffer. The
buffer is the run of consecutive non-NULL returns, newest first, capped at
30, exactly the state the daily step carries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


RETURN_BUFFER = 30
VOLATILITY_WINDOWS = (7, 30)
TRADING_DAYS = 252.0


def daily_returns(grid: DataFrame, keep: bool = False) -> DataFrame:
    """``(c / c_prev - 1) * 100`` per ticker and session.

    Rows: grid sessions where the ticker has a bar on the session or on the
    previous one. NULL when either bar or close is missing or the previous
    close is 0. Columns: ``ticker, date, idx, daily_return``. With ``keep``
    every grid row and column stays and ``in_returns`` marks the rows above
    (rows outside have a NULL return, so buffers built on either agree).
    """
    w = Window.partitionBy("ticker").orderBy("idx")
    prev_c = F.lag("c").over(w)
    prev_has = F.coalesce(F.lag("has_bar").over(w), F.lit(False))
    ret = (F.try_divide(F.col("c"), prev_c) - F.lit(1.0)) * F.lit(100.0)
    rows = grid.select(*grid.columns, (F.col("has_bar") | prev_has).alias("in_returns"), ret.alias("daily_return"))
    if keep:
        return rows
    return rows.where("in_returns").select("ticker", "date", "idx", "daily_return")


def return_history(returns: DataFrame, cap: int = RETURN_BUFFER) -> DataFrame:
    """Add ``cumulative_30_day_returns``: NULL on a NULL return, otherwise the
    newest-first run of consecutive returns ending here, capped at ``cap``.

    A running count of NULL returns numbers the runs; each run starts with
    its NULL row, which ``collect_list`` skips, so a ``cap``-row frame yields
    exactly ``min(cap, returns so far in the run)`` values.
    """
    order = Window.partitionBy("ticker").orderBy("idx")
    runs = returns.withColumn(
        "__run",
        F.sum(F.col("daily_return").isNull().cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)),
    )
    frame = Window.partitionBy("ticker", "__run").orderBy("idx").rowsBetween(-(cap - 1), 0)
    buf = F.reverse(F.collect_list("daily_return").over(frame))
    return runs.select(
        *returns.columns,
        F.when(F.col("daily_return").isNotNull(), buf).alias(f"cumulative_{cap}_day_returns"),
    )


def annualised_volatility(
    history: DataFrame, windows: Sequence[int] = VOLATILITY_WINDOWS, mode: str = "warehouse", keep: bool = False
) -> DataFrame:
    """Annualised volatility in percent from the return buffer.

    ``warehouse`` (the published mart) divides the squared deviations of the
    newest ``k`` returns by the buffer length (so a full 30-value buffer
    scales the 7-session figure by ``sqrt(7/30)``); ``standard`` divides by
    ``k``. NULL while the buffer holds fewer than ``k`` returns.

    Once the buffer holds ``k`` returns they are exactly the last ``k`` rows
    of the run, so their squared deviations are ``k * var_pop`` over a
    ``k``-row window frame: one window pass instead of a nested fold over
    every buffer. Columns: ``ticker, cumulative_30_day_returns,
    annualised_<k>d_volatility..., date, idx`` (all input columns with ``keep``).
    """
    if mode not in ("warehouse", "standard"):
        raise ValueError(f"unknown mode {mode!r}")
    name = f"cumulative_{RETURN_BUFFER}_day_returns"
    order = Window.partitionBy("ticker").orderBy("idx")
    runs = history.withColumn(
        "__run",
        F.sum(F.col("daily_return").isNull().cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)),
    )
    length = F.size(F.col(name))
    figures = []
    for k in windows:
        frame = Window.partitionBy("ticker", "__run").orderBy("idx").rowsBetween(-(k - 1), 0)
        ssd = F.var_pop("daily_return").over(frame) * F.lit(float(k))
        divisor = F.lit(float(k)) if mode == "standard" else length.cast("double")
        value = F.sqrt(ssd / divisor) * F.sqrt(F.lit(TRADING_DAYS))
        figures.append(F.when(F.col(name).isNotNull() & (length >= k), value).alias(f"annualised_{k}d_volatility"))
    if keep:
        return runs.select(*history.columns, *figures)
    return runs.select("ticker", name, *figures, "date", "idx")
