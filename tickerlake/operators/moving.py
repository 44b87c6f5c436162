"""Moving averages, close buffers and rolling ranges.

All operators here are ordered window functions partitioned by ticker. A
ticker's partition holds at most one row per session, so its size is
bounded by the calendar span, not by the data volume; the work spreads over
tickers.

Means over a fixed number of sessions are computed from running sums of
exact integer cents: ``sum[i] - sum[i - n]`` is exact, costs O(1) a row
whatever ``n`` is (a sliding frame would re-add ``n`` values for every row),
and gives the same double as any engine that divides the same integer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.arrays import newest_first
from tickerlake.functions.numeric import cents, round_half_up

#: Session windows of the simple moving-average mart.
SMA_WINDOWS = (5, 20, 50, 100, 200)
#: Length of the newest-first close buffer carried by the SMA mart.
SMA_BUFFER = 200


def _running(col: Column, order: Window) -> Column:
    return F.sum(col).over(order.rowsBetween(Window.unboundedPreceding, 0))


def _trailing(running: str, n: int, order: Window) -> Column:
    """Value of a running total over the last ``n`` rows (all rows when fewer)."""
    return F.col(running) - F.lag(running, n, 0).over(order)


def sma(
    grid: DataFrame, windows: Sequence[int] = SMA_WINDOWS, buffer: int | None = SMA_BUFFER, keep: bool = False
) -> DataFrame:
    """The simple moving-average mart over the session grid.

    ``cumulative_n_day_ma`` is the mean of the last ``n`` session closes,
    NULL unless all ``n`` sessions exist for the ticker and have a close.
    ``cumulative_<buffer>_day_close_price`` is the newest-first buffer of
    closes with NULLs kept, the state the daily step carries forward.
    """
    w = Window.partitionBy("ticker").orderBy("idx")
    buffers = [newest_first("c", w, buffer).alias(f"cumulative_{buffer}_day_close_price")] if buffer else []
    with_runs = grid.select(
        *grid.columns,
        _running(F.coalesce(F.col("c_cents"), F.lit(0)), w).alias("__s"),
        _running(F.col("c_cents").isNotNull().cast("long"), w).alias("__n"),
        *buffers,
    )
    means = []
    for n in windows:
        count = _trailing("__n", n, w)
        total = _trailing("__s", n, w)
        means.append(F.when(count == n, total / F.lit(100.0 * n)).alias(f"cumulative_{n}_day_ma"))
    buffer_cols = [f"cumulative_{buffer}_day_close_price"] if buffer else []
    if keep:
        return with_runs.select(*grid.columns, *buffer_cols, *means)
    return with_runs.select("ticker", *buffer_cols, *means, "date")


def sma_backfill(bars: DataFrame, windows: Sequence[int] = SMA_WINDOWS) -> DataFrame:
    """Backfill means over each ticker's last ``n`` bars (not sessions).

    Partial windows near the start are averaged over the bars available;
    NULL closes are skipped, and the mean is NULL only when every close in
    the window is NULL.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    c = round_half_up("close", 2)
    base = bars.select(
        "ticker", "date",
        _running(F.coalesce(cents(c), F.lit(0)), w).alias("__s"),
        _running(c.isNotNull().cast("long"), w).alias("__n"),
    )
    means = []
    for n in windows:
        count = _trailing("__n", n, w)
        means.append(
            F.when(count > 0, _trailing("__s", n, w) / (count * F.lit(100.0))).alias(f"cumulative_{n}_day_ma")
        )
    return base.select("ticker", "date", *means)


def close_history(bars: DataFrame, cap: int = SMA_BUFFER) -> DataFrame:
    """For each bar, the newest-first array of the ticker's last ``cap``
    rounded closes over bars (no session grid), NULL closes kept."""
    w = Window.partitionBy("ticker").orderBy("date")
    c = round_half_up("close", 2)
    return bars.select(
        "ticker", "date", newest_first(c, w, cap).alias(f"cumulative_{cap}_day_close_price")
    )


def volume_moving_average(grid: DataFrame, n: int = 20) -> DataFrame:
    """Mean volume over the last ``n`` sessions, NULL unless all ``n``
    sessions exist and have a volume (the SMA's full-window rule)."""
    frame = Window.partitionBy("ticker").orderBy("idx").rowsBetween(-(n - 1), 0)
    return grid.select(
        "ticker", "date",
        F.when(F.count("volume").over(frame) == n, F.avg("volume").over(frame)).alias("volume_ma"),
    )


def bollinger_bands(bars: DataFrame, n: int = 20, width: float = 2.0) -> DataFrame:
    """Bollinger bands over the last ``n`` bars with a close: the mean plus
    and minus ``width`` population standard deviations.

    Both are taken over each window of whole cents in floating point, so
    closes of any size fit.
    """
    kept = bars.select("ticker", "date", cents(round_half_up("close", 2)).alias("k")).where(
        F.col("k").isNotNull()
    )
    frame = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(n - 1), 0)
    stats = kept.select(
        "ticker", "date", F.count("k").over(frame).alias("cnt"),
        (F.avg("k").over(frame) / 100).alias("mean"), (F.stddev_pop("k").over(frame) / 100).alias("sd"),
    )
    full, middle, sd = F.col("cnt") == n, F.col("mean"), F.col("sd")
    return stats.select(
        "ticker", "date",
        F.when(full, middle).alias("middle"),
        F.when(full, middle + F.lit(width) * sd).alias("upper"),
        F.when(full, middle - F.lit(width) * sd).alias("lower"),
    )


def week52_high_low(bars: DataFrame, days: int = 364) -> DataFrame:
    """Greatest high and least low (rounded to cents) over the ticker's bars
    dated from ``date - days`` through ``date``; NULLs ignored."""
    frame = (
        Window.partitionBy("ticker").orderBy(F.unix_date("date")).rangeBetween(-days, 0)
    )
    return bars.select(
        "ticker", "date",
        F.max(round_half_up("high", 2)).over(frame).alias("high_52w"),
        F.min(round_half_up("low", 2)).over(frame).alias("low_52w"),
    )
