"""Exponential moving averages, in the warehouse's and the textbook form.

The warehouse form reproduces the published mart: the averages run over
the session grid, the weights are the decimals 0.153846/0.846154 (12) and
0.074074/0.925926 (26), and a missing close makes that average NULL from
then on. The standard form runs over traded days only with the exact
weights ``2 / (n + 1)``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.arrays import newest_first
from tickerlake.functions.numeric import cents, round_half_up
from tickerlake.operators.recurrences import exact_seed, seeded_ema, sequential_sum, to_nullable

#: Spans and (new value, previous average) weights of the published EMA mart.
MART_WEIGHTS = {12: (0.153846, 0.846154), 26: (0.074074, 0.925926)}
#: Length of the close buffer the EMA mart carries (one more than the longest span).
EMA_BUFFER = 27
#: Weight of the new value in the standard MACD signal line.
SIGNAL_WEIGHT = 0.2
SIGNAL_SPAN = 9
#: Length of the MACD buffer whose plain mean is the warehouse signal line.
MACD_SPAN = 9


def standard_weights(n: int) -> tuple[float, float]:
    a = 2.0 / (n + 1)
    return a, 1.0 - a


def _mart_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("idx")
    c = pdf["c"].to_numpy(dtype="float64", na_value=np.nan)
    k = pdf["c_cents"].to_numpy(dtype="float64", na_value=np.nan)
    out = pdf[["ticker", "cumulative_27_day_close_price", "date", "idx"]].copy()
    for n, (a, b) in MART_WEIGHTS.items():
        out[f"ema_{n}_day"] = to_nullable(seeded_ema(c, n, a, b, seed=exact_seed(k, n))).values
    return out[["ticker", "cumulative_27_day_close_price", "ema_12_day", "ema_26_day", "date", "idx"]]


def ema(grid: DataFrame) -> DataFrame:
    """The EMA mart (warehouse form) over the session grid.

    Columns: ``ticker, cumulative_27_day_close_price, ema_12_day,
    ema_26_day, date`` (plus ``idx``). The close buffer is an ordinary
    window; its output is already clustered and sorted by ticker, so the
    per-ticker recurrence in ``applyInPandas`` follows it without another
    shuffle or a join back.
    """
    w = Window.partitionBy("ticker").orderBy("idx")
    buffered = grid.select(
        "ticker", "idx", "date", "c", "c_cents",
        newest_first("c", w, EMA_BUFFER).alias("cumulative_27_day_close_price"),
    )
    return buffered.groupBy("ticker").applyInPandas(
        _mart_group,
        "ticker string, cumulative_27_day_close_price array<double>, ema_12_day double, ema_26_day double, "
        "date date, idx int",
    )


def _standard_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    c = pdf["c"].to_numpy(dtype="float64")
    k = pdf["k"].to_numpy(dtype="float64")
    out = pdf[["ticker", "date"]].copy()
    e = {}
    for n in (12, 26):
        a, b = standard_weights(n)
        e[n] = seeded_ema(c, n, a, b, seed=exact_seed(k, n))
    macd = e[12] - e[26]
    signal = np.full(len(c), np.nan)
    defined = ~np.isnan(macd)
    if defined.any():
        signal[defined] = seeded_ema(macd[defined], SIGNAL_SPAN, SIGNAL_WEIGHT, 1.0 - SIGNAL_WEIGHT)
    out["ema_12_day"] = to_nullable(e[12]).values
    out["ema_26_day"] = to_nullable(e[26]).values
    out["macd_line"] = to_nullable(macd).values
    out["signal_line"] = to_nullable(signal).values
    return out


def standard_trend(bars: DataFrame) -> DataFrame:
    """Textbook EMAs, MACD line and exponential signal line over traded days.

    Bars with a NULL close are skipped rather than breaking the series.
    Columns: ``ticker, date, ema_12_day, ema_26_day, macd_line, signal_line``.
    """
    c = round_half_up("close", 2)
    kept = bars.select("ticker", "date", c.alias("c"), cents(c).alias("k")).where(F.col("c").isNotNull())
    return kept.groupBy("ticker").applyInPandas(
        _standard_group,
        "ticker string, date date, ema_12_day double, ema_26_day double, macd_line double, signal_line double",
    )


def ema_standard(bars: DataFrame) -> DataFrame:
    """Standard-mode 12 and 26-bar EMAs: ``ticker, date, ema_12_day, ema_26_day``."""
    return standard_trend(bars).select("ticker", "date", "ema_12_day", "ema_26_day")


def _rsi_group(pdf: pd.DataFrame, n: int) -> pd.DataFrame:
    pdf = pdf.sort_values("date")
    c = pdf["c"].to_numpy(dtype="float64")
    rsi = np.full(len(c), np.nan)
    if len(c) > n:
        d = np.diff(c)
        gain, loss = np.maximum(d, 0.0), np.maximum(-d, 0.0)
        ag, al = sequential_sum(gain[:n]) / n, sequential_sum(loss[:n]) / n
        for j in range(n, len(c)):
            if j > n:
                ag = (ag * (n - 1) + gain[j - 1]) / n
                al = (al * (n - 1) + loss[j - 1]) / n
            total = ag + al
            rsi[j] = 100.0 * ag / total if total != 0 else np.nan
    out = pdf[["ticker", "date"]].copy()
    out["rsi"] = to_nullable(rsi).values
    return out


def rsi(bars: DataFrame, n: int = 14) -> DataFrame:
    """Relative strength index with Wilder's smoothed gains and losses.

    Over bars with a close, numbered ``j``: the first averages (at
    ``j = n + 1``) are the means of the first ``n`` gains and losses, then
    ``(previous * (n - 1) + today) / n``. NULL before that or when both
    averages are 0.
    """
    c = round_half_up("close", 2)
    kept = bars.select("ticker", "date", c.alias("c")).where(F.col("c").isNotNull())
    return kept.groupBy("ticker").applyInPandas(
        lambda pdf: _rsi_group(pdf, n), "ticker string, date date, rsi double"
    )


#: Columns the one-pass trend adds to the grid rows.
TREND_COLUMNS = (
    "ema_12_day", "ema_26_day", "macd_line", "cumulative_9_day_macd", "signal_line",
    "signal_line_crossover", "zero_crossover",
)
_TREND_TYPES = (
    "ema_12_day double, ema_26_day double, macd_line double, cumulative_9_day_macd array<double>, "
    "signal_line double, signal_line_crossover string, zero_crossover string"
)


def _labels(m: float, s: float, mp: float, sp: float) -> tuple[str | None, str | None]:
    signal = zero = None
    if m >= s and mp < sp:
        signal = "bullish_signal_cross"
    elif m <= s and mp > sp:
        signal = "bearish_signal_cross"
    if m >= 0 and mp < 0:
        zero = "bullish_zero_cross"
    elif m <= 0 and mp > 0:
        zero = "bearish_zero_cross"
    return signal, zero


def _trend_group(pdf: pd.DataFrame, passthrough: list[str], buffer: int) -> pd.DataFrame:
    pdf = pdf.sort_values("idx").reset_index(drop=True)
    c = pdf["c"].to_numpy(dtype="float64", na_value=np.nan)
    k = pdf["c_cents"].to_numpy(dtype="float64", na_value=np.nan)
    e = {n: seeded_ema(c, n, a, b, seed=exact_seed(k, n)) for n, (a, b) in MART_WEIGHTS.items()}
    macd = e[12] - e[26]
    n_rows = len(c)
    buffers, signal = [None] * n_rows, np.full(n_rows, np.nan)
    sig_labels, zero_labels = [None] * n_rows, [None] * n_rows
    run: list[float] = []
    for i in range(n_rows):
        m = macd[i]
        if np.isnan(m):
            run = []
            continue
        prev_m = run[0] if run else np.nan
        prev_s = signal[i - 1] if run else np.nan
        run = [float(m)] + run[: buffer - 1]
        buffers[i] = list(run)
        if len(run) == buffer:
            total = 0.0
            for x in run:
                total += x
            signal[i] = total / float(buffer)
        if run[1:]:
            sig_labels[i], zero_labels[i] = _labels(m, signal[i], prev_m, prev_s)
    out = pdf[["ticker", "idx", "date", *passthrough]].copy()
    out["ema_12_day"] = to_nullable(e[12]).values
    out["ema_26_day"] = to_nullable(e[26]).values
    out["macd_line"] = to_nullable(macd).values
    out["cumulative_9_day_macd"] = pd.Series(buffers, dtype="object").values
    out["signal_line"] = to_nullable(signal).values
    out["signal_line_crossover"] = pd.Series(sig_labels, dtype="object").values
    out["zero_crossover"] = pd.Series(zero_labels, dtype="object").values
    return out


def trend(grid: DataFrame, passthrough: tuple[str, ...] = (), with_buffer: bool = True) -> DataFrame:
    """EMA, MACD line, nine-value signal and crossover labels for every grid
    row in one per-ticker ``applyInPandas`` pass (warehouse form).

    The 27-close buffer (unless ``with_buffer`` is false) and any
    ``passthrough`` columns (computed by windows on the grid beforehand, so
    all of them share the grid's one shuffle) are carried through unchanged. MACD is NULL where either EMA is; its buffer
    holds the run of consecutive MACD values, newest first, and the signal is
    their plain mean once nine are there; labels compare with the previous
    session of the same run.
    """
    w = Window.partitionBy("ticker").orderBy("idx")
    extra = [c for c in passthrough if c not in ("ticker", "idx", "date", "c_cents")]
    base = grid.select("ticker", "idx", "date", "c", "c_cents", *[c for c in extra if c != "c"])
    if with_buffer:
        buffered = base.withColumn("cumulative_27_day_close_price", newest_first("c", w, EMA_BUFFER))
        carried = ["cumulative_27_day_close_price", *extra]
    else:
        buffered, carried = base, list(extra)
    types = {f.name: f.dataType.simpleString() for f in buffered.schema.fields}
    schema = ", ".join(["ticker string", "idx int", "date date", *[f"{c} {types[c]}" for c in carried], _TREND_TYPES])
    return buffered.groupBy("ticker").applyInPandas(lambda pdf: _trend_group(pdf, carried, MACD_SPAN), schema)
