"""One-session steps of the four indicator marts.

Each step reads only the day's bars (volatility also the previous
session's) and the previous session's stored mart rows, joins them with one
full outer join on ticker, and produces exactly the rows the history forms
give for that day: the arithmetic is the same (integer cents for means, the
same fold order for buffers, the same EMA expression).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.arrays import head_mean, head_squared_deviations, prepend_trim
from tickerlake.functions.numeric import cents, round_half_up
from tickerlake.operators.ema import EMA_BUFFER, MART_WEIGHTS
from tickerlake.operators.macd import MACD_BUFFER, signal_label, zero_label
from tickerlake.operators.moving import SMA_BUFFER, SMA_WINDOWS
from tickerlake.operators.volatility import RETURN_BUFFER, TRADING_DAYS, VOLATILITY_WINDOWS


def _today(bars: DataFrame) -> DataFrame:
    return bars.select("ticker", round_half_up("close", 2).alias("c"), F.lit(True).alias("__bar"))


def cumulate(today: DataFrame, previous: DataFrame, value: str, buffer: str, cap: int) -> DataFrame:
    """Full outer join of today's values with yesterday's buffers on ticker;
    today's value (NULL without a row) is prepended and the buffer trimmed."""
    joined = today.join(previous, "ticker", "full")
    return joined.withColumn(buffer, prepend_trim(F.col(value), F.col(f"__prev_{buffer}"), cap))


def cents_head_mean(buffer: Column, n: int) -> Column:
    """Mean of the ``n`` newest prices of a buffer summed as integer cents;
    NULL if the buffer is shorter or holds a NULL among them."""
    total = F.aggregate(
        F.slice(buffer, 1, n), F.lit(0).cast("long"), lambda acc, x: acc + cents(x)
    )
    return F.when(F.size(buffer) >= n, total / F.lit(100.0 * n))


def sma_step(bars: DataFrame, previous: DataFrame, ds: dt.date) -> DataFrame:
    """Advance the SMA mart to ``ds`` from the day's bars and the mart rows of
    the previous session."""
    buf = f"cumulative_{SMA_BUFFER}_day_close_price"
    prev = previous.select("ticker", F.col(buf).alias(f"__prev_{buf}"))
    rows = cumulate(_today(bars), prev, "c", buf, SMA_BUFFER)
    return rows.select(
        "ticker", buf,
        *[cents_head_mean(F.col(buf), n).alias(f"cumulative_{n}_day_ma") for n in SMA_WINDOWS],
        F.lit(ds).cast("date").alias("date"),
    )


def ema_step(bars: DataFrame, previous: DataFrame, ds: dt.date) -> DataFrame:
    """Advance the EMA mart to ``ds``: the seed (mean of the first ``n``
    closes) when the buffer reaches ``n`` elements, afterwards
    ``c * a + previous * b``; a NULL stays NULL."""
    buf = f"cumulative_{EMA_BUFFER}_day_close_price"
    prev = previous.select(
        "ticker", F.col(buf).alias(f"__prev_{buf}"),
        *[F.col(f"ema_{n}_day").alias(f"__prev_{n}") for n in MART_WEIGHTS],
    )
    rows = cumulate(_today(bars), prev, "c", buf, EMA_BUFFER)
    averages = []
    for n, (a, b) in MART_WEIGHTS.items():
        seeded = F.when(F.size(buf) == n, cents_head_mean(F.col(buf), n))
        recur = F.col("c") * F.lit(a) + F.col(f"__prev_{n}") * F.lit(b)
        averages.append(F.when(F.col(f"__prev_{n}").isNotNull(), recur).otherwise(seeded).alias(f"ema_{n}_day"))
    return rows.select("ticker", buf, *averages, F.lit(ds).cast("date").alias("date"))


def macd_step(ema_today: DataFrame, previous: DataFrame, ds: dt.date) -> DataFrame:
    """Advance the MACD mart to ``ds`` from the day's EMA rows and the MACD
    rows of the previous session (absent rows start a new buffer)."""
    buf = "cumulative_9_day_macd"
    lines = ema_today.where(F.col("ema_12_day").isNotNull() & F.col("ema_26_day").isNotNull()).select(
        "ticker", (F.col("ema_12_day") - F.col("ema_26_day")).alias("macd_line")
    )
    prev = previous.select(
        "ticker", F.col(buf).alias(f"__prev_{buf}"),
        F.col("macd_line").alias("__m_prev"), F.col("signal_line").alias("__s_prev"),
    )
    rows = lines.join(prev, "ticker", "left").withColumn(
        buf, prepend_trim(F.col("macd_line"), F.col(f"__prev_{buf}"), MACD_BUFFER)
    )
    signal = head_mean(F.col(buf), MACD_BUFFER)
    with_signal = rows.withColumn("signal_line", signal)
    m, s = F.col("macd_line"), F.col("signal_line")
    return with_signal.select(
        "ticker", buf, "macd_line", "signal_line",
        signal_label(m, s, F.col("__m_prev"), F.col("__s_prev")).alias("signal_line_crossover"),
        zero_label(m, F.col("__m_prev")).alias("zero_crossover"),
        F.lit(ds).cast("date").alias("date"),
    )


def volatility_step(bars: DataFrame, bars_prev: DataFrame, previous: DataFrame, ds: dt.date) -> DataFrame:
    """Advance the volatility mart to ``ds`` from the bars of ``ds`` and of
    the previous session and the stored return buffers of that session."""
    buf = f"cumulative_{RETURN_BUFFER}_day_returns"
    today = _today(bars)
    before = bars_prev.select("ticker", round_half_up("close", 2).alias("__c_prev"))
    prev = previous.select("ticker", F.col(buf).alias(f"__prev_{buf}"))
    pairs = today.join(before, "ticker", "full").join(prev, "ticker", "left")
    ret = (F.try_divide(F.col("c"), F.col("__c_prev")) - F.lit(1.0)) * F.lit(100.0)
    with_ret = pairs.where(F.col("ticker").isNotNull()).withColumn("__r", ret)
    buffered = with_ret.withColumn(
        buf, F.when(F.col("__r").isNotNull(), prepend_trim(F.col("__r"), F.col(f"__prev_{buf}"), RETURN_BUFFER))
    )
    figures = []
    for k in VOLATILITY_WINDOWS:
        length = F.size(F.col(buf))
        value = F.sqrt(head_squared_deviations(F.col(buf), k) / length.cast("double")) * F.sqrt(F.lit(TRADING_DAYS))
        figures.append(F.when(F.col(buf).isNotNull() & (length >= k), value).alias(f"annualised_{k}d_volatility"))
    return buffered.select("ticker", buf, *figures, F.lit(ds).cast("date").alias("date"))
