"""MACD line, signal line and crossover labels.

The warehouse form reads the EMA mart: the line exists where both EMAs do, and
the signal is the plain mean of a nine-value buffer (the published mart's
behaviour). The buffer continues only across consecutive sessions; a row
whose previous session has no MACD row starts a new buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.arrays import head_mean, newest_first

MACD_BUFFER = 9

BULLISH_SIGNAL = "bullish_signal_cross"
BEARISH_SIGNAL = "bearish_signal_cross"
BULLISH_ZERO = "bullish_zero_cross"
BEARISH_ZERO = "bearish_zero_cross"


def macd_line(ema_mart: DataFrame) -> DataFrame:
    """``ema_12_day - ema_26_day`` where both exist: ``ticker, date, idx, macd_line``."""
    return ema_mart.where(F.col("ema_12_day").isNotNull() & F.col("ema_26_day").isNotNull()).select(
        "ticker", "date", "idx", (F.col("ema_12_day") - F.col("ema_26_day")).alias("macd_line")
    )


def _runs(df: DataFrame) -> DataFrame:
    """Tag rows with a run id shared by rows on consecutive sessions."""
    w = Window.partitionBy("ticker").orderBy("idx")
    return df.withColumn("__run", F.col("idx") - F.row_number().over(w))


def macd_signal(lines: DataFrame, n: int = MACD_BUFFER) -> DataFrame:
    """Signal line as the mean of the last ``n`` MACD values of the run.

    Columns: ``ticker, date, idx, cumulative_9_day_macd, macd_line, signal_line``.
    """
    w = Window.partitionBy("ticker", "__run").orderBy("idx")
    buf = newest_first("macd_line", w, n)
    with_buf = _runs(lines).select("ticker", "date", "idx", "__run", buf.alias("cumulative_9_day_macd"), "macd_line")
    return with_buf.select(
        "ticker", "date", "idx", "__run", "cumulative_9_day_macd", "macd_line",
        head_mean("cumulative_9_day_macd", n).alias("signal_line"),
    )


def signal_label(m: Column, s: Column, m_prev: Column, s_prev: Column) -> Column:
    return (
        F.when((m >= s) & (m_prev < s_prev), F.lit(BULLISH_SIGNAL))
        .when((m <= s) & (m_prev > s_prev), F.lit(BEARISH_SIGNAL))
    )


def zero_label(m: Column, m_prev: Column) -> Column:
    return (
        F.when((m >= 0) & (m_prev < 0), F.lit(BULLISH_ZERO))
        .when((m <= 0) & (m_prev > 0), F.lit(BEARISH_ZERO))
    )


def with_crossovers(signals: DataFrame) -> DataFrame:
    """Add both crossover labels, comparing with the previous session's row
    of the same run (no previous row, or a NULL operand, gives NULL)."""
    if "__run" not in signals.columns:
        signals = _runs(signals)
    w = Window.partitionBy("ticker", "__run").orderBy("idx")
    m, s = F.col("macd_line"), F.col("signal_line")
    m_prev, s_prev = F.lag("macd_line").over(w), F.lag("signal_line").over(w)
    return signals.select(
        *signals.columns,
        signal_label(m, s, m_prev, s_prev).alias("signal_line_crossover"),
        zero_label(m, m_prev).alias("zero_crossover"),
    )


def macd_mart(ema_mart: DataFrame) -> DataFrame:
    """The MACD mart: ``ticker, cumulative_9_day_macd, macd_line, signal_line,
    signal_line_crossover, zero_crossover, date`` (plus ``idx``)."""
    labelled = with_crossovers(macd_signal(macd_line(ema_mart)))
    return labelled.select(
        "ticker", "cumulative_9_day_macd", "macd_line", "signal_line",
        "signal_line_crossover", "zero_crossover", "date", "idx",
    )


def macd_from_trend(trend_rows: DataFrame) -> DataFrame:
    """The MACD mart from the one-pass trend: rows with a MACD value, with
    ``idx`` kept."""
    return trend_rows.where(F.col("macd_line").isNotNull()).select(
        "ticker", "cumulative_9_day_macd", "macd_line", "signal_line",
        "signal_line_crossover", "zero_crossover", "date", "idx",
    )


def macd_ready(ema_mart: DataFrame) -> DataFrame:
    """Per mart date, whether any ticker has both EMAs (so a MACD value)."""
    both = F.col("ema_12_day").isNotNull() & F.col("ema_26_day").isNotNull()
    return ema_mart.groupBy("date").agg(F.bool_or(both).alias("ready"))


def standard_crossovers(trend: DataFrame) -> DataFrame:
    """Standard-mode MACD rows with labels, comparing with the ticker's
    previous row that has a MACD value."""
    rows = trend.where(F.col("macd_line").isNotNull())
    w = Window.partitionBy("ticker").orderBy("date")
    m, s = F.col("macd_line"), F.col("signal_line")
    m_prev, s_prev = F.lag("macd_line").over(w), F.lag("signal_line").over(w)
    return rows.select(
        "ticker", "date", "macd_line", "signal_line",
        signal_label(m, s, m_prev, s_prev).alias("signal_line_crossover"),
        zero_label(m, m_prev).alias("zero_crossover"),
    )
