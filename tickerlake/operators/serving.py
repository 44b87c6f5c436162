"""Serving queries a dashboard or an analyst runs against the marts.

They take mart DataFrames, which in production are the stored, date
partitioned mart tables (so date filters prune partitions), and a single
dimension snapshot, so that joining the dimension never multiplies rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.dates import parse_utc_timestamp, utc_date
from tickerlake.functions.numeric import round_half_up
from tickerlake.operators.bars import daily_bars


def _in_range(df: DataFrame, start: dt.date | None, end: dt.date | None, col: str = "date") -> DataFrame:
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(col) <= F.lit(end))
    return df


def _for_tickers(df: DataFrame, tickers: Sequence[str] | None) -> DataFrame:
    return df if tickers is None else df.where(F.col("ticker").isin(list(tickers)))


def ordered_series(df: DataFrame) -> DataFrame:
    """Order by ticker, then newest date first."""
    return df.orderBy(F.col("ticker").asc(), F.col("date").desc())


def candlesticks(
    bars: DataFrame, tickers: Sequence[str] | None = None, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Daily open, high, low and close (rounded to cents) for chosen tickers
    (``None``: all) over ``[start, end]``, ordered by ticker and newest date."""
    rows = _in_range(_for_tickers(bars, tickers), start, end)
    return ordered_series(
        rows.select(
            "ticker", "date",
            *[round_half_up(c, 2).alias(c) for c in ("open", "high", "low", "close")],
        )
    )


def indicator_lookup(
    sma_mart: DataFrame,
    tickers: Sequence[str] | None = None,
    end: dt.date | None = None,
    start: dt.date | None = None,
    columns: Sequence[str] = ("cumulative_20_day_ma", "cumulative_50_day_ma"),
) -> DataFrame:
    """Chosen SMA columns for chosen tickers over ``[start, end]``; ``start``
    defaults to 30 days before ``end``."""
    if end is not None and start is None:
        start = end - dt.timedelta(days=30)
    rows = _in_range(_for_tickers(sma_mart, tickers), start, end)
    return ordered_series(rows.select("ticker", "date", *columns))


def indicator_panel(
    bars: DataFrame,
    dimension: DataFrame,
    sma_mart: DataFrame,
    ema_mart: DataFrame,
    macd_mart: DataFrame,
    vol_mart: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """One wide row per bar: close, company name and industry from one
    dimension snapshot, and the four marts matched on ``(ticker, date)``."""
    keys = ["ticker", "date"]
    base = _in_range(bars, start, end).select("ticker", "date", round_half_up("close", 2).alias("close"))
    dim = dimension.select("ticker", "name", "sic_description").dropDuplicates(["ticker"])
    marts = [
        _in_range(sma_mart, start, end).select(*keys, "cumulative_20_day_ma", "cumulative_50_day_ma"),
        _in_range(ema_mart, start, end).select(*keys, "ema_12_day", "ema_26_day"),
        _in_range(macd_mart, start, end).select(*keys, "macd_line", "signal_line"),
        _in_range(vol_mart, start, end).select(*keys, "annualised_30d_volatility"),
    ]
    panel = base
    for mart in marts:
        panel = panel.join(mart, keys, "left")
    panel = panel.join(dim, "ticker", "left")
    return ordered_series(
        panel.select(
            "ticker", "date", "name", "sic_description", "close",
            "cumulative_20_day_ma", "cumulative_50_day_ma", "ema_12_day", "ema_26_day",
            "macd_line", "signal_line", "annualised_30d_volatility",
        )
    )


def panel_from_frame(
    frame: DataFrame, dimension: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """The indicator panel from a grid frame that already carries every mart
    column (one pass over the grid, no joins between marts): its bar rows,
    with name and industry from one dimension snapshot."""
    dim = dimension.select("ticker", "name", "sic_description").dropDuplicates(["ticker"])
    rows = _in_range(frame.where(F.col("has_bar")), start, end)
    return ordered_series(
        rows.join(dim, "ticker", "left").select(
            "ticker", "date", "name", "sic_description", F.col("c").alias("close"),
            "cumulative_20_day_ma", "cumulative_50_day_ma", "ema_12_day", "ema_26_day",
            "macd_line", "signal_line", "annualised_30d_volatility",
        )
    )


def industry_tickers(dimension: DataFrame, sic_code: int | None = None, industry: str | None = None) -> DataFrame:
    """Tickers of one industry (by integer code or exact title) in a
    dimension snapshot; with neither given, every ticker with an industry."""
    rows = dimension
    if sic_code is not None:
        rows = rows.where(F.col("sic_code") == F.lit(sic_code))
    elif industry is not None:
        rows = rows.where(F.col("sic_description") == F.lit(industry))
    else:
        rows = rows.where(F.col("sic_code").isNotNull())
    return rows


def industry_indicators(sma_mart: DataFrame, dimension: DataFrame, sic_code: int | None = None) -> DataFrame:
    """SMA rows with company names for the tickers of one industry code."""
    members = industry_tickers(dimension, sic_code=sic_code).select("ticker", "name").dropDuplicates(["ticker"])
    return sma_mart.join(members, "ticker").select(
        "ticker", "name", "date", "cumulative_20_day_ma", "cumulative_50_day_ma"
    )


def industry_activity(
    bars: DataFrame,
    dimension: DataFrame,
    industry: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Daily bars of an industry's tickers (``None``: every ticker with an
    industry title) over ``[start, end]``."""
    members = dimension.where(
        F.col("sic_description") == F.lit(industry) if industry is not None else F.col("sic_description").isNotNull()
    ).select("ticker").distinct()
    rows = _in_range(bars, start, end).join(members, "ticker", "left_semi")
    return rows.select(
        "ticker", "date", *[round_half_up(c, 2).alias(c) for c in ("open", "high", "low", "close")], "volume"
    )


def industry_volatility(vol_mart: DataFrame, dimension: DataFrame) -> DataFrame:
    """Unweighted mean 30-session volatility per industry and date, with the
    number of tickers averaged."""
    titles = dimension.where(F.col("sic_description").isNotNull()).select("ticker", "sic_description").dropDuplicates(
        ["ticker"]
    )
    return (
        vol_mart.where(F.col("annualised_30d_volatility").isNotNull())
        .join(titles, "ticker")
        .groupBy("sic_description", "date")
        .agg(F.avg("annualised_30d_volatility").alias("avg_volatility"), F.count(F.lit(1)).alias("tickers"))
    )


def crossover_screen(macd_mart: DataFrame, dimension: DataFrame, ds: dt.date) -> DataFrame:
    """Tickers with a signal or zero crossover on session ``ds``, with names."""
    hits = macd_mart.where(
        (F.col("date") == F.lit(ds))
        & (F.col("signal_line_crossover").isNotNull() | F.col("zero_crossover").isNotNull())
    )
    names = dimension.select("ticker", "name").dropDuplicates(["ticker"])
    return hits.join(names, "ticker", "left").select(
        "ticker", "name", "macd_line", "signal_line", "signal_line_crossover", "zero_crossover"
    )


def peer_volatility_gap(vol_mart: DataFrame, related: DataFrame, ds: dt.date) -> DataFrame:
    """Each subject's 30-session volatility on ``ds`` against the mean of its
    listed peers' (each peer once, peers without a value ignored)."""
    today = vol_mart.where((F.col("date") == F.lit(ds)) & F.col("annualised_30d_volatility").isNotNull()).select(
        "ticker", F.col("annualised_30d_volatility").alias("v")
    )
    edges = related.select("ticker", F.explode(F.array_distinct("related_tickers")).alias("peer"))
    peer_values = edges.join(today.withColumnRenamed("ticker", "peer"), "peer", "left")
    summary = peer_values.groupBy("ticker").agg(
        F.count("v").alias("peer_count"), F.avg("v").alias("peer_mean_vol")
    )
    return (
        today.withColumnRenamed("v", "own_vol")
        .join(related.select("ticker").distinct(), "ticker", "left_semi")
        .join(summary, "ticker", "left")
        .select(
            "ticker", "own_vol", "peer_mean_vol",
            F.coalesce(F.col("peer_count"), F.lit(0)).cast("long").alias("peer_count"),
            (F.col("own_vol") - F.col("peer_mean_vol")).alias("gap"),
        )
    )


def group(dim: DataFrame, industry: str | None = None, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """The tickers of a dimension snapshot in an industry and a range of market
    caps (both ends included); a limit left out doesn't apply."""
    if industry is not None:
        dim = dim.where(F.col("sic_description") == industry)
    if lo is not None:
        dim = dim.where(F.col("market_cap") >= lo)
    return dim if hi is None else dim.where(F.col("market_cap") <= hi)


def group_performance(
    bars: DataFrame, volatility: DataFrame, tickers: DataFrame, news: DataFrame, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Price change, range, mean volume, volatility and number of articles of
    every one of ``tickers`` with a close from ``start`` to ``end``.

    ``bars`` and ``volatility`` are stored by date: the limits reach their scans,
    so only the asked days are read. ``volatility`` is that of the last bar."""
    closes = daily_bars(_in_range(bars, start, end), ("volume", "close", "high", "low")).withColumn("c", round_half_up("close", 2)).where("c IS NOT NULL")
    periods = closes.groupBy("ticker").agg(
        F.min_by("c", "date").alias("first_close"), F.max_by("c", "date").alias("last_close"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.avg("volume").alias("avg_volume"), F.max("date").alias("date"),
    )
    rows = tickers.select("ticker", "name", "sic_description", "market_cap").join(periods, "ticker").join(
        _in_range(volatility, start, end).select("ticker", "date", F.col("annualised_30d_volatility").alias("volatility")), ["ticker", "date"], "left"
    )
    dated = news.withColumn("published", utc_date(parse_utc_timestamp("published_utc"))).where("published IS NOT NULL")
    named = _in_range(dated, start, end, "published").select(
        "id", F.explode(F.transform("tickers", lambda t: F.upper(t))).alias("upper_ticker")
    )
    counts = named.groupBy("upper_ticker").agg(F.count_distinct("id").alias("articles"))
    change = (F.try_divide("last_close", "first_close") - 1) * 100
    return rows.join(counts, F.upper("ticker") == F.col("upper_ticker"), "left").select(
        "ticker", "name", "sic_description", "market_cap", "first_close", "last_close", change.alias("change_pct"),
        "high", "low", "avg_volume", "volatility", F.coalesce("articles", F.lit(0)).alias("articles"),
    )
