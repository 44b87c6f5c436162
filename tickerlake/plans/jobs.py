"""Ready-to-run jobs: each takes a session and the folder holding the input
tables (``<root>/<table>.parquet``) plus optional parameters, and returns
the job's result as a DataFrame.

Parameters left out default to the whole tables: every ticker, every date,
the latest snapshot. Nothing here limits or samples rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators import analytics
from tickerlake.operators import calendar as cal
from tickerlake.operators import ema as ema_ops
from tickerlake.operators import incremental
from tickerlake.operators import macd as macd_ops
from tickerlake.operators import moving, news, quality, sentiment, serving, studies, warehouse
from tickerlake.operators import volatility as vol_ops
from tickerlake.operators.bars import Market, bronze_bars, daily_bars
from tickerlake.plans import feeds, pipelines
from tickerlake.plans.pipelines import EMA_TABLE, MACD_TABLE, SMA_TABLE, VOL_TABLE
from tickerlake.plans.store import Store
from tickerlake.sources import ingest
from tickerlake.sources.pages import accepted_pages as page_verdicts
from tickerlake.sources.tables import read_bar_history, read_input
from tickerlake.sources.vendor import vendor_series


#: Bar measures the close-based indicators need (the tie-break fields).
CLOSE_ONLY = ("volume", "close")


def market(spark: SparkSession, root: str, fields: Sequence[str] = CLOSE_ONLY) -> Market:
    """Bars and grid of the whole history, carrying only ``fields``."""
    return Market(read_bar_history(spark, root), read_input(spark, root, "market_holidays"), tuple(fields))


def holidays(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "market_holidays")


def latest_listing_date(spark: SparkSession, root: str) -> dt.date:
    """The newest listings snapshot: the default run date of dimension jobs."""
    return read_input(spark, root, "ticker_listings").agg(F.max("extraction_date")).first()[0]


def dimension(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """The ticker dimension snapshot for ``ds`` (default: newest listings)."""
    ds = ds or latest_listing_date(spark, root)
    listings = read_input(spark, root, "ticker_listings")
    return warehouse.ticker_dimension(
        warehouse.listing_snapshot(listings, ds),
        read_input(spark, root, "company_profiles"),
        read_input(spark, root, "industry_codes"),
        read_input(spark, root, "ticker_types"),
        ds,
    )


def holiday_span(spark: SparkSession, root: str) -> tuple[dt.date, dt.date]:
    """Whole years covered by the holiday table."""
    lo, hi = holidays(spark, root).agg(F.min("holiday_date"), F.max("holiday_date")).first()
    return dt.date(lo.year, 1, 1), dt.date(hi.year, 12, 31)


# ---------------------------------------------------------------- indicators


def sma(spark: SparkSession, root: str) -> DataFrame:
    """Daily SMA mart over the whole history, stored by date."""
    store = _store(spark, "sma")
    store.overwrite_partitions(moving.sma(market(spark, root).grid), SMA_TABLE)
    return store.read(SMA_TABLE, schemas.SMA_MART)


def sma_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Backfill means over each ticker's last 5 to 200 bars, partial windows averaged."""
    return moving.sma_backfill(market(spark, root).bars)


def close_history(spark: SparkSession, root: str) -> DataFrame:
    """Newest-first buffer of each ticker's last 200 closes, per bar."""
    return moving.close_history(market(spark, root).bars)


def volume_moving_average(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Mean volume over ``n`` sessions with the SMA's full-window rule."""
    return moving.volume_moving_average(market(spark, root).grid, n)


def bollinger_bands(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Twenty-bar Bollinger bands."""
    return moving.bollinger_bands(market(spark, root).bars, n)


def week52_high_low(spark: SparkSession, root: str) -> DataFrame:
    """Rolling 52-week high and low per bar."""
    return moving.week52_high_low(market(spark, root, CLOSE_ONLY + ("high", "low")).bars)


def ordered_series(spark: SparkSession, root: str) -> DataFrame:
    """The SMA mart's 5-day means, ordered by ticker and newest date first."""
    mart = moving.sma(market(spark, root).grid)
    return mart.select("ticker", "date", "cumulative_5_day_ma").orderBy(F.col("ticker"), F.col("date").desc())


def _ema_mart(spark: SparkSession, root: str) -> DataFrame:
    return ema_ops.ema(market(spark, root).grid)


def ema(spark: SparkSession, root: str) -> DataFrame:
    """Daily 12 and 26-session EMA mart (warehouse form)."""
    return _ema_mart(spark, root).drop("idx")


def ema_standard(spark: SparkSession, root: str) -> DataFrame:
    """Textbook EMAs over traded days."""
    return ema_ops.ema_standard(market(spark, root).bars)


def _macd_mart(spark: SparkSession, root: str) -> DataFrame:
    return macd_ops.macd_from_trend(ema_ops.trend(market(spark, root).grid))


def macd_line(spark: SparkSession, root: str) -> DataFrame:
    """MACD line where both EMAs exist."""
    return _macd_mart(spark, root).select("ticker", "date", "macd_line")


def macd_ready(spark: SparkSession, root: str) -> DataFrame:
    """Per session, whether any ticker has a MACD value."""
    return macd_ops.macd_ready(_ema_mart(spark, root))


def macd_signal(spark: SparkSession, root: str) -> DataFrame:
    """Signal line as the mean of the last nine MACD values, with its buffer."""
    return _macd_mart(spark, root).select("ticker", "date", "cumulative_9_day_macd", "macd_line", "signal_line")


def signal_crossovers(spark: SparkSession, root: str) -> DataFrame:
    """MACD crossings of the signal line."""
    return _macd_mart(spark, root).select("ticker", "date", "macd_line", "signal_line", "signal_line_crossover")


def zero_crossovers(spark: SparkSession, root: str) -> DataFrame:
    """MACD crossings of zero."""
    return _macd_mart(spark, root).select("ticker", "date", "macd_line", "zero_crossover")


def macd_standard(spark: SparkSession, root: str) -> DataFrame:
    """MACD from standard EMAs with an exponential signal line."""
    return macd_ops.standard_crossovers(ema_ops.standard_trend(market(spark, root).bars))


def rsi(spark: SparkSession, root: str, n: int = 14) -> DataFrame:
    """Fourteen-bar relative strength index."""
    return ema_ops.rsi(market(spark, root).bars, n)


def _return_history(spark: SparkSession, root: str) -> DataFrame:
    return vol_ops.return_history(vol_ops.daily_returns(market(spark, root).grid))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Simple daily return in percent between consecutive sessions."""
    return vol_ops.daily_returns(market(spark, root).grid).drop("idx")


def return_history(spark: SparkSession, root: str) -> DataFrame:
    """Newest-first buffer of up to 30 consecutive daily returns."""
    return _return_history(spark, root).drop("idx")


def annualised_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Annualised 7 and 30-session volatility mart (buffer-length divisor)."""
    return vol_ops.annualised_volatility(_return_history(spark, root)).drop("idx")


def volatility_standard(spark: SparkSession, root: str) -> DataFrame:
    """Annualised volatility with the textbook divisor."""
    vol = vol_ops.annualised_volatility(_return_history(spark, root), mode="standard")
    return vol.select("ticker", "date", "annualised_7d_volatility", "annualised_30d_volatility")


# ------------------------------------------------------------------ calendar


def trading_calendar(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Exchange sessions in ``[start, end]`` (default: the holiday table's years)."""
    lo, hi = holiday_span(spark, root)
    return cal.trading_calendar(holidays(spark, root), start or lo, end or hi)


def previous_session(spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Latest session strictly before every calendar day in ``[start, end]``."""
    lo, hi = holiday_span(spark, root)
    return cal.previous_session(holidays(spark, root), start or lo, end or hi)


def sessions_only(spark: SparkSession, root: str) -> DataFrame:
    """Bronze bars dated on sessions only."""
    return cal.sessions_only(bronze_bars(read_bar_history(spark, root)), holidays(spark, root))


# ------------------------------------------------------------------- quality


def audit_dates(spark: SparkSession, root: str, m: Market | None = None) -> DataFrame:
    """Default audit dates: every session from the first to the last bar date."""
    m = m or market(spark, root)
    return m.days.where("is_session").select("date")


def _audit(spark: SparkSession, root: str, dates: Sequence[dt.date] | None) -> DataFrame:
    if dates:
        day_rows = bronze_bars(read_bar_history(spark, root, min(dates), max(dates)))
        wanted = spark.createDataFrame([(d,) for d in sorted(set(dates))], "date date")
    else:
        m = market(spark, root)
        day_rows, wanted = m.bronze, audit_dates(spark, root, m)
    return quality.audit_prices(day_rows, wanted)


def audit_prices(spark: SparkSession, root: str, dates: Sequence[dt.date] | None = None, enforce: bool = False) -> DataFrame:
    """The price audit for ``dates`` (default: every session of the history).

    With ``enforce`` the job raises :class:`AuditFailure` on a failed day."""
    verdicts = _audit(spark, root, dates)
    return quality.enforce(verdicts) if enforce else verdicts


def check_presence(spark: SparkSession, root: str, dates: Sequence[dt.date] | None = None) -> DataFrame:
    return _audit(spark, root, dates).select("date", "there_is_data")


def check_unique(spark: SparkSession, root: str, dates: Sequence[dt.date] | None = None) -> DataFrame:
    return _audit(spark, root, dates).select("date", "deduplicated")


def check_non_negative(spark: SparkSession, root: str, dates: Sequence[dt.date] | None = None) -> DataFrame:
    return _audit(spark, root, dates).select("date", "no_negative_prices")


def check_not_null(spark: SparkSession, root: str, dates: Sequence[dt.date] | None = None) -> DataFrame:
    return _audit(spark, root, dates).select("date", "no_null_prices")


def quarantine_bad_bars(spark: SparkSession, root: str) -> DataFrame:
    """History rows that would fail the load or the audit, with a reason,
    stored in ``quarantined_bars`` apart from the good ones."""
    store, bad = _store(spark, "quarantine"), quality.quarantine_bad_bars(bronze_bars(read_bar_history(spark, root)))
    store.replace(bad, "quarantined_bars")
    return store.read("quarantined_bars", bad.schema)


def missing_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions without a bar inside each ticker's trading life."""
    m = market(spark, root)
    return quality.missing_sessions(m.grid, m.bars)


def data_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's last bar date and how many sessions it lags."""
    m = market(spark, root)
    return quality.data_freshness(m.bars, m.days)


def vendor_sma_agreement(spark: SparkSession, root: str) -> DataFrame:
    """The vendor's 50-day SMA against ours."""
    return quality.vendor_sma_agreement(read_input(spark, root, "vendor_indicators"), moving.sma(market(spark, root).grid))


# ----------------------------------------------------------------- warehouse


def price_fact(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze bar packed into the price fact's measure map."""
    return warehouse.price_fact(bronze_bars(read_bar_history(spark, root)))


def news_fact(spark: SparkSession, root: str) -> DataFrame:
    """All fetched articles flattened to one row per insight."""
    return warehouse.news_fact(read_input(spark, root, "news_articles"))


def ticker_dimension(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """The ticker dimension snapshot for ``ds`` (default: newest listings)."""
    return dimension(spark, root, ds)


def listed_universe(
    spark: SparkSession, root: str, ds: dt.date | None = None, market_name: str = "stocks", exchange: str = "XNAS"
) -> DataFrame:
    """Distinct tickers of one market and exchange in the snapshot for ``ds``."""
    ds = ds or latest_listing_date(spark, root)
    snap = warehouse.listing_snapshot(read_input(spark, root, "ticker_listings"), ds)
    return warehouse.listed_universe(snap, market_name, exchange)


def related_dimension(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """Non-empty peer lists of the listed universe, stamped with ``ds``."""
    ds = ds or latest_listing_date(spark, root)
    return warehouse.related_dimension(read_input(spark, root, "peer_lists"), listed_universe(spark, root, ds), ds)


def market_cap_band(spark: SparkSession, root: str, ds: dt.date | None = None, lo: float = 2e9, hi: float = 2e11) -> DataFrame:
    """Tickers of the dimension snapshot with ``lo <= market_cap <= hi``."""
    return warehouse.market_cap_band(dimension(spark, root, ds), lo, hi)


def sample_tickers(
    spark: SparkSession, root: str, ds: dt.date | None = None, fraction: float = 0.1, seed: int = 0,
    lo: float = 2e9, hi: float = 2e11,
) -> DataFrame:
    """Repeatable sample of the market-cap band for vendor cross-checks."""
    return warehouse.sample_tickers(market_cap_band(spark, root, ds, lo, hi), fraction, seed)


def listing_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes between consecutive listing snapshots."""
    return warehouse.listing_changes(read_input(spark, root, "ticker_listings"))


def load_industry_codes(spark: SparkSession, root: str) -> DataFrame:
    """Replace the industry-code table with the lookup file's integer codes."""
    return pipelines.load_industry_codes(_store(spark, "industry-codes"), read_input(spark, root, "industry_codes"))


# ------------------------------------------------------------------- serving


def candlesticks(
    spark: SparkSession, root: str, tickers: Sequence[str] | None = None,
    start: dt.date | None = None, end: dt.date | None = None,
) -> DataFrame:
    """Daily OHLC for chosen tickers (default all) over a date range."""
    fields = CLOSE_ONLY + ("open", "high", "low")
    bars = Market(read_bar_history(spark, root, start, end), holidays(spark, root), fields).bars
    return serving.candlesticks(bars, tickers, start, end)


def indicator_lookup(
    spark: SparkSession, root: str, tickers: Sequence[str] | None = None,
    end: dt.date | None = None, start: dt.date | None = None,
) -> DataFrame:
    """20 and 50-session means for chosen tickers, by default the 30 days to
    the last bar date."""
    m = market(spark, root)
    return serving.indicator_lookup(moving.sma(m.grid), tickers, end or m.span[1], start)


def indicator_frame(grid: DataFrame) -> DataFrame:
    """Every grid row with the panel's mart columns, built in one pass: the
    SMA and volatility windows, then the per-ticker trend pass carrying them."""
    means = moving.sma(grid, windows=(20, 50), buffer=None, keep=True)
    vol = vol_ops.annualised_volatility(
        vol_ops.return_history(vol_ops.daily_returns(means, keep=True)), windows=(30,), keep=True
    )
    carried = ("has_bar", "c", "cumulative_20_day_ma", "cumulative_50_day_ma", "annualised_30d_volatility")
    return ema_ops.trend(vol, passthrough=carried, with_buffer=False)


def indicator_panel(
    spark: SparkSession, root: str, ds: dt.date | None = None,
    start: dt.date | None = None, end: dt.date | None = None,
) -> DataFrame:
    """One wide row per bar with names, industry and the four marts."""
    m = market(spark, root)
    return serving.panel_from_frame(indicator_frame(m.grid), dimension(spark, root, ds), start, end)


def industry_indicators(spark: SparkSession, root: str, sic_code: int | None = None, ds: dt.date | None = None) -> DataFrame:
    """SMA rows with names for one industry code (default: every coded ticker)."""
    return serving.industry_indicators(moving.sma(market(spark, root).grid), dimension(spark, root, ds), sic_code)


def industry_activity(
    spark: SparkSession, root: str, industry: str | None = None, ds: dt.date | None = None,
    start: dt.date | None = None, end: dt.date | None = None,
) -> DataFrame:
    """Daily bars of one industry's tickers (default: every titled ticker)."""
    fields = CLOSE_ONLY + ("open", "high", "low")
    bars = Market(read_bar_history(spark, root, start, end), holidays(spark, root), fields).bars
    return serving.industry_activity(bars, dimension(spark, root, ds), industry, start, end)


def _vol_mart(m: Market) -> DataFrame:
    return vol_ops.annualised_volatility(vol_ops.return_history(vol_ops.daily_returns(m.grid)))


def industry_volatility(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """Mean 30-session volatility per industry and date."""
    return serving.industry_volatility(_vol_mart(market(spark, root)), dimension(spark, root, ds))


def crossover_screen(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """MACD crossovers on session ``ds`` (default: the last bar date)."""
    m = market(spark, root)
    ds = ds or m.span[1]
    mart = macd_ops.macd_from_trend(ema_ops.trend(m.grid))
    return serving.crossover_screen(mart, dimension(spark, root, ds), ds)


def peer_volatility_gap(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """Each ticker's volatility against its peers' on ``ds`` (default: the last bar date)."""
    m = market(spark, root)
    ds = ds or m.span[1]
    return serving.peer_volatility_gap(_vol_mart(m), related_dimension(spark, root, ds), ds)


# ---------------------------------------------------------------------- news


def daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Insight sentiment counts per ticker and publication day."""
    return news.daily_sentiment(read_input(spark, root, "news_articles"))


def industry_sentiment_daily(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """Sentiment counts per industry and day."""
    return news.industry_sentiment_daily(daily_sentiment(spark, root), dimension(spark, root, ds))


def news_ticker_mentions(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Top tickers by distinct articles per month."""
    return news.news_ticker_mentions(read_input(spark, root, "news_articles"), top)


def approx_news_ticker_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct tickers in the news per month."""
    return news.approx_news_ticker_reach(read_input(spark, root, "news_articles"))


def sentiment_return_link(spark: SparkSession, root: str) -> DataFrame:
    """Net sentiment of a ticker-day with the next session's return."""
    m = market(spark, root)
    sentiment = daily_sentiment(spark, root)
    lo, hi = sentiment.agg(F.min("date"), F.max("date")).first()
    first = min(lo, m.span[0]) if lo else m.span[0]
    last = max(hi, m.span[1]) if hi else m.span[1]
    days = cal.calendar_days(holidays(spark, root), first, last + dt.timedelta(days=14))
    return news.sentiment_return_link(sentiment, vol_ops.daily_returns(m.grid), days)


# ----------------------------------------------------------------- analytics


def approx_return_quantiles(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """Approximate median and 95th percentile of returns per industry and month."""
    returns = vol_ops.daily_returns(market(spark, root).grid)
    return analytics.approx_return_quantiles(returns, dimension(spark, root, ds))


def sector_correlation(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """Correlation of daily mean returns between every pair of industries."""
    returns = vol_ops.daily_returns(market(spark, root).grid)
    return analytics.sector_correlation(returns, dimension(spark, root, ds))


# ------------------------------------------------------------ tables and runs


def _store(spark: SparkSession, prefix: str):
    return Store.fresh(spark, prefix)


def _last_request_date(spark: SparkSession, root: str) -> dt.date:
    return read_input(spark, root, "bar_pages").agg(F.max("request_date")).first()[0]


def accepted_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every raw bar-page fetch with its acceptance verdict and reason."""
    return page_verdicts(read_input(spark, root, "bar_pages")).select(
        "fetch_id", "request_date", "page_token", "accepted", "reason", "status", "result_count"
    )


def load_daily_bars(
    spark: SparkSession, root: str, ds: dt.date | None = None, continue_on_quarantine: bool = True
) -> DataFrame:
    """Bronze bars of one request date of bar pages (default: the latest).

    This ready-to-run job records quarantined records and continues; the
    pipeline function fails on them unless told to continue."""
    ds = ds or _last_request_date(spark, root)
    store = _store(spark, "daily-bars")
    return pipelines.load_daily_bars(store, read_input(spark, root, "bar_pages"), ds, continue_on_quarantine)


def daily_price_run(
    spark: SparkSession, root: str, ds: dt.date | None = None, continue_on_quarantine: bool = True
) -> DataFrame:
    """The trading-day job for ``ds`` (default: the latest request date)."""
    ds = ds or _last_request_date(spark, root)
    store = _store(spark, "price-day")
    return pipelines.load_price_day(
        store, read_input(spark, root, "bar_pages"), read_bar_history(spark, root), holidays(spark, root), ds,
        continue_on_quarantine,
    )


def load_bar_history(spark: SparkSession, root: str) -> DataFrame:
    """Load the whole bar history into the date-partitioned bronze table."""
    return pipelines.load_bar_history(_store(spark, "bar-history"), read_bar_history(spark, root))


def publish_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Audit every day of the history and publish only passing days."""
    store = _store(spark, "publish-history")
    return pipelines.publish_price_history(store, bronze_bars(read_bar_history(spark, root)))


def _last_news_date(spark: SparkSession, root: str) -> dt.date:
    return read_input(spark, root, "news_articles").agg(F.max("extraction_date")).first()[0]


def load_news_day(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """Ingest and flatten one fetch day of news (default: the latest)."""
    ds = ds or _last_news_date(spark, root)
    return pipelines.load_news_day(_store(spark, "news-day"), read_input(spark, root, "news_articles"), ds)


def ingest_news(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """One fetch day of articles into the bronze news table."""
    ds = ds or _last_news_date(spark, root)
    store = _store(spark, "ingest-news")
    rows, rejects = ingest.ingest_news(read_input(spark, root, "news_articles"), ds)
    store.overwrite_partitions(rejects, "rejected_news", "extraction_date")
    store.overwrite_partitions(rows, "daily_news", "extraction_date")
    return store.read_partition("daily_news", ds, schemas.DAILY_NEWS, "extraction_date")


def _replace_checked(store, rows: DataFrame, rejects: DataFrame, table: str, schema) -> DataFrame:
    if rejects.limit(1).count() > 0:
        store.replace(rejects, f"rejected_{table}")
        raise ingest.IncompleteLoad(f"{table}: rows lack required fields; the table was not replaced")
    store.replace(rows, table)
    return store.read(table, schema)


def ingest_tickers(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """One listings snapshot (default: the newest) into the bronze ticker table.

    Fails, keeping the existing table, when no row has ``extraction_date = ds``."""
    ds = ds or latest_listing_date(spark, root)
    rows, rejects = ingest.ingest_tickers(read_input(spark, root, "ticker_listings"), ds)
    if rows.limit(1).count() == 0 and rejects.limit(1).count() == 0:
        raise ingest.IncompleteLoad(f"no listings with extraction_date {ds}")
    store = _store(spark, "tickers")
    if rejects.limit(1).count() > 0:
        store.replace(rejects, "rejected_all_tickers")
    store.replace(rows, "all_tickers")
    return store.read("all_tickers", schemas.ALL_TICKERS)


def ingest_ticker_types(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """The security-type lookup, stamped with ``ds`` (default: newest listings date)."""
    ds = ds or latest_listing_date(spark, root)
    rows, rejects = ingest.ingest_ticker_types(read_input(spark, root, "ticker_types"), ds)
    store = _store(spark, "ticker-types")
    if rejects.limit(1).count() > 0:
        store.replace(rejects, "rejected_all_ticker_types")
    store.replace(rows, "all_ticker_types")
    return store.read("all_ticker_types", schemas.ALL_TICKER_TYPES)


def _loaded_universe(spark: SparkSession, root: str, ds: dt.date, store) -> DataFrame:
    """Load the listings snapshot first, then read the universe from it."""
    listings = read_input(spark, root, "ticker_listings")
    snap = warehouse.latest_snapshot_date(listings, ds)
    rows, _ = ingest.ingest_tickers(listings, snap)
    store.replace(rows, "all_tickers")
    return warehouse.listed_universe(store.read("all_tickers", schemas.ALL_TICKERS))


def ingest_overview(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """Company profiles of the listed universe into the bronze overview table."""
    ds = ds or latest_listing_date(spark, root)
    store = _store(spark, "overview")
    universe = _loaded_universe(spark, root, ds, store)
    rows, rejects = ingest.ingest_overview(read_input(spark, root, "company_profiles"), universe, ds)
    return _replace_checked(store, rows, rejects, "overview", schemas.OVERVIEW)


def ingest_related(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """Peer lists of the listed universe into the bronze related-tickers table."""
    ds = ds or latest_listing_date(spark, root)
    store = _store(spark, "related")
    universe = _loaded_universe(spark, root, ds, store)
    rows = ingest.ingest_related(read_input(spark, root, "peer_lists"), universe, ds)
    store.replace(rows, "related_tickers")
    return store.read("related_tickers", schemas.RELATED_TICKERS)


def refresh_dimensions(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """Reload the lookups and snapshot both dimensions for ``ds``."""
    ds = ds or latest_listing_date(spark, root)
    return pipelines.refresh_dimensions(
        _store(spark, "dimensions"),
        read_input(spark, root, "ticker_listings"), read_input(spark, root, "ticker_types"),
        read_input(spark, root, "company_profiles"), read_input(spark, root, "peer_lists"),
        read_input(spark, root, "industry_codes"), ds,
    )


def backfill_indicators(
    spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """EMA, MACD and volatility for a range of sessions in one pass
    (default: from the first bar date to the last)."""
    m = market(spark, root)
    end = end or m.span[1]
    start = start or m.span[0]
    return pipelines.backfill_indicators(_store(spark, "backfill"), m, start, end)


def _day_bars(spark: SparkSession, root: str):
    def read(day: dt.date) -> DataFrame:
        return daily_bars(bronze_bars(read_bar_history(spark, root, day, day)))

    return read


def resume_indicator_marts(
    spark: SparkSession, root: str, p: dt.date | None = None, end: dt.date | None = None, sessions: int = 5
) -> DataFrame:
    """Resume the four marts after their last complete session through ``end``.

    The store that a stopped daily run would have left is made first: the state
    of session ``p`` from the history forms. Defaults: ``end`` is the last bar
    date and ``p`` the session ``sessions`` sessions earlier."""
    m = market(spark, root)
    end = end or m.span[1]
    hol = holidays(spark, root)
    if p is None:
        recent = cal.trading_calendar(hol, end - dt.timedelta(days=10 * sessions + 10), end)
        dates = [r["date"] for r in recent.orderBy(F.col("date").desc()).collect()]
        p = dates[sessions]
    store = _store(spark, "resume")
    pipelines.seed_marts(store, m, p)
    return pipelines.resume_indicator_marts(store, _day_bars(spark, root), hol, end)


def _step(spark: SparkSession, root: str, ds: dt.date | None, table: str, schema, advance) -> DataFrame:
    m = market(spark, root)
    ds = ds or m.span[1]
    hol = holidays(spark, root)
    p = pipelines.previous_session(hol, ds)
    store = _store(spark, f"{table}-step")
    history = pipelines.history_marts(m)
    tables = [table] if table != MACD_TABLE else [EMA_TABLE, table]
    for t in tables:
        store.overwrite_partitions(history[t].where(F.col("date") == F.lit(p)), t)
    pipelines.require_state(store, table, p)
    day = _day_bars(spark, root)
    advance(store, day, ds, p)
    return store.read_partition(table, ds, schema)


def sma_step(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """Advance the SMA mart one session from the previous session's rows."""
    def advance(store, day, ds, p):
        prev = store.read_partition(SMA_TABLE, p, schemas.SMA_MART)
        store.overwrite_partitions(incremental.sma_step(day(ds), prev, ds), SMA_TABLE)

    return _step(spark, root, ds, SMA_TABLE, schemas.SMA_MART, advance)


def ema_step(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """Advance the EMA mart one session from the previous session's state."""
    def advance(store, day, ds, p):
        prev = store.read_partition(EMA_TABLE, p, schemas.EMA_MART)
        store.overwrite_partitions(incremental.ema_step(day(ds), prev, ds), EMA_TABLE)

    return _step(spark, root, ds, EMA_TABLE, schemas.EMA_MART, advance)


def latest_macd_session(spark: SparkSession, root: str) -> dt.date | None:
    """The latest session on which any ticker has a MACD value."""
    ready = macd_ops.macd_ready(_ema_mart(spark, root)).where("ready")
    return ready.agg(F.max("date")).first()[0]


def macd_step(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """Advance the MACD mart one session, after the EMA step for that day.

    ``ds`` defaults to the latest session that has MACD values: in the warehouse
    form a missing close ends a ticker's EMA for good, so recent sessions
    can hold none."""
    def advance(store, day, ds, p):
        prev_ema = store.read_partition(EMA_TABLE, p, schemas.EMA_MART)
        store.overwrite_partitions(incremental.ema_step(day(ds), prev_ema, ds), EMA_TABLE)
        ema_today = store.read_partition(EMA_TABLE, ds, schemas.EMA_MART)
        if macd_ops.macd_ready(ema_today).where("ready").count() > 0:
            prev = store.read_partition(MACD_TABLE, p, schemas.MACD_MART)
            store.overwrite_partitions(incremental.macd_step(ema_today, prev, ds), MACD_TABLE)

    return _step(spark, root, ds or latest_macd_session(spark, root), MACD_TABLE, schemas.MACD_MART, advance)


def volatility_step(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """Advance the volatility mart one session."""
    def advance(store, day, ds, p):
        prev = store.read_partition(VOL_TABLE, p, schemas.VOLATILITY_MART)
        store.overwrite_partitions(incremental.volatility_step(day(ds), day(p), prev, ds), VOL_TABLE)

    return _step(spark, root, ds, VOL_TABLE, schemas.VOLATILITY_MART, advance)


def _vendor_load(spark: SparkSession, root: str, kind: str, since: dt.date | None) -> DataFrame:
    store = _store(spark, f"vendor-{kind}")
    table = f"historical_{kind}"
    rows = vendor_series(read_input(spark, root, "vendor_indicators"), kind, since)
    store.append_new(rows, table, ["ticker", "date"], schemas.vendor_series(kind))
    loaded = store.read(table, schemas.vendor_series(kind))
    return loaded if since is None else loaded.where(F.col("date") >= F.lit(since))


def load_vendor_sma(spark: SparkSession, root: str, since: dt.date | None = None) -> DataFrame:
    """The vendor's SMA series since ``since`` (default: all) into the historical table."""
    return _vendor_load(spark, root, "sma", since)


def load_vendor_ema(spark: SparkSession, root: str, since: dt.date | None = None) -> DataFrame:
    """The vendor's EMA series since ``since`` (default: all) into the historical table."""
    return _vendor_load(spark, root, "ema", since)


# ----------------------------------------------------------------- whole feeds

#: Where the vendor's endpoints are.
API = "https://api.marketfeed.test"


def _listed_tickers(spark: SparkSession, root: str) -> DataFrame:
    listings = read_input(spark, root, "ticker_listings")
    return listings.join(F.broadcast(listings.agg(F.max("extraction_date").alias("extraction_date"))), "extraction_date", "left_semi")


def read_paged_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every page of every feed the vendor answers, in the order of
    ``next_url``, with the error that makes a feed incomplete."""
    answers = feeds.land(_store(spark, "paged-feed"), read_input(spark, root, "api_responses"), "pages")
    lists = answers.where(~F.col("url").rlike("/v1/(related-companies|indicators)/"))
    return feeds.feed_pages(lists)


def fetch_by_key(spark: SparkSession, root: str, api: str = API) -> DataFrame:
    """The raw answer to one request for peers per ticker of the latest listings."""
    answers = feeds.land(_store(spark, "by-key"), read_input(spark, root, "api_responses"), "answers")
    keys = _listed_tickers(spark, root).where("ticker IS NOT NULL").select("ticker").distinct()
    return feeds.asked(keys.withColumn("url", F.concat(F.lit(f"{api}/v1/related-companies/"), F.url_encode("ticker"))), answers).select(
        "ticker", "url", "http_status", "body", "error", "attempts"
    )


def price_feed_run(spark: SparkSession, root: str) -> DataFrame:
    """Load, audit and publish every session the daily-bars feed offers."""
    return feeds.price_feed_run(_store(spark, "price-feed"), read_input(spark, root, "api_responses"), holidays(spark, root))


def news_feed_run(spark: SparkSession, root: str) -> DataFrame:
    """Load and flatten the articles of every date the news feed offers."""
    return feeds.news_feed_run(_store(spark, "news-feed"), read_input(spark, root, "api_responses"))


def reference_feed_run(spark: SparkSession, root: str, ds: dt.date | None = None) -> DataFrame:
    """Replace the lookup tables from the vendor's endpoints (stamped today)."""
    return feeds.reference_feed_run(_store(spark, "reference-feed"), read_input(spark, root, "api_responses"), API, ds or dt.date.today())


def vendor_indicator_run(spark: SparkSession, root: str) -> DataFrame:
    """The vendor's six moving averages of every listed ticker by date."""
    return feeds.vendor_indicator_run(_store(spark, "vendor-indicators"), read_input(spark, root, "api_responses"), _listed_tickers(spark, root), API)


def closure_calendar(spark: SparkSession, root: str, first_year: int = 2000, last_year: int = 2040) -> DataFrame:
    """Full-day closures of a range of years, by rule where the table has none."""
    return cal.closure_calendar(holidays(spark, root), first_year, last_year)


def score_unlabelled_news(spark: SparkSession, root: str) -> DataFrame:
    """The likely sentiment of every article without one, for each of its
    tickers. How often the model is right is stored in ``sentiment_accuracy``,
    beside the same figure for always giving the commonest sentiment."""
    store = _store(spark, "news-sentiment")
    found = sentiment.articles(read_input(spark, root, "news_articles"))
    store.replace(found, "scored_articles")
    stored = store.read("scored_articles", found.schema)
    store.replace(sentiment.accuracy(stored.where("n_votes > 0")), "sentiment_accuracy")
    return sentiment.score_unlabelled(stored)


def portfolio_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily value and return of every user's holdings."""
    return analytics.portfolio_performance(market(spark, root).grid, read_input(spark, root, "portfolio_holdings"))


def group_performance(
    spark: SparkSession, root: str, industry: str | None = None, lo: float | None = None, hi: float | None = None,
    start: dt.date | None = None, end: dt.date | None = None,
) -> DataFrame:
    """How the stocks of an industry or of a range of market caps did from
    ``start`` to ``end``, served from the stored bars and volatility mart (which
    this job loads first)."""
    store = _store(spark, "group-performance")
    store.overwrite_partitions(bronze_bars(read_bar_history(spark, root)), pipelines.BRONZE_PRICES)
    store.overwrite_partitions(annualised_volatility(spark, root).select(*schemas.VOLATILITY_MART.fieldNames()), VOL_TABLE)
    return serving.group_performance(
        store.read(pipelines.BRONZE_PRICES, schemas.DAILY_STOCK_PRICES), store.read(VOL_TABLE, schemas.VOLATILITY_MART),
        serving.group(dimension(spark, root), industry, lo, hi), read_input(spark, root, "news_articles"), start, end,
    )


def repair_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine unusable bars, keep one version of each, and publish the days."""
    return pipelines.repair_price_history(_store(spark, "repair"), bronze_bars(read_bar_history(spark, root)))


def market_summary(spark: SparkSession, root: str) -> DataFrame:
    """The whole market's day: rises, falls, volume, new highs and lows."""
    m = market(spark, root, CLOSE_ONLY + ("high", "low"))
    return studies.market_summary(m.bars, vol_ops.daily_returns(m.grid), holidays(spark, root))


def explain_price_moves(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Unusually large daily moves with the news since the previous close."""
    history = vol_ops.return_history(vol_ops.daily_returns(market(spark, root).grid))
    store, moves = _store(spark, "moves"), studies.unusual_moves(vol_ops.annualised_volatility(history, keep=True), holidays(spark, root), k)
    store.replace(moves, "unusual_moves")
    return studies.explain_moves(store.read("unusual_moves", moves.schema), read_input(spark, root, "news_articles"))


def crossover_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What trading on MACD signal crossovers would have brought each stock."""
    m = market(spark, root)
    return studies.crossover_backtest(macd_ops.standard_crossovers(ema_ops.standard_trend(m.bars)), m.bars)


def link_news_companies(spark: SparkSession, root: str) -> DataFrame:
    """Companies that articles name without listing their tickers."""
    return studies.named_companies(read_input(spark, root, "news_articles"), read_input(spark, root, "ticker_listings"))
