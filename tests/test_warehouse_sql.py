"""Calendar, audit, warehouse, serving and news jobs against DuckDB SQL."""

import math

import pytest

from tickerlake.plans import jobs
from tickerlake.plans import reference_sql as sql
from tests.support import compare_with_sql, data_dir, duck

CASES = [
    ("trading_calendar", sql.TRADING_CALENDAR, False),
    ("previous_session", sql.PREVIOUS_SESSION, False),
    ("sessions_only", sql.SESSIONS_ONLY, False),
    ("audit_prices", sql.AUDIT_PRICES, False),
    ("check_presence", sql.CHECK_PRESENCE, False),
    ("check_unique", sql.CHECK_UNIQUE, False),
    ("check_non_negative", sql.CHECK_NON_NEGATIVE, False),
    ("check_not_null", sql.CHECK_NOT_NULL, False),
    ("quarantine_bad_bars", sql.QUARANTINE_BAD_BARS, False),
    ("missing_sessions", sql.MISSING_SESSIONS, False),
    ("data_freshness", sql.DATA_FRESHNESS, False),
    ("vendor_sma_agreement", sql.VENDOR_SMA_AGREEMENT, False),
    ("price_fact", sql.PRICE_FACT, False),
    ("news_fact", sql.NEWS_FACT, False),
    ("ticker_dimension", sql.TICKER_DIMENSION, False),
    ("listed_universe", sql.LISTED_UNIVERSE, False),
    ("related_dimension", sql.RELATED_DIMENSION, False),
    ("market_cap_band", sql.MARKET_CAP_BAND, False),
    ("sample_tickers", sql.SAMPLE_TICKERS, False),
    ("listing_changes", sql.LISTING_CHANGES, False),
    ("load_industry_codes", sql.LOAD_INDUSTRY_CODES, False),
    ("candlesticks", sql.CANDLESTICKS, True),
    ("indicator_lookup", sql.INDICATOR_LOOKUP, True),
    ("indicator_panel", sql.INDICATOR_PANEL, True),
    ("industry_indicators", sql.INDUSTRY_INDICATORS, False),
    ("industry_activity", sql.INDUSTRY_ACTIVITY, False),
    ("industry_volatility", sql.INDUSTRY_VOLATILITY, False),
    ("crossover_screen", sql.CROSSOVER_SCREEN, False),
    ("peer_volatility_gap", sql.PEER_VOLATILITY_GAP, False),
    ("daily_sentiment", sql.DAILY_SENTIMENT, False),
    ("industry_sentiment_daily", sql.INDUSTRY_SENTIMENT_DAILY, False),
    ("news_ticker_mentions", sql.NEWS_TICKER_MENTIONS, False),
    ("sentiment_return_link", sql.SENTIMENT_RETURN_LINK, False),
    ("ema_standard", sql.EMA_STANDARD, False),
    ("macd_standard", sql.MACD_STANDARD, False),
    ("rsi", sql.RSI, False),
    ("portfolio_performance", sql.PORTFOLIO_PERFORMANCE, False),
    ("group_performance", sql.GROUP_PERFORMANCE, False),
]


@pytest.mark.parametrize("name,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, query, ordered):
    root = data_dir("sf0.01")
    df = getattr(jobs, name)(spark, root)
    compare_with_sql(df, query, root, ordered=ordered)


def test_sector_correlation(spark):
    root = data_dir("sf0.01")
    compare_with_sql(jobs.sector_correlation(spark, root), sql.SECTOR_CORRELATION, root, rel=1e-6, abs_=1e-9)


def test_approx_news_ticker_reach_within_five_percent(spark):
    root = data_dir("sf0.01")
    exact = dict(duck(root).sql(sql.NEWS_TICKER_REACH_EXACT).fetchall())
    got = {r["month"]: r["approx_distinct_tickers"] for r in jobs.approx_news_ticker_reach(spark, root).collect()}
    assert got.keys() == exact.keys()
    for month, value in got.items():
        assert abs(value - exact[month]) <= 0.05 * exact[month], (month, value, exact[month])


def test_approx_return_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    groups = {(s, m): v for s, m, v in duck(root).sql(sql.RETURN_QUANTILE_GROUPS).fetchall()}
    rows = jobs.approx_return_quantiles(spark, root).collect()
    assert {(r["sic_description"], r["month"]) for r in rows} == set(groups)
    for r in rows:
        values = groups[(r["sic_description"], r["month"])]
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r, q)
