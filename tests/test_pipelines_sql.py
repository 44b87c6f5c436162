"""Loads, steps and pipelines against DuckDB SQL over the sf0.01 tables."""

import pytest

from tickerlake.plans import jobs
from tickerlake.plans import reference_sql as sql
from tests.support import compare_with_sql, data_dir

CASES = [
    ("accepted_pages", sql.ACCEPTED_PAGES),
    ("load_daily_bars", sql.LOAD_DAILY_BARS),
    ("daily_price_run", sql.DAILY_PRICE_RUN),
    ("load_bar_history", sql.LOAD_BAR_HISTORY),
    ("publish_price_history", sql.PUBLISH_PRICE_HISTORY),
    ("ingest_news", sql.INGEST_NEWS),
    ("load_news_day", sql.LOAD_NEWS_DAY),
    ("ingest_tickers", sql.INGEST_TICKERS),
    ("ingest_ticker_types", sql.INGEST_TICKER_TYPES),
    ("ingest_overview", sql.INGEST_OVERVIEW),
    ("ingest_related", sql.INGEST_RELATED),
    ("refresh_dimensions", sql.REFRESH_DIMENSIONS),
    ("load_vendor_sma", sql.LOAD_VENDOR_SMA),
    ("load_vendor_ema", sql.LOAD_VENDOR_EMA),
    ("sma_step", sql.SMA_STEP),
    ("ema_step", sql.EMA_STEP),
    ("macd_step", sql.MACD_STEP),
    ("volatility_step", sql.VOLATILITY_STEP),
    ("backfill_indicators", sql.BACKFILL_INDICATORS),
    ("resume_indicator_marts", sql.RESUME_INDICATOR_MARTS),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, query):
    root = data_dir("sf0.01")
    compare_with_sql(getattr(jobs, name)(spark, root), query, root)
