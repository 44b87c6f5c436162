"""Declared schemas of every input and output table.

Inputs are always read with these schemas (by column name, never inferred);
outputs are built to match them.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


INSIGHT = _struct(("ticker", S), ("sentiment", S), ("sentiment_reasoning", S))

# Raw inputs as the loaders receive them.
BAR_HISTORY = _struct(
    ("ticker", S), ("volume", D), ("open", D), ("close", D), ("high", D), ("low", D),
    ("window_start", L), ("transactions", I),
)
BAR_PAGES = _struct(
    ("fetch_id", S), ("request_date", DATE), ("page_token", S), ("fetched_at", TS),
    ("http_status", I), ("body", S),
)
NEWS_ARTICLES = _struct(
    ("id", S), ("title", S), ("article_url", S), ("tickers", T.ArrayType(S)), ("description", S),
    ("keywords", T.ArrayType(S)), ("insights", T.ArrayType(INSIGHT)), ("published_utc", S),
    ("extraction_date", DATE),
)
TICKER_LISTINGS = _struct(
    ("ticker", S), ("name", S), ("market", S), ("locale", S), ("primary_exchange", S), ("type", S),
    ("active", B), ("currency_name", S), ("cik", S), ("last_updated_utc", S), ("extraction_date", DATE),
)
TICKER_TYPES = _struct(("code", S), ("description", S), ("asset_class", S), ("locale", S))
COMPANY_PROFILES = _struct(
    ("ticker", S), ("name", S), ("description", S), ("sic_code", S), ("sic_description", S),
    ("market_cap", D), ("total_employees", I), ("homepage_url", S), ("list_date", S),
    ("extraction_date", DATE),
)
PEER_LISTS = _struct(("ticker", S), ("related_tickers", T.ArrayType(S)), ("extraction_date", DATE))
INDUSTRY_CODES = _struct(("sic_code", S), ("clean_title", S), ("office", S))
VENDOR_INDICATORS = _struct(
    ("ticker", S), ("indicator", S), ("window_size", I), ("timestamp", L), ("value", D),
)
MARKET_HOLIDAYS = _struct(("holiday_date", DATE), ("name", S), ("status", S), ("close_time_et", S))
API_RESPONSES = _struct(("url", S), ("attempt", I), ("http_status", I), ("body", S))
PORTFOLIO_HOLDINGS = _struct(
    ("holding_id", S), ("user_id", S), ("ticker", S), ("shares", D), ("start_date", DATE), ("end_date", DATE),
)

INPUTS: dict[str, T.StructType] = {
    "bar_history": BAR_HISTORY,
    "bar_pages": BAR_PAGES,
    "news_articles": NEWS_ARTICLES,
    "ticker_listings": TICKER_LISTINGS,
    "ticker_types": TICKER_TYPES,
    "company_profiles": COMPANY_PROFILES,
    "peer_lists": PEER_LISTS,
    "industry_codes": INDUSTRY_CODES,
    "vendor_indicators": VENDOR_INDICATORS,
    "market_holidays": MARKET_HOLIDAYS,
    "api_responses": API_RESPONSES,
    "portfolio_holdings": PORTFOLIO_HOLDINGS,
}

# Warehouse tables.
LANDED_ANSWERS = _struct(("url", S), ("http_status", I), ("body", S), ("error", S), ("attempts", I))
DAILY_STOCK_PRICES = _struct(
    ("ticker", S), ("volume", D), ("open", D), ("close", D), ("high", D), ("low", D),
    ("date", DATE), ("transactions", I),
)
PRICE_FACT = _struct(("ticker", S), ("aggregates", T.MapType(S, D)), ("date", DATE))
DAILY_NEWS = _struct(*[(f.name, f.dataType) for f in NEWS_ARTICLES.fields])
NEWS_FACT = _struct(
    ("id", S), ("title", S), ("article_url", S), ("description", S), ("keywords", T.ArrayType(S)),
    ("tickers", T.ArrayType(S)), ("ticker", S), ("sentiment", S), ("sentiment_reasoning", S),
    ("published_utc", TS), ("date", DATE),
)
ALL_TICKERS = _struct(
    ("ticker", S), ("name", S), ("market", S), ("locale", S), ("primary_exchange", S), ("type", S),
    ("active", B), ("extraction_date", DATE),
)
ALL_TICKER_TYPES = _struct(
    ("code", S), ("description", S), ("locale", S), ("asset_class", S), ("extraction_date", DATE),
)
OVERVIEW = _struct(
    ("ticker", S), ("name", S), ("description", S), ("sic_code", S), ("sic_description", S),
    ("market_cap", D), ("total_employees", I), ("extraction_date", DATE),
)
RELATED_TICKERS = _struct(("ticker", S), ("related_tickers", T.ArrayType(S)), ("extraction_date", DATE))
SIC_DESCRIPTION = _struct(("sic_code", I), ("sic_description", S))
DIM_TICKERS = _struct(
    ("ticker", S), ("name", S), ("description", S), ("market", S), ("locale", S),
    ("primary_exchange", S), ("type", S), ("type_name", S), ("sic_code", I), ("sic_description", S),
    ("market_cap", D), ("total_employees", I), ("active", B), ("date", DATE),
)
DIM_RELATED_TICKERS = _struct(("ticker", S), ("related_tickers", T.ArrayType(S)), ("date", DATE))
SMA_MART = _struct(
    ("ticker", S), ("cumulative_200_day_close_price", T.ArrayType(D)),
    ("cumulative_5_day_ma", D), ("cumulative_20_day_ma", D), ("cumulative_50_day_ma", D),
    ("cumulative_100_day_ma", D), ("cumulative_200_day_ma", D), ("date", DATE),
)
EMA_MART = _struct(
    ("ticker", S), ("cumulative_27_day_close_price", T.ArrayType(D)), ("ema_12_day", D),
    ("ema_26_day", D), ("date", DATE),
)
MACD_MART = _struct(
    ("ticker", S), ("cumulative_9_day_macd", T.ArrayType(D)), ("macd_line", D), ("signal_line", D),
    ("signal_line_crossover", S), ("zero_crossover", S), ("date", DATE),
)
VOLATILITY_MART = _struct(
    ("ticker", S), ("cumulative_30_day_returns", T.ArrayType(D)), ("annualised_7d_volatility", D),
    ("annualised_30d_volatility", D), ("date", DATE),
)


def vendor_series(kind: str) -> T.StructType:
    """Schema of the historical vendor indicator table for ``kind`` (sma or ema)."""
    return _struct(
        ("ticker", S), (f"12_day_{kind}", D), (f"26_day_{kind}", D), (f"50_day_{kind}", D), ("date", DATE),
    )
