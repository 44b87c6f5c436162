"""Independent DuckDB SQL for jobs whose result SQL can state.

Each constant computes what the job of the same name returns with its
default parameters, over views named after the input tables
(``bar_history``, ``market_holidays``, ...). The tests run both and compare.
The SQL is written from the definitions, not from the Spark plans: the
session grid is a join of tickers to sessions, and the EMA a recursive CTE.
"""

from __future__ import annotations

# ------------------------------------------------------------------ fragments

# Bronze rows: the UTC date of the epoch-nanosecond window start.
_BRONZE = """
bronze AS (
    SELECT ticker, volume, open, close, high, low,
           CAST(DATE '1970-01-01' + CAST(window_start // 86400000000000 AS INTEGER) AS DATE) AS date,
           transactions
    FROM bar_history
)"""

# One bar per (ticker, date): greatest volume, then greatest close.
_BARS = _BRONZE + """,
bars AS (
    SELECT ticker, date, volume, open, close, high, low, transactions
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY ticker, date
            ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
                     high DESC NULLS LAST, low DESC NULLS LAST, transactions DESC NULLS LAST) AS rn
        FROM bronze WHERE ticker IS NOT NULL)
    WHERE rn = 1
),
rbars AS (
    SELECT *, CAST(round(CAST(close AS DECIMAL(38, 10)), 2) AS DOUBLE) AS c FROM bars
)"""

# Sessions from the first to the last bar date, numbered.
_SESSIONS = """,
span AS (SELECT min(date) AS lo, max(date) AS hi FROM bars),
alldays AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
sessions AS (
    SELECT date, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS idx
    FROM alldays d
    WHERE dayofweek(date) BETWEEN 1 AND 5
      AND NOT EXISTS (SELECT 1 FROM market_holidays h WHERE h.status = 'closed' AND h.holiday_date = d.date)
)"""

# Each ticker on every session from its first bar through the last bar date.
_GRID = _BARS + _SESSIONS + """,
firsts AS (SELECT ticker, min(date) AS first_date FROM bars GROUP BY ticker),
grid AS (
    SELECT f.ticker, s.idx, s.date, b.ticker IS NOT NULL AS has_bar, b.volume, b.close, b.c,
           CAST(round(b.c * 100) AS BIGINT) AS c_cents
    FROM firsts f
    JOIN sessions s ON s.date >= f.first_date
    LEFT JOIN rbars b ON b.ticker = f.ticker AND b.date = s.date
)"""

_SMA_SELECT = """
SELECT ticker,
       list_reverse(list(c) OVER w200) AS cumulative_200_day_close_price,
       CASE WHEN count(c_cents) OVER w5 = 5 THEN sum(c_cents) OVER w5 / 500e0 END AS cumulative_5_day_ma,
       CASE WHEN count(c_cents) OVER w20 = 20 THEN sum(c_cents) OVER w20 / 2000e0 END AS cumulative_20_day_ma,
       CASE WHEN count(c_cents) OVER w50 = 50 THEN sum(c_cents) OVER w50 / 5000e0 END AS cumulative_50_day_ma,
       CASE WHEN count(c_cents) OVER w100 = 100 THEN sum(c_cents) OVER w100 / 10000e0 END AS cumulative_100_day_ma,
       CASE WHEN count(c_cents) OVER w200 = 200 THEN sum(c_cents) OVER w200 / 20000e0 END AS cumulative_200_day_ma,
       date
FROM grid
WINDOW w5 AS (PARTITION BY ticker ORDER BY idx ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY ticker ORDER BY idx ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY ticker ORDER BY idx ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       w100 AS (PARTITION BY ticker ORDER BY idx ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
       w200 AS (PARTITION BY ticker ORDER BY idx ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)"""

# The EMA mart as a recursive CTE over the numbered grid.
_EMA_BODY = """,
gi AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY idx) AS i FROM grid),
seeds AS (
    SELECT ticker,
           CASE WHEN count(c_cents) FILTER (WHERE i <= 12) = 12
                THEN sum(c_cents) FILTER (WHERE i <= 12) / 1200e0 END AS s12,
           CASE WHEN count(c_cents) FILTER (WHERE i <= 26) = 26
                THEN sum(c_cents) FILTER (WHERE i <= 26) / 2600e0 END AS s26
    FROM gi GROUP BY ticker
),
r12(ticker, i, e) AS (
    SELECT g.ticker, g.i, s.s12 FROM gi g JOIN seeds s ON s.ticker = g.ticker WHERE g.i = 12
    UNION ALL
    SELECT g.ticker, g.i, g.c * 0.153846e0 + r.e * 0.846154e0
    FROM r12 r JOIN gi g ON g.ticker = r.ticker AND g.i = r.i + 1
),
r26(ticker, i, e) AS (
    SELECT g.ticker, g.i, s.s26 FROM gi g JOIN seeds s ON s.ticker = g.ticker WHERE g.i = 26
    UNION ALL
    SELECT g.ticker, g.i, g.c * 0.074074e0 + r.e * 0.925926e0
    FROM r26 r JOIN gi g ON g.ticker = r.ticker AND g.i = r.i + 1
),
ema AS (
    SELECT g.ticker, g.idx, g.date,
           list_reverse(list(g.c) OVER (PARTITION BY g.ticker ORDER BY g.idx
                                        ROWS BETWEEN 26 PRECEDING AND CURRENT ROW)) AS cumulative_27_day_close_price,
           a.e AS ema_12_day, b.e AS ema_26_day
    FROM gi g
    LEFT JOIN r12 a ON a.ticker = g.ticker AND a.i = g.i
    LEFT JOIN r26 b ON b.ticker = g.ticker AND b.i = g.i
)"""

_MACD_BODY = """,
lines AS (
    SELECT ticker, idx, date, ema_12_day - ema_26_day AS macd_line,
           idx - row_number() OVER (PARTITION BY ticker ORDER BY idx) AS run
    FROM ema WHERE ema_12_day IS NOT NULL AND ema_26_day IS NOT NULL
),
buffered AS (
    SELECT *, list_reverse(list(macd_line) OVER (PARTITION BY ticker, run ORDER BY idx
                                                 ROWS BETWEEN 8 PRECEDING AND CURRENT ROW)) AS cumulative_9_day_macd
    FROM lines
),
signals AS (
    SELECT *, CASE WHEN len(cumulative_9_day_macd) = 9
                   THEN list_reduce(cumulative_9_day_macd, lambda a, b: a + b) / 9e0 END AS signal_line
    FROM buffered
),
labelled AS (
    SELECT *,
           lag(macd_line) OVER (PARTITION BY ticker, run ORDER BY idx) AS m_prev,
           lag(signal_line) OVER (PARTITION BY ticker, run ORDER BY idx) AS s_prev
    FROM signals
),
macd AS (
    SELECT ticker, idx, date, cumulative_9_day_macd, macd_line, signal_line,
           CASE WHEN macd_line >= signal_line AND m_prev < s_prev THEN 'bullish_signal_cross'
                WHEN macd_line <= signal_line AND m_prev > s_prev THEN 'bearish_signal_cross' END
               AS signal_line_crossover,
           CASE WHEN macd_line >= 0 AND m_prev < 0 THEN 'bullish_zero_cross'
                WHEN macd_line <= 0 AND m_prev > 0 THEN 'bearish_zero_cross' END AS zero_crossover
    FROM labelled
)"""

_RETURNS_BODY = """,
lagged AS (
    SELECT *, lag(c) OVER (PARTITION BY ticker ORDER BY idx) AS c_prev,
           coalesce(lag(has_bar) OVER (PARTITION BY ticker ORDER BY idx), false) AS prev_has
    FROM grid
),
returns AS (
    SELECT ticker, idx, date,
           CASE WHEN c_prev <> 0 THEN (c / c_prev - 1e0) * 100e0 END AS daily_return
    FROM lagged WHERE has_bar OR prev_has
),
runs AS (
    SELECT *, sum(CASE WHEN daily_return IS NULL THEN 1 ELSE 0 END)
                  OVER (PARTITION BY ticker ORDER BY idx ROWS UNBOUNDED PRECEDING) AS run
    FROM returns
),
history AS (
    SELECT ticker, idx, date, daily_return,
           CASE WHEN daily_return IS NOT NULL THEN list_reverse(list_filter(
               list(daily_return) OVER (PARTITION BY ticker, run ORDER BY idx
                                        ROWS BETWEEN 29 PRECEDING AND CURRENT ROW),
               lambda x: x IS NOT NULL)) END AS cumulative_30_day_returns
    FROM runs
),
moments AS (
    SELECT *, len(cumulative_30_day_returns) AS n,
           list_reduce(list_slice(cumulative_30_day_returns, 1, 7), lambda a, b: a + b) / 7e0 AS m7,
           list_reduce(list_slice(cumulative_30_day_returns, 1, 30), lambda a, b: a + b) / 30e0 AS m30
    FROM history
),
ssd AS (
    SELECT *,
           CASE WHEN n >= 7 THEN list_reduce(list_transform(list_slice(cumulative_30_day_returns, 1, 7),
                lambda x: pow(x - m7, 2)), lambda a, b: a + b) END AS ssd7,
           CASE WHEN n >= 30 THEN list_reduce(list_transform(list_slice(cumulative_30_day_returns, 1, 30),
                lambda x: pow(x - m30, 2)), lambda a, b: a + b) END AS ssd30
    FROM moments
)"""

_EMA = _GRID + _EMA_BODY
_MACD = _EMA + _MACD_BODY
_RETURNS = _GRID + _RETURNS_BODY


def _round2(x: str) -> str:
    """Half-up rounding to cents of the shortest decimal form, as Spark's round."""
    return f"CAST(round(CAST({x} AS DECIMAL(38, 10)), 2) AS DOUBLE)"


# The latest listings snapshot and the ticker dimension built on it.
_DIMENSION = """
snapdate AS (SELECT max(extraction_date) AS ds FROM ticker_listings),
snap AS (
    SELECT DISTINCT ON (l.ticker) l.* FROM ticker_listings l, snapdate
    WHERE l.extraction_date = snapdate.ds ORDER BY l.ticker
),
prof AS (
    SELECT DISTINCT ON (ticker) ticker, description, TRY_CAST(trim(sic_code) AS INTEGER) AS sic_code,
           market_cap, total_employees
    FROM company_profiles WHERE ticker IS NOT NULL
    ORDER BY ticker, extraction_date DESC
),
codes AS (
    SELECT TRY_CAST(trim(sic_code) AS INTEGER) AS code, min(clean_title) AS sic_description
    FROM industry_codes GROUP BY 1
),
types AS (SELECT code, min(description) AS type_name FROM ticker_types GROUP BY code),
dim AS (
    SELECT s.ticker, s.name, p.description, s.market, s.locale, s.primary_exchange, s.type, t.type_name,
           p.sic_code, c.sic_description, p.market_cap, p.total_employees, s.active, snapdate.ds AS date
    FROM snap s CROSS JOIN snapdate
    LEFT JOIN prof p ON p.ticker = s.ticker
    LEFT JOIN codes c ON c.code = p.sic_code
    LEFT JOIN types t ON t.code = s.type
)"""

# De-duplicated articles.
_ARTICLES = """
articles AS (SELECT DISTINCT ON (extraction_date, id) * FROM news_articles WHERE id IS NOT NULL)"""

_VOTES = _ARTICLES + """,
exploded AS (
    SELECT id, CAST(timezone('UTC', try_cast(nullif(trim(published_utc), '') AS TIMESTAMPTZ)) AS DATE) AS date,
           unnest(insights) AS i
    FROM articles
),
votes AS (
    SELECT DISTINCT ON (id, ticker) id, ticker, date, sentiment
    FROM (SELECT id, upper(i.ticker) AS ticker, date, lower(trim(i.sentiment)) AS sentiment FROM exploded)
    WHERE date IS NOT NULL AND ticker IS NOT NULL
    ORDER BY id, ticker, date, sentiment NULLS FIRST
),
sentiment AS (
    SELECT ticker, date,
           count(*) FILTER (WHERE sentiment = 'positive') AS positive,
           count(*) FILTER (WHERE sentiment = 'negative') AS negative,
           count(*) FILTER (WHERE sentiment = 'neutral') AS neutral
    FROM votes GROUP BY ticker, date
)"""

# ------------------------------------------------------------------- queries

SMA = "WITH " + _GRID + _SMA_SELECT

SMA_BACKFILL = "WITH " + _BARS + """,
cb AS (SELECT ticker, date, CAST(round(c * 100) AS BIGINT) AS k FROM rbars)
SELECT ticker, date,
       sum(k) OVER w5 / (count(k) OVER w5 * 100e0) AS cumulative_5_day_ma,
       sum(k) OVER w20 / (count(k) OVER w20 * 100e0) AS cumulative_20_day_ma,
       sum(k) OVER w50 / (count(k) OVER w50 * 100e0) AS cumulative_50_day_ma,
       sum(k) OVER w100 / (count(k) OVER w100 * 100e0) AS cumulative_100_day_ma,
       sum(k) OVER w200 / (count(k) OVER w200 * 100e0) AS cumulative_200_day_ma
FROM cb
WINDOW w5 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
       w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
       w50 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 49 PRECEDING AND CURRENT ROW),
       w100 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW),
       w200 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)"""

CLOSE_HISTORY = "WITH " + _BARS + """
SELECT ticker, date,
       list_reverse(list(c) OVER (PARTITION BY ticker ORDER BY date
                                  ROWS BETWEEN 199 PRECEDING AND CURRENT ROW)) AS cumulative_200_day_close_price
FROM rbars"""

VOLUME_MOVING_AVERAGE = "WITH " + _GRID + """
SELECT ticker, date,
       CASE WHEN count(volume) OVER w = 20 THEN avg(volume) OVER w END AS volume_ma
FROM grid
WINDOW w AS (PARTITION BY ticker ORDER BY idx ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""

BOLLINGER_BANDS = "WITH " + _BARS + """,
kept AS (SELECT ticker, date, CAST(round(c * 100) AS BIGINT) AS k FROM rbars WHERE c IS NOT NULL),
stats AS (
    SELECT ticker, date, count(k) OVER w AS cnt, sum(k) OVER w AS s1, sum(k * k) OVER w AS s2
    FROM kept
    WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
bands AS (
    SELECT ticker, date, cnt, s1 / 2000e0 AS middle,
           sqrt(greatest(CAST(s2 * 20 - s1 * s1 AS DOUBLE) / 4000000e0, 0e0)) AS sd
    FROM stats
)
SELECT ticker, date,
       CASE WHEN cnt = 20 THEN middle END AS middle,
       CASE WHEN cnt = 20 THEN middle + 2e0 * sd END AS upper,
       CASE WHEN cnt = 20 THEN middle - 2e0 * sd END AS lower
FROM bands"""

WEEK52_HIGH_LOW = "WITH " + _BARS + """
SELECT ticker, date,
       max(CAST(round(CAST(high AS DECIMAL(38, 10)), 2) AS DOUBLE)) OVER w AS high_52w,
       min(CAST(round(CAST(low AS DECIMAL(38, 10)), 2) AS DOUBLE)) OVER w AS low_52w
FROM bars
WINDOW w AS (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 364 DAY PRECEDING AND CURRENT ROW)"""

EMA = "WITH RECURSIVE " + _EMA + """
SELECT ticker, cumulative_27_day_close_price, ema_12_day, ema_26_day, date FROM ema"""

MACD_LINE = "WITH RECURSIVE " + _EMA + """
SELECT ticker, date, ema_12_day - ema_26_day AS macd_line
FROM ema WHERE ema_12_day IS NOT NULL AND ema_26_day IS NOT NULL"""

MACD_READY = "WITH RECURSIVE " + _EMA + """
SELECT date, bool_or(ema_12_day IS NOT NULL AND ema_26_day IS NOT NULL) AS ready
FROM ema GROUP BY date"""

MACD_SIGNAL = "WITH RECURSIVE " + _MACD + """
SELECT ticker, date, cumulative_9_day_macd, macd_line, signal_line FROM macd"""

SIGNAL_CROSSOVERS = "WITH RECURSIVE " + _MACD + """
SELECT ticker, date, macd_line, signal_line, signal_line_crossover FROM macd"""

ZERO_CROSSOVERS = "WITH RECURSIVE " + _MACD + """
SELECT ticker, date, macd_line, zero_crossover FROM macd"""

DAILY_RETURNS = "WITH " + _RETURNS + """
SELECT ticker, date, daily_return FROM returns"""

RETURN_HISTORY = "WITH " + _RETURNS + """
SELECT ticker, date, daily_return, cumulative_30_day_returns FROM history"""

ANNUALISED_VOLATILITY = "WITH " + _RETURNS + """
SELECT ticker, cumulative_30_day_returns,
       CASE WHEN n >= 7 THEN sqrt(ssd7 / n) * sqrt(252e0) END AS annualised_7d_volatility,
       CASE WHEN n >= 30 THEN sqrt(ssd30 / n) * sqrt(252e0) END AS annualised_30d_volatility,
       date
FROM ssd"""

VOLATILITY_STANDARD = "WITH " + _RETURNS + """
SELECT ticker, date,
       CASE WHEN n >= 7 THEN sqrt(ssd7 / 7e0) * sqrt(252e0) END AS annualised_7d_volatility,
       CASE WHEN n >= 30 THEN sqrt(ssd30 / 30e0) * sqrt(252e0) END AS annualised_30d_volatility
FROM ssd"""

ORDERED_SERIES = "WITH " + _GRID + """,
mart AS (""" + _SMA_SELECT + """)
SELECT ticker, date, cumulative_5_day_ma FROM mart ORDER BY ticker, date DESC"""

_HOLIDAY_YEARS = """
bounds AS (
    SELECT make_date(year(min(holiday_date)), 1, 1) AS lo, make_date(year(max(holiday_date)), 12, 31) AS hi
    FROM market_holidays
),
alldays AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds)"""

_IS_SESSION = """dayofweek({d}) BETWEEN 1 AND 5
      AND NOT EXISTS (SELECT 1 FROM market_holidays h WHERE h.status = 'closed' AND h.holiday_date = {d})"""

TRADING_CALENDAR = "WITH " + _HOLIDAY_YEARS + """
SELECT date FROM alldays d WHERE """ + _IS_SESSION.format(d="d.date")

PREVIOUS_SESSION = "WITH " + _HOLIDAY_YEARS + """,
ext AS (
    SELECT CAST(unnest(generate_series(lo - INTERVAL 400 DAY, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds
),
sess AS (SELECT date FROM ext e WHERE """ + _IS_SESSION.format(d="e.date") + """)
SELECT a.date, (SELECT max(s.date) FROM sess s WHERE s.date < a.date) AS previous_session FROM alldays a"""

SESSIONS_ONLY = "WITH " + _BRONZE + """
SELECT * FROM bronze b WHERE """ + _IS_SESSION.format(d="b.date")

_AUDIT = "WITH " + _BARS + _SESSIONS + """,
stats AS (
    SELECT date, count(*) AS n, count(DISTINCT ticker) AS t,
           count(*) FILTER (WHERE """ + " OR ".join(f"{_round2(p)} < 0" for p in ("open", "close", "low", "high")) + """) AS neg,
           count(*) FILTER (WHERE open IS NULL OR close IS NULL OR low IS NULL OR high IS NULL) AS miss
    FROM bronze GROUP BY date
),
verdicts AS (
    SELECT s.date, coalesce(n, 0) > 0 AS there_is_data, coalesce(n, 0) = coalesce(t, 0) AS deduplicated,
           coalesce(neg, 0) = 0 AS no_negative_prices, coalesce(miss, 0) = 0 AS no_null_prices
    FROM sessions s LEFT JOIN stats USING (date)
)"""

AUDIT_PRICES = _AUDIT + """
SELECT *, there_is_data AND deduplicated AND no_negative_prices AND no_null_prices AS all_checks FROM verdicts"""
CHECK_PRESENCE = _AUDIT + "\nSELECT date, there_is_data FROM verdicts"
CHECK_UNIQUE = _AUDIT + "\nSELECT date, deduplicated FROM verdicts"
CHECK_NON_NEGATIVE = _AUDIT + "\nSELECT date, no_negative_prices FROM verdicts"
CHECK_NOT_NULL = _AUDIT + "\nSELECT date, no_null_prices FROM verdicts"

QUARANTINE_BAD_BARS = "WITH " + _BRONZE + """,
copies AS (SELECT ticker, date FROM bronze WHERE ticker IS NOT NULL GROUP BY ticker, date HAVING count(*) > 1),
tagged AS (
    SELECT b.ticker, b.date, b.open, b.close, b.high, b.low, b.volume,
           CASE WHEN b.ticker IS NULL THEN 'null_ticker'
                WHEN b.open IS NULL OR b.close IS NULL OR b.high IS NULL OR b.low IS NULL THEN 'null_price'
                WHEN b.open < 0 OR b.close < 0 OR b.high < 0 OR b.low < 0 THEN 'negative_price'
                WHEN c.ticker IS NOT NULL THEN 'duplicate' END AS reason
    FROM bronze b LEFT JOIN copies c ON c.ticker = b.ticker AND c.date = b.date
)
SELECT * FROM tagged WHERE reason IS NOT NULL"""

MISSING_SESSIONS = "WITH " + _GRID + """,
lasts AS (SELECT ticker, max(date) AS last_date FROM bars GROUP BY ticker)
SELECT g.ticker, g.date FROM grid g JOIN lasts l ON l.ticker = g.ticker
WHERE NOT g.has_bar AND g.date < l.last_date"""

DATA_FRESHNESS = "WITH " + _BARS + _SESSIONS + """,
lasts AS (SELECT ticker, max(date) AS last_date FROM bars GROUP BY ticker)
SELECT ticker, last_date,
       CAST((SELECT count(*) FROM sessions s WHERE s.date > l.last_date) AS INTEGER) AS sessions_behind
FROM lasts l"""

VENDOR_SMA_AGREEMENT = "WITH " + _GRID + """,
mart AS (
    SELECT ticker, date,
           CASE WHEN count(c_cents) OVER w = 50 THEN sum(c_cents) OVER w / 5000e0 END AS our_value
    FROM grid WINDOW w AS (PARTITION BY ticker ORDER BY idx ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
v AS (
    SELECT DISTINCT ticker, indicator, window_size, timestamp, value FROM vendor_indicators
    WHERE indicator = 'sma' AND window_size = 50
),
vd AS (
    SELECT ticker, CAST(DATE '1970-01-01' + CAST(timestamp // 86400000 AS INTEGER) AS DATE) AS date,
           value AS vendor_value
    FROM v WHERE value IS NOT NULL
)
SELECT vd.ticker, vd.date, vendor_value, our_value, abs(vendor_value - our_value) AS abs_diff,
       CASE WHEN vendor_value <> 0 THEN abs(vendor_value - our_value) / abs(vendor_value) END AS rel_diff
FROM vd JOIN mart m ON m.ticker = vd.ticker AND m.date = vd.date
WHERE our_value IS NOT NULL"""

PRICE_FACT = "WITH " + _BRONZE + """
SELECT ticker,
       MAP {'open': """ + _round2("open") + """, 'close': """ + _round2("close") + """,
            'low': """ + _round2("low") + """, 'high': """ + _round2("high") + """,
            'volume': volume, 'transactions': CAST(transactions AS DOUBLE)} AS aggregates,
       date
FROM bronze"""

_INSIGHT_TYPE = "STRUCT(ticker VARCHAR, sentiment VARCHAR, sentiment_reasoning VARCHAR)"

NEWS_FACT = "WITH " + _ARTICLES + """,
x AS (
    SELECT a.*, unnest(CASE WHEN insights IS NULL OR len(insights) = 0
                            THEN [NULL::""" + _INSIGHT_TYPE + """] ELSE insights END) AS i
    FROM articles a
)
SELECT id, title, article_url, description, keywords, tickers, i.ticker AS ticker, i.sentiment AS sentiment,
       i.sentiment_reasoning AS sentiment_reasoning,
       try_cast(nullif(trim(published_utc), '') AS TIMESTAMPTZ) AS published_utc, extraction_date AS date
FROM x"""

TICKER_DIMENSION = "WITH " + _DIMENSION + "\nSELECT * FROM dim"

_UNIVERSE = _DIMENSION + """,
universe AS (SELECT DISTINCT ticker FROM snap WHERE market = 'stocks' AND primary_exchange = 'XNAS'),
related AS (
    SELECT DISTINCT ON (p.ticker) p.ticker, p.related_tickers, snapdate.ds AS date
    FROM peer_lists p CROSS JOIN snapdate
    WHERE len(p.related_tickers) > 0 AND p.ticker IN (SELECT ticker FROM universe)
    ORDER BY p.ticker
)"""

LISTED_UNIVERSE = "WITH " + _UNIVERSE + "\nSELECT ticker FROM universe"
RELATED_DIMENSION = "WITH " + _UNIVERSE + "\nSELECT * FROM related"

_BAND = _DIMENSION + """,
band AS (SELECT DISTINCT ON (ticker) ticker, market_cap FROM dim WHERE market_cap BETWEEN 2e9 AND 2e11)"""

MARKET_CAP_BAND = "WITH " + _BAND + "\nSELECT * FROM band"

SAMPLE_TICKERS = "WITH " + _BAND + """,
hashed AS (
    SELECT ticker, list_reduce(list_transform(range(1, 9), lambda i:
               CAST(instr('0123456789abcdef', substr(md5('0:' || ticker), i, 1)) - 1 AS BIGINT)),
               lambda a, b: a * 16 + b) AS h
    FROM (SELECT DISTINCT ticker FROM band)
)
SELECT ticker FROM hashed WHERE h / 4294967296e0 < 0.1e0"""

LISTING_CHANGES = """WITH
rows AS (SELECT DISTINCT ON (extraction_date, ticker) * FROM ticker_listings ORDER BY extraction_date, ticker),
snaps AS (
    SELECT extraction_date, row_number() OVER (ORDER BY extraction_date) AS k
    FROM (SELECT DISTINCT extraction_date FROM rows)
),
t AS (SELECT r.ticker, s.k, r.active, lower(trim(r.name)) AS nm FROM rows r JOIN snaps s USING (extraction_date)),
j AS (
    SELECT coalesce(c.k, p.k + 1) AS k, coalesce(c.ticker, p.ticker) AS ticker,
           p.ticker IS NOT NULL AS p_in, c.ticker IS NOT NULL AS c_in,
           p.active AS pa, c.active AS ca, p.nm AS pn, c.nm AS cn
    FROM (SELECT * FROM t WHERE k < (SELECT max(k) FROM snaps)) p
    FULL OUTER JOIN (SELECT * FROM t WHERE k > 1) c ON c.ticker = p.ticker AND c.k = p.k + 1
),
changes AS (
    SELECT k, ticker, 'added' AS change FROM j WHERE NOT p_in
    UNION ALL SELECT k, ticker, 'dropped' FROM j WHERE NOT c_in
    UNION ALL SELECT k, ticker, 'delisted' FROM j WHERE p_in AND c_in AND pa AND NOT ca
    UNION ALL SELECT k, ticker, 'reactivated' FROM j WHERE p_in AND c_in AND NOT pa AND ca
    UNION ALL SELECT k, ticker, 'renamed' FROM j WHERE p_in AND c_in AND pn IS DISTINCT FROM cn
)
SELECT s.extraction_date AS date, x.ticker, x.change FROM changes x JOIN snaps s ON s.k = x.k"""

LOAD_INDUSTRY_CODES = """
SELECT TRY_CAST(trim(sic_code) AS INTEGER) AS sic_code, clean_title AS sic_description FROM industry_codes"""

CANDLESTICKS = "WITH " + _BARS + """
SELECT ticker, date, """ + ", ".join(f"{_round2(c)} AS {c}" for c in ("open", "high", "low", "close")) + """
FROM bars ORDER BY ticker, date DESC"""

_SMA_MART = _GRID + """,
sma AS (""" + _SMA_SELECT + """)"""

INDICATOR_LOOKUP = "WITH " + _SMA_MART + """
SELECT ticker, date, cumulative_20_day_ma, cumulative_50_day_ma FROM sma
WHERE date BETWEEN (SELECT hi FROM span) - INTERVAL 30 DAY AND (SELECT hi FROM span)
ORDER BY ticker, date DESC"""

_VOL_SELECT = """
SELECT ticker, idx, date, cumulative_30_day_returns,
       CASE WHEN n >= 7 THEN sqrt(ssd7 / n) * sqrt(252e0) END AS annualised_7d_volatility,
       CASE WHEN n >= 30 THEN sqrt(ssd30 / n) * sqrt(252e0) END AS annualised_30d_volatility
FROM ssd"""

INDICATOR_PANEL = "WITH RECURSIVE " + _GRID + _EMA_BODY + _MACD_BODY + _RETURNS_BODY + """,
sma AS (""" + _SMA_SELECT + """),
vol AS (""" + _VOL_SELECT + """),""" + _DIMENSION + """
SELECT b.ticker, b.date, d.name, d.sic_description, b.c AS close,
       s.cumulative_20_day_ma, s.cumulative_50_day_ma, e.ema_12_day, e.ema_26_day,
       m.macd_line, m.signal_line, v.annualised_30d_volatility
FROM rbars b
LEFT JOIN sma s ON s.ticker = b.ticker AND s.date = b.date
LEFT JOIN ema e ON e.ticker = b.ticker AND e.date = b.date
LEFT JOIN macd m ON m.ticker = b.ticker AND m.date = b.date
LEFT JOIN vol v ON v.ticker = b.ticker AND v.date = b.date
LEFT JOIN dim d ON d.ticker = b.ticker
ORDER BY b.ticker, b.date DESC"""

INDUSTRY_INDICATORS = "WITH " + _SMA_MART + "," + _DIMENSION + """
SELECT s.ticker, d.name, s.date, s.cumulative_20_day_ma, s.cumulative_50_day_ma
FROM sma s JOIN dim d ON d.ticker = s.ticker WHERE d.sic_code IS NOT NULL"""

INDUSTRY_ACTIVITY = "WITH " + _BARS + "," + _DIMENSION + """
SELECT b.ticker, b.date, """ + ", ".join(f"{_round2('b.' + c)} AS {c}" for c in ("open", "high", "low", "close")) + """,
       b.volume
FROM bars b WHERE b.ticker IN (SELECT ticker FROM dim WHERE sic_description IS NOT NULL)"""

INDUSTRY_VOLATILITY = "WITH " + _RETURNS + """,
vol AS (""" + _VOL_SELECT + """),""" + _DIMENSION + """
SELECT d.sic_description, v.date, avg(v.annualised_30d_volatility) AS avg_volatility, count(*) AS tickers
FROM vol v JOIN dim d ON d.ticker = v.ticker
WHERE v.annualised_30d_volatility IS NOT NULL AND d.sic_description IS NOT NULL
GROUP BY 1, 2"""

CROSSOVER_SCREEN = "WITH RECURSIVE " + _MACD + "," + _DIMENSION + """
SELECT m.ticker, d.name, m.macd_line, m.signal_line, m.signal_line_crossover, m.zero_crossover
FROM macd m LEFT JOIN dim d ON d.ticker = m.ticker
WHERE m.date = (SELECT hi FROM span)
  AND (m.signal_line_crossover IS NOT NULL OR m.zero_crossover IS NOT NULL)"""

PEER_VOLATILITY_GAP = "WITH " + _RETURNS + """,
vol AS (""" + _VOL_SELECT + """),""" + _UNIVERSE + """,
today AS (
    SELECT ticker, annualised_30d_volatility AS v FROM vol
    WHERE date = (SELECT hi FROM span) AND annualised_30d_volatility IS NOT NULL
),
edges AS (SELECT DISTINCT ticker, unnest(related_tickers) AS peer FROM related),
peers AS (
    SELECT e.ticker, count(t.v) AS peer_count, avg(t.v) AS peer_mean_vol
    FROM edges e LEFT JOIN today t ON t.ticker = e.peer GROUP BY e.ticker
)
SELECT o.ticker, o.v AS own_vol, p.peer_mean_vol, coalesce(p.peer_count, 0) AS peer_count,
       o.v - p.peer_mean_vol AS gap
FROM today o JOIN related r ON r.ticker = o.ticker LEFT JOIN peers p ON p.ticker = o.ticker"""

DAILY_SENTIMENT = "WITH " + _VOTES + "\nSELECT * FROM sentiment"

INDUSTRY_SENTIMENT_DAILY = "WITH " + _VOTES + "," + _DIMENSION + """
SELECT d.sic_description, s.date, sum(s.positive) AS positive, sum(s.negative) AS negative,
       sum(s.neutral) AS neutral, count(DISTINCT s.ticker) AS tickers
FROM sentiment s JOIN dim d ON d.ticker = s.ticker
WHERE d.sic_description IS NOT NULL
GROUP BY 1, 2"""

NEWS_TICKER_MENTIONS = "WITH " + _ARTICLES + """,
firsts AS (SELECT id, min(extraction_date) AS first_fetch FROM articles GROUP BY id),
named AS (
    SELECT DISTINCT id, upper(t) AS ticker FROM (SELECT id, unnest(tickers) AS t FROM articles) WHERE t IS NOT NULL
),
counts AS (
    SELECT CAST(date_trunc('month', f.first_fetch) AS DATE) AS month, n.ticker, count(*) AS articles
    FROM named n JOIN firsts f ON f.id = n.id GROUP BY 1, 2
),
ranked AS (
    SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY articles DESC, ticker ASC) AS INTEGER) AS rank,
           ticker, articles
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 10"""

# Exact distinct counts: the approximate job must lie within 5% of these.
NEWS_TICKER_REACH_EXACT = """
SELECT CAST(date_trunc('month', extraction_date) AS DATE) AS month, count(DISTINCT upper(t)) AS exact
FROM (SELECT extraction_date, unnest(tickers) AS t FROM news_articles) WHERE t IS NOT NULL GROUP BY 1"""

SENTIMENT_RETURN_LINK = "WITH " + _RETURNS + "," + _VOTES + """,
ext AS (
    SELECT CAST(unnest(generate_series(
        least((SELECT lo FROM span), (SELECT min(date) FROM sentiment)),
        greatest((SELECT hi FROM span), (SELECT max(date) FROM sentiment)) + INTERVAL 14 DAY,
        INTERVAL 1 DAY)) AS DATE) AS date
),
sess AS (SELECT date FROM ext e WHERE """ + _IS_SESSION.format(d="e.date") + """),
linked AS (
    SELECT s.ticker, s.date, s.positive - s.negative AS net_sentiment,
           (SELECT min(x.date) FROM sess x WHERE x.date > s.date) AS next_session
    FROM sentiment s
)
SELECT l.ticker, l.date, l.net_sentiment, l.next_session, r.daily_return AS next_return
FROM linked l JOIN returns r ON r.ticker = l.ticker AND r.date = l.next_session
WHERE r.daily_return IS NOT NULL"""

# Exact per-group values sorted, for checking the approximate quantiles by rank.
RETURN_QUANTILE_GROUPS = "WITH " + _RETURNS + "," + _DIMENSION + """
SELECT d.sic_description, CAST(date_trunc('month', r.date) AS DATE) AS month,
       list(r.daily_return ORDER BY r.daily_return) AS sorted_returns
FROM returns r JOIN dim d ON d.ticker = r.ticker
WHERE r.daily_return IS NOT NULL AND d.sic_description IS NOT NULL
GROUP BY 1, 2"""

SECTOR_CORRELATION = "WITH " + _RETURNS + "," + _DIMENSION + """,
means AS (
    SELECT d.sic_description AS s, r.date, avg(r.daily_return) AS r
    FROM returns r JOIN dim d ON d.ticker = r.ticker
    WHERE r.daily_return IS NOT NULL AND d.sic_description IS NOT NULL
    GROUP BY 1, 2
)
SELECT a.s AS industry_a, b.s AS industry_b, count(*) AS sessions,
       CASE WHEN count(*) >= 2 AND var_pop(a.r) > 0 AND var_pop(b.r) > 0 THEN corr(a.r, b.r) END AS correlation
FROM means a JOIN means b ON a.date = b.date AND a.s < b.s
GROUP BY 1, 2"""

_STANDARD = _BARS + """,
kept AS (
    SELECT ticker, date, c, CAST(round(c * 100) AS BIGINT) AS k,
           row_number() OVER (PARTITION BY ticker ORDER BY date) AS j
    FROM rbars WHERE c IS NOT NULL
),
sseeds AS (
    SELECT ticker,
           sum(k) FILTER (WHERE j <= 12) / 1200e0 AS s12, count(*) FILTER (WHERE j <= 12) AS n12,
           sum(k) FILTER (WHERE j <= 26) / 2600e0 AS s26, count(*) FILTER (WHERE j <= 26) AS n26
    FROM kept GROUP BY ticker
),
q12(ticker, j, e) AS (
    SELECT g.ticker, g.j, s.s12 FROM kept g JOIN sseeds s ON s.ticker = g.ticker WHERE g.j = 12
    UNION ALL
    SELECT g.ticker, g.j, g.c * (2e0 / 13e0) + r.e * (1e0 - 2e0 / 13e0)
    FROM q12 r JOIN kept g ON g.ticker = r.ticker AND g.j = r.j + 1
),
q26(ticker, j, e) AS (
    SELECT g.ticker, g.j, s.s26 FROM kept g JOIN sseeds s ON s.ticker = g.ticker WHERE g.j = 26
    UNION ALL
    SELECT g.ticker, g.j, g.c * (2e0 / 27e0) + r.e * (1e0 - 2e0 / 27e0)
    FROM q26 r JOIN kept g ON g.ticker = r.ticker AND g.j = r.j + 1
),
std AS (
    SELECT g.ticker, g.date, g.j, a.e AS ema_12_day, b.e AS ema_26_day
    FROM kept g LEFT JOIN q12 a ON a.ticker = g.ticker AND a.j = g.j
    LEFT JOIN q26 b ON b.ticker = g.ticker AND b.j = g.j
)"""

EMA_STANDARD = "WITH RECURSIVE " + _STANDARD + "\nSELECT ticker, date, ema_12_day, ema_26_day FROM std"

MACD_STANDARD = "WITH RECURSIVE " + _STANDARD + """,
ml AS (
    SELECT ticker, date, ema_12_day - ema_26_day AS m, row_number() OVER (PARTITION BY ticker ORDER BY date) AS q
    FROM std WHERE ema_12_day IS NOT NULL AND ema_26_day IS NOT NULL
),
mseed AS (SELECT ticker, list_reduce(list(m ORDER BY q), lambda a, b: a + b) / 9e0 AS s FROM ml WHERE q <= 9 GROUP BY ticker),
sig(ticker, q, s) AS (
    SELECT l.ticker, l.q, z.s FROM ml l JOIN mseed z ON z.ticker = l.ticker WHERE l.q = 9
    UNION ALL
    SELECT l.ticker, l.q, l.m * 0.2e0 + r.s * 0.8e0 FROM sig r JOIN ml l ON l.ticker = r.ticker AND l.q = r.q + 1
),
lab AS (
    SELECT l.ticker, l.date, l.m AS macd_line, g.s AS signal_line,
           lag(l.m) OVER (PARTITION BY l.ticker ORDER BY l.q) AS mp,
           lag(g.s) OVER (PARTITION BY l.ticker ORDER BY l.q) AS sp
    FROM ml l LEFT JOIN sig g ON g.ticker = l.ticker AND g.q = l.q
)
SELECT ticker, date, macd_line, signal_line,
       CASE WHEN macd_line >= signal_line AND mp < sp THEN 'bullish_signal_cross'
            WHEN macd_line <= signal_line AND mp > sp THEN 'bearish_signal_cross' END AS signal_line_crossover,
       CASE WHEN macd_line >= 0 AND mp < 0 THEN 'bullish_zero_cross'
            WHEN macd_line <= 0 AND mp > 0 THEN 'bearish_zero_cross' END AS zero_crossover
FROM lab"""

RSI = "WITH RECURSIVE " + _BARS + """,
kept AS (
    SELECT ticker, date, c, row_number() OVER (PARTITION BY ticker ORDER BY date) AS j,
           c - lag(c) OVER (PARTITION BY ticker ORDER BY date) AS d
    FROM rbars WHERE c IS NOT NULL
),
moves AS (SELECT *, greatest(d, 0e0) AS gain, greatest(-d, 0e0) AS loss FROM kept),
rseed AS (
    SELECT ticker, list_reduce(list(gain ORDER BY j), lambda a, b: a + b) / 14e0 AS ag,
           list_reduce(list(loss ORDER BY j), lambda a, b: a + b) / 14e0 AS al
    FROM moves WHERE j BETWEEN 2 AND 15 GROUP BY ticker HAVING count(*) = 14
),
w(ticker, j, ag, al) AS (
    SELECT m.ticker, m.j, s.ag, s.al FROM moves m JOIN rseed s ON s.ticker = m.ticker WHERE m.j = 15
    UNION ALL
    SELECT m.ticker, m.j, (w.ag * 13e0 + m.gain) / 14e0, (w.al * 13e0 + m.loss) / 14e0
    FROM w JOIN moves m ON m.ticker = w.ticker AND m.j = w.j + 1
)
SELECT m.ticker, m.date, CASE WHEN w.ag + w.al <> 0 THEN 100e0 * w.ag / (w.ag + w.al) END AS rsi
FROM moves m LEFT JOIN w ON w.ticker = m.ticker AND w.j = m.j"""

# ------------------------------------------------------- loads and pipelines

_PAGES = """
verdict AS (
    SELECT *, CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_status'
                   WHEN NOT ok THEN 'unparseable'
                   WHEN status IS DISTINCT FROM 'OK' THEN 'status'
                   WHEN NOT (coalesce(rc, 0) > 0 AND result_count > 0) THEN 'empty' END AS reason
    FROM (
        SELECT *, json_valid(body) AS ok,
               CASE WHEN json_valid(body) THEN json_extract_string(body, '$.status') END AS status,
               CASE WHEN json_valid(body) THEN TRY_CAST(json_extract_string(body, '$.resultsCount') AS BIGINT) END AS rc,
               CAST(CASE WHEN json_valid(body)
                         THEN coalesce(json_array_length(json_extract(body, '$.results')), 0) ELSE 0 END AS INTEGER)
                   AS result_count
        FROM bar_pages
    )
)"""

ACCEPTED_PAGES = "WITH " + _PAGES + """
SELECT fetch_id, request_date, page_token, reason IS NULL AS accepted, reason, status, result_count FROM verdict"""

_DAY_BARS = _PAGES + """,
latest AS (
    SELECT DISTINCT ON (request_date, page_token) * FROM verdict
    WHERE reason IS NULL AND request_date = (SELECT max(request_date) FROM bar_pages)
    ORDER BY request_date, page_token, fetched_at DESC, fetch_id DESC
),
recs AS (SELECT unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS r FROM latest),
fields AS (
    SELECT json_extract_string(r, '$.T') AS ticker,
           TRY_CAST(json_extract_string(r, '$.v') AS DOUBLE) AS volume,
           TRY_CAST(json_extract_string(r, '$.o') AS DOUBLE) AS open,
           TRY_CAST(json_extract_string(r, '$.c') AS DOUBLE) AS close,
           TRY_CAST(json_extract_string(r, '$.h') AS DOUBLE) AS high,
           TRY_CAST(json_extract_string(r, '$.l') AS DOUBLE) AS low,
           TRY_CAST(json_extract_string(r, '$.t') AS BIGINT) AS t,
           TRY_CAST(json_extract_string(r, '$.n') AS INTEGER) AS transactions
    FROM recs
),
day_bars AS (
    SELECT ticker, volume, open, close, high, low,
           CAST(DATE '1970-01-01' + CAST(t // 86400000 AS INTEGER) AS DATE) AS date, transactions
    FROM fields
    WHERE ticker IS NOT NULL AND volume IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL
      AND high IS NOT NULL AND low IS NOT NULL AND t IS NOT NULL
      AND CAST(DATE '1970-01-01' + CAST(t // 86400000 AS INTEGER) AS DATE) = (SELECT max(request_date) FROM bar_pages)
)"""

LOAD_DAILY_BARS = "WITH " + _DAY_BARS + "\nSELECT * FROM day_bars"

DAILY_PRICE_RUN = "WITH " + _DAY_BARS + """
SELECT ticker,
       MAP {'open': """ + _round2("open") + """, 'close': """ + _round2("close") + """,
            'low': """ + _round2("low") + """, 'high': """ + _round2("high") + """,
            'volume': volume, 'transactions': CAST(transactions AS DOUBLE)} AS aggregates,
       date
FROM day_bars"""

LOAD_BAR_HISTORY = "WITH " + _BRONZE + "\nSELECT * FROM bronze"

PUBLISH_PRICE_HISTORY = "WITH " + _BRONZE + """,
stats AS (
    SELECT date, count(*) AS n, count(DISTINCT ticker) AS t,
           count(*) FILTER (WHERE """ + " OR ".join(f"{_round2(p)} < 0" for p in ("open", "close", "low", "high")) + """) AS neg,
           count(*) FILTER (WHERE open IS NULL OR close IS NULL OR low IS NULL OR high IS NULL) AS miss
    FROM bronze GROUP BY date
),
passing AS (SELECT date FROM stats WHERE n > 0 AND n = t AND neg = 0 AND miss = 0)
SELECT ticker,
       MAP {'open': """ + _round2("open") + """, 'close': """ + _round2("close") + """,
            'low': """ + _round2("low") + """, 'high': """ + _round2("high") + """,
            'volume': volume, 'transactions': CAST(transactions AS DOUBLE)} AS aggregates,
       date
FROM bronze WHERE date IN (SELECT date FROM passing)"""

_NEWS_DAY = """
newsday AS (SELECT max(extraction_date) AS ds FROM news_articles),
dayrows AS (
    SELECT DISTINCT ON (id) n.* FROM news_articles n, newsday
    WHERE n.extraction_date = newsday.ds ORDER BY id
)"""

INGEST_NEWS = "WITH " + _NEWS_DAY + """
SELECT id, title, article_url, tickers, description, keywords, insights, published_utc, extraction_date
FROM dayrows WHERE id IS NOT NULL AND published_utc IS NOT NULL"""

LOAD_NEWS_DAY = "WITH " + _NEWS_DAY + """,
kept AS (SELECT * FROM dayrows WHERE id IS NOT NULL AND published_utc IS NOT NULL),
x AS (
    SELECT k.*, unnest(CASE WHEN insights IS NULL OR len(insights) = 0
                            THEN [NULL::""" + _INSIGHT_TYPE + """] ELSE insights END) AS i
    FROM kept k
)
SELECT id, title, article_url, description, keywords, tickers, i.ticker AS ticker, i.sentiment AS sentiment,
       i.sentiment_reasoning AS sentiment_reasoning,
       try_cast(nullif(trim(published_utc), '') AS TIMESTAMPTZ) AS published_utc, extraction_date AS date
FROM x"""

INGEST_TICKERS = """WITH snapdate AS (SELECT max(extraction_date) AS ds FROM ticker_listings)
SELECT ticker, name, market, locale, primary_exchange, type, active, extraction_date
FROM ticker_listings, snapdate
WHERE extraction_date = snapdate.ds
  AND ticker IS NOT NULL AND market IS NOT NULL AND locale IS NOT NULL AND active IS NOT NULL"""

INGEST_TICKER_TYPES = """WITH snapdate AS (SELECT max(extraction_date) AS ds FROM ticker_listings)
SELECT code, description, locale, asset_class, snapdate.ds AS extraction_date
FROM ticker_types, snapdate WHERE code IS NOT NULL"""

INGEST_OVERVIEW = "WITH " + _UNIVERSE + """
SELECT ticker, name, description, sic_code, sic_description, market_cap, total_employees, snapdate.ds AS extraction_date
FROM (
    SELECT DISTINCT ON (ticker) * FROM company_profiles
    WHERE ticker IN (SELECT ticker FROM universe) ORDER BY ticker, extraction_date DESC
) CROSS JOIN snapdate"""

INGEST_RELATED = "WITH " + _UNIVERSE + """
SELECT ticker, related_tickers, date AS extraction_date FROM related"""

REFRESH_DIMENSIONS = TICKER_DIMENSION

_VENDOR = """
v AS (
    SELECT DISTINCT ticker, indicator, window_size, timestamp, value FROM vendor_indicators
    WHERE indicator = '{kind}'
),
vd AS (
    SELECT ticker, window_size, value,
           CAST(DATE '1970-01-01' + CAST(timestamp // 86400000 AS INTEGER) AS DATE) AS date
    FROM v
)
SELECT ticker,
       max(value) FILTER (WHERE window_size = 12) AS "12_day_{kind}",
       max(value) FILTER (WHERE window_size = 26) AS "26_day_{kind}",
       max(value) FILTER (WHERE window_size = 50) AS "50_day_{kind}",
       date
FROM vd GROUP BY ticker, date"""

LOAD_VENDOR_SMA = "WITH " + _VENDOR.format(kind="sma")
LOAD_VENDOR_EMA = "WITH " + _VENDOR.format(kind="ema")

SMA_STEP = "WITH " + _SMA_MART + """
SELECT * FROM sma WHERE date = (SELECT hi FROM span)"""

EMA_STEP = "WITH RECURSIVE " + _EMA + """
SELECT ticker, cumulative_27_day_close_price, ema_12_day, ema_26_day, date FROM ema
WHERE date = (SELECT hi FROM span)"""

MACD_STEP = "WITH RECURSIVE " + _MACD + """
SELECT ticker, cumulative_9_day_macd, macd_line, signal_line, signal_line_crossover, zero_crossover, date
FROM macd WHERE date = (SELECT max(date) FROM macd)"""

VOLATILITY_STEP = "WITH " + _RETURNS + ",\nvol AS (" + _VOL_SELECT + """)
SELECT ticker, cumulative_30_day_returns, annualised_7d_volatility, annualised_30d_volatility, date
FROM vol WHERE date = (SELECT hi FROM span)"""

BACKFILL_INDICATORS = "WITH RECURSIVE " + _GRID + _EMA_BODY + _MACD_BODY + _RETURNS_BODY + """,
vol AS (""" + _VOL_SELECT + """),
e AS (SELECT * FROM ema),
m AS (SELECT * FROM macd)
SELECT coalesce(e.ticker, m.ticker, v.ticker) AS ticker, coalesce(e.date, m.date, v.date) AS date,
       e.ema_12_day, e.ema_26_day, m.macd_line, m.signal_line, m.signal_line_crossover, m.zero_crossover,
       v.annualised_7d_volatility, v.annualised_30d_volatility
FROM e FULL OUTER JOIN m ON m.ticker = e.ticker AND m.date = e.date
FULL OUTER JOIN vol v ON v.ticker = coalesce(e.ticker, m.ticker) AND v.date = coalesce(e.date, m.date)"""

RESUME_INDICATOR_MARTS = "WITH RECURSIVE " + _GRID + _EMA_BODY + _MACD_BODY + _RETURNS_BODY + """,
sma AS (""" + _SMA_SELECT + """),
vol AS (""" + _VOL_SELECT + """),
pday AS (SELECT date AS p FROM sessions ORDER BY date DESC LIMIT 1 OFFSET 5),
s AS (SELECT * FROM sma WHERE date > (SELECT p FROM pday)),
e AS (SELECT * FROM ema WHERE date > (SELECT p FROM pday)),
m AS (SELECT * FROM macd WHERE date > (SELECT p FROM pday)),
v AS (SELECT * FROM vol WHERE date > (SELECT p FROM pday))
SELECT coalesce(s.ticker, e.ticker, m.ticker, v.ticker) AS ticker, coalesce(s.date, e.date, m.date, v.date) AS date,
       s.cumulative_20_day_ma, e.ema_12_day, m.macd_line, v.annualised_30d_volatility
FROM s FULL OUTER JOIN e ON e.ticker = s.ticker AND e.date = s.date
FULL OUTER JOIN m ON m.ticker = coalesce(s.ticker, e.ticker) AND m.date = coalesce(s.date, e.date)
FULL OUTER JOIN v ON v.ticker = coalesce(s.ticker, e.ticker, m.ticker) AND v.date = coalesce(s.date, e.date, m.date)"""

# ---------------------------------------------------------------- streaming

# History bars, with every page request date replaced by that date's page bars.
_STREAM_BRONZE = """
hist AS (
    SELECT ticker, volume, open, close, high, low,
           CAST(DATE '1970-01-01' + CAST(window_start // 86400000000000 AS INTEGER) AS DATE) AS date,
           transactions
    FROM bar_history
),""" + _PAGES + """,
latest AS (
    SELECT DISTINCT ON (request_date, page_token) * FROM verdict WHERE reason IS NULL
    ORDER BY request_date, page_token, fetched_at DESC, fetch_id DESC
),
recs AS (SELECT request_date, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS r FROM latest),
fields AS (
    SELECT request_date, json_extract_string(r, '$.T') AS ticker,
           TRY_CAST(json_extract_string(r, '$.v') AS DOUBLE) AS volume,
           TRY_CAST(json_extract_string(r, '$.o') AS DOUBLE) AS open,
           TRY_CAST(json_extract_string(r, '$.c') AS DOUBLE) AS close,
           TRY_CAST(json_extract_string(r, '$.h') AS DOUBLE) AS high,
           TRY_CAST(json_extract_string(r, '$.l') AS DOUBLE) AS low,
           TRY_CAST(json_extract_string(r, '$.t') AS BIGINT) AS t,
           TRY_CAST(json_extract_string(r, '$.n') AS INTEGER) AS transactions
    FROM recs
),
pagebars AS (
    SELECT ticker, volume, open, close, high, low,
           CAST(DATE '1970-01-01' + CAST(t // 86400000 AS INTEGER) AS DATE) AS date, transactions, request_date
    FROM fields
    WHERE ticker IS NOT NULL AND volume IS NOT NULL AND open IS NOT NULL AND close IS NOT NULL
      AND high IS NOT NULL AND low IS NOT NULL AND t IS NOT NULL
),
reqdates AS (SELECT DISTINCT request_date AS date FROM bar_pages),
bronze AS (
    SELECT * FROM hist WHERE date NOT IN (SELECT date FROM reqdates)
    UNION ALL
    SELECT ticker, volume, open, close, high, low, date, transactions FROM pagebars WHERE date = request_date
)"""

STREAMING_BAR_MARTS = "WITH RECURSIVE " + (_GRID + _EMA_BODY + _RETURNS_BODY).replace(_BRONZE, _STREAM_BRONZE) + """,
sma AS (""" + _SMA_SELECT + """),
vol AS (""" + _VOL_SELECT + """)
SELECT s.ticker, s.date, s.cumulative_200_day_close_price[1] AS close, s.cumulative_20_day_ma,
       e.ema_12_day, v.annualised_30d_volatility
FROM sma s
LEFT JOIN ema e ON e.ticker = s.ticker AND e.date = s.date
LEFT JOIN vol v ON v.ticker = s.ticker AND v.date = s.date
WHERE s.date IN (SELECT date FROM reqdates)"""

STREAMING_NEWS_FACT = "WITH " + _ARTICLES + """,
firsts AS (SELECT id, min(extraction_date) AS first_fetch FROM articles GROUP BY id),
kept AS (SELECT a.* FROM articles a JOIN firsts f ON f.id = a.id AND a.extraction_date = f.first_fetch),
x AS (
    SELECT k.*, unnest(CASE WHEN insights IS NULL OR len(insights) = 0
                            THEN [NULL::""" + _INSIGHT_TYPE + """] ELSE insights END) AS i
    FROM kept k
)
SELECT id, title, article_url, description, keywords, tickers, i.ticker AS ticker, i.sentiment AS sentiment,
       i.sentiment_reasoning AS sentiment_reasoning,
       try_cast(nullif(trim(published_utc), '') AS TIMESTAMPTZ) AS published_utc, extraction_date AS date
FROM x"""

PORTFOLIO_PERFORMANCE = "WITH " + _GRID + """,
priced AS (
    SELECT ticker, date, idx,
           last_value(c IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY idx ROWS UNBOUNDED PRECEDING) AS price
    FROM grid
),
held AS (
    SELECT h.user_id, p.date, h.ticker, h.shares, p.price, q.price AS before
    FROM portfolio_holdings h
    JOIN priced p ON p.ticker = h.ticker AND p.price IS NOT NULL AND p.date >= h.start_date AND (h.end_date IS NULL OR p.date <= h.end_date)
    LEFT JOIN priced q ON q.ticker = p.ticker AND q.idx = p.idx - 1 AND q.date >= h.start_date
)
SELECT user_id, date, sum(shares * price) AS value,
       (sum(shares * price) FILTER (WHERE before IS NOT NULL) / sum(shares * before) - 1e0) * 100e0 AS daily_return,
       count(DISTINCT ticker) AS positions
FROM held GROUP BY user_id, date"""

GROUP_PERFORMANCE = "WITH " + _RETURNS + """,
vol AS (""" + _VOL_SELECT + """),""" + _DIMENSION + """,
periods AS (
    SELECT ticker, arg_min(c, date) AS first_close, arg_max(c, date) AS last_close, max(high) AS high, min(low) AS low,
           avg(volume) AS avg_volume, max(date) AS last_date
    FROM rbars WHERE c IS NOT NULL GROUP BY ticker
),
named AS (
    SELECT DISTINCT id, upper(t) AS ticker
    FROM (SELECT id, unnest(tickers) AS t FROM news_articles WHERE try_cast(nullif(trim(published_utc), '') AS TIMESTAMPTZ) IS NOT NULL)
)
SELECT p.ticker, d.name, d.sic_description, d.market_cap, first_close, last_close,
       CASE WHEN first_close <> 0 THEN (last_close / first_close - 1e0) * 100e0 END AS change_pct, high, low, avg_volume,
       v.annualised_30d_volatility AS volatility, (SELECT count(*) FROM named n WHERE n.ticker = upper(p.ticker)) AS articles
FROM periods p JOIN dim d ON d.ticker = p.ticker LEFT JOIN vol v ON v.ticker = p.ticker AND v.date = p.last_date"""
