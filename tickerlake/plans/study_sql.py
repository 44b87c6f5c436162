"""Independent DuckDB SQL for the jobs on market days, unusual moves, named
companies and the mended history."""

from __future__ import annotations

from tickerlake.plans.reference_sql import _BRONZE, _RETURNS, _VOL_SELECT, DAILY_PRICE_RUN, WEEK52_HIGH_LOW, _round2

MARKET_SUMMARY = "WITH " + _RETURNS + ", range AS (" + WEEK52_HIGH_LOW[WEEK52_HIGH_LOW.rindex("\nSELECT"):] + """),
life AS (SELECT ticker, min(date) AS first_date FROM bars GROUP BY ticker)
SELECT b.date, count(*) AS tickers, count(*) FILTER (WHERE daily_return > 0) AS advancing,
       count(*) FILTER (WHERE daily_return < 0) AS declining, count(*) FILTER (WHERE daily_return = 0) AS unchanged,
       avg(daily_return) AS mean_return, sum(b.volume) AS volume,
       count(*) FILTER (WHERE """ + _round2("b.high") + """ = high_52w AND b.date - first_date >= 364) AS new_highs,
       count(*) FILTER (WHERE """ + _round2("b.low") + """ = low_52w AND b.date - first_date >= 364) AS new_lows
FROM bars b JOIN sessions s ON s.date = b.date JOIN range g ON g.ticker = b.ticker AND g.date = b.date JOIN life l ON l.ticker = b.ticker
LEFT JOIN returns r ON r.ticker = b.ticker AND r.date = b.date
GROUP BY b.date"""

EXPLAIN_PRICE_MOVES = "WITH " + _RETURNS + """,
vol AS (""" + _VOL_SELECT + """),
closing AS (
    SELECT s.date, s.idx, timezone('America/New_York', CAST(s.date || ' ' || coalesce(h.close_time_et, '16:00') || ':00' AS TIMESTAMP)) AS at
    FROM sessions s LEFT JOIN market_holidays h ON h.holiday_date = s.date AND h.status = 'early_close'
),
moves AS (
    SELECT r.ticker, r.date, r.daily_return, v.annualised_30d_volatility / sqrt(252e0) AS usual, p.at AS after, d.at AS until
    FROM returns r JOIN closing d ON d.date = r.date JOIN closing p ON p.idx = d.idx - 1
    JOIN vol v ON v.ticker = r.ticker AND v.date = p.date
    WHERE abs(r.daily_return) > 3 * v.annualised_30d_volatility / sqrt(252e0)
),
fetched AS (
    SELECT DISTINCT ON (id) *, try_cast(nullif(trim(published_utc), '') AS TIMESTAMPTZ) AS published FROM news_articles ORDER BY id, extraction_date
)
SELECT m.ticker, m.date, daily_return, usual, f.id, f.title, f.article_url
FROM moves m LEFT JOIN fetched f
  ON list_contains(list_transform(f.tickers, lambda t: upper(t)), upper(m.ticker)) AND f.published > m.after AND f.published <= m.until"""

LINK_NEWS_COMPANIES = r"""WITH
latest AS (SELECT DISTINCT ON (ticker) ticker, lower(trim(name)) AS name FROM ticker_listings ORDER BY ticker, extraction_date DESC),
first_words AS (SELECT *, regexp_extract(name, '[\p{L}\p{Nd}]+') AS word FROM latest WHERE regexp_matches(name, '[\p{L}\p{Nd}]')),
known AS (SELECT * FROM first_words WHERE word IN (SELECT word FROM first_words GROUP BY word HAVING count(DISTINCT name) = 1)),
words AS (
    SELECT DISTINCT id, unnest(regexp_extract_all(lower(coalesce(title, '') || ' ' || coalesce(description, '')), '[\p{L}\p{Nd}]+')) AS word
    FROM news_articles
),
listed AS (SELECT DISTINCT id, upper(t) AS ticker FROM (SELECT id, unnest(tickers) AS t FROM news_articles))
SELECT DISTINCT w.id, k.ticker FROM words w JOIN known k USING (word)
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.id = w.id AND l.ticker = upper(k.ticker))"""

REPAIR_PRICE_HISTORY = "WITH " + _BRONZE + """,
day_bars AS (
    SELECT DISTINCT ON (ticker, date) * FROM bronze
    WHERE ticker IS NOT NULL AND open + close + high + low IS NOT NULL AND least(open, close, high, low) >= 0
    ORDER BY ticker, date, volume DESC NULLS LAST, close DESC, open DESC, high DESC, low DESC, transactions DESC NULLS LAST
)""" + DAILY_PRICE_RUN[DAILY_PRICE_RUN.rindex("\nSELECT"):]
