"""Independent DuckDB SQL for the jobs that load whole feeds.

Pages are followed one by one in a recursive CTE, each feed remembering the
pages it has seen."""

from __future__ import annotations

from tickerlake.plans.reference_sql import DAILY_PRICE_RUN, _INSIGHT_TYPE

# Every request as it ends within three attempts, and every page of every feed.
_FEEDS = """
tried AS (
    SELECT *, coalesce(http_status = 429 OR http_status BETWEEN 500 AND 599, true) AS again
    FROM api_responses WHERE attempt <= 3
),
ends AS (SELECT url, coalesce(min(attempt) FILTER (WHERE NOT again), max(attempt)) AS attempt FROM tried GROUP BY url),
answers AS (
    SELECT url, ok, CASE WHEN ok THEN body END AS body
    FROM (SELECT *, coalesce(http_status = 200 AND json_valid(body) AND ltrim(body) LIKE '{%', false) AS ok FROM tried)
    JOIN ends USING (url, attempt)
),
links AS (SELECT *, CASE WHEN ok THEN json_extract_string(body, '$.next_url') END AS next_url FROM answers),
walk AS (
    SELECT url AS start_url, url, [url] AS seen FROM links WHERE url NOT LIKE '%cursor=%'
    UNION ALL
    SELECT w.start_url, l.next_url, list_append(w.seen, l.next_url)
    FROM walk w JOIN links l USING (url) WHERE l.next_url IS NOT NULL AND NOT list_contains(w.seen, l.next_url)
),
pages AS (
    SELECT w.start_url, url, body, coalesce(ok, false) AND NOT coalesce(list_contains(w.seen, next_url), false) AS good,
           CASE WHEN ok THEN json_extract_string(body, '$.status') END AS status
    FROM walk w LEFT JOIN links USING (url)
)"""


def _dated(before: str) -> str:
    return f""",
dated AS (
    SELECT *, CAST(regexp_extract(start_url, '{before}([0-9-]{{10}})', 1) AS DATE) AS run_date
    FROM pages WHERE regexp_matches(start_url, '{before}[0-9-]{{10}}')
),
loaded AS (SELECT run_date FROM dated GROUP BY run_date HAVING bool_and(good)),
recs AS (
    SELECT run_date, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS r
    FROM dated JOIN loaded USING (run_date) WHERE status = 'OK'
)"""


PRICE_FEED_RUN = "WITH RECURSIVE " + _FEEDS + _dated("/stocks/") + """,
fields AS (
    SELECT run_date AS date, json_extract_string(r, '$.T') AS ticker,
           TRY_CAST(json_extract_string(r, '$.v') AS DOUBLE) AS volume, TRY_CAST(json_extract_string(r, '$.o') AS DOUBLE) AS open,
           TRY_CAST(json_extract_string(r, '$.c') AS DOUBLE) AS close, TRY_CAST(json_extract_string(r, '$.h') AS DOUBLE) AS high,
           TRY_CAST(json_extract_string(r, '$.l') AS DOUBLE) AS low, TRY_CAST(json_extract_string(r, '$.n') AS INTEGER) AS transactions,
           CAST(to_timestamp(TRY_CAST(json_extract_string(r, '$.t') AS BIGINT) / 1000) AS DATE) AS own_date
    FROM recs
),
bars AS (
    SELECT * FROM fields
    WHERE ticker IS NOT NULL AND volume + open + close + high + low IS NOT NULL AND own_date = date
      AND dayofweek(date) BETWEEN 1 AND 5 AND date NOT IN (SELECT holiday_date FROM market_holidays WHERE status = 'closed')
),
day_bars AS (
    SELECT * FROM bars WHERE date IN (
        SELECT date FROM bars GROUP BY date HAVING count(*) = count(DISTINCT ticker) AND min(least(open, close, high, low)) >= 0)
)""" + DAILY_PRICE_RUN[DAILY_PRICE_RUN.rindex("\nSELECT"):]

NEWS_FEED_RUN = "WITH RECURSIVE " + _FEEDS + _dated("published_utc=") + """,
articles AS (
    SELECT DISTINCT run_date, a.* FROM (
        SELECT run_date, from_json(r, '{"id": "VARCHAR", "title": "VARCHAR", "article_url": "VARCHAR", "tickers": ["VARCHAR"],
            "description": "VARCHAR", "keywords": ["VARCHAR"], "published_utc": "VARCHAR",
            "insights": [{"ticker": "VARCHAR", "sentiment": "VARCHAR", "sentiment_reasoning": "VARCHAR"}]}') AS a FROM recs)
    WHERE a.id IS NOT NULL AND a.published_utc IS NOT NULL
),
x AS (
    SELECT *, unnest(CASE WHEN insights IS NULL OR len(insights) = 0 THEN [NULL::""" + _INSIGHT_TYPE + """] ELSE insights END) AS i
    FROM articles
)
SELECT id, title, article_url, description, keywords, tickers, i.ticker AS ticker, i.sentiment AS sentiment,
       i.sentiment_reasoning AS sentiment_reasoning, try_cast(nullif(trim(published_utc), '') AS TIMESTAMPTZ) AS published_utc, run_date AS date
FROM x"""

REFERENCE_FEED_RUN = "WITH RECURSIVE " + _FEEDS + """,
lists AS (SELECT * FROM pages WHERE start_url LIKE '%/v3/reference/tickers%'),
recs AS (
    SELECT start_url LIKE '%/types' AS is_type, unnest(CAST(json_extract(body, '$.results') AS JSON[])) AS r
    FROM lists WHERE status = 'OK' AND (SELECT bool_and(good) FROM lists)
),
listed AS (
    SELECT DISTINCT json_extract_string(r, '$.ticker') AS ticker, json_extract_string(r, '$.name') AS name,
           json_extract_string(r, '$.market') AS market, json_extract_string(r, '$.locale') AS locale,
           json_extract_string(r, '$.primary_exchange') AS primary_exchange, json_extract_string(r, '$.type') AS type,
           CAST(json_extract_string(r, '$.active') AS BOOLEAN) AS active
    FROM recs WHERE NOT is_type
),
types AS (SELECT json_extract_string(r, '$.code') AS code, min(json_extract_string(r, '$.description')) AS type_name FROM recs WHERE is_type GROUP BY 1),
peers AS (
    SELECT regexp_extract(url, '[^/]+$') AS ticker, CAST(json_extract_string(body, '$.results[*].ticker') AS VARCHAR[]) AS related
    FROM answers WHERE ok AND url LIKE '%/related-companies/%' AND json_extract_string(body, '$.status') = 'OK'
)
SELECT l.*, type_name, CASE WHEN market = 'stocks' AND primary_exchange = 'XNAS' AND len(related) > 0 THEN related END AS related_tickers
FROM listed l LEFT JOIN types ON code = type LEFT JOIN peers p ON p.ticker = l.ticker
WHERE l.ticker IS NOT NULL AND market IS NOT NULL AND locale IS NOT NULL AND active IS NOT NULL"""

VENDOR_INDICATOR_RUN = "WITH RECURSIVE " + _FEEDS + """,
series AS (
    SELECT regexp_extract(url, '/(sma|ema)/', 1) || '_' || regexp_extract(url, 'window=([0-9]+)', 1) AS name,
           regexp_extract(url, '/([^/?]+)[?]', 1) AS ticker, unnest(CAST(json_extract(body, '$.results.values') AS JSON[])) AS v
    FROM answers WHERE ok AND url LIKE '%/v1/indicators/%' AND json_extract_string(body, '$.status') = 'OK'
),
dated AS (
    SELECT name, ticker, CAST(to_timestamp(CAST(v->>'timestamp' AS BIGINT) / 1000) AS DATE) AS date, CAST(v->>'value' AS DOUBLE) AS value
    FROM series WHERE ticker IN (
        SELECT ticker FROM ticker_listings WHERE extraction_date = (SELECT max(extraction_date) FROM ticker_listings))
)
SELECT ticker, date, """ + ", ".join(
    f"max(value) FILTER (WHERE name = '{kind}_{n}') AS {kind}_{n}" for kind in ("sma", "ema") for n in (12, 26, 50)
) + " FROM dated GROUP BY ticker, date"
