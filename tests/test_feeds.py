"""Whole-feed jobs against DuckDB SQL, and on made-up answers with failures."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.builders import holidays_df
from tests.support import compare_with_sql, data_dir, duck
from tickerlake import schemas
from tickerlake.operators import calendar as cal
from tickerlake.plans import feed_sql, feeds, jobs
from tickerlake.plans.store import Store
from tickerlake.sources.responses import first_pages, follow_feeds, settled

API = "https://api.example"
DAY = dt.date(2025, 6, 24)


@pytest.mark.parametrize("name", ["price_feed_run", "news_feed_run", "reference_feed_run", "vendor_indicator_run"])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_matches_sql(spark, name, scale):
    root = data_dir(scale)
    assert compare_with_sql(getattr(jobs, name)(spark, root), getattr(feed_sql, name.upper()), root) > 0


def test_fetch_jobs_return_what_was_asked(spark):
    root = data_dir("sf0.01")
    con = duck(root)
    recorded = {u for (u,) in con.sql("SELECT DISTINCT url FROM api_responses WHERE NOT regexp_matches(url, '/v1/')").fetchall()}
    pages = jobs.read_paged_feed(spark, root).collect()
    assert len({(r.start_url, r.page) for r in pages}) == len(pages)
    assert {r.url for r in pages} <= recorded and any(r.attempts == 3 and r.error for r in pages)
    # Pages behind one that failed are not asked for.
    assert {r.url for r in pages} >= {u for u in recorded if "cursor=" not in u}
    answers = jobs.fetch_by_key(spark, root).collect()
    listed = {t for (t,) in con.sql("SELECT ticker FROM ticker_listings WHERE extraction_date = (SELECT max(extraction_date) FROM ticker_listings)").fetchall()}
    assert sorted(r.ticker for r in answers) == sorted(listed)


def answers_df(spark, answers):
    """``{url: body or status, or a list of them for each attempt}`` as recorded answers."""
    rows = []
    for url, tries in answers.items():
        for attempt, answer in enumerate(tries if isinstance(tries, list) else [tries], 1):
            failed = answer is None or isinstance(answer, int)
            rows.append((url, attempt, answer if failed else 200, None if failed else answer if isinstance(answer, str) else json.dumps(answer)))
    return spark.createDataFrame(rows, schemas.API_RESPONSES)


def test_long_looping_and_broken_feeds(spark):
    page = lambda feed, n: f"{API}/{feed}?cursor={n}" if n else f"{API}/{feed}"
    answers = {page("long", n): {"next_url": page("long", n + 1)} for n in range(69)} | {page("long", 69): {}}
    answers |= {page("loop", n): {"next_url": page("loop", n + 1 if n < 6 else 4)} for n in range(7)}
    answers |= {page("self", 0): {"next_url": page("self", 0)}, page("gone", 0): {"next_url": page("gone", 1)}}
    answers |= {page("cut", 0): '{"status": "OK", "next', page("late", 0): [500, 429, None, {}], page("retried", 0): [None, 503, {}], page("denied", 0): [403, {}]}
    landed = settled(answers_df(spark, answers)).cache()
    found = {}
    for r in follow_feeds(landed, first_pages(landed)).collect():
        found.setdefault(r.start_url.removeprefix(f"{API}/"), {})[r.page] = (r.url, r.error)
    assert {n: u for n, (u, _) in found["long"].items()} == {n + 1: page("long", n) for n in range(70)}
    errors = {feed: {n: e for n, (_, e) in pages.items() if e} for feed, pages in found.items()}
    again = "next_url names a page already read"
    assert errors == {
        "long": {}, "retried": {}, "loop": {7: again}, "self": {1: again}, "gone": {2: "no answer"},
        "cut": {1: "the body is not a JSON object"}, "late": {1: "no answer"}, "denied": {1: "HTTP status 403"},
    }
    assert len(found["loop"]) == 7


def bar(ticker, day=DAY, **changed):
    return {"T": ticker, "v": 10.0, "o": 1.0, "c": 2.0, "h": 3.0, "l": 1.0, "t": int(dt.datetime(day.year, day.month, day.day, 4, tzinfo=dt.UTC).timestamp() * 1000), "n": 3} | changed


def test_price_feed_holds_back_days_and_runs_again(spark, tmp_path):
    url = lambda day, segment: f"{API}/v2/stocks/{day}?segment={segment}"
    ok = lambda *bars: {"status": "OK", "results": list(bars)}
    day = lambda n: DAY + dt.timedelta(days=n)
    answers = {
        url(day(0), "s0"): ok(bar("A"), bar("B", c=None), bar("C", day(1))), url(day(0), "s1"): ok(bar("D")),
        url(day(1), "s0"): ok(bar("A", day(1)), bar("A", day(1))), url(day(2), "s0"): ok(bar("A", day(2))), url(day(2), "s1"): [500, 500, 500],
        url(day(3), "s0"): ok(bar("A", day(3))), url(day(4), "s0"): ok(bar("A", day(4))),
    }
    store = Store(spark, str(tmp_path))
    closed = holidays_df(spark, closed=[day(3)])
    for _ in range(2):
        rows = feeds.price_feed_run(store, answers_df(spark, answers), closed).collect()
        assert sorted((r.ticker, r.date) for r in rows) == [("A", DAY), ("D", DAY)]
    quarantined = spark.read.parquet(f"{tmp_path}/quarantined_prices/version-000000002")
    assert {(r.ticker, r.missing) for r in quarantined.collect()} == {("B", "close"), ("C", "other date")}
    # The missing segment arrives: its day is loaded, the others stay.
    answers[url(day(2), "s1")] = ok(bar("B", day(2)))
    feeds.price_feed_run(store, answers_df(spark, {u: a for u, a in answers.items() if str(day(2)) in u}), closed)
    fact = store.read("fct_daily_stock_prices", schemas.PRICE_FACT)
    assert sorted((r.ticker, r.date) for r in fact.collect()) == [("A", DAY), ("A", day(2)), ("B", day(2)), ("D", DAY)]


def test_reference_tables_switch_together(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    security = {"ticker": "A", "market": "stocks", "locale": "us", "primary_exchange": "XNAS", "type": "CS", "active": True}
    answers = {
        f"{API}/v3/reference/tickers?segment=s0": {"status": "OK", "results": [security, {"ticker": "X"}]},
        f"{API}/v3/reference/tickers/types": {"status": "OK", "results": [{"code": "CS", "description": "Common"}]},
        f"{API}/v1/related-companies/A": {"status": "OK", "results": [{"ticker": "C"}, {"ticker": "B"}]},
    }
    run = lambda: feeds.reference_feed_run(store, answers_df(spark, answers), API, DAY).collect()
    (row,) = run()
    assert (row.ticker, row.type_name, row.related_tickers) == ("A", "Common", ["C", "B"])
    security["ticker"] = "Z"
    answers[f"{API}/v3/reference/tickers/types"] = "{"
    assert run() == []
    assert [r.ticker for r in store.read("all_tickers", schemas.ALL_TICKERS).collect()] == ["A"]


def test_failure_while_tables_are_replaced_leaves_all_of_them(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    schema = spark.range(1).schema
    store.replace_together({"one": spark.range(1), "two": spark.range(2)})
    with pytest.raises(Exception, match="made-up failure"):
        store.replace_together({"one": spark.range(5), "two": spark.range(5).selectExpr("if(id = 4, raise_error('made-up failure'), id) AS id")})
    assert [store.read(t, schema).count() for t in ("one", "two")] == [1, 2]
    store.replace_together({"one": spark.range(3), "two": spark.range(4)})
    assert [store.read(t, schema).count() for t in ("one", "two")] == [3, 4]


def test_a_late_series_fills_its_column_only(spark, tmp_path):
    store, tickers = Store(spark, str(tmp_path)), spark.createDataFrame([("A",)], "ticker string")
    body = lambda value: {"status": "OK", "results": {"values": [{"timestamp": bar("A")["t"], "value": value}]}}
    url = lambda kind, window: f"{API}/v1/indicators/{kind}/A?window={window}"
    first = {url("sma", 12): body(1.5), url("sma", 26): [500, 500, 500], url("ema", 12): {"status": "OK", "results": {}}}
    run = lambda answers: [tuple(r) for r in feeds.vendor_indicator_run(store, answers_df(spark, answers), tickers, API).collect()]
    assert run(first) == run(first) == [("A", DAY, 1.5, None, None, None, None, None)]
    assert run({url("sma", 26): body(2.5), url("ema", 50): body(3.5)}) == [("A", DAY, 1.5, 2.5, None, None, None, 3.5)]
    failed = spark.read.parquet(f"{tmp_path}/failed_series/version-000000003")
    assert failed.count() == 4


def test_closures_by_rule_and_from_the_table(spark):
    listed = holidays_df(spark, closed=[dt.date(2024, 1, 1)], early=[dt.date(2023, 7, 3)])
    rows = {str(r.holiday_date): r.source for r in cal.closure_calendar(listed, 1997, 2025).collect()}
    of = lambda year: [d[5:] for d in sorted(rows) if d.startswith(str(year))]
    assert of(2024) == ["01-01"] and rows["2024-01-01"] == "table" and of(2023) == []
    # Known closures of three years.
    assert of(2021) == ["01-01", "01-18", "02-15", "04-02", "05-31", "07-05", "09-06", "11-25", "12-24"]
    assert of(2022) == ["01-17", "02-21", "04-15", "05-30", "06-20", "07-04", "09-05", "11-24", "12-26"]
    assert of(2012) == ["01-02", "01-16", "02-20", "04-06", "05-28", "07-04", "09-03", "10-29", "10-30", "11-22", "12-25"]
    assert "01-20" not in of(1997) and "01-19" in of(1998)
    assert set(rows.values()) == {"table", "rule"}


def test_easter(spark):
    known = {1961: "04-02", 1981: "04-19", 2000: "04-23", 2008: "03-23", 2011: "04-24", 2038: "04-25", 2049: "04-18", 2076: "04-19"}
    years = spark.createDataFrame([(y,) for y in known], "y int")
    assert {r.y: str(r.e)[5:] for r in years.select("y", cal.easter_sunday(F.col("y")).alias("e")).collect()} == known
