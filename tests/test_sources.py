"""Readers and fetchers: CSV round trips, page verdicts and the paged feed."""

import datetime as dt
import json
import os
import tempfile

import pandas as pd

from tickerlake.operators.bars import bronze_bars
from tickerlake.schemas import BAR_PAGES
from tickerlake.sources import feed
from tickerlake.sources.files import read_bar_history_csv, read_industry_codes_csv
from tickerlake.sources.pages import accepted_pages, daily_bars_from_pages
from tickerlake.sources.tables import read_bar_history, read_input
from tests.support import assert_same, data_dir


def test_csv_history_round_trip(spark):
    root = data_dir("sf0.001")
    parquet = read_bar_history(spark, root)
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "history")
    # Columns in a different order, one folder a year, as flat files arrive.
    shuffled = parquet.select("window_start", "close", "ticker", "transactions", "low", "open", "volume", "high")
    with_year = shuffled.withColumn("year", (shuffled.window_start / 31_556_952_000_000_000 + 1970).cast("int"))
    with_year.write.partitionBy("year").option("header", True).csv(folder)
    back = bronze_bars(read_bar_history_csv(spark, folder))
    want = bronze_bars(parquet)
    cols = want.columns
    assert_same([tuple(r) for r in back.select(*cols).collect()], [tuple(r) for r in want.collect()], cols)


def test_industry_codes_csv_with_spaced_header(spark):
    folder = tempfile.mkdtemp(prefix="sic-")
    path = os.path.join(folder, "sic.csv")
    pd.DataFrame({"sic code": ["0100", "7370"], "clean_title": ["Farms", "Software"]}).to_csv(path, index=False)
    rows = read_industry_codes_csv(spark, path).collect()
    assert [(r["sic_code"], r["clean_title"]) for r in rows] == [("0100", "Farms"), ("7370", "Software")]


def test_page_verdicts_and_quarantine(spark):
    day = dt.date(2024, 1, 2)
    t_ms = (day - dt.date(1970, 1, 1)).days * 86_400_000
    ok = json.dumps({"status": "OK", "resultsCount": 2, "results": [
        {"T": "AAA", "v": 1.0, "o": 1.0, "c": 1.5, "h": 2.0, "l": 0.5, "t": t_ms},
        {"T": "BBB", "v": 1.0, "c": 1.5, "h": 2.0, "l": 0.5, "t": t_ms, "n": 3},
    ]})
    at = dt.datetime(2024, 1, 3, 9)
    # Made-up fetches: a rate limit, a gateway page, a truncated body, a
    # closed-day answer, and the accepted page fetched twice.
    pages = spark.createDataFrame([
        ("f1", day, "p1", at, 429, '{"status":"ERROR","error":"limit"}'),
        ("f2", day, "p1", at, 502, "<html>bad gateway</html>"),
        ("f3", day, "p2", at, 200, ok[:40]),
        ("f4", day, "p3", at, 200, '{"status":"OK","resultsCount":0}'),
        ("f5", day, "p1", at, 200, ok),
        ("f6", day, "p1", at + dt.timedelta(days=2), 200, ok),
    ], BAR_PAGES)
    reasons = {r["fetch_id"]: r["reason"] for r in accepted_pages(pages).collect()}
    assert reasons == {"f1": "http_status", "f2": "http_status", "f3": "unparseable", "f4": "empty", "f5": None, "f6": None}
    bars, rejected, quarantined = daily_bars_from_pages(pages, day)
    assert [(r["ticker"], r["transactions"]) for r in bars.collect()] == [("AAA", None)]
    assert [(r["ticker"], r["missing"]) for r in quarantined.collect()] == [("BBB", "open")]
    assert rejected.count() == 4


class _Pages:
    """Made-up transport: two pages linked by next_url, the first failing once."""

    calls: dict = {}

    def __init__(self):
        self.seen = {}

    def get(self, url):
        n = self.seen.get(url, 0)
        self.seen[url] = n + 1
        if url.endswith("/first") and n == 0:
            return 503, "busy", {"Retry-After": "0"}
        if url.endswith("/first"):
            return 200, json.dumps({"status": "OK", "next_url": "https://feed.test/second"}), {}
        return 200, json.dumps({"status": "OK"}), {}


def test_follow_pages_with_retry():
    rows = list(feed.follow(_Pages(), "k", "https://feed.test/first", attempts=3, backoff=0.0))
    assert [(r[1], r[2], r[3], r[6]) for r in rows] == [
        (1, "https://feed.test/first", 200, 2), (2, "https://feed.test/second", 200, 1)]


def test_no_retry_on_client_error_or_bad_json():
    class Missing:
        def get(self, url):
            return 404, "nope", {}

    status, body, error, tries = feed.fetch(Missing(), "https://feed.test/x", attempts=3, backoff=0.0)
    assert (status, tries) == (404, 1)
    assert feed.next_page("not json") is None


def test_bars_of_another_date_are_quarantined(spark):
    # Made-up page of 2 January 2025 with a bar of that day and one of the day before.
    bar = {"v": 1.0, "o": 1.0, "c": 1.0, "h": 1.0, "l": 1.0}
    day = 1735776000000
    results = [{"T": "AAA", "t": day, **bar}, {"T": "BBB", "t": day - 86400000, **bar}]
    body = json.dumps({"status": "OK", "resultsCount": 2, "results": results})
    pages = spark.createDataFrame([("f", "p", 200, body)], "fetch_id string, page_token string, http_status int, body string").selectExpr(
        "*", "DATE'2025-01-02' request_date", "timestamp_seconds(0) fetched_at")
    bars, _, quarantined = daily_bars_from_pages(pages)
    assert [r["ticker"] for r in bars.collect()] == ["AAA"]
    assert [(r["ticker"], r["missing"]) for r in quarantined.collect()] == [("BBB", "other date")]


def test_paged_feed_source_replays_recorded_pages(spark):
    folder = tempfile.mkdtemp(prefix="replay-")
    path = os.path.join(folder, "answers.parquet")
    pd.DataFrame({
        "url": ["https://feed.test/a", "https://feed.test/a", "https://feed.test/a2", "https://feed.test/b"],
        "attempt": [1, 2, 1, 1],
        "http_status": [502, 200, 200, 200],
        "body": ["<html/>", json.dumps({"status": "OK", "next_url": "https://feed.test/a2"}),
                 json.dumps({"status": "OK"}), json.dumps({"status": "OK"})],
    }).to_parquet(path)
    df = feed.read_paged_feed(
        spark, [("a", "https://feed.test/a"), ("b", "https://feed.test/b")],
        "tests.replay:ReplayTransport", {"path": path}, backoff=0.0,
    )
    rows = sorted((r["request_key"], r["page"], r["http_status"], r["attempts"]) for r in df.collect())
    assert rows == [("a", 1, 200, 2), ("a", 2, 200, 1), ("b", 1, 200, 1)]


def test_fetch_by_key_one_request_per_key(spark):
    folder = tempfile.mkdtemp(prefix="keys-")
    path = os.path.join(folder, "answers.parquet")
    pd.DataFrame({"url": ["https://feed.test/t/AAA"], "attempt": [1], "http_status": [200], "body": ['{"status":"OK"}']}).to_parquet(path)
    keys = spark.createDataFrame([("AAA",), ("BBB",), ("AAA",)], "ticker string")
    rows = feed.fetch_by_key(keys, "https://feed.test/t/{key}", "tests.replay:ReplayTransport",
                             {"path": path}, tasks=2, min_interval=0.0, backoff=0.0).collect()
    assert sorted((r["request_key"], r["http_status"]) for r in rows) == [("AAA", 200), ("BBB", 404)]


def test_declared_schema_reads_by_name(spark):
    df = read_input(spark, data_dir("sf0.001"), "ticker_types")
    assert df.columns == ["code", "description", "asset_class", "locale"]


def test_feed_reports_truncated_and_circular_pages():
    from tickerlake.sources.feed import follow

    class Pages:
        """Made-up responses: two pages that name each other, and a cut one."""

        bodies = {"a": '{"next_url": "b"}', "b": '{"next_url": "a"}', "cut": '{"next_url": "b'}

        def get(self, url):
            return 200, self.bodies[url], {}

    assert [(r[2], r[5]) for r in follow(Pages(), "k", "a")] == [("a", None), ("b", "next_url names a page already read")]
    assert [(r[2], r[5]) for r in follow(Pages(), "k", "cut")] == [("cut", "the body is not a JSON object")]
