"""Audit flags, news flattening and the ticker dimension on made-up rows."""

import datetime as dt

from tickerlake import schemas
from tickerlake.operators import quality, warehouse
from tickerlake.operators.bars import bronze_bars
from tests.builders import bars_df, ns, weekdays


def test_each_audit_failure_trips_one_flag(spark):
    days = weekdays(6)
    good = ("AAA", 10.0, 1.0, 1.0, 1.0, 1.0)
    rows = [
        (*good, ns(days[1]), 1), (*good, ns(days[1]), 1),                   # duplicate
        (None, 10.0, 1.0, 1.0, 1.0, 1.0, ns(days[2]), 1),                    # NULL ticker
        ("AAA", 10.0, 1.0, 1.0, 1.0, -0.5, ns(days[3]), 1),                  # negative low
        ("AAA", 10.0, 1.0, None, 1.0, 1.0, ns(days[4]), 1),                  # NULL close
        ("AAA", 10.0, 0.0, 0.0, 0.0, -0.004, ns(days[5]), 1),                # zero and -0.004 pass
    ]
    bronze = bronze_bars(bars_df(spark, rows))
    dates = spark.createDataFrame([(d,) for d in days], "date date")
    verdicts = {r["date"]: r for r in quality.audit_prices(bronze, dates).collect()}
    expect = {days[0]: "there_is_data", days[1]: "deduplicated", days[2]: "deduplicated",
              days[3]: "no_negative_prices", days[4]: "no_null_prices"}
    for day, flag in expect.items():
        failed = [c for c in quality.CHECKS if not verdicts[day][c]]
        assert failed == [flag], (day, failed)
        assert verdicts[day]["all_checks"] is False
    assert verdicts[days[5]]["all_checks"] is True
    try:
        quality.enforce(quality.audit_prices(bronze, dates))
        raise AssertionError("expected an audit failure")
    except quality.AuditFailure as failure:
        assert failure.failed_dates == days[:5]


def test_quarantine_reports_every_copy(spark):
    d = weekdays(1)[0]
    rows = [("AAA", 1.0, 1.0, 1.0, 1.0, 1.0, ns(d), 1)] * 2 + [("BBB", 1.0, None, 1.0, 1.0, 1.0, ns(d), 1)]
    out = quality.quarantine_bad_bars(bronze_bars(bars_df(spark, rows))).collect()
    assert sorted((r["ticker"], r["reason"]) for r in out) == [("AAA", "duplicate"), ("AAA", "duplicate"), ("BBB", "null_price")]


def test_news_fact_keeps_articles_without_insights(spark):
    insight = ("AAA", "positive", "made-up reasoning")
    rows = [
        ("a1", "t", "u", ["AAA"], "d", ["k"], [insight, ("BBB", "neutral", None)], "2024-01-02T10:00:00Z", dt.date(2024, 1, 2)),
        ("a2", "t", "u", ["AAA"], "d", ["k"], [], "2024-01-02 10:00:00+00:00", dt.date(2024, 1, 2)),
        ("a3", "t", "u", ["AAA"], "d", ["k"], None, "", dt.date(2024, 1, 2)),
        ("a3", "t", "u", ["AAA"], "d", ["k"], None, "", dt.date(2024, 1, 2)),
    ]
    df = spark.createDataFrame(rows, schemas.NEWS_ARTICLES)
    fact = warehouse.news_fact(df).collect()
    counts = {}
    for r in fact:
        counts[r["id"]] = counts.get(r["id"], 0) + 1
    assert counts == {"a1": 2, "a2": 1, "a3": 1}
    assert all(r["ticker"] is None for r in fact if r["id"] in ("a2", "a3"))
    parsed = {r["id"]: r["published_utc"] for r in fact}
    assert parsed["a2"] is not None and parsed["a3"] is None


def test_dimension_keeps_every_ticker(spark):
    ds = dt.date(2025, 6, 2)
    listings = spark.createDataFrame(
        [(t, f"{t} Corp", "stocks", "us", "XNAS", "CS", True, None, None, None, ds) for t in ("NOPR", "AGRI", "FUND")],
        schemas.TICKER_LISTINGS,
    )
    profiles = spark.createDataFrame(
        [("AGRI", "x", "d", "0100", "X", 1e9, 5, None, None, ds), ("FUND", "y", "d", "n/a", "Y", None, None, None, None, ds)],
        schemas.COMPANY_PROFILES,
    )
    codes = spark.createDataFrame([("0100", "Agricultural Production", "Office")], schemas.INDUSTRY_CODES)
    types = spark.createDataFrame([("CS", "Common Stock", "stocks", "us")], schemas.TICKER_TYPES)
    dim = {r["ticker"]: r for r in warehouse.ticker_dimension(listings, profiles, codes, types, ds).collect()}
    assert set(dim) == {"NOPR", "AGRI", "FUND"}
    assert (dim["NOPR"]["sic_code"], dim["AGRI"]["sic_code"], dim["FUND"]["sic_code"]) == (None, 100, None)
    assert dim["AGRI"]["sic_description"] == "Agricultural Production"
    assert dim["AGRI"]["type_name"] == "Common Stock"
