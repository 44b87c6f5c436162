"""Physical-plan checks: pruning and pushdown reach the scan, bars are
shuffled at most twice, and no job uses a row-at-a-time Python UDF."""

import contextlib
import datetime as dt
import io
import re

import pytest

from tickerlake.operators import moving, serving
from tickerlake.plans import jobs
from tests.support import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def bar_scans(plan: str) -> list[str]:
    return [s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan) if "window_start" in s]


def test_close_indicators_read_only_the_columns_they_need(spark):
    plan = plan_of(moving.sma(jobs.market(spark, data_dir("sf0.01")).grid))
    scans = bar_scans(plan)
    assert "struct<ticker:string,volume:double,close:double,window_start:bigint>" in scans
    needed = {"ticker", "volume", "close", "window_start"}
    for schema in scans:
        columns = {field.split(":")[0] for field in schema[len("struct<"):-1].split(",")}
        assert columns <= needed, schema


def test_date_range_reaches_the_scan(spark):
    df = jobs.candlesticks(spark, data_dir("sf0.01"), start=dt.date(2025, 1, 2), end=dt.date(2025, 1, 31))
    plan = plan_of(df)
    assert "GreaterThanOrEqual(window_start," in plan and "LessThan(window_start," in plan


def test_bars_shuffle_at_most_twice(spark):
    plan = plan_of(jobs.annualised_volatility(spark, data_dir("sf0.01")))
    keyed = re.findall(r"Arguments: hashpartitioning\(([^)]*)\)", plan)
    on_bars = [k for k in keyed if "ticker" in k]
    assert 1 <= len(on_bars) <= 2, keyed


@pytest.mark.parametrize("name", [
    "sma", "ema", "macd_signal", "annualised_volatility", "audit_prices", "price_fact", "news_fact",
    "daily_sentiment", "ticker_dimension", "quarantine_bad_bars", "indicator_panel",
])
def test_no_row_at_a_time_python(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "BatchEvalPython" not in plan


def test_group_performance_reads_only_the_asked_days(spark, tmp_path):
    root, day = data_dir("sf0.01"), dt.date(2025, 6, 2)
    for name, rows in (("bars", jobs.load_bar_history(spark, root)), ("marts", jobs.annualised_volatility(spark, root))):
        rows.where("date >= '2025-05-01'").write.partitionBy("date").parquet(f"{tmp_path}/{name}")
    stored = [spark.read.parquet(f"{tmp_path}/{name}") for name in ("bars", "marts")]
    found = serving.group_performance(*stored, jobs.dimension(spark, root), jobs.read_input(spark, root, "news_articles"), day, day)
    filters = re.findall(r"PartitionFilters: (\[[^\n]*\])", plan_of(found))
    assert len(filters) >= 2 and all(f.count("2025-06-02") == 2 for f in filters)
    rows = found.collect()
    assert rows and all(r.first_close == r.last_close for r in rows)
