"""Studies of bars, indicators and news against SQL and worked cases."""

import math

import pytest

from tests.builders import bar_rows, bars_df, weekdays
from tests.support import compare_with_sql, data_dir
from tickerlake import schemas
from tickerlake.operators.bars import bronze_bars
from tickerlake.operators.studies import crossover_backtest
from tickerlake.plans import jobs, pipelines, study_sql
from tickerlake.plans.store import Store


@pytest.mark.parametrize("name", ["market_summary", "explain_price_moves", "link_news_companies", "repair_price_history"])
def test_matches_sql(spark, name):
    root = data_dir("sf0.01")
    assert compare_with_sql(getattr(jobs, name)(spark, root), getattr(study_sql, name.upper()), root) > 0


def traded(labels, closes):
    """Follow the signals bar by bar: (trades, winning, strategy, hold)."""
    bought, trades = None, []
    for label, price in zip(labels, closes[1:]):
        if label == "bullish_signal_cross" and bought is None:
            bought = price
        elif label == "bearish_signal_cross" and bought is not None:
            trades.append((bought, price))
            bought = None
    if bought is not None:
        trades.append((bought, closes[-1]))
    if not trades:
        return None
    whole = all(a for a, _ in trades)
    gain = math.prod(b / a for a, b in trades) if whole else None
    return len(trades), sum(b > a for a, b in trades), gain and (gain - 1) * 100, (closes[-1] / trades[0][0] - 1) * 100 if whole else None


def test_backtest_of_the_history(spark):
    root = data_dir("sf0.01")
    labels = {(r.ticker, r.date): r.signal_line_crossover for r in jobs.macd_standard(spark, root).collect()}
    closes = {}
    for r in jobs.ema_standard(spark, root).join(jobs.market(spark, root).bars, ["ticker", "date"]).selectExpr("ticker", "date", "round(close, 2) c").orderBy("date").collect():
        closes.setdefault(r.ticker, []).append((labels.get((r.ticker, r.date)), r.c))
    want = {t: traded(*zip(*rows)) for t, rows in closes.items()}
    found = {r.ticker: tuple(r)[1:] for r in jobs.crossover_backtest(spark, root).collect()}
    assert found == {t: pytest.approx(v, rel=1e-9) for t, v in want.items() if v} and found


def test_backtest_cases(spark):
    buy, sell = "bullish_signal_cross", "bearish_signal_cross"
    cases = {
        "LAST": ([None, None, None, None, buy], [1.0] * 5), "SELL": ([sell, None, None, None, None], [1.0] * 5),
        "TWICE": ([buy, buy, sell, sell, buy], [1.0, 2.0, 3.0, 4.0, 5.0]), "FREE": ([buy, None, None, None, None], [1.0, 0.0, 3.0, 4.0, 5.0]),
        "OPEN": ([sell, buy, sell, buy, None], [1.0, 2.0, 4.0, 2.0, 8.0]),
    }
    days = weekdays(5)
    bars = bars_df(spark, [row for t, (_, closes) in cases.items() for row in bar_rows(t, closes, days)])
    labels = spark.createDataFrame([(t, d, x) for t, (xs, _) in cases.items() for d, x in zip(days, xs)], "ticker string, date date, signal_line_crossover string")
    found = {r.ticker: tuple(r)[1:] for r in crossover_backtest(labels, bronze_bars(bars)).collect()}
    assert found == {t: v for t, case in cases.items() if (v := traded(*case))}
    assert set(found) == {"TWICE", "FREE", "OPEN"}


def test_repair_reports_what_it_changes(spark, tmp_path):
    (day,) = weekdays(1)
    rows = [*bar_rows("A", [1.0, 1.0], [day] * 2), *bar_rows("A", [2.0], [day], volume=9.0), *bar_rows("B", [-1.0, None], [day] * 2), *bar_rows(None, [1.0], [day])]
    store = Store(spark, str(tmp_path))
    for _ in range(2):
        published = pipelines.repair_price_history(store, bronze_bars(bars_df(spark, rows))).collect()
        assert [(r.ticker, r.aggregates["close"]) for r in published] == [("A", 1.0)]
    replaced = store.read("replaced_bars", schemas.DAILY_STOCK_PRICES).collect()
    assert [(r.ticker, r.close) for r in replaced] == [("A", 2.0)]
    reasons = spark.read.parquet(f"{tmp_path}/quarantined_bars/version-000000001")
    assert sorted(r.reason for r in reasons.collect()) == ["negative_price", "null_price", "null_ticker"]
