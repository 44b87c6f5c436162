"""Worked cases computed by hand from the indicator definitions."""

import datetime as dt
import math

import pytest

from tickerlake.operators import ema as ema_ops
from tickerlake.operators import macd as macd_ops
from tickerlake.operators import moving
from tickerlake.operators import volatility as vol_ops
from tickerlake.operators.bars import Market
from tickerlake.operators.calendar import previous_session, trading_calendar
from tests.builders import bar_rows, bars_df, holidays_df, weekdays


def ramp_market(spark, skip=None, n=40):
    days = weekdays(n)
    rows = [r for i, r in enumerate(bar_rows("RAMP", [float(i + 1) for i in range(n)], days), start=1) if i != skip]
    return Market(bars_df(spark, rows), holidays_df(spark)), days


def by_date(df, col):
    return {r["date"]: r[col] for r in df.collect()}


def test_ramp_sma_full_window_and_backfill(spark):
    m, days = ramp_market(spark)
    sma5 = by_date(moving.sma(m.grid), "cumulative_5_day_ma")
    for i, d in enumerate(days, start=1):
        assert sma5[d] == (None if i < 5 else i - 2)
    backfill = by_date(moving.sma_backfill(m.bars), "cumulative_5_day_ma")
    assert backfill[days[1]] == 1.5


def test_ramp_ema_warehouse_and_standard(spark):
    m, days = ramp_market(spark)
    ref = {r["date"]: r for r in ema_ops.ema(m.grid).collect()}
    assert ref[days[10]]["ema_12_day"] is None
    assert ref[days[11]]["ema_12_day"] == pytest.approx(6.5, abs=1e-12)
    assert round(ref[days[12]]["ema_12_day"], 6) == 7.499999
    assert ref[days[25]]["ema_26_day"] == pytest.approx(13.5, abs=1e-12)
    std = {r["date"]: r for r in ema_ops.ema_standard(m.bars).collect()}
    assert std[days[12]]["ema_12_day"] == pytest.approx(7.5, abs=1e-12)


def test_ramp_macd(spark):
    m, days = ramp_market(spark)
    mart = macd_ops.macd_mart(ema_ops.ema(m.grid)).collect()
    dates = sorted(r["date"] for r in mart)
    assert dates[0] == days[25]
    first_signal = min(r["date"] for r in mart if r["signal_line"] is not None)
    assert first_signal == days[33]
    standard = macd_ops.standard_crossovers(ema_ops.standard_trend(m.bars)).collect()
    assert all(r["macd_line"] == pytest.approx(7.0, abs=1e-9) for r in standard)


def test_gap_in_warehouse_form(spark):
    m, days = ramp_market(spark, skip=15)
    sma5 = by_date(moving.sma(m.grid), "cumulative_5_day_ma")
    assert all(sma5[days[i - 1]] is None for i in range(15, 20))
    assert sma5[days[19]] == 18
    ema = by_date(ema_ops.ema(m.grid), "ema_12_day")
    assert all(ema[days[i - 1]] is None for i in range(15, 41))
    assert macd_ops.macd_line(ema_ops.ema(m.grid)).count() == 0
    hist = vol_ops.annualised_volatility(vol_ops.return_history(vol_ops.daily_returns(m.grid)))
    rows = {r["date"]: r for r in hist.collect()}
    returns = by_date(vol_ops.daily_returns(m.grid), "daily_return")
    assert returns[days[14]] is None and returns[days[15]] is None
    assert rows[days[21]]["annualised_7d_volatility"] is None
    assert rows[days[22]]["annualised_7d_volatility"] is not None


def returns_frame(spark, values):
    days = weekdays(len(values))
    rows = [("VOL", d, i, v) for i, (d, v) in enumerate(zip(days, values), start=1)]
    return spark.createDataFrame(rows, "ticker string, date date, idx int, daily_return double"), days


def test_alternating_returns_volatility(spark):
    values = [None] + [10.0 if i % 2 == 0 else -10.0 for i in range(30)]
    df, days = returns_frame(spark, values)
    hist = vol_ops.return_history(df)
    ref = {r["date"]: r for r in vol_ops.annualised_volatility(hist).collect()}
    std = {r["date"]: r for r in vol_ops.annualised_volatility(hist, mode="standard").collect()}
    after7, after30 = days[7], days[30]
    assert round(ref[after7]["annualised_7d_volatility"], 6) == 157.116881
    assert round(ref[after30]["annualised_7d_volatility"], 6) == 75.894664
    assert round(std[after30]["annualised_7d_volatility"], 6) == 157.116881
    assert round(ref[after30]["annualised_30d_volatility"], 6) == 158.745079


def test_signal_and_zero_crossovers(spark):
    values = [-1.0] * 8 + [-2.0, 1.0, -3.0, 0.0, 1.0]
    days = weekdays(len(values))
    lines = spark.createDataFrame(
        [("X", d, i, v) for i, (d, v) in enumerate(zip(days, values), start=1)],
        "ticker string, date date, idx int, macd_line double",
    )
    rows = sorted(macd_ops.with_crossovers(macd_ops.macd_signal(lines)).collect(), key=lambda r: r["date"])
    signals = [r["signal_line"] for r in rows[8:]]
    assert signals == pytest.approx([-10 / 9, -8 / 9, -10 / 9, -1.0, -7 / 9])
    assert [r["signal_line_crossover"] for r in rows[9:]] == [
        "bullish_signal_cross", "bearish_signal_cross", "bullish_signal_cross", None]
    assert [r["zero_crossover"] for r in rows[9:]] == [
        "bullish_zero_cross", "bearish_zero_cross", "bullish_zero_cross", None]


def test_zero_close_returns(spark):
    days = weekdays(3)
    m = Market(bars_df(spark, bar_rows("ZERO", [10.0, 0.0, 10.0], days)), holidays_df(spark))
    returns = by_date(vol_ops.daily_returns(m.grid), "daily_return")
    assert [returns[d] for d in days] == [None, -100.0, None]


def test_calendar_holidays(spark):
    hol = holidays_df(spark, closed=[dt.date(2025, 6, 19), dt.date(2025, 7, 4)], early=[dt.date(2025, 7, 3)])
    prev = {r["date"]: r["previous_session"] for r in previous_session(hol, dt.date(2025, 6, 16), dt.date(2025, 7, 8)).collect()}
    assert prev[dt.date(2025, 6, 20)] == dt.date(2025, 6, 18)
    assert prev[dt.date(2025, 7, 7)] == dt.date(2025, 7, 3)
    assert prev[dt.date(2025, 6, 16)] == dt.date(2025, 6, 13)
    sessions = {r["date"] for r in trading_calendar(hol, dt.date(2025, 6, 16), dt.date(2025, 7, 8)).collect()}
    assert dt.date(2025, 7, 3) in sessions
    assert not sessions & {dt.date(2025, 6, 19), dt.date(2025, 7, 4), dt.date(2025, 6, 21)}


def test_volatility_value_matches_formula(spark):
    values = [None, 1.0, 2.0, -1.0, 0.5, 3.0, -2.0, 1.5]
    df, days = returns_frame(spark, values)
    row = [r for r in vol_ops.annualised_volatility(vol_ops.return_history(df)).collect() if r["date"] == days[7]][0]
    newest = list(reversed(values[1:]))
    mean = sum(newest) / 7
    ssd = sum((x - mean) ** 2 for x in newest)
    assert row["annualised_7d_volatility"] == pytest.approx(math.sqrt(ssd / 7) * math.sqrt(252))


def test_bollinger_bands_of_very_high_closes(spark):
    from tickerlake.operators.moving import bollinger_bands

    bars = spark.sql("select 'A' ticker, date_add(date'2024-01-01', cast(id as int)) date, 1e7 + id % 2 * 2 close from range(20)")
    last = bollinger_bands(bars).orderBy("date").collect()[-1]
    assert (last.middle, last.upper, last.lower) == (10_000_001.0, 10_000_003.0, 9_999_999.0)
