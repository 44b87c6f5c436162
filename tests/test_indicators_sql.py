"""Indicator jobs against independent DuckDB SQL over the sf0.01 tables."""

import pytest

from tickerlake.plans import jobs
from tickerlake.plans import reference_sql as sql
from tests.support import compare_with_sql, data_dir

CASES = [
    ("sma", sql.SMA),
    ("sma_backfill", sql.SMA_BACKFILL),
    ("close_history", sql.CLOSE_HISTORY),
    ("volume_moving_average", sql.VOLUME_MOVING_AVERAGE),
    ("bollinger_bands", sql.BOLLINGER_BANDS),
    ("week52_high_low", sql.WEEK52_HIGH_LOW),
    ("ema", sql.EMA),
    ("macd_line", sql.MACD_LINE),
    ("macd_ready", sql.MACD_READY),
    ("macd_signal", sql.MACD_SIGNAL),
    ("signal_crossovers", sql.SIGNAL_CROSSOVERS),
    ("zero_crossovers", sql.ZERO_CROSSOVERS),
    ("daily_returns", sql.DAILY_RETURNS),
    ("return_history", sql.RETURN_HISTORY),
    ("annualised_volatility", sql.ANNUALISED_VOLATILITY),
    ("volatility_standard", sql.VOLATILITY_STANDARD),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, query):
    root = data_dir("sf0.01")
    df = getattr(jobs, name)(spark, root)
    assert compare_with_sql(df, query, root) > 0


def test_ordered_series_order(spark):
    root = data_dir("sf0.01")
    df = jobs.ordered_series(spark, root)
    assert compare_with_sql(df, sql.ORDERED_SERIES, root, ordered=True) > 0
