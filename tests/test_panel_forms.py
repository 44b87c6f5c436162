"""The join-based panel over separate marts (as stored tables would be
served) equals the one-pass panel the job builds from the grid."""

from tickerlake.operators import ema as ema_ops
from tickerlake.operators import macd as macd_ops
from tickerlake.operators import moving, serving
from tickerlake.operators import volatility as vol_ops
from tickerlake.plans import jobs
from tests.support import assert_same, data_dir


def test_join_panel_equals_one_pass_panel(spark):
    root = data_dir("sf0.001")
    m = jobs.market(spark, root)
    dim = jobs.dimension(spark, root)
    trend = ema_ops.trend(m.grid)
    vol = vol_ops.annualised_volatility(vol_ops.return_history(vol_ops.daily_returns(m.grid)))
    joined = serving.indicator_panel(
        m.bars, dim, moving.sma(m.grid), trend, macd_ops.macd_from_trend(trend), vol
    )
    one_pass = jobs.indicator_panel(spark, root)
    assert joined.columns == one_pass.columns
    rows_a = [tuple(r) for r in joined.collect()]
    rows_b = [tuple(r) for r in one_pass.collect()]
    assert rows_a and len(rows_a) == len(rows_b)
    assert_same(rows_a, rows_b, joined.columns, ordered=True)
