"""Daily steps replayed session by session equal the history forms, and the
store's writes are safe to rerun."""

import datetime as dt
import tempfile

import pytest

from tickerlake import schemas
from tickerlake.operators.bars import Market, bronze_bars, daily_bars
from tickerlake.operators.quality import AuditFailure
from tickerlake.plans import pipelines
from tickerlake.plans.store import StateError, Store
from tickerlake.schemas import BAR_PAGES
from tests.builders import bar_rows, bars_df, holidays_df, weekdays
from tests.support import assert_same


def synthetic_history(spark, n=60):
    """Three made-up tickers: a steady one with one NULL close and one
    missing session, a late listing, and one that is delisted part way."""
    days = weekdays(n)
    steady = [100.0 + (i % 7) - 0.5 * (i % 3) for i in range(n)]
    steady[int(n * 0.63)] = None
    gap = int(n * 0.7)
    rows = [r for i, r in enumerate(bar_rows("STDY", steady, days)) if i != gap]
    late = int(n * 0.6)
    rows += bar_rows("LATE", [20.0 + 0.1 * i for i in range(n - late)], days[late:])
    rows += bar_rows("GONE", [50.0 - 0.2 * i for i in range(int(n * 0.67))], days[:int(n * 0.67)])
    return bars_df(spark, rows), days


def test_replay_matches_history(spark):
    history, days = synthetic_history(spark)
    holidays = holidays_df(spark, closed=[days[10]])
    market = Market(history, holidays)
    marts = pipelines.history_marts(market)
    expected = {t: {(r["ticker"], r["date"]): r for r in df.collect()} for t, df in marts.items()}
    sessions = sorted({d for (_, d) in expected[pipelines.SMA_TABLE]})
    p = sessions[34]
    store = Store(spark, tempfile.mkdtemp(prefix="replay-"))
    pipelines.seed_marts(store, market, p)
    bronze = bronze_bars(history)

    def day_bars(day):
        return daily_bars(bronze.where(bronze.date == day))

    done = pipelines.replay_sessions(store, day_bars, holidays, p, sessions[-1])
    assert done == sessions[35:]
    for table, schema in pipelines.MARTS.items():
        got = store.read(table, schema).where(f"date > DATE '{p}'").collect()
        want = [row for (t, d), row in expected[table].items() if d > p]
        cols = schema.fieldNames()
        assert_same([tuple(r[c] for c in cols) for r in got], [tuple(r[c] for c in cols) for r in want], cols)


def test_seeding_looks_back_only_as_far_as_a_day_needs(spark, monkeypatch):
    history, days = synthetic_history(spark, 230)
    market, seen = Market(history, holidays_df(spark)), []
    expected = {t: df.where(f"date = DATE '{days[225]}'").collect() for t, df in pipelines.history_marts(market).items()}
    average = pipelines.sma_history
    monkeypatch.setattr(pipelines, "sma_history", lambda grid: seen.append(grid.select("date").distinct().count()) or average(grid))
    store = Store(spark, tempfile.mkdtemp(prefix="seed-"))
    pipelines.seed_marts(store, market, days[225])
    assert seen[0] < 210
    for table, schema in pipelines.MARTS.items():
        cols = schema.fieldNames()
        got = store.read(table, schema).collect()
        assert_same([tuple(r[c] for c in cols) for r in got], [tuple(r[c] for c in cols) for r in expected[table]], cols)


def test_missing_previous_state_raises(spark):
    history, days = synthetic_history(spark, n=30)
    holidays = holidays_df(spark)
    market = Market(history, holidays)
    store = Store(spark, tempfile.mkdtemp(prefix="state-"))
    pipelines.seed_marts(store, market, days[20])
    bars = daily_bars(bronze_bars(history))
    with pytest.raises(StateError):
        pipelines.advance_marts(store, bars.where(bars.date == days[23]), bars.where(bars.date == days[22]), days[23], days[22])


def test_overwrite_partitions_is_idempotent_and_local(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="store-"))
    d1, d2 = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    first = spark.createDataFrame([("A", {"close": 1.0}, d1), ("B", {"close": 2.0}, d2)], schemas.PRICE_FACT)
    store.overwrite_partitions(first, "fact")
    again = spark.createDataFrame([("C", {"close": 3.0}, d2)], schemas.PRICE_FACT)
    store.overwrite_partitions(again, "fact")
    store.overwrite_partitions(again, "fact")
    store.overwrite_partitions(spark.createDataFrame([], schemas.PRICE_FACT), "fact")
    rows = sorted((r["ticker"], r["date"]) for r in store.read("fact", schemas.PRICE_FACT).collect())
    assert rows == [("A", d1), ("C", d2)]
    assert store.partitions("fact") == [d1, d2]


def test_append_new_skips_rerun(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="append-"))
    schema = schemas.vendor_series("sma")
    rows = spark.createDataFrame([("A", 1.0, 2.0, 3.0, dt.date(2024, 1, 2))], schema)
    store.append_new(rows, "historical_sma", ["ticker", "date"], schema)
    store.append_new(rows, "historical_sma", ["ticker", "date"], schema)
    assert store.read("historical_sma", schema).count() == 1


def _page(spark, day, body):
    return spark.createDataFrame(
        [("f1", day, "tok", dt.datetime(2024, 1, 3, 10, 0), 200, body)], BAR_PAGES
    )


def test_failed_audit_publishes_nothing(spark):
    history, days = synthetic_history(spark, n=40)
    ds = days[-1]
    t_ms = (ds - dt.date(1970, 1, 1)).days * 86_400_000 + 5 * 3_600_000
    # Made-up page: the same ticker twice on one day fails the uniqueness check.
    rec = '{"T":"STDY","v":1,"o":1,"c":1,"h":1,"l":1,"t":%d,"n":1}' % t_ms
    body = '{"status":"OK","resultsCount":2,"results":[%s,%s]}' % (rec, rec)
    store = Store(spark, tempfile.mkdtemp(prefix="audit-"))
    with pytest.raises(AuditFailure):
        pipelines.load_price_day(store, _page(spark, ds, body), history, holidays_df(spark), ds)
    assert not store.exists(pipelines.PRICE_FACT)
    assert store.read_staged(pipelines.PRICE_FACT, f"audit-{ds.isoformat()}", schemas.PRICE_FACT).count() == 2


def test_closed_day_does_nothing(spark):
    history, days = synthetic_history(spark, n=10)
    saturday = dt.date(2024, 1, 13)
    store = Store(spark, tempfile.mkdtemp(prefix="closed-"))
    out = pipelines.load_price_day(store, _page(spark, saturday, "{}"), history, holidays_df(spark), saturday)
    assert out.count() == 0 and not store.exists(pipelines.BRONZE_PRICES)


def test_daily_run_twice_gives_identical_tables(spark):
    history, days = synthetic_history(spark, n=40)
    ds = days[-1]
    t_ms = (ds - dt.date(1970, 1, 1)).days * 86_400_000 + 5 * 3_600_000
    body = '{"status":"OK","resultsCount":1,"results":[{"T":"STDY","v":5,"o":9,"c":9.5,"h":10,"l":8,"t":%d}]}' % t_ms
    store = Store(spark, tempfile.mkdtemp(prefix="rerun-"))
    prior = history.where(history.window_start < (ds - dt.date(1970, 1, 1)).days * 86_400_000_000_000)
    first = [tuple(r) for r in pipelines.load_price_day(store, _page(spark, ds, body), prior, holidays_df(spark), ds).collect()]
    marts1 = {t: sorted(map(tuple, store.read(t, s).collect()), key=str) for t, s in pipelines.MARTS.items()}
    second = [tuple(r) for r in pipelines.load_price_day(store, _page(spark, ds, body), prior, holidays_df(spark), ds).collect()]
    marts2 = {t: sorted(map(tuple, store.read(t, s).collect()), key=str) for t, s in pipelines.MARTS.items()}
    assert first == second and marts1 == marts2
    assert first[0][1]["transactions"] is None


def test_consecutive_days_continue_the_history_after_a_broken_seeding(spark):
    days = weekdays(40)
    closes = [100.0 + (i % 7) - 0.5 * (i % 3) for i in range(40)]
    rows, holidays = bar_rows("STDY", closes, days), holidays_df(spark)
    prior = bars_df(spark, rows[:-2])
    store = Store(spark, tempfile.mkdtemp(prefix="days-"))
    # As if the first run had ended after seeding one mart.
    pipelines.seed_marts(store, Market(prior, holidays), days[-3], [pipelines.SMA_TABLE])
    for ds, close in zip(days[-2:], closes[-2:]):
        t_ms = (ds - dt.date(1970, 1, 1)).days * 86_400_000 + 5 * 3_600_000
        record = f'{{"T":"STDY","v":1000,"o":{close},"c":{close},"h":{close + 1},"l":{close - 0.5},"t":{t_ms},"n":10}}'
        body = f'{{"status":"OK","resultsCount":1,"results":[{record}]}}'
        pipelines.load_price_day(store, _page(spark, ds, body), prior, holidays, ds)
    for table, history in pipelines.history_marts(Market(bars_df(spark, rows), holidays)).items():
        schema = pipelines.MARTS[table]
        got, want = (
            [tuple(r) for r in df.where(f"date = DATE '{days[-1]}'").select(*schema.fieldNames()).collect()]
            for df in (store.read(table, schema), history)
        )
        assert len(want) == 1
        assert_same(got, want, schema.fieldNames())


def test_failed_refresh_leaves_the_table_as_it_was(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="replace-"))
    schema = spark.range(1).schema
    store.replace(spark.range(3), "lookup")
    with pytest.raises(Exception, match="made-up failure"):
        store.replace(spark.range(5).selectExpr("if(id = 4, raise_error('made-up failure'), id) AS id"), "lookup")
    assert store.read("lookup", schema).count() == 3
    store.replace(spark.range(2), "lookup")
    assert store.read("lookup", schema).count() == 2


def test_ensure_table_creates_an_empty_table(spark):
    store = Store(spark, tempfile.mkdtemp(prefix="ensure-"))
    store.ensure_table(pipelines.PRICE_FACT, schemas.PRICE_FACT)
    store.ensure_table(pipelines.PRICE_FACT, schemas.PRICE_FACT)
    table = store.read(pipelines.PRICE_FACT, schemas.PRICE_FACT)
    assert table.count() == 0 and table.columns == schemas.PRICE_FACT.fieldNames()
