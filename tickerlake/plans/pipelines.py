"""The warehouse's pipelines as plain functions over a :class:`Store`.

* :func:`load_price_day` -- the trading-day job: skip closed days, ingest the
  day's bar pages, stage, audit, publish the price fact, advance the marts.
* :func:`load_news_day` -- ingest a fetch day of news and flatten it.
* :func:`refresh_dimensions` -- reload the lookups and snapshot both dimensions.
* :func:`backfill_indicators` -- history forms of EMA, MACD and volatility in
  one pass, written partition by partition for a range of sessions.
* :func:`resume_indicator_marts` -- continue all four marts session by
  session from stored state.

Mart state lives in the store; a mart that has earlier partitions but none
for the previous session raises :class:`StateError` instead of silently
restarting its buffers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas
from tickerlake.functions.dates import NANOS_PER_DAY
from tickerlake.operators import calendar as cal
from tickerlake.operators import incremental, quality, warehouse
from tickerlake.operators.bars import Market, bronze_bars, daily_bars
from tickerlake.operators.ema import trend
from tickerlake.operators.macd import macd_from_trend, macd_ready
from tickerlake.operators.moving import SMA_BUFFER, SMA_WINDOWS
from tickerlake.operators.moving import sma as sma_history
from tickerlake.operators.volatility import RETURN_BUFFER, annualised_volatility, daily_returns, return_history
from tickerlake.plans.store import StateError, Store
from tickerlake.sources import ingest
from tickerlake.sources.pages import QuarantineError, daily_bars_from_pages

SMA_TABLE = "dm_simple_moving_averages"
EMA_TABLE = "dm_exponential_moving_averages"
MACD_TABLE = "dm_macd_crossover"
VOL_TABLE = "dm_annualised_volatility"
MARTS = {
    SMA_TABLE: schemas.SMA_MART,
    EMA_TABLE: schemas.EMA_MART,
    MACD_TABLE: schemas.MACD_MART,
    VOL_TABLE: schemas.VOLATILITY_MART,
}
#: Sessions that the moving averages and the volatility of one day look back over;
#: a return also needs the close before it.
SEED_SESSIONS = max(SMA_BUFFER, *SMA_WINDOWS, RETURN_BUFFER + 1) + 1
BRONZE_PRICES = "daily_stock_prices"
PRICE_FACT = "fct_daily_stock_prices"
AUDIT_TABLE = "price_audit"
AUDIT_SCHEMA = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(c, T.BooleanType()) for c in (*quality.CHECKS, "all_checks")]
)


# ------------------------------------------------------------------ calendar


def is_session(holidays: DataFrame, ds: dt.date) -> bool:
    return cal.trading_calendar(holidays, ds, ds).count() == 1


def previous_session(holidays: DataFrame, ds: dt.date) -> dt.date:
    return cal.previous_session(holidays, ds, ds).first()["previous_session"]


def sessions_between(holidays: DataFrame, after: dt.date, through: dt.date) -> list[dt.date]:
    """Sessions ``s`` with ``after < s <= through`` (a short list of dates)."""
    if through <= after:
        return []
    rows = cal.trading_calendar(holidays, after + dt.timedelta(days=1), through).orderBy("date").collect()
    return [r["date"] for r in rows]


# --------------------------------------------------------------- mart state


def require_state(store: Store, table: str, p: dt.date) -> bool:
    """Whether the mart has a partition for ``p``; raises if it has earlier
    partitions but none for ``p``."""
    parts = store.partitions(table)
    if p in parts:
        return True
    if any(d < p for d in parts):
        raise StateError(f"{table} has partitions before {p} but none for {p}; refusing to restart its buffers")
    return False


def _macd_state_ok(store: Store, p: dt.date) -> bool:
    """MACD writes nothing on days without a value, so a missing partition
    is fine when the EMA rows of ``p`` hold no MACD value."""
    parts = store.partitions(MACD_TABLE)
    if p in parts or not any(d < p for d in parts):
        return p in parts
    ema_p = store.read_partition(EMA_TABLE, p, schemas.EMA_MART)
    ready = macd_ready(ema_p).where("ready").count() > 0
    if ready:
        raise StateError(f"{MACD_TABLE} has partitions before {p} but none for {p}")
    return False


def history_marts(market: Market, grid: DataFrame | None = None) -> dict[str, DataFrame]:
    """History forms of the four marts, in the stored column order."""
    grid = market.grid if grid is None else grid
    return _marts(grid, trend(grid))


def _marts(grid: DataFrame, trend_rows: DataFrame) -> dict[str, DataFrame]:
    vol = annualised_volatility(return_history(daily_returns(grid)))
    return {
        SMA_TABLE: sma_history(grid),
        EMA_TABLE: trend_rows.select(*schemas.EMA_MART.fieldNames()),
        MACD_TABLE: macd_from_trend(trend_rows).select(*schemas.MACD_MART.fieldNames()),
        VOL_TABLE: vol.select(*schemas.VOLATILITY_MART.fieldNames()),
    }


def seed_missing(store: Store, history: DataFrame, holidays: DataFrame, p: dt.date) -> None:
    """Seed every mart that has no state at all, which completes a seeding
    that broke off. MACD may rightly be empty; it is seeded before volatility,
    so it can only be unfinished while volatility is missing too."""
    missing = [t for t in MARTS if not store.partitions(t)]
    if set(missing) - {MACD_TABLE}:
        seed_marts(store, Market(history, holidays, ("volume", "close")), p, missing)


def seed_marts(store: Store, market: Market, p: dt.date, tables: Iterable[str] = tuple(MARTS)) -> None:
    """Store the history forms' rows of session ``p`` as mart state (the
    grid is checkpointed once and the marts read it)."""
    grid = market.checkpointed_grid()
    on_day = F.col("date") == F.lit(p)
    # Buffers of older sessions would be built only to be dropped.
    last = grid.where(on_day).agg(F.max("idx")).first()[0]
    recent = grid if last is None else grid.where(F.col("idx") > last - SEED_SESSIONS)
    # The trend needs the whole history; two marts share its rows of the day.
    trend_rows = trend(grid).where(on_day).checkpoint()
    for table, rows in _marts(recent, trend_rows).items():
        if table in tables:
            store.overwrite_partitions(rows.where(on_day), table)


def advance_marts(
    store: Store, bars_today: DataFrame, bars_prev: DataFrame, ds: dt.date, p: dt.date, check: bool = True
) -> None:
    """Run the four daily steps for ``ds`` from the stored state of ``p``.

    MACD runs after EMA; on a day without any MACD value its step yields no
    rows, and an empty dynamic overwrite writes nothing. ``check=False``
    skips the state checks when the caller has just written ``p`` itself.
    """
    if check:
        present = {t: require_state(store, t, p) for t in (SMA_TABLE, EMA_TABLE, VOL_TABLE)}
        if len(set(present.values())) > 1:
            raise StateError(f"only some marts have state for {p}: {present}")
        _macd_state_ok(store, p)

    def read(table: str) -> DataFrame:
        return store.read_partition(table, p, MARTS[table])

    store.overwrite_partitions(incremental.sma_step(bars_today, read(SMA_TABLE), ds), SMA_TABLE)
    store.overwrite_partitions(incremental.ema_step(bars_today, read(EMA_TABLE), ds), EMA_TABLE)
    store.overwrite_partitions(
        incremental.volatility_step(bars_today, bars_prev, read(VOL_TABLE), ds), VOL_TABLE
    )
    ema_today = store.read_partition(EMA_TABLE, ds, schemas.EMA_MART)
    store.overwrite_partitions(incremental.macd_step(ema_today, read(MACD_TABLE), ds), MACD_TABLE)


# ----------------------------------------------------------------- trading day


def load_daily_bars(
    store: Store, pages: DataFrame, ds: dt.date, continue_on_quarantine: bool = False
) -> DataFrame:
    """Ingest one request date of bar pages into bronze prices.

    Rejected pages and quarantined records are written to their own tables
    first; quarantined records fail the run unless told to continue. Only
    the ``ds`` partition of the bronze table is overwritten.
    """
    bars, rejected, quarantined = daily_bars_from_pages(pages, ds)
    store.overwrite_partitions(rejected.withColumnRenamed("request_date", "date"), "rejected_pages")
    bad = quarantined.checkpoint()
    store.overwrite_partitions(bad.withColumnRenamed("request_date", "day"), "quarantined_records", "day")
    if not continue_on_quarantine and bad.limit(1).count() > 0:
        raise QuarantineError(f"bar records of {ds} lack required fields or have another date; see quarantined_records")
    day = bars.where(F.col("date") == F.lit(ds))
    store.overwrite_partitions(day, BRONZE_PRICES)
    return store.read_partition(BRONZE_PRICES, ds, schemas.DAILY_STOCK_PRICES)


def audit_staged_fact(staged: DataFrame, dates: DataFrame) -> DataFrame:
    """Audit staged price-fact rows (prices are read back from the map)."""
    rows = staged.select(
        "ticker", "date", *[F.col("aggregates")[p].alias(p) for p in ("open", "close", "low", "high")]
    )
    return quality.audit_prices(rows, dates)


def load_price_day(
    store: Store, pages: DataFrame, bar_history: DataFrame, holidays: DataFrame, ds: dt.date,
    continue_on_quarantine: bool = False,
) -> DataFrame:
    """The trading-day job for ``ds``; returns the published fact rows.

    Closed days do nothing. The audit runs on the staged day; a failure
    raises :class:`~tickerlake.operators.quality.AuditFailure` and publishes
    nothing. The previous session's bars come from the store, or from
    ``bar_history`` where the store did not load that day; so does the state
    of marts that the store does not have yet.
    """
    spark = store.spark
    if not is_session(holidays, ds):
        return spark.createDataFrame([], schemas.PRICE_FACT)
    bronze_day = load_daily_bars(store, pages, ds, continue_on_quarantine)
    branch = f"audit-{ds.isoformat()}"
    store.stage_write(warehouse.price_fact(bronze_day), PRICE_FACT, branch)
    staged = store.read_staged(PRICE_FACT, branch, schemas.PRICE_FACT)
    wanted = spark.createDataFrame([(ds,)], "date date")
    verdicts = audit_staged_fact(staged, wanted)
    store.overwrite_partitions(verdicts, AUDIT_TABLE)
    quality.enforce(store.read_partition(AUDIT_TABLE, ds, AUDIT_SCHEMA))
    store.publish_staged(PRICE_FACT, branch, schemas.PRICE_FACT)

    p = previous_session(holidays, ds)
    history = bar_history.where(F.col("window_start") < F.lit(_day_start_ns(ds)))
    seed_missing(store, history, holidays, p)
    if p in store.partitions(BRONZE_PRICES):
        bronze_prev = store.read_partition(BRONZE_PRICES, p, schemas.DAILY_STOCK_PRICES)
    else:
        bronze_prev = bronze_bars(history).where(F.col("date") == F.lit(p))
    advance_marts(store, daily_bars(bronze_day), daily_bars(bronze_prev), ds, p)
    return store.read_partition(PRICE_FACT, ds, schemas.PRICE_FACT)


def _day_start_ns(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * NANOS_PER_DAY


def load_bar_history(store: Store, history: DataFrame) -> DataFrame:
    """Load a whole day-aggregate history (``bar_history`` columns, read by
    name with a declared schema) into the date-partitioned bronze table,
    replacing only the dates present; returns the table."""
    store.overwrite_partitions(bronze_bars(history), BRONZE_PRICES)
    return store.read(BRONZE_PRICES, schemas.DAILY_STOCK_PRICES).select(*schemas.DAILY_STOCK_PRICES.fieldNames())


def load_industry_codes(store: Store, codes: DataFrame) -> DataFrame:
    """Replace the industry-code table from the industry list (integer codes)."""
    store.replace(warehouse.industry_codes(codes), "sic_description")
    return store.read("sic_description", schemas.SIC_DESCRIPTION)


def load_overview_responses(store: Store, responses: DataFrame, ds: dt.date) -> DataFrame:
    """Parse landed overview responses into the bronze overview table.

    Fails before replacing the table when a response failed for a reason
    other than the ticker having no profile (404)."""
    from tickerlake.sources.pages import parse_overview

    rows, failed = parse_overview(responses, ds)
    broken = failed.where(F.coalesce(F.col("http_status"), F.lit(0)) != 404)
    if broken.limit(1).count() > 0:
        raise ingest.IncompleteLoad("overview responses failed; the overview table was not replaced")
    store.replace(rows, "overview")
    return store.read("overview", schemas.OVERVIEW)


def publish_price_history(store: Store, bronze: DataFrame) -> DataFrame:
    """Audit every day of a loaded history and publish only passing days.

    Every day is staged, every verdict written; failing days stay staged and
    unpublished. Returns the published fact.
    """
    branch = "history"
    store.stage_write(warehouse.price_fact(bronze), PRICE_FACT, branch)
    staged = store.read_staged(PRICE_FACT, branch, schemas.PRICE_FACT)
    days = staged.select("date").distinct()
    store.overwrite_partitions(audit_staged_fact(staged, days), AUDIT_TABLE)
    verdicts = store.read(AUDIT_TABLE, AUDIT_SCHEMA)
    passing = verdicts.where("all_checks").select("date")
    store.publish_staged(PRICE_FACT, branch, schemas.PRICE_FACT, only=passing)
    published = store.read(PRICE_FACT, schemas.PRICE_FACT)
    return published.join(F.broadcast(passing), "date", "left_semi").select(*schemas.PRICE_FACT.fieldNames())


def repair_price_history(store: Store, bronze: DataFrame) -> DataFrame:
    """Mend a loaded history and publish every mended day that passes the audit.

    Rows without a ticker or with a missing or negative price go to
    ``quarantined_bars`` with a reason. Of several versions of a bar the one with
    the greatest volume (then close, open, high, low, transactions) counts; the
    others go to ``replaced_bars``."""
    prices = ("open", "close", "high", "low")
    missing, negative = (reduce(Column.__or__, tests) for tests in ([F.col(p).isNull() for p in prices], [F.col(p) < 0 for p in prices]))
    reason = F.when(F.col("ticker").isNull(), "null_ticker").when(missing, "null_price").when(negative, "negative_price")
    checked = bronze.withColumn("reason", reason)
    store.replace(checked.where("reason IS NOT NULL"), "quarantined_bars")
    versions = F.struct("volume", "close", "open", "high", "low", "transactions")
    # Repeats collapse before the shuffle.
    usable = checked.where("reason IS NULL").select("ticker", "date", versions.alias("v")).distinct().checkpoint()
    best = usable.groupBy("ticker", "date").agg(F.max("v").alias("best"), F.count("*").alias("versions"))
    several = best.where("versions > 1").select("ticker", "date", "best")
    store.replace(usable.join(several, ["ticker", "date"]).where("v < best").select("ticker", "date", "v.*"), "replaced_bars")
    mended = best.select("ticker", "date", "best.*").select(*schemas.DAILY_STOCK_PRICES.fieldNames())
    store.overwrite_partitions(mended, BRONZE_PRICES)
    return publish_price_history(store, store.read(BRONZE_PRICES, schemas.DAILY_STOCK_PRICES))


# -------------------------------------------------------------------- news


def load_news_day(store: Store, articles: DataFrame, ds: dt.date) -> DataFrame:
    """Ingest fetch day ``ds`` into bronze news and flatten it into the news
    fact; both writes replace only the ``ds`` partition."""
    rows, rejects = ingest.ingest_news(articles, ds)
    store.overwrite_partitions(rejects, "rejected_news", "extraction_date")
    store.overwrite_partitions(rows, "daily_news", "extraction_date")
    bronze = store.read_partition("daily_news", ds, schemas.DAILY_NEWS, "extraction_date")
    store.overwrite_partitions(warehouse.news_fact(bronze), "fct_daily_news")
    return store.read_partition("fct_daily_news", ds, schemas.NEWS_FACT)


# -------------------------------------------------------------- dimensions


def _require_complete(rejects: DataFrame, what: str) -> None:
    if rejects.limit(1).count() > 0:
        raise ingest.IncompleteLoad(f"{what}: rows lack required fields; nothing was overwritten")


def refresh_dimensions(
    store: Store, listings: DataFrame, types: DataFrame, profiles: DataFrame, peers: DataFrame,
    codes: DataFrame, ds: dt.date,
) -> DataFrame:
    """Reload the four lookups and snapshot both dimensions for ``ds``.

    Tickers are loaded (from the newest snapshot not after ``ds``) before
    the overview and peers are read from them. Every source is validated
    before any lookup is replaced. Returns the ``dim_tickers`` snapshot.
    """
    snap = warehouse.latest_snapshot_date(listings, ds)
    if snap is None:
        raise ingest.IncompleteLoad(f"no listings snapshot on or before {ds}")
    tickers, ticker_rejects = ingest.ingest_tickers(listings, snap)
    type_rows, type_rejects = ingest.ingest_ticker_types(types, ds)
    _require_complete(ticker_rejects, "all_tickers")
    _require_complete(type_rejects, "all_ticker_types")
    if tickers.limit(1).count() == 0:
        raise ingest.IncompleteLoad(f"listings snapshot {snap} is empty")
    stamped = tickers.withColumn("extraction_date", F.lit(ds).cast("date")).select(*schemas.ALL_TICKERS.fieldNames())
    loaded = stamped.checkpoint()
    universe = warehouse.listed_universe(loaded)
    overview, overview_rejects = ingest.ingest_overview(profiles, universe, ds)
    _require_complete(overview_rejects, "overview")
    related = ingest.ingest_related(peers, universe, ds)
    # Every source is read to its end before the first lookup changes.
    ready = {
        "all_tickers": loaded, "all_ticker_types": type_rows.checkpoint(), "overview": overview.checkpoint(),
        "related_tickers": related.checkpoint(), "sic_description": warehouse.industry_codes(codes).checkpoint(),
    }
    store.replace_together(ready)

    dim = warehouse.ticker_dimension(
        loaded, profiles, codes, store.read("all_ticker_types", schemas.ALL_TICKER_TYPES), ds
    )
    store.overwrite_partitions(dim, "dim_tickers")
    rel = store.read("related_tickers", schemas.RELATED_TICKERS).select(
        "ticker", "related_tickers", F.lit(ds).cast("date").alias("date")
    )
    store.overwrite_partitions(rel, "dim_related_tickers")
    return store.read_partition("dim_tickers", ds, schemas.DIM_TICKERS)


# ---------------------------------------------------------------- indicators

BACKFILL_COLUMNS = (
    "ticker", "date", "ema_12_day", "ema_26_day", "macd_line", "signal_line",
    "signal_line_crossover", "zero_crossover", "annualised_7d_volatility", "annualised_30d_volatility",
)


def _joined(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, ["ticker", "date"], "full")
    return out


def backfill_indicators(store: Store, market: Market, start: dt.date, end: dt.date) -> DataFrame:
    """EMA, MACD and volatility for the sessions in ``[start, end]`` in one
    pass over the whole history; only those partitions are written."""
    marts = history_marts(market, market.checkpointed_grid())
    in_range = F.col("date").between(F.lit(start), F.lit(end))
    for table in (EMA_TABLE, MACD_TABLE, VOL_TABLE):
        store.overwrite_partitions(marts[table].where(in_range), table)
    return read_marts_range(store, start, end, (EMA_TABLE, MACD_TABLE, VOL_TABLE), BACKFILL_COLUMNS)


def read_marts_range(
    store: Store, start: dt.date, end: dt.date, tables: tuple[str, ...], columns: tuple[str, ...]
) -> DataFrame:
    """Full outer join of mart rows dated in ``[start, end]`` on ``(ticker, date)``."""
    frames = []
    for table in tables:
        wanted = [c for c in columns if c in MARTS[table].fieldNames() and c not in ("ticker", "date")]
        rows = store.read(table, MARTS[table]).where(F.col("date").between(F.lit(start), F.lit(end)))
        frames.append(rows.select("ticker", "date", *wanted))
    return _joined(frames).select(*columns)


def replay_sessions(
    store: Store, day_bars: Callable[[dt.date], DataFrame], holidays: DataFrame, p: dt.date, end: dt.date
) -> list[dt.date]:
    """Advance every mart session by session after ``p`` through ``end``;
    returns the sessions advanced. The caller has checked the state at ``p``."""
    done = []
    prev, prev_bars = p, day_bars(p)
    for d in sessions_between(holidays, p, end):
        today = day_bars(d)
        advance_marts(store, today, prev_bars, d, prev, check=False)
        prev, prev_bars = d, today
        done.append(d)
    return done


RESUME_COLUMNS = ("ticker", "date", "cumulative_20_day_ma", "ema_12_day", "macd_line", "annualised_30d_volatility")


def last_complete_session(store: Store) -> dt.date:
    """The last session for which every mart has its state. A mart that stopped
    earlier than the others holds all of them back. MACD counts only where its
    EMA rows hold a value."""
    common = set.intersection(*(set(store.partitions(t)) for t in (SMA_TABLE, EMA_TABLE, VOL_TABLE)))
    macd = store.partitions(MACD_TABLE)
    for day in sorted(common, reverse=True):
        if day in macd or macd_ready(store.read_partition(EMA_TABLE, day, schemas.EMA_MART)).where("ready").count() == 0:
            return day
    raise StateError("no session has the state of every mart")


def resume_indicator_marts(
    store: Store, day_bars: Callable[[dt.date], DataFrame], holidays: DataFrame, end: dt.date, p: dt.date | None = None
) -> DataFrame:
    """Continue the four marts through ``end`` from the state stored for session
    ``p`` (default: the last complete one), one session at a time, reading only
    each day's bars (``day_bars(d)``). Rerunning rewrites the same partitions."""
    p = p or last_complete_session(store)
    for table in (SMA_TABLE, EMA_TABLE, VOL_TABLE):
        if not require_state(store, table, p):
            raise StateError(f"{table} has no state for {p}")
    _macd_state_ok(store, p)
    replay_sessions(store, day_bars, holidays, p, end)
    first = p + dt.timedelta(days=1)
    return read_marts_range(store, first, end, tuple(MARTS), RESUME_COLUMNS)
