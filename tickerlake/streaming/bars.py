"""Daily marts kept current from a stream of fetched bar pages.

Every micro-batch of raw fetches is landed as the batch's own partition
(replays overwrite it), rejected pages are reported, and for each request
date touched by the batch the day's bars are rebuilt from every page landed
for that date so far (each page token once, its latest accepted fetch).
Those bars replace the history's bars of that date. The marts are then
advanced session by session from the stored state of the session before
the earliest touched date, so a late re-fetch of an earlier day also
refreshes every later day. The checkpoint makes a restart resume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickerlake import schemas
from tickerlake.functions.dates import NANOS_PER_DAY
from tickerlake.operators.bars import bronze_bars, daily_bars
from tickerlake.plans import pipelines
from tickerlake.plans.store import Store
from tickerlake.sources.pages import daily_bars_from_pages

LANDED = "landed_pages"
STREAM_BARS = "stream_daily_bars"
LANDED_SCHEMA = T.StructType(schemas.BAR_PAGES.fields + [T.StructField("batch", T.LongType())])


class BarMartStream:
    """State and ``foreachBatch`` logic of the bar-page stream."""

    def __init__(self, store: Store, bar_history: DataFrame, holidays: DataFrame):
        self.store = store
        self.bar_history = bar_history
        self.holidays = holidays

    def landed(self) -> DataFrame:
        return self.store.read(LANDED, LANDED_SCHEMA)

    def day_bars(self) -> Callable[[dt.date], DataFrame]:
        """Bars of a day: the stream's own bars for request dates, else the history's."""
        request_dates = set(self.store.partitions(STREAM_BARS))

        def read(day: dt.date) -> DataFrame:
            if day in request_dates:
                return daily_bars(self.store.read_partition(STREAM_BARS, day, schemas.DAILY_STOCK_PRICES))
            return daily_bars(bronze_bars(
                self.bar_history.where(F.col("window_start").between(
                    F.lit(_ns(day)), F.lit(_ns(day + dt.timedelta(days=1)) - 1)
                ))
            ))

        return read

    def process(self, batch: DataFrame, batch_id: int) -> None:
        store = self.store
        (
            batch.withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch").parquet(store.path(LANDED))
        )
        touched = sorted(r["request_date"] for r in batch.select("request_date").distinct().collect())
        if not touched:
            return
        pages = self.landed().where(F.col("request_date").isin(touched))
        bars, rejected, quarantined = daily_bars_from_pages(pages)
        store.overwrite_partitions(rejected.withColumnRenamed("request_date", "date"), "rejected_pages")
        store.overwrite_partitions(quarantined.withColumnRenamed("request_date", "day"), "quarantined_records", "day")
        # Every touched date gets a partition, possibly empty, so the day's
        # bars come from the stream from now on.
        for day in touched:
            rows = bars.where(F.col("date") == F.lit(day))
            rows.write.mode("overwrite").parquet(f"{store.path(STREAM_BARS)}/date={day.isoformat()}")
        first = touched[0]
        p = pipelines.previous_session(self.holidays, first)
        started = any(store.partitions(t) for t in pipelines.MARTS)
        history = self.bar_history.where(F.col("window_start") < F.lit(_ns(first)))
        pipelines.seed_missing(store, history, self.holidays, p)
        if started:
            for table in (pipelines.SMA_TABLE, pipelines.EMA_TABLE, pipelines.VOL_TABLE):
                if not pipelines.require_state(store, table, p):
                    raise pipelines.StateError(f"{table} has no state for {p}")
        last = max(store.partitions(STREAM_BARS))
        pipelines.replay_sessions(store, self.day_bars(), self.holidays, p, last)


def _ns(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * NANOS_PER_DAY


def start_bar_mart_stream(
    spark: SparkSession, source: str, store: Store, bar_history: DataFrame, holidays: DataFrame,
    checkpoint: str, files_per_batch: int = 1,
) -> StreamingQuery:
    """Stream page files from ``source`` (oldest first) into the marts of ``store``."""
    runner = BarMartStream(store, bar_history, holidays)
    stream = spark.readStream.schema(schemas.BAR_PAGES).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    return (
        stream.writeStream.foreachBatch(runner.process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_mart_rows(store: Store, holidays: DataFrame) -> DataFrame:
    """Mart rows of the streamed request dates that are sessions: close,
    20-session mean, 12-session EMA and 30-session volatility."""
    days = store.partitions(STREAM_BARS)
    spark = store.spark
    if not days:
        return spark.createDataFrame([], "ticker string, date date, close double, cumulative_20_day_ma double, "
                                         "ema_12_day double, annualised_30d_volatility double")
    sessions = pipelines.sessions_between(holidays, min(days) - dt.timedelta(days=1), max(days))
    wanted = [d for d in days if d in set(sessions)]
    in_days = F.col("date").isin(wanted)
    sma = store.read(pipelines.SMA_TABLE, schemas.SMA_MART).where(in_days).select(
        "ticker", "date", F.col("cumulative_200_day_close_price")[0].alias("close"), "cumulative_20_day_ma"
    )
    ema = store.read(pipelines.EMA_TABLE, schemas.EMA_MART).where(in_days).select("ticker", "date", "ema_12_day")
    vol = store.read(pipelines.VOL_TABLE, schemas.VOLATILITY_MART).where(in_days).select(
        "ticker", "date", "annualised_30d_volatility"
    )
    return (
        sma.join(ema, ["ticker", "date"], "left").join(vol, ["ticker", "date"], "left")
        .select("ticker", "date", "close", "cumulative_20_day_ma", "ema_12_day", "annualised_30d_volatility")
    )
