"""Daily bars and the per-ticker session grid the indicators run on."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import epoch_ns_to_date
from tickerlake.functions.numeric import cents, round_half_up
from tickerlake.operators.calendar import calendar_days_within, sessions

BAR_FIELDS = ("volume", "open", "close", "high", "low", "transactions")


def bronze_bars(bar_history: DataFrame) -> DataFrame:
    """Every history row as a bronze price row: ``window_start`` (epoch ns)
    becomes the UTC ``date``; repeats and NULL tickers are kept."""
    return bar_history.select(
        "ticker", "volume", "open", "close", "high", "low",
        epoch_ns_to_date("window_start").alias("date"), "transactions",
    )


#: The fields that choose between several rows of one ticker and date.
TIE_BREAK = ("volume", "close")
#: Fields carried by default: every measure.
ALL_FIELDS = TIE_BREAK + ("open", "high", "low", "transactions")


def daily_bars(bronze: DataFrame, fields: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """One bar per ``(ticker, date)`` with the measures in ``fields``.

    Rows with a NULL ticker are dropped. Of several rows for one ticker and
    date, the one with the greatest volume, then the greatest close, counts
    (a corrected second version of a bar carries the full day's volume).
    The choice is a partial-then-final aggregate, so repeated copies collapse
    before the shuffle however many there are. Only ``fields`` (plus the
    tie-break) enter the aggregate, so the scan reads only those columns.
    """
    wanted = list(TIE_BREAK) + [c for c in ALL_FIELDS if c in fields and c not in TIE_BREAK]
    best = F.max(F.struct(*[F.col(c) for c in wanted]))
    return (
        bronze.where(F.col("ticker").isNotNull())
        .groupBy("ticker", "date")
        .agg(best.alias("b"))
        .select("ticker", "date", *[F.col(f"b.{c}").alias(c) for c in BAR_FIELDS if c in wanted])
    )


def session_grid(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Expand each ticker over every session from its first bar through the
    last session of the calendar table ``days``.

    Each bar row emits itself and the sessions up to the ticker's next bar,
    so the grid is produced inside the ticker's partition without joining
    the ticker list to the calendar. Columns: ``ticker, idx, date, has_bar``,
    the bar fields (NULL on sessions without a bar), ``c`` (close rounded
    half-up to cents) and ``c_cents`` (the same as an exact integer).
    """
    fields = [c for c in BAR_FIELDS if c in bars.columns]
    numbered = bars.join(F.broadcast(days.select("date", "idx", "ceil_idx", "last_idx")), "date")
    w = Window.partitionBy("ticker").orderBy("date")
    lo = F.col("ceil_idx")
    hi = F.coalesce(F.lead("ceil_idx").over(w) - 1, F.col("last_idx"))
    spans = numbered.select(
        "ticker", "idx", *fields,
        F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>")).alias("span"),
    )
    grid = spans.select(
        "ticker", F.col("idx").alias("bar_idx"), *fields, F.explode("span").alias("gidx")
    )
    has_bar = F.coalesce(F.col("gidx") == F.col("bar_idx"), F.lit(False))
    by_idx = sessions(days).withColumnRenamed("idx", "gidx")
    close = round_half_up(F.when(has_bar, F.col("close")), 2)
    return grid.join(F.broadcast(by_idx), "gidx").select(
        "ticker",
        F.col("gidx").alias("idx"),
        "date",
        has_bar.alias("has_bar"),
        *[F.when(has_bar, F.col(c)).alias(c) for c in fields if c != "close"],
        F.when(has_bar, F.col("close")).alias("close"),
        close.alias("c"),
        cents(close).alias("c_cents"),
    )


@dataclass
class Market:
    """Bars of one history and the session grid built from them.

    Everything stays lazy: the calendar is bounded by an aggregate of the
    bars inside the same plan. ``span`` collects the first and last bar
    date only for jobs that need them as parameters.
    """

    bar_history: DataFrame
    holidays: DataFrame
    fields: tuple[str, ...] = ALL_FIELDS

    @cached_property
    def bronze(self) -> DataFrame:
        return bronze_bars(self.bar_history)

    @cached_property
    def bars(self) -> DataFrame:
        return daily_bars(self.bronze, self.fields)

    @cached_property
    def span(self) -> tuple[dt.date, dt.date]:
        row = self.bronze.where(F.col("ticker").isNotNull()).agg(F.min("date"), F.max("date")).first()
        if row[0] is None:
            today = dt.date.today()
            return today, today
        return row[0], row[1]

    @cached_property
    def days(self) -> DataFrame:
        """The calendar from the first to the last bar date, bounded by a
        one-row aggregate of the bars (no driver round trip)."""
        bounds = self.bronze.where(F.col("ticker").isNotNull()).agg(
            F.min("date").alias("lo"), F.max("date").alias("hi")
        )
        return calendar_days_within(self.holidays, bounds)

    @cached_property
    def grid(self) -> DataFrame:
        return session_grid(self.bars, self.days)

    def checkpointed_grid(self) -> DataFrame:
        """The grid written once to the checkpoint folder, for jobs that
        derive several marts from it (lineage is cut, nothing recomputed)."""
        if "_grid_checkpoint" not in self.__dict__:
            self.__dict__["_grid_checkpoint"] = self.grid.checkpoint()
        return self.__dict__["_grid_checkpoint"]
