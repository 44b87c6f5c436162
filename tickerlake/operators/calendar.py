"""The exchange trading calendar.

A *session* is a weekday that is not a full closure in the holiday table;
early-close days are sessions. Calendar DataFrames have one row per calendar
day of a date span, so their size is bounded by the span (366 rows a year,
about 7,300 rows for twenty years) and never by the amount of market data.
That bound is what makes broadcasting them safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Holiday statuses that close the exchange for the whole day.
CLOSED = "closed"


def closures(holidays: DataFrame) -> DataFrame:
    """Dates on which the exchange is closed all day."""
    return (
        holidays.where(F.col("status") == F.lit(CLOSED))
        .select(F.col("holiday_date").alias("date"))
        .where(F.col("date").isNotNull())
        .distinct()
    )


def _day_span(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")
    )


def is_weekday(col) -> F.Column:
    return F.dayofweek(col).between(2, 6)


def trading_calendar(holidays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Sessions in ``[start, end]``: weekdays that are not full closures."""
    spark = holidays.sparkSession
    days = _day_span(spark, start, end).where(is_weekday(F.col("date")))
    return days.join(F.broadcast(closures(holidays)), "date", "left_anti").select("date")


def calendar_days(holidays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every calendar day of ``[start, end]`` with its session numbering
    (see :func:`calendar_days_within`)."""
    spark = holidays.sparkSession
    bounds = spark.range(1).select(F.lit(start).alias("lo"), F.lit(end).alias("hi"))
    return calendar_days_within(holidays, bounds)


def calendar_days_within(holidays: DataFrame, bounds: DataFrame) -> DataFrame:
    """Every calendar day between the ``lo`` and ``hi`` dates of the one-row
    ``bounds`` DataFrame, with its session numbering.

    ``bounds`` may itself be a query (say the first and last date of a bar
    table), so the calendar can stay lazy. Columns: ``date``, ``is_session``, ``idx`` (1-based session number, NULL
    on closed days), ``ceil_idx`` (number of the first session on or after
    the day), ``prev_idx`` (number of the last session strictly before it)
    and ``last_idx`` (number of the span's last session). Session numbers
    are dense, so "the previous session" is ``idx - 1``.
    """
    closed = closures(holidays).withColumn("closed", F.lit(True))
    span = bounds.select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("date"))
    days = (
        span
        .join(F.broadcast(closed), "date", "left")
        .withColumn("is_session", is_weekday(F.col("date")) & F.col("closed").isNull())
        .drop("closed")
    )
    # One ordered pass over a small, span-bounded table.
    ordered = Window.orderBy("date")
    numbered = days.withColumn(
        "running", F.sum(F.col("is_session").cast("int")).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.select(
        "date",
        "is_session",
        F.when(F.col("is_session"), F.col("running").cast("int")).alias("idx"),
        F.when(F.col("is_session"), F.col("running")).otherwise(F.col("running") + 1).cast("int").alias("ceil_idx"),
        F.when(F.col("is_session"), F.col("running") - 1).otherwise(F.col("running")).cast("int").alias("prev_idx"),
        F.max("running").over(Window.partitionBy()).cast("int").alias("last_idx"),
    )


def sessions(days: DataFrame) -> DataFrame:
    """``idx -> date`` for the sessions of a :func:`calendar_days` table."""
    return days.where("is_session").select("idx", "date")


def lookback_start(holidays: DataFrame, start: dt.date) -> dt.date:
    """A start date early enough that every day from ``start`` on has a
    previous session inside the span.

    Before the first listed closure every weekday is a session, so a week
    before the earlier of ``start`` and that closure always holds one.
    """
    first_closure = closures(holidays).agg(F.min("date")).first()[0]
    earliest = min(start, first_closure) if first_closure else start
    return earliest - dt.timedelta(days=7)


def previous_session(holidays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """For every calendar day in ``[start, end]``, the latest session strictly
    before it, looking back as far as needed."""
    days = calendar_days(holidays, lookback_start(holidays, start), end)
    by_idx = sessions(days).select(F.col("idx").alias("prev_idx"), F.col("date").alias("previous_session"))
    return (
        days.where(F.col("date") >= F.lit(start))
        .join(F.broadcast(by_idx), "prev_idx", "left")
        .select("date", "previous_session")
    )


def sessions_only(bars: DataFrame, holidays: DataFrame, date_col: str = "date") -> DataFrame:
    """Keep rows dated on sessions (weekdays that are not full closures).

    The closure list is a small fixed table; the test is a broadcast
    anti-join plus a weekday check, so the bars are never shuffled.
    """
    closed = closures(holidays).withColumnRenamed("date", "__closed")
    return bars.where(is_weekday(F.col(date_col))).join(
        F.broadcast(closed), F.col(date_col) == F.col("__closed"), "left_anti"
    )


#: Closures that no yearly rule gives: a range of days each.
ONE_OFF_CLOSURES = [
    ("2001-09-11", "2001-09-14"), ("2004-06-11", "2004-06-11"), ("2007-01-02", "2007-01-02"), ("2012-10-29", "2012-10-30"),
    ("2018-12-05", "2018-12-05"), ("2025-01-09", "2025-01-09"),
]


def easter_sunday(year: Column) -> Column:
    """The date of Western Easter: the Sunday after the first full moon of
    spring, by the moon's 19-year cycle and the Gregorian leap rules."""
    century, golden = F.floor(year / 100), year % 19
    # Days from 21 March to the full moon, which are 0 to 28.
    drift = century - F.floor(century / 4) - F.floor((8 * century + 13) / 25)
    moon = (19 * golden + drift + 15) % 30
    moon = moon - F.when((moon == 29) | ((moon == 28) & (golden > 10)), 1).otherwise(0)
    full = F.date_add(F.make_date(year, F.lit(3), F.lit(21)), moon.cast("int"))
    return F.next_day(full, "Sunday")


def _nth_monday(year: Column, month: int, n: int) -> Column:
    return F.next_day(F.date_add(F.make_date(year, F.lit(month), F.lit(1)), 7 * n - 8), "Monday")


def _observed(day: Column) -> Column:
    """A holiday on a Sunday moves to Monday, one on a Saturday to Friday."""
    return F.date_add(day, F.when(F.dayofweek(day) == 1, 1).when(F.dayofweek(day) == 7, -1).otherwise(0))


def rule_closures(years: DataFrame) -> DataFrame:
    """``year`` and ``holiday_date`` of the exchange's closures in ``years``."""
    year = F.col("year")
    day = lambda month, d: F.make_date(year, F.lit(month), F.lit(d))
    new_year = day(1, 1)
    yearly = F.array(
        F.when(F.dayofweek(new_year) != 7, _observed(new_year)),
        F.when(year >= 1998, _nth_monday(year, 1, 3)),
        _nth_monday(year, 2, 3),
        F.date_sub(easter_sunday(year), 2),
        F.date_sub(_nth_monday(year, 6, 1), 7),
        F.when(year >= 2022, _observed(day(6, 19))),
        _observed(day(7, 4)),
        _nth_monday(year, 9, 1),
        F.next_day(F.date_add(day(11, 1), 20), "Thursday"),
        _observed(day(12, 25)),
    )
    spans = [F.sequence(F.lit(a).cast("date"), F.lit(b).cast("date")) for a, b in ONE_OFF_CLOSURES]
    single = F.filter(F.flatten(F.array(*spans)), lambda d: F.year(d) == year)
    found = years.select("year", F.explode(F.concat(yearly, single)).alias("holiday_date"))
    return found.where("holiday_date IS NOT NULL").distinct()


def closure_calendar(holidays: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """``holiday_date`` and ``source`` of every full-day closure from the first
    year to the last. Years with a row in the holiday table come from there
    (``table``), the others follow the exchange's rules (``rule``)."""
    wanted = holidays.sparkSession.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    listed = F.broadcast(holidays.select(F.year("holiday_date").alias("year")).distinct())
    table = closures(holidays).where(F.year("date").between(first_year, last_year)).select(F.col("date").alias("holiday_date"), F.lit("table").alias("source"))
    rules = rule_closures(wanted.join(listed, "year", "left_anti"))
    return table.unionByName(rules.select("holiday_date", F.lit("rule").alias("source")))
