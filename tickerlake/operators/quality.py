"""Price audits and data-quality checks.

The audit is one conditional aggregate per day (a single scan, partial
aggregation before the shuffle), left-joined from the requested dates so
that a day without rows still gets a verdict. Only verdicts reach the
driver, and only when a job enforces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.dates import epoch_ms_to_date
from tickerlake.functions.numeric import round_half_up

PRICES = ("open", "close", "low", "high")
CHECKS = ("there_is_data", "deduplicated", "no_negative_prices", "no_null_prices")


class AuditFailure(RuntimeError):
    """Raised when a day fails the price audit; nothing is published."""

    def __init__(self, failed_dates):
        self.failed_dates = list(failed_dates)
        super().__init__(f"price audit failed for {len(self.failed_dates)} day(s): {self.failed_dates[:10]}")


def audit_prices(day_rows: DataFrame, dates: DataFrame) -> DataFrame:
    """The four audit flags and their conjunction for each requested date.

    ``day_rows`` are bronze price rows (repeats and NULL tickers included);
    ``dates`` has one ``date`` column. Flags:

    * ``there_is_data``: the day has at least one row;
    * ``deduplicated``: rows equal distinct non-NULL tickers (any repeat or
      NULL ticker fails it);
    * ``no_negative_prices``: no price, rounded to cents, is below 0;
    * ``no_null_prices``: no row lacks one of the four prices.
    """
    rounded = [round_half_up(p, 2) for p in PRICES]
    negative = F.greatest(*[F.coalesce(r < 0, F.lit(False)) for r in rounded])
    missing = F.greatest(*[F.col(p).isNull() for p in PRICES])
    wanted = dates.select("date").distinct()
    stats = (
        day_rows.join(F.broadcast(wanted), "date", "left_semi")
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("ticker").alias("tickers"),
            F.count_if(negative).alias("negatives"),
            F.count_if(missing).alias("missing"),
        )
    )
    joined = wanted.join(stats, "date", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    flags = [
        (rows > 0).alias("there_is_data"),
        (rows == F.coalesce(F.col("tickers"), F.lit(0))).alias("deduplicated"),
        (F.coalesce(F.col("negatives"), F.lit(0)) == 0).alias("no_negative_prices"),
        (F.coalesce(F.col("missing"), F.lit(0)) == 0).alias("no_null_prices"),
    ]
    verdicts = joined.select("date", *flags)
    all_checks = F.col(CHECKS[0])
    for name in CHECKS[1:]:
        all_checks = all_checks & F.col(name)
    return verdicts.withColumn("all_checks", all_checks)


def failed_dates(verdicts: DataFrame) -> list:
    """Dates whose audit failed (a small list, collected to the driver)."""
    return [r["date"] for r in verdicts.where(~F.col("all_checks")).select("date").orderBy("date").collect()]


def enforce(verdicts: DataFrame) -> DataFrame:
    """Raise :class:`AuditFailure` when any verdict is false; else return them."""
    failed = failed_dates(verdicts)
    if failed:
        raise AuditFailure(failed)
    return verdicts


def quarantine_bad_bars(bronze: DataFrame) -> DataFrame:
    """History rows that would fail the load or the audit, with the first
    applicable reason: ``null_ticker``, ``null_price``, ``negative_price`` or
    ``duplicate`` (another row has the same ticker and date).

    Duplicate keys are found with a partial-then-final count per
    ``(ticker, date)`` and joined back; adaptive skew handling splits a key
    with very many copies instead of sending it to one task.
    """
    counts = (
        bronze.where(F.col("ticker").isNotNull())
        .groupBy("ticker", "date")
        .agg(F.count(F.lit(1)).alias("__copies"))
        .where(F.col("__copies") > 1)
    )
    tagged = bronze.join(counts, ["ticker", "date"], "left")
    null_price = F.greatest(*[F.col(p).isNull() for p in PRICES])
    negative = F.greatest(*[F.coalesce(F.col(p) < 0, F.lit(False)) for p in PRICES])
    reason = (
        F.when(F.col("ticker").isNull(), F.lit("null_ticker"))
        .when(null_price, F.lit("null_price"))
        .when(negative, F.lit("negative_price"))
        .when(F.col("__copies").isNotNull(), F.lit("duplicate"))
    )
    return (
        tagged.select("ticker", "date", "open", "close", "high", "low", "volume", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def missing_sessions(grid: DataFrame, bars: DataFrame) -> DataFrame:
    """Sessions inside each ticker's trading life (first to last bar date,
    inclusive) without a bar. The grid starts at the first bar; the last
    bar date is one small aggregate per ticker joined on ``ticker``."""
    lasts = bars.groupBy("ticker").agg(F.max("date").alias("__last"))
    return (
        grid.where(~F.col("has_bar"))
        .join(lasts, "ticker")
        .where(F.col("date") < F.col("__last"))
        .select("ticker", "date")
    )


def data_freshness(bars: DataFrame, days: DataFrame) -> DataFrame:
    """Each ticker's latest bar date and the sessions it lags the newest date.

    ``days`` is the calendar of the bar span; ``sessions_behind`` counts
    sessions ``s`` with ``last_date < s <= M``.
    """
    latest = bars.groupBy("ticker").agg(F.max("date").alias("last_date"))
    through = F.when(F.col("is_session"), F.col("idx")).otherwise(F.col("prev_idx"))
    numbered = days.select(F.col("date").alias("last_date"), through.alias("__through"), "last_idx")
    return latest.join(F.broadcast(numbered), "last_date").select(
        "ticker", "last_date", (F.col("last_idx") - F.col("__through")).cast("int").alias("sessions_behind")
    )


def vendor_values(vendor: DataFrame, indicator: str, window_size: int | None = None) -> DataFrame:
    """Vendor indicator values with their UTC date, exact repeats once."""
    rows = vendor.where(F.col("indicator") == F.lit(indicator))
    if window_size is not None:
        rows = rows.where(F.col("window_size") == F.lit(window_size))
    distinct = rows.dropDuplicates(["ticker", "indicator", "window_size", "timestamp", "value"])
    return distinct.select("ticker", "window_size", epoch_ms_to_date("timestamp").alias("date"), "value")


def vendor_sma_agreement(vendor: DataFrame, sma_mart: DataFrame, window_size: int = 50) -> DataFrame:
    """Vendor's SMA against our session mean where both exist."""
    ours = sma_mart.select("ticker", "date", F.col(f"cumulative_{window_size}_day_ma").alias("our_value")).where(
        F.col("our_value").isNotNull()
    )
    theirs = (
        vendor_values(vendor, "sma", window_size)
        .select("ticker", "date", F.col("value").alias("vendor_value"))
        .where(F.col("vendor_value").isNotNull())
    )
    diff = F.abs(F.col("vendor_value") - F.col("our_value"))
    return theirs.join(ours, ["ticker", "date"]).select(
        "ticker", "date", "vendor_value", "our_value", diff.alias("abs_diff"),
        F.try_divide(diff, F.abs(F.col("vendor_value"))).alias("rel_diff"),
    )
