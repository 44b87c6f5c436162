"""The vendor's own indicator series, aligned into one row per ticker and date."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.dates import epoch_ms_to_date

VENDOR_WINDOWS = (12, 26, 50)


def vendor_series(
    vendor: DataFrame, kind: str, since: dt.date | None = None, windows: Sequence[int] = VENDOR_WINDOWS
) -> DataFrame:
    """Series of indicator ``kind`` (``sma`` or ``ema``) since ``since``.

    Exact repeats count once. The window sizes are aligned with one
    conditional aggregate per ``(ticker, date)`` (a pivot with known
    values, so no extra pass to discover them); a column is NULL where that
    window has no value. Columns: ``ticker, 12_day_<kind>, 26_day_<kind>,
    50_day_<kind>, date``.
    """
    rows = vendor.where(F.col("indicator") == F.lit(kind)).dropDuplicates(
        ["ticker", "indicator", "window_size", "timestamp", "value"]
    )
    dated = rows.select("ticker", "window_size", "value", epoch_ms_to_date("timestamp").alias("date"))
    if since is not None:
        dated = dated.where(F.col("date") >= F.lit(since))
    aligned = dated.groupBy("ticker", "date").agg(
        *[F.max(F.when(F.col("window_size") == w, F.col("value"))).alias(f"{w}_day_{kind}") for w in windows]
    )
    return aligned.select("ticker", *[f"{w}_day_{kind}" for w in windows], "date")
