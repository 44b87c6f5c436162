"""Small made-up inputs for the unit tests (invented tickers and prices)."""

from __future__ import annotations

import datetime as dt

from tickerlake.functions.dates import NANOS_PER_DAY
from tickerlake.schemas import BAR_HISTORY, MARKET_HOLIDAYS

START = dt.date(2024, 1, 1)  # a Monday


def weekdays(n: int, start: dt.date = START) -> list[dt.date]:
    days, d = [], start
    while len(days) < n:
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    return days


def ns(day: dt.date) -> int:
    # Midnight New York time, as the vendor stamps daily bars.
    return (day - dt.date(1970, 1, 1)).days * NANOS_PER_DAY + 5 * 3_600_000_000_000


def bar_rows(ticker: str, closes: list, days: list[dt.date], volume: float = 1000.0) -> list[tuple]:
    return [
        (ticker, volume, c, c, (c if c is not None else 1.0) + 1.0, (c if c is not None else 1.0) - 0.5, ns(d), 10)
        for c, d in zip(closes, days)
    ]


def bars_df(spark, rows):
    return spark.createDataFrame(rows, BAR_HISTORY)


def holidays_df(spark, closed=(), early=()):
    rows = [(d, "closed day", "closed", None) for d in closed] + [(d, "early day", "early_close", "13:00") for d in early]
    return spark.createDataFrame(rows, MARKET_HOLIDAYS)
