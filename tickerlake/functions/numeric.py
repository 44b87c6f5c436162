"""Rounding helpers for prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column | str, places: int = 2) -> Column:
    """Round half-up (away from zero on ties) to ``places`` decimals.

    Spark's ``round`` rounds the shortest decimal form of a double, so 1.005
    becomes 1.01 as a price reader expects.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, places)


def cents(col: Column | str) -> Column:
    """A price already rounded to 2 places as an exact integer number of cents.

    Summing cents and dividing once keeps moving averages exact and
    independent of the order in which a frame is summed.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(100.0)).cast("long")
