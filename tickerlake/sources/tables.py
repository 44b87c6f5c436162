"""Read the raw input tables of a data folder with their declared schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.dates import NANOS_PER_DAY
from tickerlake.schemas import INPUTS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` below ``root`` by column name with its declared schema."""
    return spark.read.schema(INPUTS[name]).parquet(table_path(root, name))


def read_bar_history(
    spark: SparkSession, root: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Read the bar history, optionally only bars dated within ``[start, end]``.

    The date bounds are turned into bounds on the raw ``window_start``
    nanoseconds so that the filter reaches the Parquet scan (row-group
    skipping) instead of running after a derived date column.
    """
    df = read_input(spark, root, "bar_history")
    epoch = dt.date(1970, 1, 1)
    if start is not None:
        df = df.where(F.col("window_start") >= F.lit((start - epoch).days * NANOS_PER_DAY))
    if end is not None:
        df = df.where(F.col("window_start") < F.lit(((end - epoch).days + 1) * NANOS_PER_DAY))
    return df
