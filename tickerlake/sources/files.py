"""Flat-file inputs: the vendor's day-aggregate CSV history and the
industry code list.

Columns are found by header name and cast explicitly: no schema inference
and no positional schema, since the files' column order is not fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.schemas import BAR_HISTORY


def _by_name(raw: DataFrame, schema) -> DataFrame:
    present = {c.strip().lower(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        value = F.col(f"`{source}`").try_cast(field.dataType) if source else F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


def read_bar_history_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Day aggregates from CSV files with headers, searched recursively
    (for example one folder a year). Returns the ``bar_history`` columns;
    values that do not parse become NULL for the audit to catch."""
    raw = (
        spark.read.option("header", True).option("recursiveFileLookup", True)
        .option("inferSchema", False).csv(list(paths) if not isinstance(paths, str) else paths)
    )
    return _by_name(raw, BAR_HISTORY)


def read_industry_codes_csv(spark: SparkSession, path: str) -> DataFrame:
    """The industry list: ``sic code`` (or ``sic_code``) and ``clean_title``
    as text, in the shape of the ``industry_codes`` table."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    names = {c.strip().lower(): c for c in raw.columns}
    code = names.get("sic code") or names.get("sic_code")
    office = names.get("office")
    return raw.select(
        F.col(f"`{code}`").alias("sic_code"),
        F.col(f"`{names['clean_title']}`").alias("clean_title"),
        (F.col(f"`{office}`") if office else F.lit(None).cast("string")).alias("office"),
    )
