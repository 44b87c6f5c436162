"""Raw vendor responses: acceptance, parsing and the grouped daily-bars feed.

A landed fetch is a row ``(fetch_id, request_date, page_token, fetched_at,
http_status, body)``. Bodies are parsed with declared schemas, never
inferred. The bars endpoint names the ticker ``T`` and the time ``t``; the
parsed records are cast positionally to distinct names before use, so the
two never collide under case-insensitive resolution.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.dates import epoch_ms_to_date

#: A bar record as the vendor sends it (field names are case-sensitive).
VENDOR_BAR = T.StructType([
    T.StructField("T", T.StringType()), T.StructField("v", T.DoubleType()),
    T.StructField("o", T.DoubleType()), T.StructField("c", T.DoubleType()),
    T.StructField("h", T.DoubleType()), T.StructField("l", T.DoubleType()),
    T.StructField("t", T.LongType()), T.StructField("n", T.LongType()),
])
#: The same record under unambiguous names, applied by position.
NAMED_BAR = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("volume", T.DoubleType()),
    T.StructField("open", T.DoubleType()), T.StructField("close", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("t_ms", T.LongType()), T.StructField("transactions", T.LongType()),
])
#: Envelope of list endpoints.
ENVELOPE = T.StructType([
    T.StructField("status", T.StringType()), T.StructField("resultsCount", T.LongType()),
    T.StructField("next_url", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("results", T.ArrayType(VENDOR_BAR)),
])
REQUIRED_BAR_FIELDS = ("ticker", "volume", "open", "close", "high", "low", "t_ms")


def accepted_pages(pages: DataFrame) -> DataFrame:
    """Every fetch with its verdict.

    ``accepted`` needs HTTP 200, a body that parses as JSON, status ``OK``,
    ``resultsCount > 0`` and a non-empty ``results``. ``reason`` names the
    first failing test (``http_status``, ``unparseable``, ``status``,
    ``empty``). Columns: ``fetch_id, request_date, page_token, accepted,
    reason, status, result_count`` plus the parsed ``results`` and
    ``fetched_at`` for the loaders.
    """
    parsed = pages.select(
        "fetch_id", "request_date", "page_token", "fetched_at", "http_status",
        F.try_parse_json("body").isNotNull().alias("__json"),
        F.from_json("body", ENVELOPE).alias("__env"),
    )
    status = F.when(F.col("__json"), F.col("__env.status"))
    count = F.coalesce(F.when(F.col("__json"), F.size(F.col("__env.results"))), F.lit(0))
    count = F.when(count < 0, F.lit(0)).otherwise(count).cast("int")
    non_empty = F.coalesce(F.col("__env.resultsCount") > 0, F.lit(False)) & (count > 0)
    reason = (
        F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("http_status"))
        .when(~F.col("__json"), F.lit("unparseable"))
        .when(F.coalesce(status != F.lit("OK"), F.lit(True)), F.lit("status"))
        .when(~non_empty, F.lit("empty"))
    )
    return parsed.select(
        "fetch_id", "request_date", "page_token",
        reason.isNull().alias("accepted"), reason.alias("reason"), status.alias("status"),
        count.alias("result_count"),
        F.col("__env.results").cast(T.ArrayType(NAMED_BAR)).alias("results"),
        "fetched_at",
    )


def latest_accepted(verdicts: DataFrame) -> DataFrame:
    """Accepted pages, one per ``(request_date, page_token)``: the latest
    accepted fetch counts, so repeated and late re-fetches change nothing."""
    ok = verdicts.where("accepted")
    w = Window.partitionBy("request_date", "page_token").orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    return ok.withColumn("__n", F.row_number().over(w)).where(F.col("__n") == 1).drop("__n")


def page_records(accepted: DataFrame) -> DataFrame:
    """Bar records of accepted pages with a ``missing`` list of absent
    required fields (empty for a valid record)."""
    records = accepted.select("request_date", "page_token", "fetch_id", F.explode("results").alias("r"))
    missing = F.filter(
        F.array(*[F.when(F.col(f"r.{f}").isNull(), F.lit(f)) for f in REQUIRED_BAR_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return records.select(
        "request_date", "page_token", "fetch_id",
        F.col("r.ticker").alias("ticker"), F.col("r.volume").alias("volume"), F.col("r.open").alias("open"),
        F.col("r.close").alias("close"), F.col("r.high").alias("high"), F.col("r.low").alias("low"),
        epoch_ms_to_date(F.col("r.t_ms")).alias("date"),
        F.col("r.transactions").cast("int").alias("transactions"),
        missing.alias("missing"),
    )


class QuarantineError(RuntimeError):
    """Raised when bar records lacked required fields and the caller did not
    choose to continue."""


def daily_bars_from_pages(pages: DataFrame, ds: dt.date | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bronze bars of the accepted pages (of request date ``ds`` when given).

    Returns ``(bars, rejected_pages, quarantined_records)``; ``bars`` has the
    bronze price columns. A load writes the request date only, so a record of
    another date is quarantined, with ``other date`` in ``missing``.
    """
    if ds is not None:
        pages = pages.where(F.col("request_date") == F.lit(ds))
    verdicts = accepted_pages(pages)
    rejected = verdicts.where(~F.col("accepted")).select(
        "fetch_id", "request_date", "page_token", "reason", "status"
    )
    bars, quarantined = split_records(page_records(latest_accepted(verdicts)))
    return bars, rejected, quarantined


def split_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(bars, quarantined)`` of :func:`page_records` rows: records that lack
    a required field or have another date than their request are no bars."""
    other = F.when(F.col("date") != F.col("request_date"), F.array(F.lit("other date"))).otherwise(F.array().cast("array<string>"))
    records = records.withColumn("missing", F.concat("missing", other))
    valid = F.size("missing") == 0
    bars = records.where(valid).select(
        "ticker", "volume", "open", "close", "high", "low", "date", "transactions"
    )
    quarantined = records.where(~valid).select(
        "request_date", "page_token", "fetch_id", "ticker", "date", F.array_join("missing", ",").alias("missing")
    )
    return bars, quarantined


OVERVIEW_RESULT = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("sic_code", T.StringType()),
    T.StructField("sic_description", T.StringType()), T.StructField("market_cap", T.DoubleType()),
    T.StructField("total_employees", T.IntegerType()),
])


def parse_overview(responses: DataFrame, ds: dt.date) -> tuple[DataFrame, DataFrame]:
    """Company profiles from landed overview responses (``results`` is one
    object): ``(overview rows stamped ds, failed responses)``."""
    doc = F.from_json("body", T.StructType([
        T.StructField("status", T.StringType()), T.StructField("results", OVERVIEW_RESULT),
    ]))
    parsed = responses.select("request_key", "http_status", "error", doc.alias("d"))
    ok = (F.col("http_status") == 200) & (F.col("d.status") == F.lit("OK")) & F.col("d.results.ticker").isNotNull()
    rows = parsed.where(ok).select("d.results.*", F.lit(ds).cast("date").alias("extraction_date"))
    failed = parsed.where(~F.coalesce(ok, F.lit(False))).select("request_key", "http_status", "error")
    return rows, failed
