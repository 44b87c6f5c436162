"""Whole feeds in one job: fetch, land, load and publish.

Every run lands the raw answers first (table ``landed_<feed>``) and parses what
it landed. A feed with a failed, truncated or looping page is incomplete: its
pages are reported in ``incomplete_<feed>`` and nothing of its date (or, for
lookups, nothing at all) is loaded, so a table never holds half a day. Running
again on the same answers changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas
from tickerlake.functions.dates import epoch_ms_to_date
from tickerlake.operators import calendar as cal
from tickerlake.operators import warehouse
from tickerlake.plans import pipelines
from tickerlake.plans.store import Store
from tickerlake.sources.pages import ENVELOPE, NAMED_BAR, page_records, split_records
from tickerlake.sources.responses import first_pages, follow_feeds, settled
from tickerlake.sources.vendor import VENDOR_WINDOWS


def land(store: Store, responses: DataFrame, feed: str) -> DataFrame:
    """Store the settled raw answers of a feed and read them back."""
    store.replace(settled(responses), f"landed_{feed}")
    return store.read(f"landed_{feed}", schemas.LANDED_ANSWERS)


def feed_pages(answers: DataFrame) -> DataFrame:
    """Every page of every landed feed with its body, as raw rows."""
    pages = follow_feeds(answers, first_pages(answers))
    return pages.join(answers.drop("error"), "url", "left").select("start_url", "page", "url", "http_status", "body", "error", "attempts")


def _dated(pages: DataFrame, before: str) -> DataFrame:
    """Pages with the date that follows ``before`` in their feed's first URL."""
    date = F.regexp_extract("start_url", before + r"(\d{4}-\d{2}-\d{2})", 1).try_cast("date")
    return pages.withColumn("date", date).where("date IS NOT NULL")


def _complete(store: Store, pages: DataFrame, feed: str, by: str) -> DataFrame:
    """Report the failed pages, and return the pages of those ``by`` that have none."""
    failed = pages.where("error IS NOT NULL").select(by, *(c for c in ("start_url", "page", "url", "http_status", "error") if c != by))
    store.replace(failed, f"incomplete_{feed}")
    return pages.join(store.read(f"incomplete_{feed}", failed.schema).select(by).distinct(), by, "left_anti")


# ---------------------------------------------------------------------- prices


def price_feed_run(store: Store, responses: DataFrame, holidays: DataFrame) -> DataFrame:
    """Load every session the daily-bars feed offers and publish those days of
    the price fact that pass the audit; returns their rows.

    Closed days are skipped. Records that lack a required field or have another
    date go to ``quarantined_prices``. A failing day is held back with its
    verdict stored and doesn't stop the others."""
    pages = _dated(feed_pages(land(store, responses.where(F.contains("url", F.lit("/stocks/"))), "prices")), "/stocks/")
    pages = _complete(store, cal.sessions_only(pages, holidays).checkpoint(), "prices", "date")
    parsed = pages.withColumn("doc", F.from_json("body", ENVELOPE)).where("doc.status = 'OK'")
    accepted = parsed.select(
        F.col("date").alias("request_date"), F.col("url").alias("page_token"), F.col("start_url").alias("fetch_id"),
        F.col("doc.results").cast(T.ArrayType(NAMED_BAR)).alias("results"),
    )
    bars, quarantined = split_records(page_records(accepted).checkpoint())
    store.replace(quarantined, "quarantined_prices")
    store.overwrite_partitions(bars, pipelines.BRONZE_PRICES)
    loaded = F.broadcast(bars.select("date").distinct())
    bronze = store.read(pipelines.BRONZE_PRICES, schemas.DAILY_STOCK_PRICES).join(loaded, "date", "left_semi")
    published = pipelines.publish_price_history(store, bronze)
    return published.join(loaded, "date", "left_semi").select(*schemas.PRICE_FACT.fieldNames())


# ------------------------------------------------------------------------ news

ARTICLE = T.StructType([f for f in schemas.NEWS_ARTICLES if f.name != "extraction_date"])
_ARTICLES = T.StructType([T.StructField("status", T.StringType()), T.StructField("results", T.ArrayType(ARTICLE))])


def news_feed_run(store: Store, responses: DataFrame) -> DataFrame:
    """Load the articles of every date the news feed offers into the bronze news
    table and the news fact; returns the fact's rows of these dates.

    Articles without id or time go to ``quarantined_news``. Articles that agree
    in all kept fields count once a date."""
    pages = _dated(feed_pages(land(store, responses.where(F.contains("url", F.lit("/reference/news?"))), "news")), "published_utc=")
    pages = _complete(store, pages.checkpoint(), "news", "date")
    parsed = pages.select("date", F.from_json("body", _ARTICLES).alias("doc")).where("doc.status = 'OK'")
    articles = parsed.select(F.inline("doc.results"), F.col("date").alias("extraction_date")).distinct().checkpoint()
    required = F.col("id").isNotNull() & F.col("published_utc").isNotNull()
    store.replace(articles.where(~required), "quarantined_news")
    good = articles.where(required)
    store.overwrite_partitions(good, "daily_news", "extraction_date")
    loaded = F.broadcast(good.select(F.col("extraction_date").alias("date")).distinct())
    bronze = store.read("daily_news", schemas.DAILY_NEWS).join(loaded.withColumnRenamed("date", "extraction_date"), "extraction_date", "left_semi")
    store.overwrite_partitions(warehouse.flattened(bronze), "fct_daily_news")
    return store.read("fct_daily_news", schemas.NEWS_FACT).join(loaded, "date", "left_semi").select(*schemas.NEWS_FACT.fieldNames())


# ------------------------------------------------------------------- reference

SECURITY = T.StructType([f for f in schemas.ALL_TICKERS if f.name != "extraction_date"])
SECURITY_TYPE = T.StructType([f for f in schemas.ALL_TICKER_TYPES if f.name != "extraction_date"])


def _records(pages: DataFrame, record: T.StructType) -> DataFrame:
    """The elements of ``results`` on pages with status OK."""
    page = T.StructType([T.StructField("status", T.StringType()), T.StructField("results", T.ArrayType(record))])
    return pages.select(F.from_json("body", page).alias("doc")).where("doc.status = 'OK'").select(F.inline("doc.results"))


def asked(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """``requests`` (with a ``url``) and their landed answers, if any."""
    found = requests.join(answers, "url", "left")
    return found.withColumn("error", F.when(F.col("attempts").isNull(), F.lit("no answer")).otherwise(F.col("error")))


def reference_feed_run(store: Store, responses: DataFrame, api: str, ds: dt.date) -> DataFrame:
    """Replace the security, type and peer tables from the vendor's endpoints
    below ``api``, all at once and stamped ``ds``; returns the securities with
    their type names and peers.

    If a feed of securities or types is incomplete, no table changes and no rows
    return. Securities that lack a required field go to ``rejected_securities``,
    requests for peers that failed to ``failed_peers``."""
    answers = land(store, responses.where(F.col("url").rlike("/v3/reference/tickers[?/]|/v1/related-companies/")), "reference")
    lists = feed_pages(answers.where(F.contains("url", F.lit("/v3/reference/tickers")))).checkpoint()
    store.replace(lists.where("error IS NOT NULL").drop("body"), "incomplete_reference")
    types = F.endswith("start_url", F.lit("/v3/reference/tickers/types"))
    securities = F.contains("start_url", F.lit("/v3/reference/tickers?"))
    state = lists.agg(F.count_if(F.col("error").isNotNull()), F.count_if(types), F.count_if(securities)).first()
    result = T.StructType([*SECURITY, *T.StructType.fromDDL("type_name string, related_tickers array<string>")])
    if state[0] or not state[1] or not state[2]:
        return store.spark.createDataFrame([], result)

    found = _records(lists.where(securities), SECURITY).distinct().checkpoint()
    required = F.col("ticker").isNotNull() & F.col("market").isNotNull() & F.col("locale").isNotNull() & F.col("active").isNotNull()
    listed = found.where(required)
    keys = warehouse.listed_universe(listed, "stocks", "XNAS")
    peers = asked(keys.withColumn("url", F.concat(F.lit(f"{api}/v1/related-companies/"), F.url_encode("ticker"))), answers)
    body = F.from_json("body", "status string, results array<struct<ticker: string>>")
    related = peers.where("error IS NULL").select("ticker", body.alias("doc")).where("doc.status = 'OK' AND size(doc.results) > 0")

    stamp = F.lit(ds).cast("date").alias("extraction_date")
    store.replace_together({
        "rejected_securities": found.where(~required),
        "failed_peers": peers.where("error IS NOT NULL").select("ticker", "url", "http_status", "error"),
        "all_tickers": listed.select("*", stamp),
        "all_ticker_types": _records(lists.where(types), SECURITY_TYPE).distinct().select("*", stamp),
        "related_tickers": related.select("ticker", F.col("doc.results.ticker").alias("related_tickers"), stamp),
    })
    names = store.read("all_ticker_types", schemas.ALL_TICKER_TYPES).groupBy(F.col("code").alias("type")).agg(F.min("description").alias("type_name"))
    stored = store.read("related_tickers", schemas.RELATED_TICKERS).select("ticker", "related_tickers")
    eligible = F.when((F.col("market") == "stocks") & (F.col("primary_exchange") == "XNAS"), F.col("related_tickers"))
    rows = store.read("all_tickers", schemas.ALL_TICKERS).join(names, "type", "left").join(stored, "ticker", "left")
    return rows.withColumn("related_tickers", eligible).select(*result.fieldNames())


# ------------------------------------------------------------------ indicators

_SERIES = "status string, results struct<values: array<struct<timestamp: bigint, value: double>>>"
INDICATORS = ("sma", "ema")


def vendor_indicator_run(store: Store, responses: DataFrame, tickers: DataFrame, api: str) -> DataFrame:
    """Fetch the vendor's six moving averages of every ticker and merge them into
    ``historical_sma`` and ``historical_ema``; returns both, aligned by date.

    A failed series goes to ``failed_series`` and leaves its column as it was:
    when it arrives in a later run, the merge fills just this column."""
    answers = land(store, responses.where(F.contains("url", F.lit("/v1/indicators/"))), "indicators")
    kinds = F.array(*(F.struct(F.lit(k).alias("kind"), F.lit(w).alias("window")) for k in INDICATORS for w in VENDOR_WINDOWS))
    keys = tickers.where("ticker IS NOT NULL").select("ticker").distinct().select("ticker", F.inline(kinds))
    url = F.concat(F.lit(f"{api}/v1/indicators/"), "kind", F.lit("/"), F.url_encode("ticker"), F.lit("?window="), "window")
    series = asked(keys.withColumn("url", url), answers).withColumn("doc", F.from_json("body", _SERIES)).checkpoint()
    good = F.col("error").isNull() & F.coalesce(F.col("doc.status") == "OK", F.lit(False))
    store.replace(series.where(~good).select("ticker", "kind", "window", "url", "http_status", "error"), "failed_series")

    values = series.where(good).select("ticker", "kind", "window", F.inline("doc.results.values"))
    dated = values.select("ticker", "kind", "window", epoch_ms_to_date("timestamp").alias("date"), "value")
    stored = []
    for kind in INDICATORS:
        schema = schemas.vendor_series(kind)
        columns = [F.max(F.when(F.col("window") == w, F.col("value"))).alias(f"{w}_day_{kind}") for w in VENDOR_WINDOWS]
        store.merge_columns(dated.where(F.col("kind") == kind).groupBy("ticker", "date").agg(*columns), f"historical_{kind}", ["ticker", "date"], schema)
        rows = store.read(f"historical_{kind}", schema).join(keys.select("ticker").distinct(), "ticker", "left_semi")
        stored.append(rows.select("ticker", "date", *(F.col(f"{w}_day_{kind}").alias(f"{kind}_{w}") for w in VENDOR_WINDOWS)))
    return stored[0].join(stored[1], ["ticker", "date"], "full")
