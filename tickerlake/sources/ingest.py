"""Bronze ingestion of the lookup feeds and the news feed.

Each loader keeps the fields its table needs, stamps the run date and
splits off rows that lack a required field, so a job can report them and
refuse to overwrite a table from an incomplete load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.warehouse import latest_profiles


class IncompleteLoad(RuntimeError):
    """Raised before any table is overwritten when a source load is incomplete."""


def split_required(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(rows with every required field, rows lacking one)``."""
    ok = F.lit(True)
    for name in required:
        ok = ok & F.col(name).isNotNull()
    return df.where(ok), df.where(~ok)


def ingest_tickers(listings: DataFrame, ds: dt.date) -> tuple[DataFrame, DataFrame]:
    """One listings snapshot (``extraction_date = ds``) as the bronze ticker
    table: seven fields copied unchanged; ticker, market, locale and active
    are required."""
    rows = listings.where(F.col("extraction_date") == F.lit(ds)).select(
        "ticker", "name", "market", "locale", "primary_exchange", "type", "active",
        F.lit(ds).cast("date").alias("extraction_date"),
    )
    return split_required(rows, ("ticker", "market", "locale", "active"))


def ingest_ticker_types(types: DataFrame, ds: dt.date) -> tuple[DataFrame, DataFrame]:
    """The security-type lookup stamped with ``ds``; ``code`` is required."""
    rows = types.select("code", "description", "locale", "asset_class", F.lit(ds).cast("date").alias("extraction_date"))
    return split_required(rows, ("code",))


def ingest_overview(profiles: DataFrame, universe: DataFrame, ds: dt.date) -> tuple[DataFrame, DataFrame]:
    """Profiles of the listed universe, each ticker's latest, stamped ``ds``."""
    rows = latest_profiles(profiles.join(universe, "ticker", "left_semi")).select(
        "ticker", "name", "description", "sic_code", "sic_description", "market_cap", "total_employees",
        F.lit(ds).cast("date").alias("extraction_date"),
    )
    return split_required(rows, ("ticker",))


def ingest_related(peers: DataFrame, universe: DataFrame, ds: dt.date) -> DataFrame:
    """Peer lists of the listed universe, in response order; tickers
    without peers get no row."""
    return (
        peers.join(universe, "ticker", "left_semi")
        .where(F.size("related_tickers") > 0)
        .dropDuplicates(["ticker"])
        .select("ticker", "related_tickers", F.lit(ds).cast("date").alias("extraction_date"))
    )


def ingest_news(articles: DataFrame, ds: dt.date) -> tuple[DataFrame, DataFrame]:
    """One fetch day of articles, nested as received; exact repeats once.
    ``id`` and ``published_utc`` are required."""
    day = articles.where(F.col("extraction_date") == F.lit(ds))
    rows = day.dropDuplicates(["id"]).select(
        "id", "title", "article_url", "tickers", "description", "keywords", "insights", "published_utc",
        F.lit(ds).cast("date").alias("extraction_date"),
    )
    return split_required(rows, ("id", "published_utc"))
