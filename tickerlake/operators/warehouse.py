"""Silver tables: the price fact, the news fact and the ticker dimensions.

Lookups (industry codes, security types) are fixed lookup tables of a
few hundred rows; joins to them are left to Spark's size-checked broadcast
choice rather than forced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import parse_utc_timestamp
from tickerlake.functions.numeric import round_half_up

#: Keys of the price fact's ``aggregates`` map, in order.
MEASURES = ("open", "close", "low", "high", "volume", "transactions")


def price_fact(bronze: DataFrame) -> DataFrame:
    """Pack each bronze bar's six measures into ``aggregates``.

    The four prices are rounded half-up to cents, volume is kept, and
    transactions become a double. A NULL measure is a NULL map value.
    """
    values = {
        "open": round_half_up("open", 2),
        "close": round_half_up("close", 2),
        "low": round_half_up("low", 2),
        "high": round_half_up("high", 2),
        "volume": F.col("volume").cast("double"),
        "transactions": F.col("transactions").cast("double"),
    }
    pairs = []
    for key in MEASURES:
        pairs += [F.lit(key), values[key]]
    return bronze.select("ticker", F.create_map(*pairs).alias("aggregates"), "date")


def distinct_articles(articles: DataFrame) -> DataFrame:
    """Articles with exact repeats removed.

    Rows that agree on ``(extraction_date, id)`` are copies of each other, so
    de-duplicating on that key is the same as on the whole row, and the
    partial aggregate collapses copies before they are shuffled.
    """
    return articles.where(F.col("id").isNotNull()).dropDuplicates(["extraction_date", "id"])


def news_fact(articles: DataFrame) -> DataFrame:
    """One row per article insight (one row with NULL insight fields when an
    article has none), ``published_utc`` parsed, ``date`` the fetch day."""
    return flattened(distinct_articles(articles))


def flattened(articles: DataFrame) -> DataFrame:
    """:func:`news_fact` of articles whose repeats are removed already."""
    exploded = articles.select(
        "id", "title", "article_url", "description", "keywords", "tickers",
        F.inline_outer("insights"),
        parse_utc_timestamp("published_utc").alias("published_utc"),
        F.col("extraction_date").alias("date"),
    )
    return exploded.select(
        "id", "title", "article_url", "description", "keywords", "tickers",
        "ticker", "sentiment", "sentiment_reasoning", "published_utc", "date",
    )


def latest_snapshot_date(listings: DataFrame, ds: dt.date) -> dt.date | None:
    """The newest listings ``extraction_date`` not after ``ds``."""
    return listings.where(F.col("extraction_date") <= F.lit(ds)).agg(F.max("extraction_date")).first()[0]


def listing_snapshot(listings: DataFrame, ds: dt.date) -> DataFrame:
    """Listings of the newest snapshot not after ``ds``, one row per ticker."""
    snap = latest_snapshot_date(listings, ds)
    if snap is None:
        return listings.where(F.lit(False))
    return listings.where(F.col("extraction_date") == F.lit(snap)).dropDuplicates(["ticker"])


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Each ticker's company profile with the latest extraction date."""
    fields = ["extraction_date", "name", "description", "sic_code", "sic_description", "market_cap", "total_employees"]
    latest = F.max(F.struct(*[F.col(c) for c in fields]))
    return (
        profiles.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(latest.alias("p"))
        .select("ticker", *[F.col(f"p.{c}").alias(c) for c in fields])
    )


def industry_codes(codes: DataFrame) -> DataFrame:
    """Industry lookup with integer codes: ``sic_code int, sic_description``.

    Text codes are read as integers ('0100' is 100; non-integers give NULL).
    """
    return codes.select(
        F.trim(F.col("sic_code")).try_cast("int").alias("sic_code"),
        F.col("clean_title").alias("sic_description"),
    )


def ticker_dimension(
    snapshot: DataFrame, profiles: DataFrame, codes: DataFrame, types: DataFrame, ds: dt.date
) -> DataFrame:
    """The dimension snapshot for ``ds``: every listed ticker of ``snapshot``
    with its latest profile, its industry title and its type name."""
    prof = latest_profiles(profiles).select(
        "ticker", F.col("description"),
        F.trim(F.col("sic_code")).try_cast("int").alias("sic_code"),
        "market_cap", "total_employees",
    )
    titles = (
        industry_codes(codes).where(F.col("sic_code").isNotNull())
        .groupBy("sic_code").agg(F.min("sic_description").alias("sic_description"))
    )
    names = types.groupBy("code").agg(F.min("description").alias("type_name"))
    return (
        snapshot.select("ticker", "name", "market", "locale", "primary_exchange", "type", "active")
        .join(prof, "ticker", "left")
        .join(titles, "sic_code", "left")
        .join(names, F.col("type") == F.col("code"), "left")
        .select(
            "ticker", "name", "description", "market", "locale", "primary_exchange", "type", "type_name",
            "sic_code", "sic_description", "market_cap", "total_employees", "active",
            F.lit(ds).cast("date").alias("date"),
        )
    )


def listed_universe(snapshot: DataFrame, market: str = "stocks", exchange: str = "XNAS") -> DataFrame:
    """Distinct tickers of one market and primary exchange (exact match);
    active and inactive tickers both count."""
    return (
        snapshot.where((F.col("market") == F.lit(market)) & (F.col("primary_exchange") == F.lit(exchange)))
        .select("ticker")
        .distinct()
    )


def related_dimension(peers: DataFrame, universe: DataFrame, ds: dt.date) -> DataFrame:
    """Non-empty peer lists of the universe's tickers, stamped with ``ds``;
    peers stay in response order."""
    return (
        peers.where(F.size("related_tickers") > 0)
        .join(universe, "ticker", "left_semi")
        .dropDuplicates(["ticker"])
        .select("ticker", "related_tickers", F.lit(ds).cast("date").alias("date"))
    )


def market_cap_band(dimension: DataFrame, lo: float = 2e9, hi: float = 2e11) -> DataFrame:
    """Tickers whose market cap lies in ``[lo, hi]``; NULL caps drop out."""
    return (
        dimension.where(F.col("market_cap").between(F.lit(lo), F.lit(hi)))
        .select("ticker", "market_cap")
        .dropDuplicates(["ticker"])
    )


def sample_tickers(candidates: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """A repeatable sample of about ``fraction`` of the distinct tickers.

    A ticker is kept when the first 32 bits of ``md5('<seed>:<ticker>')``,
    read as an unsigned integer over 2^32, fall below ``fraction``.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("ticker")))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return (
        candidates.select("ticker").distinct()
        .where(bucket.cast("double") / F.lit(float(2**32)) < F.lit(fraction))
    )


def listing_changes(listings: DataFrame) -> DataFrame:
    """Changes between consecutive listing snapshots.

    Each ticker's row in snapshot ``k`` meets its row in snapshot ``k + 1``
    through one full outer join on ``(ticker, k)``; labels are ``added``,
    ``dropped``, ``delisted``, ``reactivated`` and ``renamed`` (names compared
    trimmed and case-insensitively, NULL equal only to NULL).
    """
    rows = listings.dropDuplicates(["extraction_date", "ticker"])
    snaps = rows.select("extraction_date").distinct()
    numbered = snaps.select(
        "extraction_date", F.row_number().over(Window.orderBy("extraction_date")).alias("k")
    )
    tagged = rows.join(F.broadcast(numbered), "extraction_date").select(
        "ticker", "k", "extraction_date", "active", F.lower(F.trim(F.col("name"))).alias("norm_name")
    )
    last_k = numbered.agg(F.max("k")).first()[0] or 0
    prev = tagged.where(F.col("k") < last_k).select(
        "ticker", (F.col("k") + 1).alias("k"), F.col("active").alias("p_active"), F.col("norm_name").alias("p_name")
    )
    cur = tagged.where(F.col("k") > 1).select(
        "ticker", "k", F.col("active").alias("c_active"), F.col("norm_name").alias("c_name"), F.lit(True).alias("c_in")
    )
    pairs = prev.withColumn("p_in", F.lit(True)).join(cur, ["ticker", "k"], "full")
    both = F.col("p_in").isNotNull() & F.col("c_in").isNotNull()
    labels = F.array(
        F.when(F.col("p_in").isNull(), F.lit("added")),
        F.when(F.col("c_in").isNull(), F.lit("dropped")),
        F.when(both & (F.col("p_active") == F.lit(True)) & (F.col("c_active") == F.lit(False)), F.lit("delisted")),
        F.when(both & (F.col("p_active") == F.lit(False)) & (F.col("c_active") == F.lit(True)), F.lit("reactivated")),
        F.when(both & ~F.col("p_name").eqNullSafe(F.col("c_name")), F.lit("renamed")),
    )
    dates = numbered.select("k", F.col("extraction_date").alias("date"))
    return (
        pairs.select("ticker", "k", F.explode(F.filter(labels, lambda x: x.isNotNull())).alias("change"))
        .join(F.broadcast(dates), "k")
        .select("date", "ticker", "change")
    )
