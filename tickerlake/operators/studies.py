"""Studies that join bars, indicators and news: the market's day, unusual moves
and their news, crossover trading, and companies named in articles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import parse_utc_timestamp, utc_date
from tickerlake.functions.numeric import round_half_up
from tickerlake.operators.calendar import sessions_only
from tickerlake.operators.volatility import TRADING_DAYS
from tickerlake.operators.warehouse import distinct_articles


def market_summary(bars: DataFrame, returns: DataFrame, holidays: DataFrame, days: int = 364) -> DataFrame:
    """One row per session with a bar: tickers that rose, fell and stayed, the
    mean return, the volume, and new 52-week highs and lows among tickers whose
    first bar is at least ``days`` days old."""
    year = Window.partitionBy("ticker").orderBy(F.unix_date("date")).rangeBetween(-days, 0)
    high, low = round_half_up("high", 2), round_half_up("low", 2)
    listed = F.datediff("date", F.min("date").over(Window.partitionBy("ticker"))) >= days
    marked = bars.select(
        "date", "volume", (listed & (high == F.max(high).over(year))).alias("new_high"), (listed & (low == F.min(low).over(year))).alias("new_low")
    )
    traded = sessions_only(marked, holidays).groupBy("date").agg(
        F.count("*").alias("tickers"), F.sum("volume").alias("volume"),
        F.count_if("new_high").alias("new_highs"), F.count_if("new_low").alias("new_lows"),
    )
    change = F.col("daily_return")
    moves = returns.groupBy("date").agg(
        F.count_if(change > 0).alias("advancing"), F.count_if(change < 0).alias("declining"),
        F.count_if(change == 0).alias("unchanged"), F.avg(change).alias("mean_return"),
    )
    return traded.join(moves, "date", "left").select(
        "date", "tickers", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("advancing", "declining", "unchanged")),
        "mean_return", "volume", "new_highs", "new_lows",
    )


def _closing(day: Column, time: Column) -> Column:
    """The instant at which a session closes (16:00 New York time by default)."""
    local = F.concat(day.cast("string"), F.lit(" "), F.coalesce(time, F.lit("16:00")))
    return F.to_utc_timestamp(local.cast("timestamp"), "America/New_York")


def unusual_moves(volatility: DataFrame, holidays: DataFrame, k: float = 3.0) -> DataFrame:
    """Returns larger than ``k`` times the usual daily move as it stood on the
    previous session, with the closing times of both sessions. ``volatility`` has
    ``ticker, idx, date, daily_return`` and ``annualised_30d_volatility``."""
    order = Window.partitionBy("ticker").orderBy("idx")
    # A return needs a bar on the previous session, so that is the row before.
    usual = F.lag("annualised_30d_volatility").over(order) / F.lit(math.sqrt(TRADING_DAYS))
    moves = volatility.select("ticker", "date", "daily_return", usual.alias("usual"), F.lag("date").over(order).alias("before")).where(
        F.abs("daily_return") > k * F.col("usual")
    )
    early = holidays.where("status = 'early_close'").select("holiday_date", "close_time_et")
    today = F.broadcast(early.toDF("date", "closes"))
    earlier = F.broadcast(early.toDF("before", "closed"))
    return moves.join(today, "date", "left").join(earlier, "before", "left").select(
        "ticker", "date", "daily_return", "usual",
        _closing(F.col("before"), F.col("closed")).alias("after"), _closing(F.col("date"), F.col("closes")).alias("until"),
    )


def explain_moves(moves: DataFrame, news: DataFrame) -> DataFrame:
    """Each of :func:`unusual_moves` with the articles on its ticker that came
    out since the previous close; a move without any has one row with NULLs.

    Moves meet articles by ticker and day, so those of a much-named company
    don't all lie under one key."""
    article = F.struct("title", "article_url", "tickers", "published_utc")
    first = distinct_articles(news).groupBy("id").agg(F.min_by(article, "extraction_date").alias("a"))
    named = first.select(
        "id", "a.title", "a.article_url", parse_utc_timestamp("a.published_utc").alias("published"),
        F.explode(F.array_distinct(F.transform("a.tickers", lambda t: F.upper(t)))).alias("named"),
    ).where("published IS NOT NULL").withColumn("day", utc_date("published"))
    spread = moves.select("ticker", "date", "after", "until", F.explode(F.sequence(utc_date("after"), utc_date("until"))).alias("day"))
    found = spread.join(named, (F.upper("ticker") == F.col("named")) & (spread["day"] == named["day"])).where("published > after AND published <= until")
    return moves.join(found.select("ticker", "date", "id", "title", "article_url"), ["ticker", "date"], "left").select(
        "ticker", "date", "daily_return", "usual", "id", "title", "article_url"
    )


def crossover_backtest(labels: DataFrame, bars: DataFrame) -> DataFrame:
    """What buying at the close after each bullish signal crossover and selling
    at the close after the next bearish one brought each ticker, against holding
    from the first purchase. ``labels`` has one row for each bar with a MACD."""
    order = Window.partitionBy("ticker").orderBy("date")
    closes = bars.select("ticker", "date", round_half_up("close", 2).alias("c")).where("c IS NOT NULL")
    following = closes.select("ticker", "date", F.lead("c").over(order).alias("price"), F.last("c").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("final"))
    signals = labels.where("signal_line_crossover IS NOT NULL").select("ticker", "date", (F.col("signal_line_crossover") == "bullish_signal_cross").alias("buy"))
    acted = signals.join(following, ["ticker", "date"]).where("price IS NOT NULL")
    # A signal like the one before it changes nothing; nor does a first one to sell.
    changes = acted.withColumn("held", F.coalesce(F.lag("buy").over(order), F.lit(False))).where("buy <> held")
    trades = changes.select("ticker", "date", "buy", "price", "final", F.coalesce(F.lead("price").over(order), "final").alias("sale")).where("buy")
    gain = F.product(F.try_divide("sale", "price"))
    whole = F.min("price") != 0
    return trades.groupBy("ticker").agg(
        F.count("*").alias("trades"), F.count_if(F.col("sale") > F.col("price")).alias("winning"),
        F.when(whole, (gain - 1) * 100).alias("strategy_pct"),
        F.when(whole, (F.try_divide(F.first("final"), F.min_by("price", "date")) - 1) * 100).alias("hold_pct"),
    )


#: A word: letters and digits of any script.
WORD = r"[\p{L}\p{Nd}]+"


def named_companies(news: DataFrame, listings: DataFrame) -> DataFrame:
    """``id`` and ``ticker`` of companies that an article's text names and none
    of its rows lists. A company is known by the first word of its latest name;
    words that several names begin with link nothing."""
    latest = listings.where("ticker IS NOT NULL").groupBy("ticker").agg(F.max_by("name", "extraction_date").alias("name"))
    known = latest.select("ticker", F.lower(F.trim("name")).alias("name")).withColumn("word", F.regexp_extract("name", WORD, 0)).where("word <> ''")
    single = known.groupBy("word").agg(F.count_distinct("name").alias("names"), F.collect_set("ticker").alias("companies")).where("names = 1")
    text = F.lower(F.concat_ws(" ", "title", "description"))
    words = news.where("id IS NOT NULL").select("id", F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))).alias("word"))
    found = words.join(single, "word").select("id", F.explode("companies").alias("ticker")).distinct()
    listed = news.select(F.col("id").alias("article"), F.explode(F.transform("tickers", lambda t: F.upper(t))).alias("named"))
    return found.join(listed, (F.col("id") == F.col("article")) & (F.upper("ticker") == F.col("named")), "left_anti")
