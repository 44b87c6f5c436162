"""Recorded answers of a vendor's API: one row for each attempt at a URL.

:func:`settled` ends every request as :func:`tickerlake.sources.feed.fetch`
would, and :func:`follow_feeds` follows ``next_url`` from the first pages. A
chain of pages is not walked one by one: each round doubles the distance a page
sees, so a feed of a thousand pages takes ten rounds, all feeds at once.

A feed is incomplete if one of its pages never answered, answered with an
error, is no JSON object (a truncated body), or names a page already read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTEMPTS = 3


def settled(responses: DataFrame, attempts: int = ATTEMPTS) -> DataFrame:
    """``url``, ``http_status``, ``body``, ``error`` and ``attempts`` of every
    request: the first answer that is not retried (timeouts, 429 and 5xx are),
    or the last of ``attempts`` failures."""
    retried = F.coalesce((F.col("http_status") == 429) | F.col("http_status").between(500, 599), F.lit(True))
    final = F.when(~retried, F.col("attempt"))
    answer = F.struct("http_status", "body")
    ends = responses.where(F.col("attempt") <= attempts).groupBy("url").agg(
        F.min(final).alias("at"), F.min_by(answer, final).alias("good"), F.max_by(answer, "attempt").alias("bad"), F.max("attempt").alias("last")
    )
    found = ends.select("url", F.when(F.col("at").isNotNull(), F.col("good")).otherwise(F.col("bad")).alias("answer"), F.coalesce("at", "last").alias("attempts"))
    status, body = F.col("answer.http_status"), F.col("answer.body")
    is_object = F.coalesce(F.try_parse_json(body).isNotNull() & F.ltrim(body).startswith("{"), F.lit(False))
    error = (
        F.when(status.isNull(), F.lit("no answer"))
        .when(status != 200, F.concat(F.lit("HTTP status "), status.cast("string")))
        .when(~is_object, F.lit("the body is not a JSON object"))
    )
    return found.select("url", status.alias("http_status"), body.alias("body"), error.alias("error"), "attempts")


def first_pages(answers: DataFrame) -> DataFrame:
    """The URLs (``start_url``) that don't continue another page."""
    return answers.where(~F.col("url").rlike("[?&]cursor=")).select(F.col("url").alias("start_url")).distinct()


def follow_feeds(answers: DataFrame, starts: DataFrame) -> DataFrame:
    """``start_url``, ``page`` (from 1), ``url`` and ``error`` of every page of
    the feeds that begin at ``starts``. ``answers`` are :func:`settled` ones,
    best read from a table; bodies are parsed once and not carried along."""
    after = F.when(F.col("error").isNull(), F.get_json_object("body", "$.next_url"))
    links = answers.select("url", "error", after.alias("next_url"), F.lit(True).alias("known")).checkpoint()
    jumps = links.where("next_url IS NOT NULL").select("url", F.col("next_url").alias("to"))
    pages = starts.select("start_url", F.lit(1).alias("page"), F.col("start_url").alias("url")).checkpoint()
    step, known = 1, pages.count()
    while True:
        further = pages.join(jumps, "url").select("start_url", (F.col("page") + step).alias("page"), F.col("to").alias("url"))
        # A page that a loop leads back to keeps its first place.
        pages = pages.unionByName(further).groupBy("start_url", "url").agg(F.min("page").alias("page")).checkpoint()
        before, known = known, pages.count()
        if known == before:
            break
        jumps = jumps.join(jumps.select(F.col("url").alias("to"), F.col("to").alias("further")), "to").select("url", F.col("further").alias("to")).checkpoint()
        step *= 2
    found = pages.join(links, "url", "left")
    earlier = pages.select("start_url", F.col("url").alias("next_url"), F.col("page").alias("next_page"))
    error = (
        F.when(F.col("next_page") <= F.col("page"), F.lit("next_url names a page already read"))
        .when(F.col("known").isNull(), F.lit("no answer"))
        .otherwise(F.col("error"))
    )
    return found.join(earlier, ["start_url", "next_url"], "left").select(
        "start_url", "page", "url", error.alias("error")
    )
