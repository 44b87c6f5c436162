"""Resolve "not modified" records of a web archive.

A crawler that gets the answer 304 stores a revisit record without a body. Its
body is that of the latest earlier full response for the same canonical URL.
``resolve`` finds it by an as-of join, checks the validators (``etag``, else
``last-modified``) and merges the headers that a 304 may renew.

Records have ``record_id, url, fetched_at, status, headers`` (an array of
``name, value``) and ``payload``. Status 304 marks a revisit and 200 a full
response; others are ignored.

The join never gathers a URL's records in one task: records are cut into
ranges by URL and time, each range is searched by itself, and the last
response of earlier ranges is carried on for the rest.

Outcomes: ``resolved``; ``changed`` if the validators differ and ``missing`` if
there is no earlier response, both without a payload. Of responses of the same
instant the greatest id counts. Records without a URL or a time are missing
theirs; null headers count as none. Repeated revisits are resolved each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.tables import staged

#: Header fields of a 304 that replace those of the stored response.
RENEWED = ["cache-control", "content-location", "date", "etag", "expires", "vary"]


def canonical(url: Column) -> Column:
    """A URL without scheme, user, ``www.``, default port, fragment, closing
    slash and the order of its parameters."""
    part = lambda pattern: F.regexp_extract(url, pattern, 1)
    host = F.regexp_replace(F.lower(part(r"^[^/?#]*://(?:[^/?#@]*@)?([^/?#]*)")), r"^www\d*\.|:(80|443)$", "")
    path = F.regexp_replace(part(r"^[^/?#]*://[^/?#]*([^?#]*)"), "/+$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(part(r"^[^?#]*\?([^#]*)"), "&"), lambda p: p != "")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def resolve(records: DataFrame) -> DataFrame:
    """One row for each revisit: ``record_id, url, fetched_at, original_id,
    outcome, headers, payload``."""
    entries = records.where(F.col("status").isin(200, 304)).select(
        "record_id", canonical(F.col("url")).alias("page"), F.unix_micros(F.col("fetched_at").cast("timestamp")).alias("at"),
        (F.col("status") == 200).alias("full"),
        F.regexp_replace(_header(F.col("headers"), "etag"), "^W/", "").alias("etag"), _header(F.col("headers"), "last-modified").alias("modified"),
    )
    ranges = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = staged(entries.repartitionByRange(ranges, "page", "at").withColumn("range", F.spark_partition_id()), "captures")
    response = F.when(F.col("full") & F.col("at").isNotNull(), F.struct("at", "record_id", "etag", "modified"))
    here = Window.partitionBy("range", "page").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("page").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = cut.groupBy("page", "range").agg(F.max(response).alias("last")).select("page", "range", F.max("last").over(earlier).alias("carried"))
    found = cut.withColumn("found", F.max(response).over(here)).where(~F.col("full"))
    found = found.join(carried.where("carried is not null"), ["page", "range"], "left").withColumn("found", F.when(F.col("at").isNotNull(), F.coalesce("found", "carried")))
    same = F.coalesce(F.col("etag") == F.col("found.etag"), F.col("modified") == F.col("found.modified"), F.lit(True))
    outcome = F.when(F.col("found").isNull(), "missing").when(same, "resolved").otherwise("changed")
    links = found.select(F.col("record_id").alias("revisit_id"), "at", "page", F.col("found.record_id").alias("original_id"), outcome.alias("outcome")).distinct()

    none = F.array().cast(records.schema["headers"].dataType)
    revisits = records.where("status = 304").select(
        "record_id", "url", "fetched_at", F.coalesce("headers", none).alias("new"),
        canonical(F.col("url")).alias("own_page"), F.unix_micros(F.col("fetched_at").cast("timestamp")).alias("own_at"),
    )
    linked = revisits.join(links, F.col("record_id").eqNullSafe(F.col("revisit_id")) & F.col("own_page").eqNullSafe(F.col("page")) & F.col("own_at").eqNullSafe(F.col("at")))
    originals = records.where("status = 200").select(F.col("record_id").alias("source_id"), F.coalesce("headers", none).alias("old"), "payload").dropDuplicates(["source_id"])
    joined = linked.join(originals, (F.col("original_id") == F.col("source_id")) & (F.col("outcome") == "resolved"), "left")
    renewed = F.filter("new", lambda h: F.lower(h["name"]).isin(RENEWED))
    names = F.transform(renewed, lambda h: F.lower(h["name"]))
    merged = F.concat(F.filter("old", lambda h: ~F.array_contains(names, F.lower(h["name"]))), renewed)
    return joined.select("record_id", "url", "fetched_at", "original_id", "outcome", F.coalesce(merged, "new").alias("headers"), "payload")
