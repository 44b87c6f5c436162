"""The news fact from a stream of fetched articles.

Each article appears once, under its first fetch day. Spark's state store keeps
the ids seen so far, each in the partition that its articles are shuffled to, so
a micro-batch costs what its own articles cost, however long the stream has
run. A batch that is replayed after a restart finds the state as it was before
and overwrites its own partition of the sink: nothing is lost or doubled.

State grows by one id an article. On a cluster, the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) keeps it off the heap.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickerlake import schemas
from tickerlake.operators.warehouse import flattened
from tickerlake.plans.store import Store

SINK_TABLE = "fct_daily_news_stream"
SINK_SCHEMA = T.StructType(schemas.NEWS_FACT.fields + [T.StructField("batch", T.LongType())])


def _earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The earliest of each article's fetches; all of them are in one task."""
    fetches = list(batches)
    if fetches:
        rows = pa.Table.from_batches(fetches).sort_by([("id", "ascending"), ("fetched", "ascending"), ("article", "ascending")])
        first = rows.group_by("id", use_threads=False).aggregate([("article", "first")])
        yield from first.rename_columns(["id", "article"]).to_batches()


def first_fetches(articles: DataFrame) -> DataFrame:
    """Each article of a stream once, as it was first fetched. Of a micro-batch's
    fetches the earliest is chosen for whole tasks at once, then Spark drops the
    articles that earlier batches had."""
    packed = articles.where("id IS NOT NULL").select(
        "id", F.col("extraction_date").cast("string").alias("fetched"), F.to_json(F.struct(*articles.columns)).alias("article")
    )
    found = packed.repartition("id").mapInArrow(_earliest, "id string, article string").dropDuplicates(["id"])
    return found.select(F.from_json("article", articles.schema).alias("a")).select("a.*")


def start_news_fact_stream(
    spark: SparkSession, source: str, store: Store, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Read article files from ``source`` as a stream (oldest files first)
    and maintain the news fact in ``store``; processes what is available."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = flattened(batch).withColumn("batch", F.lit(batch_id).cast("long"))
        store.overwrite_partitions(rows, SINK_TABLE, "batch")

    stream = (
        spark.readStream.schema(schemas.NEWS_ARTICLES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )
    return (
        first_fetches(stream).writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_news_fact(store: Store) -> DataFrame:
    """The news fact the stream has written so far."""
    return store.read(SINK_TABLE, SINK_SCHEMA).select(*schemas.NEWS_FACT.fieldNames())
