"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each gets what the one before kept, as a
table on the cluster's shared folder, so a lost executor costs a reread."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import packing, quality, repeats, similar, toxicity
from tickerlake.llm.tables import read_documents, staged


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break the quality rules go."""
    return quality.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score as toxic go."""
    return toxicity.keep_clean(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return similar.keep_one(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that an earlier document holds are cut out. Characters cut in
    half at an edge go whole; documents of which nothing is left go too."""
    cut = repeats.remove_repeats(docs, whole_characters=True)
    columns = {c: F.col("original")[c] for c in docs.columns if c != "text"} | {"text": F.col("kept").cast("string")}
    rows = cut.select(*(columns[c].alias(c) for c in docs.columns)).where("text <> ''")
    return rows.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece and their place in the sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", drop_poor),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_similar),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
