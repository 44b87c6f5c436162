"""Ready-to-run corpus jobs: each takes a session and the folder that holds
the tables, works on the whole table and returns one row per document, page or
piece. Tokenizer files are looked for in the folder ``TOKENIZER_DIR`` names,
on every executor, unless a path is given."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import alignment, bpe, fingerprints, lines, packing, page_text, quality, repeats, similar, token_store, toxicity
from tickerlake.llm.tables import read_documents
from tickerlake.session import new_run_folder


def _file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _words32(ids: Column) -> Column:
    """How many 32-bit numbers a binary column holds."""
    return (F.octet_length(ids) / 4).cast("long")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_documents(spark, root, "doc_id", "text", "source")
    measured = docs.select("doc_id", "source", quality.measure(docs["text"]).alias("measures"))
    return quality.judge(measured).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host_failure_rate",
    )


def token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus as compressed token files, read them back and state
    what they hold for each document."""
    path = new_run_folder(spark, "token-store")
    token_store.write(read_documents(spark, root, "doc_id", "text"), path, _file(tokenizers, "byte_bpe_50k.json"), end_id=2)
    return token_store.read(spark, path).select("doc_id", "start", _words32(F.col("ids")).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def byte_pairs(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's BPE ids and of the text decoded from them."""
    docs = read_documents(spark, root, "doc_id", "text")
    return bpe.encode(docs, _file(tokenizers, "byte_bpe_multi_50k.tiktoken")).select(
        F.col("original.doc_id").alias("doc_id"), _words32(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and what is left."""
    docs = read_documents(spark, root, "doc_id", "text")
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return repeats.remove_repeats(docs).select(
        F.col("original.doc_id").alias("doc_id"), (F.octet_length("kept") + length).cast("long").alias("n_bytes"), length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learnt without the held-out labels."""
    docs = read_documents(spark, root, "doc_id", "text")
    model = toxicity.fit(docs, spark.read.parquet(f"{root.rstrip('/')}/labels.parquet"))
    return toxicity.scored(docs, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return similar.similar_groups(read_documents(spark, root, "doc_id", "text"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    docs = read_documents(spark, root, "doc_id", "text")
    return packing.pack(docs, _file(tokenizers, "word_bpe_49k.json"), end_id=1, with_ids=False)


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document, compared with those of an edited copy
    (its last quarter taken from the next document) and of the next document."""
    return fingerprints.compare_with_next(read_documents(spark, root, "doc_id", "text"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return page_text.extract(pages).select("original.page_id", "original.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that many documents share."""
    return lines.drop_repeated(read_documents(spark, root, "doc_id", "text")).select(
        F.col("original.doc_id").alias("doc_id"), "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )


def aligned_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies meet in every document."""
    docs = read_documents(spark, root, "doc_id", "text")
    found = alignment.align(
        docs, _file(tokenizers, "byte_bpe_50k.json"), _file(tokenizers, "piece_bpe_32k.model"),
        groups=lambda written: F.when(written == "", "").otherwise(F.sha2(written, 256)),
    )
    return found.select(
        "original.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
