"""Removal of lines that many documents share.

Lines are compared by their key: white space stripped at both ends, A-Z
lower-cased. A key of at least ``min_chars`` characters that ``min_docs``
documents hold stays only in the one of them with the greatest id.

:class:`LineRuns` is the index behind it: sorted runs of line hashes on levels.
Documents come in batches, greatest ids first. Each batch is merge-anti-joined
with the runs and adds what they don't yet settle as a run of its own; ``FAN``
runs of one level are compacted into one of the next. Everything is built-in
column functions, and no text is shuffled before its lines are decided.

A null or empty text is one empty line, which stays. Rows with a null id keep
all lines and count for no other row. Rows that share an id count as a document
each and stay or go alike. Other columns pass through under ``original``,
whatever their names. An empty table gives no rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.tables import staged
from tickerlake.session import new_run_folder

MIN_CHARS, MIN_DOCS = 20, 3
BATCHES, FAN = 4, 2
#: A line that holds a larger share of all lines than one in this many is
#: common: there can be no more common lines than that in all batches together.
COMMON = 20_000

SPACE = " \t\n\x0b\x0c\r"
#: 128 bits, so that no two of even 10**13 different lines are taken for one.
KEY = ["high", "low"]


def line_key(line: Column) -> Column:
    """The form in which lines are compared."""
    plain = F.octet_length(line) == F.char_length(line)
    lower = F.when(plain, F.lower(line)).otherwise(F.translate(line, string.ascii_uppercase, string.ascii_lowercase))
    return F.btrim(lower, F.lit(SPACE))


def hashed_lines(rows: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``id``, ``text_hash``, ``place`` and the two key hashes of every long
    enough line of ``rows`` (``id``, ``text``)."""
    lines = rows.where("id IS NOT NULL").select("id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
    keys = lines.select("id", "text_hash", "place", line_key(F.col("line")).alias("key")).where(F.char_length("key") >= min_chars)
    return keys.select("id", "text_hash", "place", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))


class LineRuns:
    """Line hashes with the number of documents that hold them (``docs``),
    the greatest of their ids (``last``) and whether they are ``common``.

    Counts may stop at ``min_docs``, since more decide nothing. Batches must
    come in falling order of ids: then a settled line's ``last`` is final."""

    def __init__(self, spark: SparkSession, min_docs: int = MIN_DOCS, fan: int = FAN):
        self.spark, self.min_docs, self.fan = spark, min_docs, fan
        self.folder = new_run_folder(spark, "line-runs")
        self.levels: list[list[DataFrame]] = []
        self.written = 0

    def add(self, lines: DataFrame, common: float) -> None:
        """Add a batch of hashed lines; ``common`` or more documents make a
        line common."""
        once = lines.dropDuplicates(["id", "text_hash", *KEY])
        batch = once.groupBy(*KEY).agg(F.count("*").alias("docs"), F.max("id").alias("last"))
        batch = batch.withColumn("common", F.col("docs") >= common)
        for run in (run for level in self.levels for run in level):
            settled = run.where(F.col("docs") >= self.min_docs).select(*KEY, F.lit(False).alias("common"))
            batch = batch.join(settled.hint("merge"), [*KEY, "common"], "left_anti")
        self._write(batch, 0)

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written}"
        run.sortWithinPartitions(*KEY).write.parquet(path)
        self.written += 1
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self.spark.read.schema(run.schema).parquet(path))
        if len(self.levels[level]) == self.fan:
            full, self.levels[level] = self.levels[level], []
            self._write(_merged(full), level + 1)

    def repeated(self) -> DataFrame:
        """The lines that at least ``min_docs`` documents hold."""
        runs = [run for level in self.levels for run in level]
        return (_merged(runs) if len(runs) > 1 else runs[0]).where(F.col("docs") >= self.min_docs)


def _merged(runs: list[DataFrame]) -> DataFrame:
    rows = runs[0]
    for run in runs[1:]:
        rows = rows.unionByName(run)
    return rows.groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("last").alias("last"), F.max("common").alias("common"))


def repeated_lines(lines: DataFrame, min_docs: int = MIN_DOCS, batches: int = BATCHES) -> DataFrame:
    """Index hashed lines in batches and return the repeated ones."""
    cuts = [i / batches for i in range(1, batches)]
    found = lines.agg(F.percentile_approx("id", cuts, 10_000).alias("cuts"), F.count("*").alias("n")).first()
    runs = LineRuns(lines.sparkSession, min_docs)
    edges = [None, *sorted(set(found["cuts"] or [])), None]
    for low, high in reversed(list(zip(edges, edges[1:]))):
        above = F.lit(True) if low is None else F.col("id") > low
        below = F.lit(True) if high is None else F.col("id") <= high
        runs.add(lines.where(above & below), max(min_docs, found["n"] / COMMON))
    return runs.repeated()


def _without(lines: Column, places: Column) -> Column:
    """``lines`` without those at ``places`` (ascending, from 0)."""
    starts = F.concat(F.array(F.lit(0)), F.transform(places, lambda p: p + 1))
    ends = F.concat(places, F.array(F.size(lines)))
    return F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)))


def drop_repeated(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """``original`` (a struct of the row's other columns), ``kept`` (the text
    that stays), ``n_lines`` and ``n_dropped`` of every row."""
    others = F.struct(*(docs[c] for c in docs.columns if c != text))
    rows = docs.select(others.alias("original"), docs[doc_id].alias("id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    lines = staged(hashed_lines(rows.select("id", "text"), min_chars), "line-hashes")
    repeated = staged(repeated_lines(lines, min_docs), "repeated-lines")
    common = F.broadcast(repeated.where("common").select(*KEY, "last"))
    # Common lines never meet in one task; each of the others is a small group.
    found = lines.join(common, KEY).unionByName(
        lines.join(common, KEY, "left_anti").join(repeated.where("NOT common").select(*KEY, "last"), KEY)
    )
    drops = found.where("id <> last").groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("place")).alias("places"))
    marked = rows.withColumn("text_hash", F.xxhash64("text")).join(drops, ["id", "text_hash"], "left")
    split = marked.withColumn("lines", F.split("text", "\n"))
    kept = F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(_without(F.col("lines"), F.col("places")), "\n"))
    return split.select(
        "original", kept.alias("kept"), F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
    )
