"""Removal of shared lines against a plain version, on made-up lines."""

import random

from pyspark.sql import functions as F

from tests.llm import brute
from tickerlake.llm import lines

SCHEMA = "doc_id bigint, text string, line string, original string"


def kept(rows):
    return {r.original.doc_id: r.kept for r in lines.drop_repeated(rows).collect()}


def made_up_texts():
    rng = random.Random(7)
    shared = [f"Line number {i} that several texts carry" for i in range(60)]
    odd = ["\t SUBSCRIBE to our newsletter today \r", "subscribe to our newsletter today", "Élan Vital, Ça ira, encore une fois", "élan vital, ça ira, encore une fois"]
    texts = [None, "", "\n", "\n\n ", "short line", "short line", "short line\nshort line"]
    for i in range(200):
        own = [f"text {i} has line {k} of its own" for k in range(rng.randint(0, 4))]
        found = own + rng.choices(shared, k=rng.randint(0, 6)) + rng.choices(odd, k=rng.randint(0, 2))
        texts.append("\n".join(rng.sample(found, len(found))))
    twice = "a line that one text repeats many times"
    return [*texts, "\n".join([twice] * 5000), twice, "\n".join([twice, "in between", twice])]


def test_shared_lines_equal_a_plain_version(spark):
    texts = dict(enumerate(made_up_texts()))
    rows = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], SCHEMA).repartition(3)
    assert kept(rows) == brute.without_shared_lines(texts)


def test_one_line_in_every_text_stays_in_the_last(spark):
    line = "the same long line in every text"
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit(f"{line}\n"), "id").alias("text"))
    assert kept(rows) == {i: str(i) if i < 2999 else f"{line}\n{i}" for i in range(3000)}


def test_null_and_repeated_ids_and_an_empty_table(spark):
    line = "a line that is long enough to go"
    texts = [(None, line), (None, f"{line}\nx"), (1, f"{line}\nb"), (1, f"a\n{line}"), (1, f"a\n{line}"), (2, line)]
    found = lines.drop_repeated(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert sorted((r.original.doc_id or 0, r.kept, r.n_dropped) for r in found) == [
        (0, line, 0), (0, f"{line}\nx", 0), (1, "a", 1), (1, "a", 1), (1, "b", 1), (2, line, 0)]
    assert lines.drop_repeated(spark.createDataFrame([], SCHEMA)).count() == 0
