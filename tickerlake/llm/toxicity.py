"""Toxicity scores learnt from confirmed examples and unlabelled text.

A logistic classifier over the presence of words is trained by non-negative
positive-unlabelled learning: the only labels it uses are confirmed toxic
documents, and the risk on unlabelled text is corrected by the share of toxic
documents in it. Where that correction would make the risk of clean text
negative, the step goes back instead, which keeps the classifier from
memorising the examples.

Training reads a bounded sample (``EXAMPLES``, ``UNLABELLED``), chosen by a hash
of the id; scoring covers every whole text. Words that the examples hold no
more often than other text have no weight.

Null and empty texts score as a text without known words. Without any
confirmed example every score is 0. Repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.shingles import word_hashes
from tickerlake.llm.tables import free_name, sliced, staged, text_bytes

#: Texts of each kind that training reads at most.
EXAMPLES, UNLABELLED = 8_000, 16_000
#: Standard errors by which a word must be more frequent in examples.
EVIDENCE = 6.0
BATCH_BYTES = 2 << 20

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[[c for c in range(128) if not chr(c).isalpha()]] = 32


def word_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words (letters only, A-Z lower-cased, repeats
    kept) and the offsets between texts."""
    flat, bounds = text_bytes(texts)
    return word_hashes(_LETTERS[flat], bounds)


@dataclass
class Model:
    words: np.ndarray  # ascending hashes
    weights: np.ndarray
    bias: float

    def present(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """``(text, word)`` numbers of the known words in each text, once each."""
        if not len(self.words) or not len(hashes):
            return np.zeros((0, 2), np.int64)
        where = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = np.flatnonzero(self.words[where] == hashes)
        texts = np.searchsorted(offsets, known, side="right") - 1
        return np.stack(np.divmod(np.unique(texts * len(self.words) + where[known]), len(self.words)), 1)

    def score(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pairs = self.present(hashes, offsets)
        return _logistic(self.bias + np.bincount(pairs[:, 0], self.weights[pairs[:, 1]], len(offsets) - 1))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _telling(a, b, n: int, m: int, sqrt: Callable):
    """Whether words that ``a`` of ``n`` examples and ``b`` of ``m`` other texts
    hold are clearly more frequent in examples; for arrays and for columns."""
    share = (a + b + 1) / (n + m + 1)
    error = sqrt(share * (1 - share) * (1 / n + 1 / m) + 1e-12)
    return (a / n - b / m) / error > EVIDENCE


def telling_words(examples: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Words that clearly more of the examples hold than of other texts."""
    words, column = np.unique(np.concatenate([np.zeros(0, np.uint64), *examples, *unlabelled]), return_inverse=True)
    split = sum(map(len, examples))
    a, b = (np.bincount(c, minlength=len(words)) for c in (column[:split], column[split:]))
    return words[_telling(a, b, len(examples), max(1, len(unlabelled)), np.sqrt)]


def train(examples: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 1500, rate: float = 0.05) -> Model:
    """``examples`` and ``unlabelled`` hold the distinct word hashes of each
    text; ``prior`` is the share of toxic texts among the unlabelled."""
    if not examples or not prior:
        return Model(np.zeros(0, np.uint64), np.zeros(0), -1000.0)
    model = Model(telling_words(examples, unlabelled), np.zeros(0), 0.0)

    def table(texts: list[np.ndarray]) -> np.ndarray:
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        pairs = model.present(np.concatenate([np.zeros(0, np.uint64), *texts]), offsets)
        found = np.zeros((len(texts), len(model.words) + 1), bool)
        found[pairs[:, 0], pairs[:, 1]] = True
        found[:, -1] = True
        # Equal rows count together, which makes a step cheap.
        rows, counts = np.unique(np.packbits(found, axis=1), axis=0, return_counts=True)
        return np.unpackbits(rows, axis=1, count=found.shape[1]).astype(np.float64), counts / max(1, len(texts))

    (p, p_share), (u, u_share) = table(examples), table(unlabelled)
    weights = np.zeros(len(model.words) + 1)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        on_p, on_u = p @ weights, u @ weights
        clean_risk = u_share @ np.logaddexp(0, on_u) - prior * (p_share @ np.logaddexp(0, on_p))
        clean_slope = (u_share * _logistic(on_u)) @ u - prior * ((p_share * _logistic(on_p)) @ p)
        toxic_slope = -prior * ((p_share * _logistic(-on_p)) @ p)
        slope = toxic_slope + clean_slope if clean_risk >= 0 else -clean_slope
        slope = slope + 1e-4 * np.append(weights[:-1], 0)
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights = weights - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    model.weights, model.bias = weights[:-1], float(weights[-1])
    return model


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text", BATCH_BYTES):
        hashes, offsets = word_sets(batch["text"])
        sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(offsets, offsets[1:])]
        yield pa.record_batch([batch["example"], pa.array(sets, pa.binary())], ["example", "words"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "words", BATCH_BYTES):
        sets = [np.frombuffer(w, np.uint64) for w in batch["words"].to_pylist()]
        words, column = np.unique(np.concatenate(sets), return_inverse=True)
        of_example = np.repeat(batch["example"].to_numpy(zero_copy_only=False), [len(s) for s in sets])
        a, b = (np.bincount(column[rows], minlength=len(words)) for rows in (of_example, ~of_example))
        yield pa.record_batch([words.view(np.int64), a, b], ["word", "a", "b"])


def telling_only(rows: DataFrame) -> DataFrame:
    """``rows`` (``example``, ``words``) without the words that will have no
    weight, so that little of a text reaches the driver."""
    sizes = {r["example"]: r["count"] for r in rows.groupBy("example").count().collect()}
    counts = rows.mapInArrow(_word_counts, "word bigint, a bigint, b bigint").groupBy("word").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    told = counts.where(_telling(F.col("a"), F.col("b"), sizes.get(True, 1), sizes.get(False, 1), F.sqrt)).select("word").toArrow()
    known = told["word"].to_numpy().view(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(w, np.uint64) for w in batch["words"].to_pylist()]
            kept = [s[np.isin(s, known)].tobytes() for s in sets]
            yield pa.record_batch([batch["example"], pa.array(kept, pa.binary())], ["example", "words"])

    return rows.mapInArrow(run, "example boolean, words binary")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> Model:
    """Train on ``docs`` and the rows of ``labels`` (``doc_id``, ``toxic``)
    that are not held out."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select(F.col("doc_id").cast("long").alias("id"), "toxic")
    order = F.xxhash64("id")
    ids = docs.select(docs[doc_id].cast("long").alias("id")).where(~held_out(F.col("id")))
    # Labels may cover more than ``docs``, where another share can be toxic.
    known = known.join(ids.distinct(), "id", "left_semi")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    examples = known.where("toxic = 1").select("id").distinct().orderBy(order, "id").limit(EXAMPLES)
    others = ids.distinct().orderBy(order, "id").limit(UNLABELLED)
    chosen = examples.withColumn("example", F.lit(True)).union(others.withColumn("example", F.lit(False)))
    # At most EXAMPLES + UNLABELLED ids, so a broadcast is safe.
    texts = docs.select(docs[doc_id].cast("long").alias("id"), docs[text].alias("text")).join(F.broadcast(chosen), "id")
    words = staged(texts.select("example", "text").mapInArrow(_distinct_words, "example boolean, words binary").distinct(), "training-words")
    rows = telling_only(words).toArrow()
    sets = [np.frombuffer(w, np.uint64) for w in rows["words"].to_pylist()]
    is_example = rows["example"].to_pylist()
    return train([s for s, e in zip(sets, is_example) if e], [s for s, e in zip(sets, is_example) if not e], float(prior))


def scored(docs: DataFrame, model: Model, text: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in ``column``, which must be new."""
    schema = T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())])
    index = docs.columns.index(text)
    names = [f"c{i}" for i in range(len(schema))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plain = (pa.RecordBatch.from_arrays(b.columns, names=names[:-1]) for b in batches)
        for batch in sliced(plain, names[index], BATCH_BYTES):
            found = model.score(*word_sets(batch.column(index)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=names)

    plain = T.StructType([T.StructField(n, f.dataType) for n, f in zip(names, schema)])
    return docs.mapInArrow(run, plain).toDF(*schema.names)


def keep_clean(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents that score below one half, with their own columns."""
    score = free_name(docs, "toxicity")
    return scored(docs, fit(docs, labels, text, doc_id), text, score).where(F.col(score) < 0.5).drop(score)
