"""A corpus as token ids in compressed blocks, in order of document id.

``write`` tokenizes every document, counts ids over the whole corpus, orders
the documents by id over the files and codes them in blocks (``rans``) of
about ``BLOCK`` ids. Files are Parquet tables whose rows are blocks, so Spark's
own commit covers lost tasks; beside them lies the frequency table. ``read``
decodes blocks in parallel and returns the documents.

A null text is an empty one: it holds only the end id. Rows that share an id
stay separate documents, ordered by their tokens. An empty table gives an
empty store.
"""

from __future__ import annotations

import functools
import os
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.rans import Block, Coder, scaled
from tickerlake.llm.tables import sliced, staged, text_bytes

BLOCK = 1 << 19
BATCH_BYTES = 1 << 20
#: Coded documents in one file take about this many bytes before coding.
FILE_BYTES = 64 << 20

_BLOCKS = (
    "part int, block int, first bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "size bigint, lanes int, words binary, states binary, places binary, checks binary"
)


#: Text encoded at once.
TEXT_BYTES = 8 << 20
#: Units an encoder remembers may take this much room; longer ones than
#: UNIT_BYTES rarely come again and go first.
KNOWN_BYTES, UNIT_BYTES = 8 << 20, 64
#: Letters of plain words: those of ASCII and Latin-1.
LETTERS = string.ascii_letters + "".join(chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))
_PLAIN = rf"\A ?[{LETTERS}]+\z"
_SOLID, _LETTER, _MARK = 1, 2, 4
#: What a byte says about its character. White space beyond ASCII starts with one
#: of four bytes, which do not count as solid.
_KINDS = bytes(
    _SOLID * (b > 32 and b not in (0xC2, 0xE1, 0xE2, 0xE3)) + _LETTER * (chr(b) in string.ascii_letters) + _MARK * (b in b".,;:!?")
    for b in range(256)
)


@functools.lru_cache(maxsize=2)
def tokenizer(path: str):
    """Loaded once for each Python worker."""
    # Every core runs a task of its own; threads inside one would only compete.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.encode_special_tokens = True
    return loaded


def unit_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where to cut texts that lie between ``bounds``: before a space that a word
    follows, between a letter and a mark, and after a single line break.
    Pre-tokenizers that start a word at the space before it, or drop white
    space, never join what lies on both sides."""
    kinds = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    cut = np.zeros(len(data), bool)
    cut[:-1] = (data[:-1] == 32) & (kinds[1:] & _SOLID > 0)
    cut[1:] |= (kinds[:-1] & _LETTER > 0) & (kinds[1:] & _MARK > 0)
    cut[2:] |= (kinds[:-2] & (_LETTER | _MARK) > 0) & (data[1:-1] == 10) & (kinds[2:] & _LETTER > 0)
    cut[bounds[bounds < len(data)]] = True
    return np.flatnonzero(cut)


def letter_pieces(model) -> dict[int, str] | None:
    """What a tokenizer makes of each letter, and of a space before a word, for
    its model to merge. None if it does not take plain words letter by letter."""

    def piece(text: str) -> str:
        text = model.normalizer.normalize_str(text) if model.normalizer else text
        pieces = model.pre_tokenizer.pre_tokenize_str(text) if model.pre_tokenizer else [(text, None)]
        return pieces[0][0] if len(pieces) == 1 else ""

    found = {ord(c): piece(c) for c in LETTERS}
    found[ord(" ")] = piece(" a").removesuffix(found[ord("a")])
    alike = all(piece(word) == word.translate(found) for word in (LETTERS, LETTERS[::-1], " " + LETTERS))
    return found if alike and all(t.special for t in model.get_added_tokens_decoder().values()) else None


def members(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The places of all members of runs, one run after the other."""
    before = np.cumsum(count) - count
    return np.repeat(first - before, count) + np.arange(count.sum())


class Encoder:
    """Encodes texts unit by unit (mostly a word with the space before it), each
    different unit once. Ids are packed as ``kind``.

    Normalizing and cutting a word costs a tokenizer more than merging it, so
    plain words go to its model directly. Units are remembered for the next
    texts; when they take too much room, only short ones of the last texts stay."""

    def __init__(self, path: str, kind: str):
        self.model, self.kind = tokenizer(path), kind
        self.letters = letter_pieces(self.model)
        self.known = pa.array([], pa.string())
        #: Ids of all known units, and for each unit its first one and their number.
        self.ids, self.first, self.count = np.zeros(0, kind), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _unit_ids(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all units, and for each unit its first one and their number."""
        plain = pc.match_substring_regex(units, _PLAIN) if self.letters else pa.array(np.zeros(len(units), bool))
        found: list[list[int]] = []
        # Through numpy, Arrow makes strings several times faster than with to_pylist.
        words, others = (units.filter(chosen).to_numpy(zero_copy_only=False).tolist() for chosen in (plain, pc.invert(plain)))
        if words:
            merge = self.model.model.tokenize
            found += [[t.id for t in merge(word)] for word in "\n".join(words).translate(self.letters).split("\n")]
        found += [e.ids for e in self.model.encode_batch_fast(others, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        first, count = np.empty_like(lengths), np.empty_like(lengths)
        first[order], count[order] = np.cumsum(lengths) - lengths, lengths
        return np.fromiter(chain.from_iterable(found), self.kind, lengths.sum()), first, count

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        data, bounds = text_bytes(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
        starts = unit_starts(data, bounds)
        edges = np.append(starts, len(data)).astype(np.int32)
        units = pa.StringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(data))
        numbers = self._numbers(units)
        counts = self.count[numbers]
        found = self.ids[members(self.first[numbers], counts)].tobytes()
        ends = np.append(0, np.cumsum(counts))
        edges = (ends[np.searchsorted(starts, bounds)] * self.ids.itemsize).tolist()
        if self.known.nbytes > KNOWN_BYTES:
            used = np.bincount(numbers, minlength=len(self.known)) > 0
            self._keep(np.flatnonzero(used & (pc.binary_length(self.known).to_numpy() <= UNIT_BYTES)))
        return [found[a:b] for a, b in zip(edges, edges[1:])]

    def _numbers(self, units: pa.Array) -> np.ndarray:
        """The place of every unit among the known ones, which new ones join."""
        # Known units come first, so they keep their places.
        joined = pa.concat_arrays([self.known, units]).dictionary_encode()
        ids, first, count = self._unit_ids(joined.dictionary[len(self.known) :])
        numbers = joined.indices.to_numpy()[len(self.known) :]
        self.first = np.append(self.first, first + len(self.ids))
        self.count, self.ids = np.append(self.count, count), np.append(self.ids, ids)
        self.known = joined.dictionary
        return numbers

    def _keep(self, places: np.ndarray) -> None:
        self.known, count = self.known.take(pa.array(places)), self.count[places]
        self.ids = self.ids[members(self.first[places], count)]
        self.first, self.count = np.cumsum(count) - count, count


@functools.lru_cache(maxsize=1)
def _encoder(path: str, kind: str) -> Encoder:
    """One for each Python worker."""
    return Encoder(path, kind)


def id_kind(path: str, end_id: int) -> str:
    """The shortest unsigned number that holds every id."""
    return "<u2" if max(tokenizer(path).get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"


def encoded(batches: Iterator[pa.RecordBatch], tokenizer_path: str, end_id: int, kind: str = "<u4") -> Iterator[tuple[pa.Array, list[bytes]]]:
    """``doc_id`` and the packed ids, with the end id, of rows in a task that
    have ``doc_id`` and ``text``."""
    encoder, end = _encoder(tokenizer_path, kind), np.array([end_id], kind).tobytes()
    for batch in sliced(batches, "text", TEXT_BYTES):
        yield batch["doc_id"], [ids + end for ids in encoder.encode(batch["text"])]


def tokenized(rows: DataFrame, tokenizer_path: str, end_id: int, kind: str = "<u4") -> DataFrame:
    """``doc_id`` and ``ids`` (packed as ``kind``, with the end id) of rows
    that have ``doc_id`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, ids in encoded(batches, tokenizer_path, end_id, kind):
            yield pa.record_batch([docs, pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return rows.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, ids binary")


def _counts(kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in sliced(batches, "ids", BATCH_BYTES):
            data, _ = text_bytes(batch["ids"])
            found = np.bincount(np.frombuffer(data.tobytes(), kind), minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    return run


def _coded(frequencies: np.ndarray, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        waiting: list[tuple[int, np.ndarray]] = []
        block = first = size = 0

        def coded(part: int) -> pa.RecordBatch:
            lengths = [len(ids) for _, ids in waiting]
            b = coder.encode(np.concatenate([ids for _, ids in waiting]))
            row = [part, block, first, [d for d, _ in waiting], lengths, b.size, b.lanes, b.words, b.states, b.places, b.checks]
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int32(), *[pa.binary()] * 4]
            return pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds)], [c.split()[0] for c in _BLOCKS.split(", ")])

        part = 0
        for batch in batches:
            for doc, number, ids in zip(batch["doc_id"].to_pylist(), batch["part"].to_pylist(), batch["ids"]):
                part = number
                waiting.append((doc, np.frombuffer(ids.as_py(), kind)))
                size += len(waiting[-1][1])
                if size >= BLOCK:
                    yield coded(part)
                    block, first, size, waiting = block + 1, first + size, 0, []
        if waiting:
            yield coded(part)

    return run


def write(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, text: str = "text", doc_id: str = "doc_id") -> None:
    """Write the store to the new folder ``path``."""
    kind = id_kind(tokenizer_path, end_id)
    ids = staged(tokenized(docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text")), tokenizer_path, end_id, kind), "tokens")
    counts = ids.select("ids").mapInArrow(_counts(kind), "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    if not len(counts):
        frequencies = scaled(np.ones(1))
    else:
        frequencies = scaled(np.bincount(counts["id"], counts["n"]))
    spark = docs.sparkSession
    spark.createDataFrame([(frequencies.astype("<u4").tobytes(),)], "frequencies binary").coalesce(1).write.parquet(f"{path}/frequencies")
    files = max(1, int(4 * counts["n"].sum()) // FILE_BYTES, spark.sparkContext.defaultParallelism)
    ordered = ids.repartitionByRange(files, "doc_id", F.xxhash64("ids")).sortWithinPartitions("doc_id", F.xxhash64("ids"))
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(_coded(frequencies, kind), _BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def _decoded(frequencies: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(np.frombuffer(frequencies, "<u4"))
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda name: batch[name][row].as_py()
                ids = coder.decode(Block(*(get(c) for c in ("size", "lanes", "words", "states", "places", "checks")))).astype("<u4")
                ends = np.cumsum(get("lengths"))
                starts = np.concatenate([[0], ends[:-1]])
                runs = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.record_batch([pa.array(get("doc_ids"), pa.int64()), pa.array(starts + get("start")), pa.array(runs, pa.binary())], ["doc_id", "start", "ids"])

    return run


def read(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids``
    (little-endian unsigned 32-bit) of every document."""
    blocks = spark.read.parquet(f"{path}/blocks")
    frequencies = bytes(spark.read.parquet(f"{path}/frequencies").first()["frequencies"])
    # One row for each file: a running total over them is small.
    parts = blocks.groupBy("part").agg(F.sum("size").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = blocks.join(F.broadcast(before), "part").withColumn("start", F.col("first") + F.col("before")).drop("part", "block", "first", "before")
    return placed.mapInArrow(_decoded(frequencies), "doc_id bigint, start bigint, ids binary")
