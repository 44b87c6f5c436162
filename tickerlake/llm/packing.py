"""Pack tokenized documents into as few fixed-length sequences as possible.

Longer documents are cut; every piece is then an item of 1 to ``capacity``
tokens, and only the number of items of each length matters for the packing:
a table of at most ``capacity`` rows, however large the corpus. On it

1. *Reduction* (Martello and Toth): for the longest item left, a set of one to
   three items is fixed for good where it dominates every other set that could
   share the item's sequence, so an optimal packing with it exists;
2. *Best fit*: the rest goes, longest first, to the fullest sequence with room.

Both work on runs of equal sequences. Each run is a rule ("items 500 to 900 of
length 17 go three by three into sequences 40 and on"), and every piece finds
its own place from its number among the pieces of its length.

A null or empty text has its end id only. Rows that share an id are packed
each for itself. An empty table gives no sequence.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.tables import staged
from tickerlake.llm.token_store import encoded

CAPACITY = 4096


class Plan:
    """Rules that place items, by length: ``(length, first item, first
    sequence, items in each sequence, offset)``."""

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY):
        self.capacity = capacity
        self.left = {length: n for length, n in counts.items() if n}
        self.used = dict.fromkeys(self.left, 0)
        self.rules: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.fixed = 0
        self._reduce()
        self.fixed = self.sequences
        self._best_fit()

    def _place(self, length: int, first: int, sequences: int, each: int, offset: int) -> None:
        """``each`` items of a length go into each of some sequences."""
        self.rules.append((length, self.used[length], first, each, offset))
        self.used[length] += sequences * each
        self.left[length] -= sequences * each

    def _dominating(self, longest: int, lengths: list[int]) -> tuple[int, ...] | None:
        """The partners of the longest item in a set that dominates all others.

        ``lengths`` are those left, ascending. Any length counts as available
        more than once, which only makes the conditions stricter."""
        room = self.capacity - longest
        shortest = lengths[0]
        if shortest > room:
            return ()
        fits = lambda limit: lengths[bisect_left(lengths, limit + 1) - 1] if lengths[0] <= limit else 0
        best = fits(room)
        if best == longest and self.left[best] < 2:
            return None
        if best == room or 2 * shortest > room:
            return (best,)
        if 3 * shortest <= room:
            return None
        # Two partners at most. A pair (x, y) with x >= y is dominated by one
        # item as long as both, or by a pair with a longer x and a longer y.
        if max(x + fits(room - x) for x in lengths[: bisect_left(lengths, room - shortest + 1)]) <= best:
            return (best,)
        second = fits(room - best)
        if second and fits(room // 2) <= second:
            wanted = [longest, best, second]
            return (best, second) if all(self.left[x] >= wanted.count(x) for x in wanted) else None
        return None

    def _reduce(self) -> None:
        lengths = sorted(self.left)
        for longest in lengths[::-1]:
            while self.left[longest]:
                partners = self._dominating(longest, lengths)
                if partners is None:
                    break
                chosen = [longest, *partners]
                times = min(self.left[x] // chosen.count(x) for x in chosen)
                if not times:
                    break
                offset = 0
                for length in chosen:
                    # Equal lengths in one sequence take turns by runs of items.
                    self._place(length, self.sequences, times, 1, offset)
                    offset += length
                self.sequences += times
                lengths = [x for x in lengths if self.left[x]]

    def _best_fit(self) -> None:
        rooms: list[int] = []  # ascending, those that some sequence has
        runs: dict[int, list[tuple[int, int]]] = {}  # by room: first sequence, number of sequences

        def put(room: int, first: int, n: int) -> None:
            if room and n:
                if room not in runs:
                    insort(rooms, room)
                    runs[room] = []
                runs[room].append((first, n))

        for length in sorted(self.left, reverse=True):
            while self.left[length]:
                at = bisect_left(rooms, length)
                if at < len(rooms):
                    room = rooms[at]
                    first, n = runs[room].pop()
                    if not runs[room]:
                        del runs[room], rooms[at]
                else:
                    room, first = self.capacity, self.sequences
                    n = -(-self.left[length] // (room // length))
                    self.sequences += n
                each = room // length
                whole = min(n, self.left[length] // each)
                if whole:
                    self._place(length, first, whole, each, self.capacity - room)
                    put(room - each * length, first, whole)
                rest = min(self.left[length], each - 1) if whole < n else 0
                if rest:
                    self._place(length, first + whole, 1, rest, self.capacity - room)
                    put(room - rest * length, first + whole, 1)
                put(room, first + whole + bool(rest), n - whole - bool(rest))

    def places(self, lengths: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of items, given their length and their number
        (from 0) among the items of that length."""
        rules = np.array(sorted(self.rules), np.int64).reshape(-1, 5)
        keys = (rules[:, 0] << 48) | rules[:, 1]
        rule = rules[np.searchsorted(keys, (lengths << 48) | numbers, side="right") - 1]
        inside = numbers - rule[:, 1]
        return rule[:, 2] + inside // rule[:, 3], rule[:, 4] + inside % rule[:, 3] * lengths


def _pieces(tokenizer_path: str, end_id: int, capacity: int, payload: bool):
    """Encode and cut in one pass: a second one would keep another Python worker
    busy for each task."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * payload]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, found in encoded(batches, tokenizer_path, end_id):
            out: list[tuple] = []
            for doc, data in zip(docs.to_pylist(), found):
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    ids = data[at : at + 4 * capacity]
                    out.append((doc, piece, at // 4, len(ids) // 4, zlib.crc32(ids), *[ids] * payload))
            if out:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * payload]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return run


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY, text: str = "text", doc_id: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """One row for each piece: ``doc_id, piece, start, length, ids_crc32``,
    its ``ids`` if wanted, ``sequence_id`` and ``offset``."""
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids
    # Pieces are numbered inside small groups first, so that one frequent
    # length does not end up in one task.
    pieces = staged(rows.mapInArrow(_pieces(tokenizer_path, end_id, capacity, with_ids), schema).withColumn("task", F.spark_partition_id()), "pieces")
    groups = staged(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in groups.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = Plan(counts, capacity)
    before = groups.select("length", "task", (F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    order = Window.partitionBy("length", "task").orderBy("doc_id", "piece", "ids_crc32")
    numbered = pieces.withColumn("number", F.row_number().over(order) - 1).join(before, ["length", "task"])
    numbered = numbered.select(*(c.split()[0] for c in schema.split(", ")), (F.col("number") + F.col("before")).alias("number"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sequence, offset = plan.places(batch["length"].to_numpy(), batch["number"].to_numpy())
                own = batch.schema.names[:-1]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in own), pa.array(sequence), pa.array(offset)], names=[*own, "sequence_id", "offset"])

    return numbered.mapInArrow(run, schema + ", sequence_id bigint, offset bigint")
