"""Byte-level BPE encoding and decoding in numpy.

A text is cut by a split pattern; every different piece is encoded once. Pieces
that are no token of their own are put in padded matrices, one for each range
of lengths. In each round every row merges its leftmost pair of lowest rank,
found through a hash table of pairs, and closes the gap; rows without a
mergeable pair leave. Pieces longer than ``LONGEST`` bytes would make rows of
which most rounds touch little: they merge in the same order from a heap.

A null text is an empty one and has no ids. Repeated rows give equal results.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.meeting import mix
from tickerlake.llm.tables import sliced

#: Words, contractions, numbers, symbols and white space; most may start with a
#: space. Frequent alternatives come first where no text fits two of them.
SPLIT = r""" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
LONGEST = 256
BATCH_BYTES = 4 << 20
#: Different pieces a task remembers before it starts anew.
REMEMBERED = 1 << 19
_NONE = np.int32(2**31 - 1)


class PairTable:
    """The rank of every pair of tokens that forms a token, in an open hash
    table that is searched for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            (left << 32) | right: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        }
        self.mask = np.uint64((1 << max(4, (4 * len(pairs)).bit_length())) - 1)
        self.keys = np.full(int(self.mask) + 1, 2**64 - 1, np.uint64)
        self.ranks = np.full(int(self.mask) + 1, _NONE, np.int32)
        keys, values = np.fromiter(pairs.keys(), np.uint64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = (mix(keys) & self.mask).astype(np.int64)
        while len(keys):
            free = self.ranks[slots] == _NONE
            self.keys[slots[free]], self.ranks[slots[free]] = keys[free], values[free]
            left = self.keys[slots] != keys
            keys, values, slots = keys[left], values[left], (slots[left] + 1) & int(self.mask)
        # A slot written twice keeps one key with one rank, since both arrays
        # take the last writer.

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of the pairs; ``_NONE`` for those that form no token. A
        negative id is padding."""
        found = np.full(left.shape, _NONE, np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        keys = (left.ravel()[open_].astype(np.uint64) << np.uint64(32)) | right.ravel()[open_].astype(np.uint64)
        slots = (mix(keys) & self.mask).astype(np.int64)
        flat = found.ravel()
        while len(open_):
            ranks, held = self.ranks[slots], self.keys[slots]
            hit = held == keys
            flat[open_[hit]] = ranks[hit]
            more = ~hit & (ranks != _NONE)
            open_, keys, slots = open_[more], keys[more], (slots[more] + 1) & int(self.mask)
        return flat.reshape(left.shape)


class Numbers(dict):
    """Numbers its keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Vocabulary:
    """Encodes and decodes with the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.pairs = PairTable(ranks)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._forget()

    def _forget(self) -> None:
        self.numbers = Numbers()
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def merge_rows(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of pieces of similar length, all merged in step."""
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        ids = np.full((len(pieces), width + 1), -1, np.int32)
        ids[np.arange(width + 1) < lengths[:, None]] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        rows = np.arange(len(pieces))
        result: list[np.ndarray] = [ids[0, :0]] * len(pieces)
        while len(rows):
            at = ranks.argmin(1)
            here = np.arange(len(rows))
            best = ranks[here, at]
            done = best == _NONE
            if done.any():
                for row, line in zip(rows[done], ids[done]):
                    result[row] = line[line >= 0]
                rows, ids, ranks, at, best = (x[~done] for x in (rows, ids, ranks, at, best))
                here = np.arange(len(rows))
                if not len(rows):
                    break
            columns = np.arange(ids.shape[1] - 1)
            ids[here, at] = best
            # Everything behind the merged pair moves one place to the left.
            ids[:, :-1] = np.where(columns > at[:, None], ids[:, 1:], ids[:, :-1])
            ids[:, -1] = -1
            ranks[:, :-1] = np.where(columns[:-1] > at[:, None], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = _NONE
            ranks[here, at] = self.pairs.find(best, ids[here, at + 1])
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self.pairs.find(ids[before, at[before] - 1], best[before])
        return result

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The ids of one long piece, by a heap of its pairs."""
        ids = self.bytes[np.frombuffer(piece, np.uint8)]
        first = self.pairs.find(ids[:-1], ids[1:])
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        parts: list[bytes] = [piece[i : i + 1] for i in range(len(piece))]
        rank_at = first.tolist() + [int(_NONE)]
        heap = [(r, i) for i, r in enumerate(rank_at) if r != _NONE]
        heapq.heapify(heap)

        def renew(i: int) -> None:
            j = after[i]
            rank_at[i] = self.ranks.get(parts[i] + parts[j], int(_NONE)) if j < len(parts) else int(_NONE)
            if rank_at[i] != _NONE:
                heapq.heappush(heap, (rank_at[i], i))

        while heap:
            rank, i = heapq.heappop(heap)
            if rank_at[i] != rank:
                continue
            j = after[i]
            parts[i] += parts[j]
            parts[j], rank_at[j] = b"", int(_NONE)
            after[i] = after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            renew(i)
            if before[i] >= 0:
                renew(before[i])
        return np.array([self.ranks[p] for p in parts if p], np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> list[np.ndarray]:
        result: list[np.ndarray] = [self.bytes[:0]] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (whole := self.ranks.get(piece)) is not None:
                result[i] = np.array([whole], np.int32)
            elif len(piece) > LONGEST:
                result[i] = self.merge_long(piece)
            else:
                buckets.setdefault((len(piece) - 1).bit_length(), []).append(i)
        for size, members in buckets.items():
            rows = max(1, (1 << 19) >> size)
            for start in range(0, len(members), rows):
                part = members[start : start + rows]
                for i, ids in zip(part, self.merge_rows([pieces[i] for i in part])):
                    result[i] = ids
        return result

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.numbers) > REMEMBERED:
            self._forget()
        known = len(self.numbers)
        split = []
        for text in texts:
            pieces = self.pattern.findall(text)
            split.append(np.fromiter(map(self.numbers.__getitem__, pieces), np.int64, len(pieces)))
        if len(self.numbers) > known:
            found = self.encode_pieces([p.encode() for p in itertools.islice(self.numbers, known, None)])
            self.ids = np.concatenate([self.ids, *found])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum([len(x) for x in found])])
        result = []
        for numbers in split:
            starts, counts = self.bounds[numbers], self.bounds[numbers + 1] - self.bounds[numbers]
            ends = np.cumsum(counts)
            places = np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)
            result.append(self.ids[places])
        return result

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@functools.lru_cache(maxsize=1)
def vocabulary(path: str, pattern: str = SPLIT) -> Vocabulary:
    """Built once for each Python worker."""
    return Vocabulary(read_ranks(path), pattern)


def encode(docs: DataFrame, ranks_path: str, text: str = "text", pattern: str = SPLIT) -> DataFrame:
    """``original`` (a struct of the row's other columns), ``ids``
    (little-endian unsigned 32-bit) and ``decoded`` (the bytes the ids stand for) of every row.

    ``ranks_path`` is read on the executors, from a folder every one has."""
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns if c != text)).alias("original"), F.coalesce(docs[text], F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks_path, pattern)
        for batch in sliced(batches, "text", BATCH_BYTES):
            ids = words.encode(batch["text"].to_pylist())
            packed = pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["original"], packed, pa.array(map(words.decode, ids), pa.binary())], names=["original", "ids", "decoded"])

    schema = T.StructType([rows.schema["original"], T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())])
    return rows.mapInArrow(run, schema)
