"""Alignment of two tokenizers over the same texts.

A byte-level BPE vocabulary (a) and a sentence-piece model (b) cut the same
bytes, a space and the text, into tokens. Each side's cumulative token ends are
the keys of a dictionary to token indexes. The keys that both have, in order,
slice both id lists into groups, and every a token of a group is linked with
every b token of it. Over the whole corpus, a pair of ids counts the documents
that hold it linked, which tells how the vocabularies translate.

Texts are worked on in chunks. A chunk lists its different pairs once; only
these meet the corpus-wide counts, and what comes back is put to the chunk's
documents, so no pair travels once for each document.

A text that is null or empty, or that a tokenizer doesn't give back byte for
byte, has no tokens: its numbers are 0 and ``groups`` is empty. Rows that share
an id count as documents of their own. Very long texts make chunks of their
own. Other columns pass through under ``original``, whatever their names. An
empty table gives no rows.
"""

from __future__ import annotations

import functools
import json
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.tables import sliced, staged

#: How the byte-level vocabulary cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES, BATCH_BYTES = 2 << 20, 1 << 19
#: Bits of an id in a pair's code.
_BITS = 20
_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]


def _byte_letters() -> dict[str, int]:
    """The printable letters that byte-level vocabularies write bytes in."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Aligner:
    """Both tokenizers, the bytes of their tokens and their groups in texts."""

    def __init__(self, byte_path: str, piece_path: str):
        import sentencepiece
        import tiktoken

        with open(byte_path, encoding="utf-8") as file:
            saved = json.load(file)
        special = {t["content"] for t in saved["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in t): i for t, i in saved["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            a_bytes[i] = token
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (a_bytes, self.b_bytes))
        # Every id as text with what may follow it: a comma, or the end of its side.
        self.names = [f"{i}{end}" for i in range(len(a_bytes)) for end in ",|"] + [f"{i}{end}" for i in range(len(self.b_bytes)) for end in ",;"]

    def _piece(self, i: int) -> bytes:
        if self.b.is_byte(i):
            return bytes([int(self.b.id_to_piece(i)[3:5], 16)])
        return self.b.id_to_piece(i).replace("▁", " ").encode()

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """For each text both id lists and where each group ends in them."""
        none = np.zeros(0, np.int64)
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            data = f" {text}".encode()
            if not text or b"".join(map(self.b_bytes.__getitem__, b)) != data:
                yield none, none, none, none
                continue
            a = np.array(self.a.encode_ordinary(f" {text}"), np.int64)
            b = np.array(b, np.int64)
            a_ends, b_ends = (dict(zip(np.cumsum(sizes[ids]).tolist(), range(1, len(ids) + 1))) for sizes, ids in ((self.a_sizes, a), (self.b_sizes, b)))
            common = sorted(a_ends.keys() & b_ends.keys())
            cuts = (np.fromiter(map(ends.__getitem__, common), np.int64, len(common)) for ends in (a_ends, b_ends))
            yield a, b, *cuts

    def written(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> str:
        """The groups as ``a1,a2|b1;a3|b2,b3``."""
        places = np.zeros(len(a) + len(b), np.int64)
        a_group, b_group = np.searchsorted(a_cuts, np.arange(len(a)), "right"), np.searchsorted(b_cuts, np.arange(len(b)), "right")
        a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_last[a_cuts - 1] = b_last[b_cuts - 1] = 1
        places[np.arange(len(a)) + np.concatenate([[0], b_cuts])[a_group]] = 2 * a + a_last
        places[np.arange(len(b)) + a_cuts[b_group]] = 2 * (len(self.a_sizes) + b) + b_last
        return "".join(map(self.names.__getitem__, places.tolist()))[:-1]


@functools.lru_cache(maxsize=1)
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    """Built once for each Python worker."""
    return Aligner(byte_path, piece_path)


def _links(found: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The linked pairs of each text: its index, the pair's code and how many
    links it has, ordered by text and code."""
    sizes = np.array([len(cuts) for *_, cuts in found])
    text = np.repeat(np.arange(len(found)), sizes)
    before = np.cumsum(sizes) - sizes

    def once(ids: int, cuts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different ids of each group and how often it has them."""
        groups = [start + np.searchsorted(f[cuts], np.arange(len(f[ids])), "right") for start, f in zip(before, found)]
        keys, n = np.unique((np.concatenate(groups) << _BITS) | np.concatenate([f[ids] for f in found]), return_counts=True)
        return keys >> _BITS, keys & ((1 << _BITS) - 1), n

    a_group, a, a_n = once(0, 2)
    b_group, b, b_n = once(1, 3)
    first, last = np.searchsorted(b_group, a_group), np.searchsorted(b_group, a_group, "right")
    width = last - first
    left = np.repeat(np.arange(len(a)), width)
    right = np.arange(len(left)) + np.repeat(first - (np.cumsum(width) - width), width)
    codes = (text[a_group[left]] << (2 * _BITS)) | (a[left] << _BITS) | b[right]
    order = np.argsort(codes, kind="stable")
    codes, n = codes[order], (a_n[left] * b_n[right])[order]
    new = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[: len(codes)])
    n = np.add.reduceat(n, new) if len(new) else n
    return codes[new] >> (2 * _BITS), codes[new] & ((1 << (2 * _BITS)) - 1), n


def _packed(values: np.ndarray) -> bytes:
    """Numbers byte plane by byte plane: those of small ones compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


_PAIRS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int32())]))


def _chunk(rows: list, found: list[tuple], groups: list[pa.Array]) -> pa.RecordBatch:
    """The rows of one chunk. The first also lists the chunk's pairs; each has
    its own as places in that list, as steps, and how many links they have."""
    text, codes, n = _links(found)
    pairs, place, docs = np.unique(codes, return_inverse=True, return_counts=True)
    edges = np.searchsorted(text, np.arange(len(found) + 1))
    places = [_packed(np.diff(place[i:j], prepend=0)) for i, j in zip(edges, edges[1:])]
    links = [_packed(n[i:j]) for i, j in zip(edges, edges[1:])]
    listed = pa.StructArray.from_arrays(
        [pa.array(x, pa.int32()) for x in (pairs >> _BITS, pairs & ((1 << _BITS) - 1), docs)], ["a", "b", "docs"]
    )
    offsets = pa.array([0, *[len(pairs)] * len(found)], pa.int32())
    totals = np.concatenate([[0], np.cumsum(n)])[edges]
    measures = [[len(a) for a, *_ in found], [len(b) for _, b, *_ in found], [len(c) for *_, c in found], np.diff(totals)]
    return pa.record_batch(
        [pa.concat_arrays(rows), pa.concat_arrays(groups), *(pa.array(m, pa.int64()) for m in measures),
         pa.array([uuid.uuid4().bytes] * len(found), pa.binary()), pa.array(places, pa.binary()), pa.array(links, pa.binary()),
         pa.ListArray.from_arrays(offsets, listed, type=_PAIRS)],
        ["original", "groups", *_MEASURES, "chunk", "places", "links", "pairs"],
    )


def _aligned(byte_path: str, piece_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_path, piece_path)
        rows, found, groups, size = [], [], [], 0
        for batch in sliced(batches, "text", BATCH_BYTES):
            new = list(aligner.align(batch["text"].to_pylist()))
            rows.append(batch["original"])
            found += new
            groups.append(pa.array([aligner.written(*f) if len(f[0]) else "" for f in new], pa.string()))
            size += batch["text"].nbytes
            if size >= CHUNK_BYTES:
                yield _chunk(rows, found, groups)
                rows, found, groups, size = [], [], [], 0
        if found:
            yield _chunk(rows, found, groups)

    return run


def _put_back(left: pa.Table, right: pa.Table) -> pa.Table:
    """Give the counts of a chunk's pairs (``right``) to its texts."""
    order = np.argsort(right["place"].to_numpy())
    counts, best = right["docs"].to_numpy()[order], right["best"].to_numpy()[order]
    n_best, sums = [], []
    for places, links in zip(left["places"].to_pylist(), left["links"].to_pylist()):
        at, n = np.cumsum(_unpacked(places)), _unpacked(links)
        n_best.append(int(n[best[at]].sum()))
        sums.append(int((n * counts[at]).sum()))
    kept = left.select(["original", "groups", *_MEASURES])
    return kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))


def align(
    docs: DataFrame, byte_path: str, piece_path: str, text: str = "text", groups: Callable[[Column], Column] = lambda written: written
) -> DataFrame:
    """``original`` (a struct of the row's other columns), ``groups``, the
    numbers of tokens (``n_a``, ``n_b``), groups and links of every row, how many
    of its links are of an a id's most widespread pair (``n_best``) and the sum of
    its links' pair counts (``count_sum``).

    ``groups`` is ``a1,a2|b1;a3|b2,b3``, some four times as long as the text. A
    function given as ``groups`` makes less of it (a digest, say) before it is
    stored. Both paths are read on the executors, from a folder every one has."""
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns if c != text)).alias("original"), F.coalesce(docs[text], F.lit("")).alias("text"))
    measured = ", ".join(f"{m} bigint" for m in _MEASURES)
    made = f"groups string, {measured}, chunk binary, places binary, links binary, pairs array<struct<a: int, b: int, docs: int>>"
    schema = T.StructType([rows.schema["original"], *T.StructType.fromDDL(made)])
    found = staged(rows.mapInArrow(_aligned(byte_path, piece_path), schema).withColumn("groups", groups(F.col("groups"))), "alignment")

    listed = found.where(F.size("pairs") > 0).select(F.col("chunk").alias("listing"), F.posexplode("pairs").alias("place", "pair"))
    counts = staged(listed.groupBy("pair.a", "pair.b").agg(F.sum("pair.docs").alias("docs")), "pair-counts")
    # One row for each id of a vocabulary, however large the corpus.
    most = F.broadcast(counts.groupBy("a").agg(F.max("docs").alias("most")))
    rated = counts.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best"))
    known = listed.select("listing", "place", "pair.a", "pair.b").join(rated, ["a", "b"]).select("listing", "place", "docs", "best")

    result = T.StructType([rows.schema["original"], *T.StructType.fromDDL(f"groups string, {measured}, n_best bigint, count_sum bigint")])
    return found.drop("pairs").groupBy("chunk").cogroup(known.groupBy("listing")).applyInArrow(_put_back, result)
