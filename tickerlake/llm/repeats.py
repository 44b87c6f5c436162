"""Remove passages that repeat across a corpus.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier
in the corpus (in a document with a smaller id, or earlier in the same one).
Strings never cross documents and are judged on the input.

1. *Copies.* Of documents with equal texts all but the first go whole, so only
   one of them is searched.
2. *Windows.* Of every ``LENGTH`` bytes of a text the piece with the smallest
   hash is its anchor, and the window around an anchor holds every string that
   has it. Equal strings have equal anchors, so only windows with one anchor
   can share a string. They meet as hashes. Of equal windows all but the first
   go whole; however many copies a passage has, one of them is searched.
3. *Shards.* Different windows with one anchor are sent to one shard. Each
   shard builds suffix arrays over its passages, at most ``ARRAY_BYTES`` each.
   Neighbouring suffixes with a common prefix of ``LENGTH`` bytes repeat;
   strings of one array are looked up in the earlier ones by binary search.
   An anchor with more than ``CROWD`` different windows has no shard of its
   own: there, windows meet by the longer pieces that their strings share.

Null texts count as empty. Rows that repeat an id and its text are one
document and get the same result; different texts under one id are ordered by
a hash. Equal texts are told by a 64-bit hash.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.llm.meeting import from_planes, mix, planes, shortened
from tickerlake.llm.suffixes import common_prefixes, found_in, suffix_array
from tickerlake.llm.tables import sliced, staged, text_bytes

LENGTH, PIECE = 100, 32
#: Text in one suffix array, and text of the corpus for each shard.
ARRAY_BYTES, SHARD_BYTES = 4 << 20, 4 << 20
BATCH_BYTES = 2 << 20
#: Different windows of an anchor that may meet where those of other anchors
#: do, and those that may meet in one place at all.
FEW, CROWD = 64, 2048
#: Bytes of a window before its anchor's start, and after it.
BEFORE, AFTER = LENGTH - PIECE, LENGTH


def _slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return best(values[:-rest], values[rest:]) if rest else values


def anchors(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each anchor in ``flat`` its text, its position in the text, its hash
    and the hash of its window. Texts shorter than ``LENGTH`` have none."""
    n = len(flat)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    words = np.ndarray(n - 7, "<u8", np.ascontiguousarray(flat), strides=(1,)).astype(np.uint64)
    halves = mix(words[:-8] * np.uint64(0x9E3779B97F4A7C15) + words[8:])
    hashes = mix(halves[:-16] * np.uint64(0xD6E8FEB86659FD93) + halves[16:])  # of PIECE bytes
    width = LENGTH - PIECE + 1
    least = _slide(hashes, width, np.minimum)  # one for each string of LENGTH bytes
    for end in bounds[1:-1]:  # strings that would cross into the next text
        least[max(0, end - LENGTH + 1) : end] = 0
    edge = np.zeros(width - 1, np.uint64)
    highest = _slide(np.concatenate([edge, least, edge]), width, np.maximum)
    at = np.flatnonzero((highest == hashes) & (highest > 0))
    text = np.searchsorted(bounds, at, side="right") - 1
    start, end = np.maximum(at - BEFORE, bounds[text]), np.minimum(at + AFTER, bounds[text + 1])
    window = (end - start).astype(np.uint64)
    for step in range(0, BEFORE + AFTER, PIECE):  # pieces that cover the window
        window = mix(window * np.uint64(0x9E3779B97F4A7C15) + hashes[np.minimum(start + step, end - PIECE)])
    return text, at - bounds[text], shortened(hashes[at]), shortened(window)


#: One task's anchors in one bucket of the anchors' hashes: columns of numbers,
#: where ``text`` counts in the lists ``keys`` and ``docs``.
WINDOWS = ["anchor", "window", "at", "text", "keys", "docs"]


def _windows(buckets: int):
    width = np.uint64(2**64 // buckets + 1)
    schema = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in WINDOWS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", BATCH_BYTES):
            # Of equal texts the one with the smallest id speaks for all.
            keys, docs = batch["key"].to_numpy(), batch["doc_id"].to_numpy()
            order = np.lexsort((docs, keys))
            first = np.concatenate([[True], np.diff(keys[order]) != 0])
            chosen = np.sort(order[first])
            keys, docs = keys[chosen], docs[chosen]
            text, at, anchor, window = anchors(*text_bytes(batch["text"].take(pa.array(chosen))))
            order = np.argsort(anchor)
            text, at, anchor, window = text[order], at[order], anchor[order], window[order]
            edges = np.searchsorted(anchor, np.arange(1, buckets, dtype=np.uint64) * width)
            edges = np.concatenate([[0], edges, [len(anchor)]])
            out = []
            for bucket in np.flatnonzero(np.diff(edges)):
                mine = slice(edges[bucket], edges[bucket + 1])
                used, number = np.unique(text[mine], return_inverse=True)
                out.append((bucket, *map(planes, (anchor[mine], window[mine], at[mine], number, keys[used], docs[used]))))
            if out:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema)

    return run


#: For a text, runs that repeat as parts of whole windows, and the anchors
#: whose windows are to be compared, with the place where they meet (0: crowded).
MET = "key bigint, starts array<bigint>, ends array<bigint>, at array<bigint>, places array<bigint>"


def _met(bucket: pa.Table) -> pa.Table:
    columns: list[list[np.ndarray]] = [[] for _ in range(5)]
    for row in zip(*(bucket[c].to_pylist() for c in WINDOWS)):
        anchor, window, at, text, keys, docs = map(from_planes, row)
        text = text.astype(np.int64)
        for column, found in zip(columns, (anchor, window, at.astype(np.int64), keys.view(np.int64)[text], docs.view(np.int64)[text])):
            column.append(found)
    anchor, window, at, key, doc = map(np.concatenate, columns)
    order = np.argsort(anchor)
    ordered = anchor[order]
    alone = np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])
    order = order[~(alone[1:] & alone[:-1])]
    order = order[np.lexsort((at[order], key[order], doc[order], window[order], anchor[order]))]
    anchor, window, at, key = anchor[order], window[order], at[order], key[order]
    fresh = np.ones(len(key), bool)  # the first of equal windows
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1])
    first = np.maximum.accumulate(np.where(fresh, np.arange(len(key)), 0))
    # Copies of one text from several tasks hold the same window, not a repeat.
    again = (key != key[first]) | (at != at[first])
    anchor, wanted_key, wanted_at = anchor[fresh], key[fresh], at[fresh]
    heads = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])[: len(anchor)])
    different = np.diff(np.append(heads, len(anchor)))
    # Few windows meet at their smallest key, so that neighbouring ones mostly
    # travel as one passage; more of them have a place for each anchor.
    place = np.minimum.reduceat(wanted_key, heads) if len(heads) else heads
    place = np.where(different > CROWD, 0, np.where(different > FEW, (anchor[heads] >> np.uint64(16)).astype(np.int64), place) | 1)
    compared = np.repeat(different > 1, different)
    place = np.repeat(place, different)[compared]
    wanted_key, wanted_at = wanted_key[compared], wanted_at[compared]

    gone, wanted = np.argsort(key[again], kind="stable"), np.argsort(wanted_key, kind="stable")
    gone_key, gone_at = key[again][gone], at[again][gone]
    wanted_key, wanted_at, place = wanted_key[wanted], wanted_at[wanted], place[wanted]
    keys = np.union1d(gone_key, wanted_key)
    edges = [np.searchsorted(x, keys, side) for x in (gone_key, wanted_key) for side in ("left", "right")]
    rows = [
        (k, *merged(np.maximum(gone_at[a:b] - BEFORE, 0), gone_at[a:b] + AFTER), wanted_at[c:d], place[c:d])
        for k, a, b, c, d in zip(keys.tolist(), *edges)
    ]
    numbers = pa.list_(pa.int64())
    kinds = {"key": pa.int64(), "starts": numbers, "ends": numbers, "at": numbers, "places": numbers}
    return pa.table({c: pa.array([r[i] for r in rows], kind) for i, (c, kind) in enumerate(kinds.items())})


PASSAGES = "shard int, doc_id bigint, key bigint, start bigint, passage binary"


def _crowded(text: bytes, at: int) -> set[int]:
    """Places for a window whose anchor is crowded. A string starts up to
    ``BEFORE`` bytes before the anchor; those that start within one quarter of
    that stretch share a longer piece, which names the place."""
    step = BEFORE // 4 + 1
    size = LENGTH - step + 1
    starts = [s for s in range(at, at - BEFORE - 1, -step) if s >= 0 and s + size <= len(text)]
    return {zlib.crc32(text[s : s + size]) for s in starts}


def _passages(shards: int):
    schema = pa.schema([("shard", pa.int32()), ("doc_id", pa.int64()), ("key", pa.int64()), ("start", pa.int64()), ("passage", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", BATCH_BYTES):
            out: list[tuple] = []
            for doc, key, text, met in zip(*(batch[c].to_pylist() for c in ("doc_id", "key", "text", "met"))):
                routes: dict[int, list[int]] = {}
                for part in met:
                    for at, place in zip(part["at"], part["places"]):
                        for target in {p % shards for p in ([place] if place else _crowded(text, at))}:
                            routes.setdefault(target, []).append(at)
                for target, found in routes.items():
                    found = np.array(found)
                    for s, e in zip(*merged(np.maximum(found - BEFORE, 0), np.minimum(found + AFTER, len(text)))):
                        out.append((target, doc, key, int(s), text[s:e]))
            if out:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema)

    return run


def repeated_strings(texts: list[bytes], owners: np.ndarray, starts: np.ndarray, array_bytes: int = ARRAY_BYTES) -> list[np.ndarray]:
    """For each text, the positions whose next ``LENGTH`` bytes start earlier.

    ``owners`` and ``starts`` say where a text lies in the corpus; texts come
    in corpus order. Two copies of one stretch are not repeats of each other.
    """
    lengths = np.array([len(t) for t in texts])
    result: list[np.ndarray] = []
    earlier: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    part = (np.cumsum(lengths) - 1) // array_bytes
    for chunk in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1):
        text = np.frombuffer(b"".join(texts[i] for i in chunk), np.uint8)
        ends = np.cumsum(lengths[chunk])
        begins = ends - lengths[chunk]
        owner = np.repeat(chunk, lengths[chunk])
        inside = np.arange(len(text)) - np.repeat(begins, lengths[chunk])
        whole = inside + LENGTH <= lengths[owner]
        source = (owners[owner].astype(np.uint64) << np.uint64(36)) | (starts[owner] + inside).astype(np.uint64)
        array = suffix_array(text)
        shared = common_prefixes(text, array, LENGTH) >= LENGTH
        group = np.cumsum(~shared) - 1
        first = np.full(group[-1] + 1, np.iinfo(np.uint64).max, np.uint64)
        valid = whole[array]
        np.minimum.at(first, group[valid], source[array[valid]])
        again = np.zeros(len(text), bool)
        again[array[valid]] = source[array[valid]] > first[group[valid]]
        for other, other_array, other_source in earlier:
            left = np.flatnonzero(whole & ~again)
            place = found_in(other, other_array, text, left, LENGTH)
            hit = place >= 0
            again[left[hit]] = source[left[hit]] > other_source[place[hit]]
        # Look-ups from later arrays land on a group's first place, which
        # therefore carries the group's earliest whole string.
        earlier.append((text, array, first[group]))
        result += [np.flatnonzero(again[b:e]) for b, e in zip(begins, ends)]
    return result


SPANS = "key bigint, starts array<bigint>, ends array<bigint>"


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs covered by ``[start, end)`` spans."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.flatnonzero(np.concatenate([[True], starts[1:] > ends[:-1]]))[: len(starts)]
    return starts[fresh], ends[np.append(fresh[1:], len(ends)) - 1] if len(starts) else ends


def _shard_spans(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by([("doc_id", "ascending"), ("key", "ascending"), ("start", "ascending")])
    docs, keys, starts = (shard[c].to_numpy() for c in ("doc_id", "key", "start"))
    owners = np.cumsum(np.concatenate([[0], (docs[1:] != docs[:-1]) | (keys[1:] != keys[:-1])]))
    found: dict[int, list[np.ndarray]] = {}
    for key, start, again in zip(keys.tolist(), starts, repeated_strings(shard["passage"].to_pylist(), owners, starts)):
        if len(again):
            found.setdefault(key, []).append(again + start)
    spans = [merged(s, s + LENGTH) for s in map(np.concatenate, found.values())]
    kind = pa.list_(pa.int64())
    return pa.table({"key": pa.array(found.keys(), pa.int64()), "starts": pa.array([s for s, _ in spans], kind), "ends": pa.array([e for _, e in spans], kind)})


def _widened(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs, with characters that an edge would cut in half."""
    flat = np.frombuffer(data + bytes(4), np.uint8)
    inside = lambda at: (flat[at] & 0xC0) == 0x80
    for _ in range(3):
        starts, ends = starts - inside(starts), ends + inside(ends)
    return merged(starts, ends)


def _removal(names: tuple[str, ...], columns: int, whole_characters: bool):
    """Append the result columns to the rows' own first ``columns``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", 8 * BATCH_BYTES):
            kept, runs = [], []
            for text, doc, first, spans in zip(*(batch[c].to_pylist() for c in ("text", "doc_id", "first_id", "spans"))):
                data = text or b""
                if doc != first and len(data) >= LENGTH:
                    starts, ends = np.array([0]), np.array([len(data)])
                elif spans:
                    starts, ends = merged(*(np.concatenate([np.asarray(s[side], np.int64) for s in spans]) for side in ("starts", "ends")))
                    ends = np.minimum(ends, len(data))
                else:
                    starts = ends = np.zeros(0, np.int64)
                if whole_characters:
                    starts, ends = _widened(data, starts, ends)
                edges = [0, *np.stack([starts, ends], 1).ravel().tolist(), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                runs.append([{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())])
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            own = [batch.column(i) for i in range(columns)]
            yield pa.RecordBatch.from_arrays([*own, pa.array(kept, pa.binary()), pa.array(runs, span)], names=list(names))

    return run


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", whole_characters: bool = False) -> DataFrame:
    """``original`` (a struct of the row's other columns), ``kept`` (the bytes
    that stay) and ``removed`` (the maximal runs taken out) for every row.

    With ``whole_characters``, characters that a run covers in part go too."""
    spark = docs.sparkSession
    value = F.coalesce(docs[text], F.lit("")).cast("binary")
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns if c != text)).alias("original"),
        # Rows without an id come first, as one document.
        F.coalesce(docs[doc_id].cast("long"), F.lit(-(2**63))).alias("doc_id"), value.alias("text"), F.xxhash64(value).alias("key"),
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = docs.agg(F.sum(F.octet_length(docs[text]))).first()[0] or 0
    shards = max(1, total // SHARD_BYTES)
    buckets = 4 * max(partitions, total // (256 << 20))

    firsts = rows.groupBy("key").agg(F.min("doc_id").alias("first_id"))
    windows = rows.select("doc_id", "key", "text").mapInArrow(_windows(buckets), "bucket int, " + ", ".join(f"{c} binary" for c in WINDOWS))
    met = staged(windows.groupBy("bucket").applyInArrow(_met, MET), "windows")
    wanted = met.where(F.size("at") > 0).groupBy("key").agg(F.collect_list(F.struct("at", "places")).alias("met"))
    searched = rows.join(firsts.hint("shuffle_hash"), "key").join(wanted.hint("shuffle_hash"), "key").where("doc_id = first_id")
    passages = searched.select("key", "doc_id", "text", "met").mapInArrow(_passages(shards), PASSAGES)
    spans = passages.groupBy("shard").applyInArrow(_shard_spans, SPANS).union(met.where(F.size("starts") > 0).select("key", "starts", "ends"))
    spans = spans.groupBy("key").agg(F.collect_list(F.struct("starts", "ends")).alias("spans"))
    judged = rows.join(firsts.hint("shuffle_hash"), "key", "left").join(spans.hint("shuffle_hash"), "key", "left")
    judged = judged.select("original", "text", "doc_id", "first_id", "spans")
    schema = T.StructType([*judged.schema.fields[:2], *T._parse_datatype_string("kept binary, removed array<struct<start: bigint, end: bigint>>").fields])
    return judged.mapInArrow(_removal(tuple(schema.names), 2, whole_characters), schema)
