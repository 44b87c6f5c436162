"""Groups of documents whose word shingles are alike: a Jaccard self-join.

Two documents link when their shingle sets have a similarity of at least
``SIMILAR`` hundredths; a group is what links connect. The join is exact:

* Shingles are hashes, so each set's smallest ones are a fair choice. Linked sets
  have at least ``SIMILAR`` hundredths of either in common. A set signs with its
  smallest shingles: as many as it may lack in a partner, and some more. The
  smallest common ones are then signatures of both.
* A set that shares fewer signatures than any link would need has no link.
* Sets that share a signature have a common place (``meeting``). A set stays away
  from the places where it shares least, as long as they account for less than
  half of the signatures of a link: every two linked sets still meet.

At a place, exact similarity is computed block by block; only each set's link to
its group leaves the task. Equal texts count as one set throughout.

Null texts and texts without words have no shingles and link with nothing.
Rows under one id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.meeting import PACKED, from_planes, packed, parts_of, places, planes
from tickerlake.llm.shingles import shingle_sets
from tickerlake.llm.tables import free_name, sliced, staged, text_bytes

SIMILAR = 75
BATCH_BYTES = 2 << 20
SHARD_BYTES = 4 << 20


def _common(sizes: np.ndarray) -> np.ndarray:
    """Shingles that a set of each size has in common with any set it links with."""
    return -(-sizes * SIMILAR // 100)


def _spare(sizes: np.ndarray) -> np.ndarray:
    """Signatures beyond those that a linked set may lack."""
    return np.minimum(sizes // 8 + 4, _common(sizes))


def signatures(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All signatures, the set each belongs to, and for each set the number of
    signatures that it shares with any set it links with."""
    sizes = np.diff(offsets)
    counts = sizes - _common(sizes) + _spare(sizes)
    smallest = [np.sort(values[a:b])[:n] for a, b, n in zip(offsets, offsets[1:], counts)]
    chosen = np.concatenate([np.zeros(0, np.uint64), *smallest])
    # An odd factor spreads the small hashes and keeps different ones apart.
    result = (chosen * np.uint64(0x9E3779B97F4B)) << np.uint64(16)
    # Of the spare signatures, linked sets share at least those of the smaller set.
    return result, np.repeat(np.arange(len(sizes)), counts), _spare(_common(sizes))


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, "text", BATCH_BYTES):
        _, offsets = shingle_sets(*text_bytes(batch["text"]))
        yield pa.record_batch([batch["doc_id"], batch["key"], pa.array(np.diff(offsets), pa.int64())], ["doc_id", "key", "n_shingles"])


def _signature_pairs(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", BATCH_BYTES):
            _, first = np.unique(batch["key"].to_numpy(), return_index=True)
            batch = batch.take(pa.array(np.sort(first)))
            found, owner, _ = signatures(*shingle_sets(*text_bytes(batch["text"])))
            if len(found):
                yield packed(found, batch["key"].to_numpy().view(np.uint64)[owner], buckets)

    return run


def _met(bucket: pa.Table) -> pa.Table:
    signature, key, place, parts = places(bucket)
    # Copies of one text from several tasks are not a meeting.
    other = np.zeros(len(key), bool)
    if len(key):
        starts = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]]))
        other = np.repeat(np.maximum.reduceat(key, starts) != place[starts], np.diff(np.append(starts, len(key))))
    # Signatures are counted once for each text, places kept once.
    new = other.copy()
    order = np.lexsort((key, signature))
    new[order[1:]] &= (signature[order[1:]] != signature[order[:-1]]) | (key[order[1:]] != key[order[:-1]])
    columns = np.stack([key[new], place[new], parts[new].astype(np.uint64)], 1)
    rows, shared = np.unique(columns, axis=0, return_counts=True) if len(columns) else (columns, np.zeros(0, np.int64))
    rows = np.ascontiguousarray(rows.T)
    return pa.table({"key": rows[0].view(np.int64), "place": rows[1].view(np.int64), "parts": rows[2].astype(np.int32), "shared": shared.astype(np.int64)})


def places_to_visit(met: list[dict], least: int) -> list[dict]:
    """The places where a set can find its links, each of which shares ``least``
    signatures with it. Two sets that both leave out places with less than half
    of these still have one in common."""
    met = sorted(met, key=lambda m: m["shared"])
    up_to = np.cumsum([m["shared"] for m in met])
    return [] if up_to[-1] < least else met[int(np.searchsorted(up_to, (least - 1) // 2, side="right")) :]


SETS = "shard int, place bigint, doc_id bigint, shingles binary"


def _sets(shards: int):
    schema = pa.schema([("shard", pa.int32()), ("place", pa.int64()), ("doc_id", pa.int64()), ("shingles", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", BATCH_BYTES):
            values, offsets = shingle_sets(*text_bytes(batch["text"]))
            *_, least = signatures(values, offsets)
            out = []
            for row, (doc, key, met) in enumerate(zip(*(batch[c].to_pylist() for c in ("doc_id", "key", "met")))):
                needed = places_to_visit(met, int(least[row]))
                if not needed:
                    continue
                content = planes(values[offsets[row] : offsets[row + 1]])
                targets = {t for m in needed for t in parts_of(key % 2**64, m["place"] % 2**64, m["parts"])}
                out += [(t % shards, t - 2**64 if t >= 2**63 else t, doc, content) for t in targets]
            if out:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema)

    return run


def group_roots(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the first set of its group, by exact similarity."""
    sizes = np.array([len(s) for s in sets])
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(counts > 1) - 1
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[columns] > 1
    rows, columns = rows[shared], number[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        a, b = np.searchsorted(columns, [start, start + width])
        block = np.zeros((len(sets), width), np.float32)
        block[rows[a:b], columns[a:b] - start] = 1
        both += block @ block.T
    linked = 100 * both >= SIMILAR * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(linked, True)
    roots = np.arange(len(sets))
    while True:
        least = np.where(linked, roots[None, :], len(sets)).min(1)
        least = np.minimum(least, least[least])
        if (least == roots).all():
            return roots
        roots = least


def _links(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by([("place", "ascending"), ("doc_id", "ascending")])
    place, doc = shard["place"].to_numpy(), shard["doc_id"].to_numpy()
    contents = shard["shingles"]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for rows in np.split(np.arange(len(place)), np.flatnonzero(np.diff(place)) + 1):
        if len(rows) > 1:
            roots = group_roots([from_planes(contents[int(r)].as_py()) for r in rows])
            joined = roots != np.arange(len(rows))
            found.append((doc[rows[joined]], doc[rows[roots[joined]]]))
    left, right = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    return pa.table({"left": left.astype(np.int64), "right": right.astype(np.int64)})


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(left, right)`` that is not the
    smallest of its component.

    Each round points the larger neighbours of a node to the smallest one, then
    each node and its smaller neighbours to the smallest of them, until nothing
    moves: about as many rounds as the logarithm of the longest chain.
    """
    edges = staged(links.where("left <> right").select(F.greatest("left", "right").alias("u"), F.least("left", "right").alias("v")).distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").select(F.explode(F.array(F.struct(F.col("u"), F.col("m")), F.struct(F.col("v").alias("u"), F.col("m")))).alias("e"))
        moved = staged(small.select(F.col("e.u").alias("u"), F.col("e.m").alias("v")).where("u <> v").distinct(), "links")
        if moved.exceptAll(edges).isEmpty() and edges.exceptAll(moved).isEmpty():
            return moved.select(F.col("u").alias("node"), F.col("v").alias("root"))
        edges = moved


def similar_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of the
    document's group, for every row."""
    spark = docs.sparkSession
    value = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), value.alias("text"), F.xxhash64(value).alias("key"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = docs.agg(F.sum(F.octet_length(docs[text]))).first()[0] or 0
    buckets = 4 * max(partitions, total // (64 << 20))

    sized = staged(rows.mapInArrow(_sizes, "doc_id bigint, key bigint, n_shingles bigint"), "set-sizes")
    firsts = sized.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("first_id"))
    pairs = rows.select("key", "text").mapInArrow(_signature_pairs(buckets), PACKED)
    met = pairs.groupBy("bucket").applyInArrow(_met, "key bigint, place bigint, parts int, shared bigint")
    met = met.groupBy("key", "place", "parts").agg(F.sum("shared").alias("shared"))
    met = met.groupBy("key").agg(F.collect_list(F.struct("place", "parts", "shared")).alias("met")).join(firsts, "key").select("first_id", "key", "met")
    chosen = rows.select("doc_id", "text", F.col("key").alias("own_key")).join(
        met.hint("shuffle_hash"), (F.col("doc_id") == F.col("first_id")) & (F.col("own_key") == F.col("key"))
    )
    sets = chosen.select("doc_id", "key", "text", "met").mapInArrow(_sets(max(1, total // SHARD_BYTES)), SETS)
    roots = components(sets.groupBy("shard").applyInArrow(_links, "left bigint, right bigint"))

    grouped = sized.join(firsts, "key", "left").join(roots, F.col("first_id") == F.col("node"), "left")
    return grouped.select("doc_id", "n_shingles", F.coalesce("root", "first_id", "doc_id").alias("component_id"))


def keep_one(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents that are first of their group, with their own columns."""
    copied = free_name(docs, "copied_id")
    groups = similar_groups(docs, text, doc_id).where("component_id <> doc_id").select(F.col("doc_id").alias(copied))
    return docs.join(groups.distinct(), docs[doc_id] == F.col(copied), "left_anti")
