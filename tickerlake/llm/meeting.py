"""Bring rows that share a feature together without pairing them.

Many tasks each hold ``(feature, key)`` pairs: features are 64-bit hashes of
something two texts may share, keys name the texts. ``packed`` sorts a task's
pairs by feature and cuts them into buckets of the feature space, one table
row for each bucket, so tens of pairs a text cost a few bytes each to shuffle.
``places`` then finds, inside a bucket, the features that several keys have
and names a place for each: the smallest key among them. Keys that share many
features get few places, which is where their texts are compared.

A place wanted by more than ``CROWD`` keys is split into parts; each pair of
parts is a place of its own (``parts_of``), so no task gets the whole crowd
and still every two keys meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PACKED = "bucket int, features binary, keys binary"
PACKED_SCHEMA = pa.schema([("bucket", pa.int32()), ("features", pa.binary()), ("keys", pa.binary())])

#: Keys at one place before it is split.
CROWD = 2048


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def planes(values: np.ndarray) -> bytes:
    """Compressed bytes of whole numbers, all first bytes first: the first
    bytes of sorted values are nearly equal."""
    data = values.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def from_planes(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:4], "little")
    flat = np.frombuffer(pa.decompress(data[4:], 8 * n, "zstd", asbytes=True), np.uint8) if n else np.zeros(0, np.uint8)
    return np.ascontiguousarray(flat.reshape(8, -1).T).view(">u8")[:, 0].astype(np.uint64)


def shortened(features: np.ndarray) -> np.ndarray:
    """The upper 48 bits, which is what ``packed`` keeps of a feature."""
    return features & np.uint64(2**64 - 2**16)


def packed(features: np.ndarray, keys: np.ndarray, buckets: int) -> pa.RecordBatch:
    """One row for each bucket that has pairs. A row lists its keys once; its
    pairs name them by number."""
    order = np.argsort(features)
    features, keys = shortened(features[order]), keys[order]
    width = np.uint64(2**64 // buckets + 1)
    edges = np.searchsorted(features, np.arange(1, buckets, dtype=np.uint64) * width)
    edges = np.concatenate([[0], edges, [len(features)]])
    used = np.flatnonzero(np.diff(edges))

    def named(part: np.ndarray) -> bytes:
        different, numbers = np.unique(part, return_inverse=True)
        listed = planes(different)
        return len(listed).to_bytes(4, "little") + listed + planes(numbers)

    columns = [[f(x[edges[b] : edges[b + 1]]) for b in used] for f, x in ((planes, features), (named, keys))]
    return pa.record_batch([pa.array(used, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], PACKED_SCHEMA)


def _named(data: bytes) -> np.ndarray:
    end = 4 + int.from_bytes(data[:4], "little")
    return from_planes(data[4:end])[from_planes(data[end:]).astype(np.int64)]


def places(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(feature, key, place, parts)`` of each pair whose feature is repeated.

    A key that has a feature twice counts as two, since a text may repeat
    itself; callers drop repeated pairs where that does not matter.
    """
    features = np.concatenate([from_planes(x.as_py()) for x in bucket["features"]])
    keys = np.concatenate([_named(x.as_py()) for x in bucket["keys"]])
    order = np.argsort(features)
    features, keys = features[order], keys[order]
    starts = np.flatnonzero(np.concatenate([[True], features[1:] != features[:-1]]))
    counts = np.diff(np.concatenate([starts, [len(features)]]))
    place = np.repeat(np.minimum.reduceat(keys, starts), counts)
    counts = np.repeat(counts, counts)
    shared = counts > 1
    return features[shared], keys[shared], place[shared], -(-counts[shared] // CROWD)


def parts_of(key: int, place: int, parts: int) -> list[int]:
    """The numbers of the places a key goes to: one, or one for each part."""
    if parts == 1:
        return [place]
    own = int(mix(np.array([key], np.uint64))[0]) % parts
    pairs = np.array([min(own, p) * parts + max(own, p) + 1 for p in range(parts)], np.uint64)
    return [int(x) for x in mix(np.uint64(place) + mix(pairs + np.uint64(parts << 32)))]
