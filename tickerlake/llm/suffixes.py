"""Suffix arrays over byte texts in numpy.

``suffix_array`` sorts by the first eight bytes, then refines only the groups
that are still tied, doubling the compared length each time by looking up the
ranks found so far (Larsson and Sadakane). ``common_prefixes`` is Kasai's walk through the text: the prefix a
suffix shares with its neighbour in the array is at most one byte shorter than
the one found a byte earlier. Many stretches of the text are walked in step, one numpy
lane each. ``found_in`` looks up the suffixes of one text in another's suffix
array by binary search, which is how two shards are merged.
"""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray, depth: int) -> np.ndarray:
    """At each position, the next eight bytes as one big-endian number."""
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    return np.ndarray(len(text) + depth, ">u8", padded, strides=(1,))


def suffix_array(text: np.ndarray) -> np.ndarray:
    n = len(text)
    words = _words(text, 0).astype(np.uint64)
    array = np.argsort(words)
    ordered = words[array]
    head = np.maximum.accumulate(np.where(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:n], np.arange(n), 0))
    del words, ordered
    rank = np.zeros(n + 1, np.uint64)  # the end of the text sorts first
    rank[array] = head + 1
    tied = np.arange(n)
    length = 8
    while True:
        heads = head[tied]
        same = np.zeros(len(tied) + 1, bool)
        same[1:-1] = heads[1:] == heads[:-1]
        tied = tied[same[1:] | same[:-1]]
        if not len(tied):
            return array
        heads, suffixes = head[tied].astype(np.uint64), array[tied]
        keys = (heads << np.uint64(32)) | rank[np.minimum(suffixes + length, n)]
        order = np.argsort(keys)
        keys = keys[order]
        array[tied] = suffixes = suffixes[order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        head[tied] = np.maximum.accumulate(np.where(new, tied, 0))
        rank[suffixes] = head[tied] + 1
        length *= 2


def common_prefixes(text: np.ndarray, array: np.ndarray, limit: int, lanes: int = 4096) -> np.ndarray:
    """For each place in the array, the bytes its suffix shares with the one
    before, ``limit`` at most."""
    n = len(text)
    before = np.full(n, -1)
    before[array[1:]] = array[:-1]
    padded = np.concatenate([text, np.zeros(limit + 8, np.uint8)])
    shared = np.zeros(n, np.int64)
    stretch = -(-n // lanes)
    at = np.arange(0, n, stretch)
    end = np.minimum(at + stretch, n)
    length = np.zeros(len(at), np.int64)
    while len(at):
        other = before[at]
        room = np.minimum(limit, n - np.maximum(at, other))
        more = (other >= 0) & (length < room)
        more[more] = padded[at[more] + length[more]] == padded[other[more] + length[more]]
        length += more
        done = ~more
        shared[at[done]] = np.where(other[done] >= 0, length[done], 0)
        length[done] = np.where(other[done] >= 0, np.maximum(length[done] - 1, 0), 0)
        at = at + done
        going = at < end
        if not going.all():
            at, end, length = at[going], end[going], length[going]
    return shared[array]


def found_in(text: np.ndarray, array: np.ndarray, other: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """For each of ``starts`` in ``other``, the first place in ``array`` (the
    suffix array of ``text``) whose suffix has the same ``depth`` bytes, or -1.
    The searched range narrows eight bytes at a time."""
    own, theirs = _words(text, depth), _words(other, depth)
    first_words, wanted_words = own[array].astype(np.uint64), theirs[starts].astype(np.uint64)
    low = np.searchsorted(first_words, wanted_words)
    high = np.searchsorted(first_words, wanted_words, side="right")
    for offset in [*range(8, depth - 8, 8), depth - 8]:
        live = np.flatnonzero(low < high)
        if not len(live):
            break
        wanted = theirs[starts[live] + offset].astype(np.uint64)

        def bound(a: np.ndarray, b: np.ndarray, after: bool) -> np.ndarray:
            a, b = a.copy(), b.copy()
            while (open_ := a < b).any():
                middle = (a + b) // 2
                value = own[array[np.minimum(middle, len(array) - 1)] + offset].astype(np.uint64)
                right = open_ & ((value <= wanted) if after else (value < wanted))
                a, b = np.where(right, middle + 1, a), np.where(open_ & ~right, middle, b)
            return a

        first = bound(low[live], high[live], False)
        low[live], high[live] = first, bound(first, high[live], True)
    return np.where(low < high, low, -1)
