"""Hashed word shingles of many texts at once, in numpy.

Words are runs of characters other than space and ``\\t`` to ``\\r``, with A-Z
lower-cased. A text's set holds its distinct runs of ``WORDS`` words; a text
with fewer words has one run of them all, and one without words has none.
Shingles are 48-bit hashes: two of one pair of texts agree by chance about
once in ten million pairs of long texts.
"""

from __future__ import annotations

import numpy as np

from tickerlake.llm.meeting import mix

WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = mix(np.arange(1, WORDS + 2, dtype=np.uint64)) | np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def word_hashes(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the number of words before each text."""
    solid = ~((flat == 32) | ((flat >= 9) & (flat <= 13)))
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(flat))]
    opens[inner] = solid[inner]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    breaks = ~solid
    breaks[starts] = True
    stops = np.append(np.flatnonzero(breaks), len(flat))
    ends = stops[np.searchsorted(stops, starts, side="right")]
    lower = flat + ((flat >= 65) & (flat <= 90)) * np.uint8(32)
    powers, back = _powers(_BASE, len(flat)), _powers(_INVERSE, len(flat))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * powers, dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * back[starts]), np.searchsorted(starts, bounds)


def shingle_sets(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All sets after each other, each sorted, and the offsets between them."""
    words, before = word_hashes(flat, bounds)
    counts = np.diff(before)
    texts = np.repeat(np.arange(len(counts)), counts)
    runs = np.zeros(0, np.uint64)
    owner = np.zeros(0, np.int64)
    if len(words) >= WORDS:
        size = len(words) - WORDS + 1
        runs = sum((words[k : k + size] * _PLACES[k] for k in range(WORDS)), np.zeros(size, np.uint64))
        whole = texts[:size] == texts[WORDS - 1 :]
        runs, owner = runs[whole], texts[:size][whole]
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    if len(short):
        place = np.arange(len(words)) - before[:-1][texts]
        weighted = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _PLACES[np.minimum(place, WORDS)], dtype=np.uint64)])
        runs = np.concatenate([runs, weighted[before[short + 1]] - weighted[before[short]]])
        owner = np.concatenate([owner, short])
    ordered = np.sort((owner.astype(np.uint64) << np.uint64(48)) | (mix(runs) >> np.uint64(16)))
    ordered = ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)]]
    offsets = np.searchsorted(ordered, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(48))
    return ordered & np.uint64(2**48 - 1), offsets
