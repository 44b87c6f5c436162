"""Token ids as entropy-coded blocks.

Ids are coded with a static range asymmetric numeral system: one table of
frequencies, counted over the whole corpus, serves every block. In a block,
neighbouring ids go to neighbouring lanes, each with a coder state of its own,
so numpy moves all lanes in one step; the lanes write to one stream of 32-bit
words. Every ``STRIDE`` steps a checkpoint holds the lanes' states and the
place in the stream: decoding may start there, and each such segment has a
checksum. Blocks need nothing from each other.

``Coder`` needs at least one symbol; a block without ids is empty.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

BITS = 20
STRIDE = 256
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


def scaled(counts: np.ndarray) -> np.ndarray:
    """Whole frequencies that add up to ``2**BITS``, at least 1 for each
    symbol that occurs."""
    counts = np.asarray(counts, np.float64)
    used = counts > 0
    room = (1 << BITS) - int(used.sum())
    if not used.any() or room < 0:
        raise ValueError(f"1 to {1 << BITS} different symbols are needed")
    shares = np.where(used, counts / counts.sum() * room, 0)
    result = np.floor(shares).astype(np.int64) + used
    rest = (1 << BITS) - int(result.sum())
    result[np.argsort(-(shares % 1), kind="stable")[:rest]] += 1
    return result


@dataclass
class Block:
    """One coded run of ids. ``states`` and ``places`` have a row for each segment."""

    size: int
    lanes: int
    words: bytes
    states: bytes
    places: bytes
    checks: bytes


class Coder:
    def __init__(self, frequencies: np.ndarray):
        """``frequencies[i]`` belongs to id ``i``; see ``scaled``."""
        self.frequency = np.asarray(frequencies, np.uint64)
        self.start = np.concatenate([[0], np.cumsum(self.frequency)[:-1]]).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency.astype(np.int64))
        self.filler = np.uint32(self.frequency.argmax())

    def encode(self, ids: np.ndarray) -> Block:
        lanes = int(np.clip(len(ids) // 1024, 1, 1024))
        steps = -(-len(ids) // lanes)
        table = np.full(steps * lanes, self.filler, np.uint32)
        table[: len(ids)] = ids
        table = table.reshape(steps, lanes)
        if not self.frequency[ids].all():
            raise ValueError("an id is missing from the frequency table")
        state = np.full(lanes, _LOW)
        written: list[np.ndarray] = []
        states, behind, total = [], [], 0
        for step in range(steps - 1, -1, -1):
            frequency = self.frequency[table[step]]
            full = state >= frequency << np.uint64(63 - BITS)
            if full.any():
                written.append(state[full].astype(np.uint32))
                total += len(written[-1])
                state = np.where(full, state >> _WORD, state)
            high = state // frequency
            state = (high << np.uint64(BITS)) + (state - high * frequency) + self.start[table[step]]
            if step % STRIDE == 0:
                states.append(state)
                behind.append(total)
        checks = [zlib.crc32(table[s : s + STRIDE].astype("<u4").tobytes()) for s in range(0, steps, STRIDE)]
        join = lambda arrays, kind: np.concatenate(arrays).astype(kind).tobytes() if arrays else b""
        places = total - np.array(behind[::-1], np.int64)
        return Block(len(ids), lanes, join(written[::-1], "<u4"), join(states[::-1], "<u8"), places.astype("<i8").tobytes(), np.array(checks, "<u4").tobytes())

    def decode_segment(self, block: Block, segment: int) -> np.ndarray:
        """The ids of one segment, from its checkpoint on."""
        words = np.frombuffer(block.words, "<u4")
        place = int(np.frombuffer(block.places, "<i8")[segment])
        state = np.frombuffer(block.states, "<u8").reshape(-1, block.lanes)[segment].astype(np.uint64)
        steps = min(STRIDE, -(-block.size // block.lanes) - segment * STRIDE)
        found = np.empty((steps, block.lanes), np.uint32)
        for step in range(steps):
            slot = state & np.uint64((1 << BITS) - 1)
            found[step] = symbol = self.symbol[slot]
            state = self.frequency[symbol] * (state >> np.uint64(BITS)) + slot - self.start[symbol]
            short = np.flatnonzero(state < _LOW)
            if len(short):
                state[short] = (state[short] << _WORD) | words[place : place + len(short)]
                place += len(short)
        if zlib.crc32(found.astype("<u4").tobytes()) != int(np.frombuffer(block.checks, "<u4")[segment]):
            raise ValueError(f"segment {segment} does not match its checksum")
        return found.ravel()[: block.size - segment * STRIDE * block.lanes]

    def decode(self, block: Block) -> np.ndarray:
        segments = len(block.checks) // 4
        return np.concatenate([np.zeros(0, np.uint32), *(self.decode_segment(block, s) for s in range(segments))])
