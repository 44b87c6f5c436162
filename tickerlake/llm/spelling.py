"""Groups of spelling variants among a corpus's frequent words.

Two words are near if they differ by exactly one inserted, deleted or replaced
character. A word's form is its near word of the greatest count (ties: the
first in code-point order), if that count is at least ``RATIO`` times its own;
its root is where the forms lead in the end.

Near words are found in a trie of letter counts. Letters fall into ``GROUPS``,
and a word's path is how many it has of each group in turn. One replaced
letter adds one to a group and takes one from another, so a depth-first search
goes down with a budget of one surplus and one deficit, and only words at the
leaves that it reaches are compared letter by letter. The top of the trie deals
the words to tasks: a word is kept at its own node and looked for from those
nodes that its budget reaches. Where a node holds more than ``NODE`` words, the
top grows deeper, so no task gets more as the vocabulary grows.

Null and empty texts have no words. Repeated rows count once each. Words of any
length take part. An empty table gives no rows.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.tables import staged

#: Latin letters with and without accents.
WORD = "[A-Za-z\\u00C0-\\u00FF]+"
MIN_LETTERS, MIN_COUNT, RATIO = 6, 5, 5

#: The levels of the trie: frequent letters alone, others together. Letters
#: named in none are of the last group.
GROUPS = ["e", "a", "t", "i", "n", "o", "r", "s", "h", "l", "d", "u", "cgk", "mpb", "fvwy", "jqxz"]
#: Levels above the tasks at least, words of a node there and at a leaf at most.
TOP, NODE, LEAF = 3, 50_000, 8
#: Words up to this length are compared in a matrix; longer ones one by one.
WIDTH = 32
CANDIDATES = 1 << 17


def words_in(text: Column) -> Column:
    """All words of a text, with A-Z lower-cased."""
    value = F.coalesce(text, F.lit(""))
    plain = F.octet_length(value) == F.char_length(value)
    lower = F.when(plain, F.lower(value)).otherwise(F.translate(value, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def frequent_words(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of the long and frequent ones among all occurrences."""
    return words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _groups() -> np.ndarray:
    """The group of each character below 256."""
    table = np.full(256, len(GROUPS) - 1)
    for number, letters in enumerate(GROUPS):
        table[[ord(c) for c in letters]] = number
    return table


_GROUP = _groups()


class Letters:
    """The characters of many words at once."""

    def __init__(self, words: list[str]):
        self.words = words
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        owner = np.repeat(np.arange(len(words)), self.lengths)
        paths = owner * len(GROUPS) + _GROUP[np.minimum(codes, 255)]
        self.counts = np.bincount(paths, minlength=len(words) * len(GROUPS)).reshape(-1, len(GROUPS)).astype(np.int32)
        place = np.arange(len(codes)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        near = place < WIDTH
        self.matrix = np.zeros((len(words), WIDTH + 1), np.min_scalar_type(codes.max(initial=0)))
        self.matrix[owner[near], place[near]] = codes[near]

    def near(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Which pairs of different words are one edit apart."""
        longer = self.lengths[first] >= self.lengths[second]
        a, b = np.where(longer, first, second), np.where(longer, second, first)
        more = self.lengths[a] - self.lengths[b]
        same = self.matrix[a] == self.matrix[b]
        replaced = (more == 0) & (np.count_nonzero(~same, axis=1) == 1)
        behind = np.arange(WIDTH) < same.argmin(1)[:, None]  # letters before the first difference
        found = replaced | ((more == 1) & (behind | (self.matrix[a, 1:] == self.matrix[b, :-1])).all(1))
        for i in np.flatnonzero((self.lengths[a] > WIDTH) & (more <= 1)):
            found[i] = _one_edit(self.words[a[i]], self.words[b[i]])
        return found


def _one_edit(long: str, short: str) -> bool:
    at = next((i for i, (x, y) in enumerate(zip(long, short)) if x != y), len(short))
    return long[at + 1 :] == short[at + (len(long) == len(short)) :]


def _near_pairs(letters: Letters, kept: np.ndarray, top: int):
    """Pairs of any word and a ``kept`` one (all from one node ``top`` levels
    down) that are near; of two kept words once."""
    counts = letters.counts
    kept = kept[np.lexsort(counts[kept].T[::-1])]
    order = np.full(len(counts), -1)
    order[kept] = np.arange(len(kept))
    ahead = counts[kept[0], :top] - counts[:, :top]
    # Words on the way down, and what they have spent of both budgets.
    start = (np.arange(len(counts)), np.maximum(ahead, 0).sum(1), np.maximum(-ahead, 0).sum(1))
    nodes = [(0, len(kept), top, *start)]
    left, right, size = [], [], 0

    def verified():
        a, b = np.concatenate(left), np.concatenate(right)
        new = order[a] < order[b]
        a, b = a[new], b[new]
        near = letters.near(a, b)
        return a[near], b[near]

    while nodes:
        low, high, depth, seekers, surplus, deficit = nodes.pop()
        if high - low <= LEAF or depth == len(GROUPS):
            for first in range(low, high, LEAF):
                part = kept[first : min(first + LEAF, high)]
                left.append(np.repeat(seekers, len(part)))
                right.append(np.tile(part, len(seekers)))
                size += len(left[-1])
                if size >= CANDIDATES:
                    yield verified()
                    left, right, size = [], [], 0
            continue
        values = counts[kept[low:high], depth]
        cuts = low + np.flatnonzero(np.diff(values)) + 1
        wanted = counts[seekers, depth]
        for first, last in zip([low, *cuts], [*cuts, high]):
            more = counts[kept[first], depth] - wanted
            up, down = surplus + np.maximum(more, 0), deficit + np.maximum(-more, 0)
            able = (up <= 1) & (down <= 1)
            if able.any():
                nodes.append((first, last, depth + 1, seekers[able], up[able], down[able]))
    if left:
        yield verified()


def _moves(top: int) -> np.ndarray:
    """How the nodes that hold near words differ from a word's own in their
    first ``top`` counts. Of a move and its reverse only one is listed, so two
    nodes exchange words one way."""
    steps = np.vstack([np.zeros((1, top), np.int32), np.eye(top, dtype=np.int32)])
    found = {tuple(up - down) for up in steps for down in steps}
    return np.array([m for m in sorted(found) if m >= (0,) * top], np.int32)


def _dealt(top: int):
    moves = _moves(top)

    def run(batches):
        for batch in batches:
            own = Letters(batch["word"].to_pylist()).counts[:, :top]
            for move in moves:
                there = own + move
                able = np.flatnonzero((there >= 0).all(1))
                nodes = pa.array([row.tobytes() for row in there[able]], pa.binary())
                part = batch.take(pa.array(able))
                yield pa.record_batch([nodes, pa.array(np.full(len(able), not move.any())), part["word"], part["n"]], ["node", "kept", "word", "n"])

    return run


def _searched(top: int):
    def run(table: pa.Table) -> pa.Table:
        words, kept = table["word"].to_pylist(), np.flatnonzero(table["kept"].to_numpy())
        pairs = list(_near_pairs(Letters(words), kept, top)) if len(kept) else []
        a, b = (np.concatenate([p[side] for p in pairs]) if pairs else np.zeros(0, np.int64) for side in (0, 1))
        word, near = pa.array(np.concatenate([a, b])), pa.array(np.concatenate([b, a]))
        return pa.table({"word": table["word"].take(word), "near": table["word"].take(near), "near_n": table["n"].take(near)})

    return run


def near_words(frequent: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of near words, both ways."""
    rows, top = frequent.select("word", "n"), TOP
    counted = F.array(*(F.char_length("word") - F.char_length(F.translate("word", g, "")) for g in GROUPS[:-1]))
    paths = rows.select(counted.alias("path"))
    while top < len(GROUPS) - 1:
        largest = paths.groupBy(F.slice("path", 1, top)).count().agg(F.max("count")).first()[0]
        if (largest or 0) <= NODE:
            break
        top += 1
    dealt = rows.mapInArrow(_dealt(top), "node binary, kept boolean, word string, n bigint")
    return dealt.groupBy("node").applyInArrow(_searched(top), "word string, near string, near_n bigint")


def variants(frequent: DataFrame, ratio: int = RATIO) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` of every
    frequent word (``word``, ``n``, each word once)."""
    frequent = staged(frequent, "frequent-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(frequent).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = frequent.join(near, "word", "left")
    led = -F.col("best.less") >= ratio * F.col("n")
    rows = staged(joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, F.col("best.near")).alias("form"), F.when(led, -F.col("best.less")).alias("form_n"),
    ), "word-forms")
    return rows.join(_roots(rows), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(rows: DataFrame) -> DataFrame:
    """Where the forms of the words that have one lead. Each form is ``RATIO``
    times as frequent as its word, so chains are short and never closed; each
    round doubles the distance covered."""
    links = rows.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        after = links.select(F.col("word").alias("root"), F.col("root").alias("after"))
        further = staged(links.join(after, "root", "left").select("word", F.coalesce("after", "root").alias("root"), F.col("after").isNotNull().alias("moved")), "word-roots")
        links = further.select("word", "root")
        if further.where("moved").limit(1).count() == 0:
            return links


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """The variants among the frequent words of all texts."""
    return variants(frequent_words(docs.select(F.explode(words_in(docs[text])).alias("word"))))
