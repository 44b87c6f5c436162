"""Spelling variants against a comparison of all pairs, on made-up words."""

import random

import pytest

from tests.llm import brute
from tickerlake.llm import spelling


def made_up_counts():
    rng = random.Random(2)
    counts = {"".join(rng.choice("aeinstéz") for _ in range(rng.randint(6, 9))): rng.randint(5, 4000) for _ in range(150)}
    for word in [*counts, "x" * 40, "ab" * 30, "ab" * 16]:
        for _ in range(4):
            at, letter = rng.randrange(len(word)), rng.choice("aeinstéz")
            changed = word[:at] + rng.choice([letter, "", letter + word[at]]) + word[at + 1 :]
            counts.setdefault(changed, rng.randint(5, 400))
            word = rng.choice([word, changed])
    return counts


@pytest.mark.parametrize("node", [50_000, 40])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, node):
    monkeypatch.setattr(spelling, "NODE", node)  # small nodes deepen the shared top of the trie
    counts = made_up_counts()
    rows = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert {r.word: (r.n_near, r.form, r.root) for r in rows} == brute.variants(counts)
    assert all(r.n == counts[r.word] and r.form_n == counts.get(r.form) for r in rows)
    assert any(r.root not in (r.word, r.form) for r in rows)


def test_words_of_texts(spark):
    texts = ["Colour colour COLOUR, colour-colour 2colour"] * 3 + ["color color coloúr", None, "", "ÉTUDE étude", "short " * 9]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, word string")
    assert {(r.word, r.n, r.form) for r in spelling.spelling_variants(rows).collect()} == {("colour", 18, None)}
    assert spelling.spelling_variants(rows.limit(0)).count() == 0
