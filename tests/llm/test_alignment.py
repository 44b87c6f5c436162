"""Alignment of two tokenizers against their plain use, on made-up texts."""

import os
import random

import sentencepiece
from tokenizers import Tokenizer

from tests.llm import brute
from tickerlake.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id bigint, text string, chunk string, original string"


def made_up_texts():
    rng = random.Random(4)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 9))) for _ in range(80)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    odd = [None, "", " ", "  two  spaces \n\n", "\u2581 is no space", "<s> <0x41> <|endoftext|>", "\u6f22\u5b57 and \U0001f600", "x\0y\x85z", "a" * 3000, "e\u0301 \ufb01"]
    return dict(enumerate([*texts, *texts[:3], *odd]))


def sides(texts):
    """Both token lists of every text as (id, bytes)."""
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    letters = alignment._byte_letters()
    result = {}
    for i, text in texts.items():
        left = [(k, bytes(letters[c] for c in a.id_to_token(k))) for k in a.encode(f" {text}", add_special_tokens=False).ids] if text else []
        pieces = [(k, b.id_to_piece(k)) for k in b.encode(text)] if text else []
        right = [(k, bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("\u2581", " ").encode()) for k, p in pieces]
        whole = all(b"".join(t for _, t in side) == f" {text}".encode() for side in (left, right))
        result[i] = (left, right) if whole else ([], [])
    return result


def test_alignment_equals_a_plain_version(spark, monkeypatch):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "c", None) for i, t in texts.items()], SCHEMA).repartition(3)
    found = {r.original.doc_id: r for r in alignment.align(rows, *FILES).collect()}
    tokens = sides(texts)
    assert {i: (r.groups, r.n_best, r.count_sum) for i, r in found.items()} == brute.aligned(tokens)
    assert {i: (r.n_a, r.n_b) for i, r in found.items()} == {i: (len(a), len(b)) for i, (a, b) in tokens.items()}
    assert all(r.n_groups == (r.groups.count(";") + 1 if r.groups else 0) for r in found.values())
    assert sum(not r.groups for r in found.values()) < 6


def test_empty_table(spark):
    assert alignment.align(spark.createDataFrame([], SCHEMA), *FILES).count() == 0
