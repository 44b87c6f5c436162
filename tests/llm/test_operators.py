"""Every corpus operator against a plain version, on small made-up rows that
include null, empty, repeated and long texts."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm import brute
from tickerlake.llm import bpe, fingerprints, packing, page_text, quality, repeats, revisits, similar, token_store, toxicity
from tickerlake.llm.rans import Coder, scaled
from tickerlake.llm.tables import staged
from tickerlake.session import new_run_folder

SCHEMA = "doc_id bigint, text string, source string, original string"


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 7))) for _ in range(900)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, first = text(60), text(200)
    near = first.split()
    near[90] = "changed"
    texts = [None, "", " \n", "one two", "One  two", first, first, " ".join(near), text(150) + " " + shared, text(80) + "\n" + shared + "\n" + text(9)]
    return [*texts, "é漢😀" * 90, "ab cd ef " * 70, text(5000), *(text(rng.randint(1, 120)) for _ in range(25))]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"host{i % 3}" if i % 4 else None, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures(docs, texts, empty):
    rows = quality.judge(docs.select("doc_id", "source", quality.measure(docs["text"]).alias("measures"))).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {i: brute.quality(t) for i, t in texts.items()}
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(empty).count() == 0


def test_repeats(docs, texts, empty):
    data = [(t or "").encode() for t in texts.values()]
    want = {i: bytes(c for c, gone in zip(d, flags) if not gone) for i, d, flags in zip(texts, data, brute.repeats(data))}
    assert {r.original.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == want
    for row in repeats.remove_repeats(docs, whole_characters=True).collect():
        bytes(row.kept).decode()
    assert repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("limits", [{}, {"FEW": 2}, {"FEW": 2, "CROWD": 3}])
def test_windows_of_many_near_copies(limits, monkeypatch):
    # Near copies share anchors whose windows differ: they may meet at a text,
    # at the anchor, or at the longer pieces that their strings share.
    for name, value in limits.items():
        monkeypatch.setattr(repeats, name, value)
    rng = random.Random(8)
    first = bytes(rng.choices(b"aeinorst ", k=900))
    texts = [first, b"ab cd ef " * 40]
    for _ in range(60):
        near = bytearray(first)
        for at in rng.sample(range(900), 4):
            near[at] = ord("X") + rng.randrange(3)
        texts.append(bytes(near[rng.randrange(60) :]))
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array([i * 7919 % 101 - 50 for i in range(len(texts))]), pa.array(texts)], ["doc_id", "key", "text"])
    met = repeats._met(pa.Table.from_batches(repeats._windows(4)(iter([batch]))))
    spans = {k: [(a, b)] for k, a, b in zip(*(met[c].to_pylist() for c in ("key", "starts", "ends")))}
    asked = {k: [{"at": a, "places": p}] for k, a, p in zip(*(met[c].to_pylist() for c in ("key", "at", "places")))}
    searched = batch.append_column("met", pa.array([asked.get(k, []) for k in batch["key"].to_pylist()]))
    passages = pa.Table.from_batches(repeats._passages(7)(iter([searched])))
    for shard in set(passages["shard"].to_pylist()):
        found = repeats._shard_spans(passages.filter(pc.equal(passages["shard"], shard)))
        for k, a, b in zip(*(found[c].to_pylist() for c in ("key", "starts", "ends"))):
            spans.setdefault(k, []).append((a, b))
    for key, text, want in zip(batch["key"].to_pylist(), texts, brute.repeats(texts)):
        gone = bytearray(len(text))
        for starts, ends in spans.get(key, []):
            for a, b in zip(starts, np.minimum(ends, len(text))):
                gone[a:b] = b"\1" * (b - a)
        assert gone == want


def test_similar_groups(docs, texts, empty):
    assert {r.doc_id: r.component_id for r in similar.similar_groups(docs).collect()} == brute.groups(texts)
    assert similar.similar_groups(empty).count() == 0


def test_linked_short_sets_share_enough_signatures():
    rng = np.random.default_rng(11)
    # Shingles of both sets, of the first and of the second alone: at the border of a link.
    for both, first, second in [(3, 0, 1), (6, 1, 1), (6, 0, 2), (9, 0, 3), (9, 1, 2), (12, 2, 2), (48, 8, 8), (60, 0, 20)]:
        for _ in range(400):
            values = rng.integers(0, 2**64, both + first + second, np.uint64)
            sets = [values[: both + first], np.concatenate([values[:both], values[both + first :]])]
            found, owner, least = similar.signatures(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
            assert len(np.intersect1d(found[owner == 0], found[owner == 1])) >= least.max()


def test_sets_sign_with_less_than_half_of_their_shingles():
    values = np.random.default_rng(3).integers(0, 2**48, 40_000, np.uint64)
    found, *_ = similar.signatures(values, np.arange(0, 40_001, 400))
    assert len(found) < len(values) / 2


def test_linked_sets_meet_though_they_leave_out_places():
    met = [{"place": p, "shared": n} for p, n in enumerate([1, 30, 1, 2, 5])]
    assert [m["place"] for m in similar.places_to_visit(met, 11)] == [4, 1]
    assert [m["place"] for m in similar.places_to_visit(met, 1)] == [0, 2, 3, 4, 1]
    assert similar.places_to_visit(met, 40) == []


def test_byte_pairs_equal_tiktoken(docs, texts):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    own = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    for row in bpe.encode(docs, path).collect():
        text = texts[row.original.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == own.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


@pytest.mark.parametrize("size", [1, 1023, 300_000])
def test_coder_round_trip(size):
    ids = np.minimum(np.random.default_rng(size).zipf(1.3, size), 50_000).astype(np.uint32)
    coder = Coder(scaled(np.bincount(ids)))
    block = coder.encode(ids)
    assert (coder.decode(block) == ids).all()
    block.checks = bytes(len(block.checks))
    with pytest.raises(ValueError):
        coder.decode(block)


def test_token_store(spark, docs, texts, empty):
    path = new_run_folder(spark, "test-store")
    token_store.write(docs, path, tokenizer_file("byte_bpe_50k.json"), 2)
    start, model = 0, token_store.tokenizer(tokenizer_file("byte_bpe_50k.json"))
    rows = sorted(token_store.read(spark, path).collect())
    assert [r.doc_id for r in rows] == sorted(texts)
    for row in rows:
        ids = [*model.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    path = new_run_folder(spark, "test-store")
    token_store.write(empty, path, tokenizer_file("byte_bpe_50k.json"), 2)
    assert token_store.read(spark, path).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_units_encode_like_whole_texts(name):
    # Texts made up of characters at which tokenizers cut, join or change text.
    parts = ["a", "B", "'s", "'", " ", "  ", "\n", "\t", "\x1c", "\x85", "\u0301", "\u03a3", "\u3000", "\u4e2d", "7", "!", "<|endoftext|>", "x" * 90]
    pick = random.Random(3)
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(5000)]
    path = tokenizer_file(name)
    whole = token_store.tokenizer(path).encode_batch(texts, add_special_tokens=False)
    encoder = token_store.Encoder(path, "<u2")
    for _ in range(2):  # an encoder can be used again
        assert encoder.encode(texts) == [np.array(e.ids, "<u2").tobytes() for e in whole]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_plain_words_go_to_the_model_directly(name):
    path = tokenizer_file(name)
    whole = token_store.tokenizer(path)
    encoder, others = token_store.Encoder(path, "<u2"), []

    class Watched:
        model = whole.model

        def encode_batch_fast(self, units, **options):
            others.extend(units)
            return whole.encode_batch_fast(units, **options)

    encoder.model = Watched()
    # Made up for the test: plain words among characters that tokenizers change.
    texts = ["Größe and élan, again.\nThe END", "", "it's 12 e\u0301té,\u0338 \u3000x\n\nTwo\n lines  ! <|endoftext|>"]
    assert encoder.encode(texts) == [np.array(e.ids, "<u2").tobytes() for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert not {"Größe", " and", " élan", " again", "The", " END"} & set(others)


def test_encoder_remembers_units(monkeypatch):
    path = tokenizer_file("byte_bpe_50k.json")
    encoder, new = token_store.Encoder(path, "<u2"), []
    unit_ids = encoder._unit_ids
    monkeypatch.setattr(encoder, "_unit_ids", lambda units: new.append(units.to_pylist()) or unit_ids(units))
    encode = lambda text: np.frombuffer(encoder.encode([text])[0], "<u2").tolist()
    whole = lambda text: token_store.tokenizer(path).encode(text, add_special_tokens=False).ids
    long = "x7" * 50
    texts = ["one two 22 two", f"two 22 three {long}", "three 22 two", f"four {long} three", "two three"]
    for number, text in enumerate(texts):
        # From the third text on there is no room for units that it lacks.
        monkeypatch.setattr(token_store, "KNOWN_BYTES", 0 if number > 1 else 1 << 20)
        assert encode(text) == whole(text)
    assert new == [["one", " two", " 22"], ["two", " three", " " + long], ["three"], ["four", " " + long, " three"], ["two"]]


def test_packing_encodes_and_cuts_in_one_pass(docs, monkeypatch):
    plans = {}

    def watched(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return staged(df, label)

    monkeypatch.setattr(packing, "staged", watched)
    packing.pack(docs, tokenizer_file("word_bpe_49k.json"), 1)
    assert plans["pieces"].count("MapInArrow") == 1


def test_packing(docs, texts, empty):
    rows = packing.pack(docs, tokenizer_file("word_bpe_49k.json"), 1, capacity=128).collect()
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0) and zlib.crc32(row.ids) == row.ids_crc32
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 128 and {r.doc_id for r in rows} == set(texts)
    assert packing.pack(empty, tokenizer_file("word_bpe_49k.json"), 1).count() == 0


def test_only_telling_words_reach_the_driver(spark):
    rng = np.random.default_rng(8)
    sets = [(i % 2 == 0, np.unique(np.append(rng.integers(10, 3000, 40, np.uint64), np.array([5, 2**63 + 7] if i % 2 == 0 else [6], np.uint64)))) for i in range(300)]
    rows = spark.createDataFrame([(e, bytearray(s.tobytes())) for e, s in sets], "example boolean, words binary")
    kept = [np.frombuffer(r.words, np.uint64).tolist() for r in toxicity.telling_only(rows).collect()]
    told = toxicity.telling_words([s for e, s in sets if e], [s for e, s in sets if not e])
    assert told.tolist() == [5, 2**63 + 7]
    assert sorted(kept) == [[]] * 150 + [told.tolist()] * 150


def test_toxicity_finds_held_out_examples(spark, empty):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("aeinorst") for _ in range(3))
    toxic = {i: int(i % 8 == 0) for i in range(1500)}
    # "grumble" and "snarl" stand for insults in this made-up text.
    rows = [(i, " ".join([*(word() for _ in range(40)), *["grumble", "snarl"] * t]), None, None) for i, t in toxic.items()]
    docs, labels = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(list(toxic.items()), "doc_id bigint, toxic int")
    found = toxicity.scored(docs, toxicity.fit(docs, labels)).where(toxicity.held_out(F.col("doc_id"))).collect()
    assert found and all((r.score >= 0.5) == toxic[r.doc_id] for r in found)
    assert toxicity.keep_clean(docs, labels.where("toxic = 0")).count() == len(rows)
    assert toxicity.keep_clean(empty, labels).count() == 0
    # Labels of documents that are not there change nothing.
    more = labels.union(spark.range(2000, 9000).selectExpr("id", "0"))
    assert toxicity.fit(docs, more).bias == toxicity.fit(docs, labels).bias


def test_fingerprints(docs, texts, empty):
    rows = {r.doc_id: r for r in fingerprints.compare_with_next(docs).collect()}
    assert set(rows) == set(texts)
    assert rows[5].fingerprint == rows[6].fingerprint and rows[5].near_next == 1.0
    order = sorted(texts)
    for this, after in zip(order, order[1:] + order[:1]):
        own, other = texts[this] or "", texts[after] or ""
        edited = own[: len(own) - len(own) // 4] + other[: len(own) // 4]
        assert (rows[this].n_chars, rows[this].edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
    assert fingerprints.compare_with_next(empty).count() == 0


def test_page_text(spark):
    page = "<body><div><b>Site &amp; Co</b></div><div class='x'><p>Text %d<br>goes  on<p>End</div><nav>Menu</nav><script>'</p>'</script></body>"
    rows = [(i, "http://a.example/", page % i) for i in range(8)] + [(8, None, None), (9, "http://b.example/", "<p>a<article>b</article>")]
    found = {r.original.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found[3].startswith("Text 3 goes on") and "Site" not in found[3] and "Menu" not in found[3]
    assert (found[8], found[9]) == ("", "b")


def test_edited_copies_and_bold_text_are_no_template(spark):
    # Made-up articles: numbers 0 to 7 are one article with a word changed in each.
    parts = [f"Paragraph {k} of the article that several pages of the site carry." for k in range(6)]
    copies = [[p.replace("several", f"some{i}") if k == i % 6 else p for k, p in enumerate(parts)] for i in range(8)]
    others = [[f"Article {i} has text {k} of its own, which is on no other page." for k in range(4)] for i in range(8, 20)]
    html = lambda texts: "<article>" + "".join(f"<p>{t}</p>" for t in texts) + "<p>Follow us</p></article>"
    rows = [(i, "http://a.example/", html(t)) for i, t in enumerate(copies + others)]
    rows += [(i, "http://b.example/", f"<article><p><b>Bold {i}<p>Plain {i}</article>") for i in range(20, 28)]
    found = {r.original.page_id: r.text for r in page_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {i: "\n".join(t) for i, t in enumerate(copies + others)} | {i: f"Bold {i}\nPlain {i}" for i in range(20, 28)}


@pytest.mark.parametrize(
    "html, text",
    [
        ("<div class='content-sidebar-wrap'><p>Text</div>", "Text"),
        ("<body><div class='page has-sidebar'><article class='comments-open'>Text</article></div>", "Text"),
        ("<div class='sidebar'><main><p>Text<div class='ad'>Buy</div></main></div>", "Text"),
        ("<main><div class='widget'><article>Text</article></div></main>", "Text"),
        ("<article class='social'>Text</article>", "Text"),
        ("<article>Text</article><div id='comments'><article>Reply</article></div>", "Text"),
        ("<p>Text<div class='wide sidebar'>Links</div>", "Text"),
        ("<span class='ad'>Buy<article>Text</article></span>", "Text"),
    ],
)
def test_marked_parts_of_pages(html, text):
    assert [block[0] for block in page_text.PageReader().read(html)] == [text]


def test_revisits(spark):
    tag = lambda v: [("ETag", v), ("Content-Length", "9")]
    rows = [
        ("a", "http://www.x.example/p/", 10, 200, tag("1"), "first"), ("b", "https://x.example/p#top", 20, 304, tag("1"), None),
        ("c", "http://x.example/p", 30, 200, tag("2"), "second"), ("d", "http://x.example/p", 40, 304, tag("1"), None),
        ("e", "http://x.example/p", 5, 304, None, None), ("f", None, None, 304, None, None),
    ]
    schema = "record_id string, url string, at int, status int, headers array<struct<name: string, value: string>>, payload string"
    records = spark.createDataFrame(rows, schema).selectExpr("*", "timestamp_seconds(at) fetched_at")
    found = {r.record_id: (r.original_id, r.outcome, r.payload) for r in revisits.resolve(records).collect()}
    assert found == {"b": ("a", "resolved", "first"), "d": ("c", "changed", None), "e": (None, "missing", None), "f": (None, "missing", None)}


def test_rows_without_an_id_and_clashing_columns(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(None, text, 1), (None, text, 2), (7, text, 3), (8, text + " more", 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, copied_id int")
    assert {r.original.copied_id: bytes(r.kept).decode() for r in repeats.remove_repeats(docs).collect()} == {1: text, 2: text, 3: "", 4: " more"}
    assert {r.copied_id for r in similar.keep_one(docs.where("doc_id IS NOT NULL")).collect()} == {3}
