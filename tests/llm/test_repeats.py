"""Removal of repeated passages against a plain search over all windows."""

import hashlib
import random

import pytest

from offerkit.llm import repeats


def plain(texts, length):
    """Removed bytes by looking up every window of every text."""
    data = [(t or "").encode() for t in texts]
    seen = {}
    for t in data:
        for i in range(len(t) - length + 1):
            seen[t[i : i + length]] = seen.get(t[i : i + length], 0) + 1
    out = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
    return out


def made_up_texts(seed):
    rng = random.Random(seed)
    words = ["alpha", "béta", "gamma", "delta", "of", "the", "ünd", "so", "x"]
    say = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [say(30) for _ in range(4)]
    texts = ["", None, "ab" * 300, "z" * 500, say(3)]
    for _ in range(40):
        parts = [rng.choice(shared)[rng.randrange(20) : 90 + rng.randrange(60)] if rng.random() < 0.4 else say(rng.randrange(1, 25)) for _ in range(rng.randrange(1, 6))]
        texts.append(rng.choice([" ", ""]).join(parts))
    return texts + texts[5:12] + [texts[20] + "!"]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_plain_search(spark, seed):
    texts = made_up_texts(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, version string")
    got = {r[0]: tuple(r)[1:] for r in repeats.repeat_report(spark, docs, 64).collect()}
    assert got == dict(enumerate(plain(texts, 64)))


def test_long_texts_are_taken_in_pieces():
    block = repeats.BLOCK
    text = "é" * (block + 10)
    pieces = list(repeats._text_pieces([type("V", (), {"as_py": lambda self: text})()], 400))
    starts = [(at, len(piece) - 400 + 1) for _, at, piece in pieces]
    assert starts[0] == (0, block) and sum(n for _, n in starts) == len(text.encode()) - 400 + 1


def test_cleaned_documents_keep_rows_and_columns(spark):
    passage = "made up passage for the test " * 5
    rows = [(1, "one " + passage, "en"), (2, passage + " two", "en"), (3, "clean", None), (4, None, "fr"), (None, "no id", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeats string")
    got = {r.doc_id: (r.text, r.repeats) for r in repeats.without_repeats(spark, docs, 100).collect()}
    # The blank before the passage repeats too, since the passage holds it between its parts.
    assert got == {1: ("one", "en"), 2: (" two", "en"), 3: ("clean", None), 4: (None, "fr"), None: ("no id", "de")}
    digests = [hashlib.sha256((got[r[0]][0] or "").encode()).hexdigest() for r in rows]
    assert digests == [p[3] for p in plain([r[1] for r in rows], 100)]


def test_texts_without_an_id_keep_apart(spark):
    # Made-up texts; the first two have the same 32-bit Spark hash.
    passage = "made up passage for the test " * 5
    clean = "clean text number 157521 that nothing repeats, of which every byte stays where it is, from the first to the last of them all"
    rows = [(None, passage + "11099"), (None, clean), (None, passage + "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert docs.where("doc_id is null").selectExpr("hash(text) h").distinct().count() == 2
    assert sorted(r.text for r in repeats.without_repeats(spark, docs, 100).collect()) == ["11099", clean, "x"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.repeat_report(spark, docs).count() == 0
