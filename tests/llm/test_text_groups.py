"""Near-duplicate groups, benchmark search and packing against plain versions."""

import os
import random

import numpy as np
import xxhash

from offerkit.llm import decontaminate, packing, simhash

SCHEMA = "doc_id long, text string, root string, print string, length string"


def documents(spark, texts):
    """Documents with extra columns named like those the operators use inside."""
    return spark.createDataFrame([(i, t, "r", "p", "l") for i, t in enumerate(texts)], SCHEMA)


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate({c: " " for c in range(9, 14)}).split(" ") if w]
    grams = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("ab cd Ef gh\tij kl É x".split(" ")) for _ in range(60)) for _ in range(12)]
    texts = [None, "", " \n", "one", "ONE", "a b", *base]
    texts += [t + " " + extra for t in base for extra in ("zz", "yy zz", "q")] + base[:3]
    prints = [plain_fingerprint(t) for t in texts]
    roots = list(range(len(texts)))
    for _ in texts:
        roots = [min(roots[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    got = simhash.near_duplicates(spark, documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, roots))}
    kept = simhash.one_per_group(spark, documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(roots)) and kept.columns == documents(spark, []).columns


def test_one_row_stays_of_copies_that_share_an_id_or_have_none(spark):
    rows = [(7, "loaded twice")] * 2 + [(None, "without an id")] * 3 + [(1, "first text"), (2, "first text"), (2, "quite another text here")]
    kept = simhash.one_per_group(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[0], rows[2], rows[5], rows[7]]))


def test_close_fingerprints_meet_at_an_anchor():
    rng = np.random.default_rng(5)
    for blocks in (4, 13, 30):
        a = rng.integers(0, 2**64, 300, dtype=np.uint64)
        b = a ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 300, dtype=np.uint64))
        nearest = simhash.anchors(a, blocks, 2)[0]
        _, rows, reached = simhash.anchors(b, blocks, 2)
        copies = set(zip(rows.tolist(), reached.tolist()))
        assert all((i, anchor) in copies for i, anchor in enumerate(nearest.tolist()))


def edit_distance_within(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
    return min(row)


def test_best_match_equals_distance_table():
    rng = random.Random(4)
    for _ in range(200):
        item = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 70)))
        text = "".join(rng.choice("abc") for _ in range(rng.randrange(0, 90)))
        assert decontaminate.best_match(item, text)[0] == edit_distance_within(item, text)


def test_finds_exact_and_edited_items(spark):
    rng = random.Random(6)
    item = " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(30))
    edited = item[:50] + "X" + item[52:120] + "yy" + item[120:]
    texts = [f"before {item} after", f"Before\n{edited.upper()} after", item[: len(item) // 2], None, "", item.replace(" ", "\n")]
    benchmark = spark.createDataFrame([(7, item, 1), (8, None, 1), (9, "", 1)], "item_id long, text string, doc_id long")
    found = decontaminate.find_items(spark, documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == {(0, 7, 0), (1, 7, 4), (5, 7, 0)}
    clean = decontaminate.without_contaminated(documents(spark, texts), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3, 4]


def test_items_are_found_in_whole_words_only():
    """Against the distance of each item to every stretch of whole words."""
    rng = random.Random(3)
    words = ["yes", "a", "yesterday", "was", "fine,", "as", "far"]

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, c in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, d in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
        return row[-1]

    hits = 0
    for _ in range(150):
        text = " ".join(rng.choice(words) for _ in range(12))
        start = rng.randrange(20)
        item = decontaminate.normalise(text[start : start + rng.randrange(8, 40)].replace("s", rng.choice("sx"), 1))
        budget = int(len(item) * 0.1)
        edges = [i for i in range(len(text) + 1) if decontaminate.word_edge(text, i)]
        best = min(distance(item, text[a:b]) for a in edges for b in edges if a <= b)
        found = decontaminate.ItemFinder([(1, item)], 0.1).find(text)
        if len(item.split()) < decontaminate.LEAST_WORDS:
            assert not found
        else:
            assert [f[3] for f in found] == [best] * (best <= budget), (item, text)
            assert all(distance(item, text[a:b]) == d for _, a, b, d in found)
            hits += best <= budget
    assert hits > 20
    assert decontaminate.ItemFinder([(1, "yes"), (2, "a")], 0.05).find("yesterday was fine") == []
    assert decontaminate.ItemFinder([(1, "yes")], 0.05).find("yes") == [(1, 0, 3, 0)]


def test_clean_rows_stay_beside_contaminated_ones_of_the_same_id(spark):
    rows = [(None, "holds the made up item"), (None, "clean"), (3, "the made up item"), (3, "clean too"), (4, None)]
    benchmark = spark.createDataFrame([(1, "made up item")], "item_id long, text string")
    clean = decontaminate.without_contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert sorted(map(str, map(tuple, clean.collect()))) == sorted(map(str, [rows[1], rows[3], rows[4]]))


def test_packing_places_every_token_once(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["the", "cat,", "Sat", "on", "été", "<|endoftext|>", "x\x1cy"]) for _ in range(rng.randrange(0, 90))) for _ in range(150)]
    texts += [None, "", "same text here"] + ["same text here"] * 20
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(documents(spark, texts), path, 32, with_ids=True)
    packed = packing.pack(spark, pieces, 32)
    rows = packed.collect()
    encoder, ids = packing.WordEncoder(path), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == 32 * r.piece and r.length == len(r.ids) // 4 <= 32
        ids[r.doc_id] = ids.get(r.doc_id, []) + np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {i: encoder.tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 32 and len(sequences) <= 1.05 * sum(sequences.values()) / 32 + 1
    whole = {r.sequence_id: len(r.ids) // 4 for r in packing.packed_sequences(packed).collect()}
    assert whole == sequences


def test_empty_tables(spark):
    none = documents(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert simhash.near_duplicates(spark, none).count() == 0
    assert decontaminate.find_items(spark, none, benchmark).count() == 0
    assert packing.pack(spark, packing.token_pieces(none, path, 32), 32).count() == 0
