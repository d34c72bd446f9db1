"""Source comparison, lexical search and language-model scores against plain versions."""

import math
import os
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from offerkit.llm import corpus_sql, divergence, lexical, queries, suffix_tree, terms


def duck_rows(sql, **tables):
    con = duckdb.connect()
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {path}")
    return sorted(con.execute(sql).fetchall(), key=repr)


def assert_equals_sql(df, sql, **tables):
    assert sorted((tuple(r) for r in df.collect()), key=repr) == duck_rows(sql, **tables)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_jobs_equal_their_statements(spark, request, folder):
    folder = request.getfixturevalue(folder)
    tables = {n: f"read_parquet('{os.path.join(folder, n)}.parquet')" for n in ("documents", "benchmark")}
    assert_equals_sql(queries.source_differences(spark, folder), corpus_sql.SOURCE_DIFFERENCES, **tables)
    assert_equals_sql(queries.documents_for_items(spark, folder), corpus_sql.DOCUMENTS_FOR_ITEMS, **tables)


def test_joint_levels_count_terms_for_every_pair(monkeypatch):
    monkeypatch.setattr(divergence, "TILE_COLUMNS", 3)
    counts = np.random.default_rng(5).integers(0, 4, (50, 4))
    want = Counter((a, x[a], b, x[b]) for x in counts.tolist() for a in range(4) for b in range(a + 1, 4))
    got = divergence.joint_levels(counts)
    assert {tuple(map(int, c[:4])): int(c[4]) for c in zip(*got)} == want


def test_sources_with_little_text(spark):
    rows = [("Ab ab", "en", None, 1), (None, "en", "s", 2), ("...", None, "s", 3), ("x", None, "t", 4)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term int")
    got = {tuple(r) for r in divergence.source_divergence(spark, docs, least_docs=1).collect()}
    # Each language has one common term, at rate 1 + 10^9 in every source.
    assert got == {("en", "", "pair", "s", 0, 1), ("en", "s", "pair", "", 0, 1), ("", "s", "pair", "t", 0, 1), ("", "t", "pair", "s", 0, 1)}
    none = divergence.source_divergence(spark, docs)
    assert {(r.part, r.value) for r in none.collect()} == {("pair", 0)} and none.count() == 4
    assert divergence.source_divergence(spark, docs.limit(0)).count() == 0


def test_search_keeps_ties_repeats_and_huge_items(spark, monkeypatch):
    monkeypatch.setattr(lexical, "TILE_DOCUMENTS", 4)
    monkeypatch.setattr(lexical, "TILE_ITEMS", 1)
    rows = [(i, "same words here", "x") for i in range(30, 0, -1)] + [(7, "same words here", "x"), (None, "same", "x"), (99, None, "x"), (98, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    # The second item repeats a word so often that its weights need several exact parts.
    items = [(1, "words"), (1, "words"), (2, "same " * 400_000 + "other"), (3, "absent"), (4, None)]
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = lexical.rank_documents(spark, docs, asked, k=9).orderBy("item_id", "rank").collect()
    assert [(r.rank, r.doc_id) for r in got if r.item_id == 1] == list(enumerate([1, 2, 3, 4, 5, 6, 7, 7, 8], 1))
    assert {r.item_id for r in got} == {1, 2}
    weight, shortest = math.floor(1000 * math.log(66 / 65)), [r for r in got if r.item_id == 2][0]
    mean = 94
    assert shortest.doc_id is None and shortest.score == 400_000 * weight * (10**9 // (1000 + 12 * (75 + 25 * 32 // mean)))
    assert lexical.rank_documents(spark, docs.limit(0), asked).count() == 0
    assert lexical.rank_documents(spark, docs, asked.limit(0)).count() == 0


def test_exact_parts_add_up():
    weights = np.array([[5, 2**34, 1], [0, 0, 7]])
    parts = list(lexical.exact_parts(weights))
    assert len(parts) == 2 and (sum(parts) == weights).all()
    assert all((p.sum(axis=1) * lexical.IMPACT_BOUND < lexical.EXACT).all() for p in parts)


def plain_tree(texts, learned, least, cost):
    """The suffix tree's scores from dictionaries of counts."""
    docs = [[*(t or "").lower().split(), None] for t in texts]
    follow = {}
    for doc in [d for d, use in zip(docs, learned) if use]:
        for i, word in enumerate(doc):
            for n in range(min(i, 2) + 1):
                follow.setdefault(tuple(doc[i - n : i]), Counter())[word] += 1
    root = follow.get((), Counter())
    total, distinct = sum(root.values()), len(root)

    def kept(context):
        after = follow.get(context, Counter())
        uses = sum(after.values())
        return uses >= least and sum(n * math.log(n / uses / chance(w, context[1:])) for w, n in after.items()) > cost * len(after)

    def chance(word, context):
        if not context:
            return (root[word] + 1) / (total + distinct + 1)
        if not kept(context):
            return chance(word, context[1:])
        after = follow[context]
        return (after[word] + len(after) * chance(word, context[1:])) / (sum(after.values()) + len(after))

    out = []
    for doc in docs:
        score = sum(math.log10(chance(w, tuple(doc[max(i - 2, 0) : i]))) for i, w in enumerate(doc))
        out.append((len(doc), sum(root[w] > 0 for w in doc), total, sum(math.log10(chance(w, ())) for w in doc), score))
    if total:
        for context in [c for c in follow if kept(c) or not c]:
            assert math.isclose(sum(chance(w, context) for w in root) + chance("unseen word", context), 1)
    return out


def test_suffix_tree_equals_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(terms, "PIECE", 64)
    rng = random.Random(4)
    phrases = ["The cat sat on\nthe mat", "a dog ran", "über\talles geht", "it is so", "x" * 200]
    texts = [" ".join(rng.choice(phrases + ["cat", "dog", f"w{rng.randrange(9)}"]) for _ in range(rng.randrange(12))) for _ in range(90)] + [None, "", " \n "]
    rows = [(i, t, i % 7 != 2, 1.0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, use boolean, score double")
    got = {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in suffix_tree.score_texts(spark, docs, F.col("use"), 3, 1.0).collect()}
    want = plain_tree(texts, [r[2] for r in rows], 3, 1.0)
    assert got == {i: pytest.approx(w) for i, w in enumerate(want)}
    assert sum(w[4] for w in want) > sum(w[3] for w in want)


def test_suffix_tree_without_anything_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    got = suffix_tree.score_texts(spark, docs, F.lit(None).cast("boolean")).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in got) == [(1, 0, 0, 0, 0), (3, 0, 0, 0, 0), (3, 0, 0, 0, 0)]
    assert suffix_tree.score_texts(spark, docs.limit(0), F.lit(True)).count() == 0


def test_word_keys_tell_words_apart():
    words = [f"{i}".encode() for i in range(50_000)]
    keys = terms.word_keys(b"  " + b" ".join(words + words[:10]) + b" ")[0]
    assert len(set(keys.tolist())) == 50_000 and (keys[:10] == keys[-10:]).all()
