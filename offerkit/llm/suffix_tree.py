"""Log-probabilities of texts under a probabilistic suffix tree over words.

The tree's states are contexts of zero, one or two preceding words. A context is
kept when what follows it diverges enough from what follows its shorter suffix,
measured on the corpus. Each kept state smooths its own next-word distribution with
that of its suffix, and a word is scored by the longest kept suffix of the words
before it.

The tree grows with the corpus, so no machine holds all of it. Documents lie in
blocks of bounded size. A block lists its distinct words and word sequences once,
with what it knows of them; equal entries of all blocks meet, are added up, and each
block gets the totals of its own entries back. However common a word is, it
travels once for each block, and a task never sees more than one block or one share
of all entries.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.llm.terms import END_KEY, WHITE_SPACE, closed_texts, mixed, numbered, term_table, word_keys
from offerkit.session import Scratch, saved

#: Text of one block, on average.
BLOCK_BYTES = 8 << 20

#: Files the blocks are spread over, at most.
MOST_BUCKETS = 50_000

_TABLE = term_table(WHITE_SPACE, wanted=False)

#: What blocks exchange: uses of words, pairs and triples, and spread and gain of one- and two-word contexts.
WORDS, PAIRS, AFTER_WORDS, TRIPLES, AFTER_PAIRS = range(5)
#: The kinds exchanged in each step.
KINDS = ((WORDS, PAIRS), (AFTER_WORDS, TRIPLES), (AFTER_PAIRS,))
SENT_SCHEMA = "block int, kind int, part int, keys binary, sums binary"
TOTALS_SCHEMA = "block int, kind int, part int, sums binary, known long, uses double"


def _followed(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of word sequences, from those of all but the last word and that word's."""
    return mixed(before * np.uint64(3) + word + np.uint64(1))


def packed(values: np.ndarray) -> bytes:
    """64-bit values as bytes, all first bytes first: sorted keys and small counts then compress well."""
    return values.reshape(-1).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T.copy().view(kind).reshape(-1)


class Distinct:
    """The distinct keys among those at some positions."""

    def __init__(self, keys: np.ndarray, positions: np.ndarray):
        self.positions = positions
        self.keys, self.number = numbered(keys)
        self.example = np.zeros(len(self.keys), dtype=np.int64)
        self.example[self.number] = positions

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.number, weights=values, minlength=len(self.keys))


class Tree:
    """What the tree says about one block of texts, as far as the totals of all blocks are known."""

    def __init__(self, texts: list[bytes | None], learned: np.ndarray, totals: dict[int, np.ndarray], tokens: float, distinct: int, settings: tuple):
        self.totals, self.least, self.cost = totals, *settings
        tokens_of = word_keys(closed_texts(texts, _TABLE))[0]
        closing = tokens_of == END_KEY
        self.ends = np.flatnonzero(closing)
        self.learned = np.repeat(learned, np.diff(self.ends, prepend=-1)).astype(np.float64)
        self.words = Distinct(tokens_of, np.arange(len(tokens_of)))
        second = np.flatnonzero(~closing[:-1]) + 1
        pair = np.zeros(len(tokens_of), dtype=np.uint64)
        pair[second] = _followed(tokens_of[second - 1], tokens_of[second])
        self.pairs = Distinct(pair[second], second)
        self.pair_at = np.full(len(tokens_of), -1)
        self.pair_at[second] = self.pairs.number
        if WORDS in totals:
            self.uses = totals[WORDS][:, 0]
            self.chance = (self.uses + 1) / (tokens + distinct + 1)
            self.pair_uses = totals[PAIRS][:, 0]
            self.context = self.words.number[self.pairs.example - 1]
            self.last = self.words.number[self.pairs.example]
            third = second[(self.pair_at[second - 1] >= 0)]
            third = third[self.pair_uses[self.pair_at[third - 1]] >= self.least]
            self.triples = Distinct(_followed(pair[third - 1], tokens_of[third]), third)
        if AFTER_WORDS in totals:
            self.pair_chance = self._smoothed(self.pair_uses, self.uses, totals[AFTER_WORDS], self.context, self.chance[self.last])
            self.triple_context = self.pair_at[self.triples.example - 1]
            self.triple_suffix = self.pair_chance[self.pair_at[self.triples.example]]

    def _smoothed(self, uses: np.ndarray, context_uses: np.ndarray, spread_and_gain: np.ndarray, context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
        """Next-word probabilities in each sequence's context, or those of its ``suffix`` where the context is not kept."""
        spread, gain = np.rint(spread_and_gain[:, 0]), spread_and_gain[:, 1]
        kept = (context_uses >= self.least) & (gain > self.cost * spread)
        own = (uses + spread[context] * suffix) / np.maximum(context_uses + spread, 1)[context]
        return np.where(kept[context], own, suffix)

    def _spread_and_gain(self, found: Distinct, uses: np.ndarray, context_uses: np.ndarray, context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
        """This block's share in the number of words seen after each context, and in their divergence from the suffix."""
        own = found.sums(self.learned[found.positions])
        held = own > 0
        own, uses, at, suffix = own[held], uses[held], context[held], suffix[held]
        sums = [np.bincount(at, weights=w, minlength=len(context_uses)) for w in (own / uses, own * np.log(uses / (context_uses[at] * suffix)))]
        return np.stack(sums, axis=1)

    def entries(self, step: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Kind, keys and values of what this block sends in a step."""
        if step == 0:
            return [(kind, d.keys, d.sums(self.learned[d.positions])[:, None]) for kind, d in ((WORDS, self.words), (PAIRS, self.pairs))]
        if step == 1:
            after = self._spread_and_gain(self.pairs, self.pair_uses, self.uses, self.context, self.chance[self.last])
            return [(AFTER_WORDS, self.words.keys, after), (TRIPLES, self.triples.keys, self.triples.sums(self.learned[self.triples.positions])[:, None])]
        after = self._spread_and_gain(self.triples, self.totals[TRIPLES][:, 0], self.pair_uses, self.triple_context, self.triple_suffix)
        asked = self.pair_uses >= self.least
        return [(AFTER_PAIRS, self.pairs.keys[asked], after[asked])]

    def scores(self) -> dict[str, np.ndarray]:
        """Tokens, known tokens and log10 probabilities of each text: by word counts alone, and by the tree."""
        after = np.zeros((len(self.pairs.keys), 2))
        after[self.pair_uses >= self.least] = self.totals[AFTER_PAIRS]
        chance = self.chance[self.words.number]
        by_tree = chance.copy()
        by_tree[self.pairs.positions] = self.pair_chance[self.pairs.number]
        longest = self._smoothed(self.totals[TRIPLES][:, 0], self.pair_uses, after, self.triple_context, self.triple_suffix)
        by_tree[self.triples.positions] = longest[self.triples.number]
        starts = np.r_[0, self.ends[:-1] + 1]
        return {
            "n_tokens": np.diff(self.ends, prepend=-1),
            "n_known": np.add.reduceat((self.uses > 0)[self.words.number].astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10(chance), starts),
            "score": np.add.reduceat(np.log10(by_tree), starts),
        }


def _blocks(scratch: Scratch, documents: DataFrame, may_learn: Column) -> tuple[DataFrame, int, str]:
    """``documents`` dealt into blocks, in a table bucketed by block so that later steps leave the texts where they are."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    buckets = min(blocks, MOST_BUCKETS)
    rows = documents.select(
        F.pmod(F.monotonically_increasing_id(), F.lit(blocks)).cast("int").alias("block"),
        F.col("doc_id").cast("long"),
        F.coalesce(may_learn, F.lit(False)).alias("learned"),
        F.col("text").cast("binary"),
    )
    name = f"suffix_tree_blocks_{uuid.uuid4().hex}"
    writer = rows.repartition(buckets, "block").write.bucketBy(buckets, "block").option("compression", "zstd")
    writer.option("path", f"{scratch.path}/blocks").saveAsTable(name)
    return scratch.spark.table(name), blocks, name


def _added_up(sent: DataFrame) -> DataFrame:
    """The totals of all blocks for every entry of each block, in the order sent.

    ``known`` and ``uses`` count a share's entries in use and their sum, once for each share.
    """

    def add(share: pa.Table) -> pa.Table:
        keys = [unpacked(k.as_py(), np.uint64) for k in share["keys"]]
        sums = np.concatenate([unpacked(s.as_py(), np.float64).reshape(len(k), -1) for s, k in zip(share["sums"], keys)])
        distinct, number = numbered(np.concatenate(keys))
        totals = np.stack([np.bincount(number, weights=column, minlength=len(distinct)) for column in sums.T], axis=1)
        edges = np.cumsum([0] + [len(k) for k in keys])
        returned = pa.array([packed(totals[number[a:b]]) for a, b in zip(edges, edges[1:])], pa.binary())
        once = np.arange(len(keys)) == 0
        known, uses = once * int((totals[:, 0] > 0).sum()), once * totals[:, 0].sum()
        return pa.table([share["block"], share["kind"], share["part"], returned, pa.array(known), pa.array(uses)], ["block", "kind", "part", "sums", "known", "uses"])

    return sent.groupBy("kind", "part").applyInArrow(add, TOTALS_SCHEMA)


def score_texts(spark: SparkSession, documents: DataFrame, may_learn: Column, least_uses: int = 4, cost: float = 2.0) -> DataFrame:
    """Log10 probability of every text under a suffix tree learned from the rows that ``may_learn`` allows.

    ASCII letters are lower-cased, words end at ASCII white space, and each text
    closes with an end token. Returns ``doc_id``, ``learned``, ``n_tokens``, ``n_known``
    (tokens seen in learning), ``train_tokens``, ``base_score`` (from word counts c
    alone: (c + 1) / (N + V + 1) for each token) and ``score``.

    A context is kept if it was seen ``least_uses`` times and the words after it
    gain more than ``cost`` nats for each different one, compared with its suffix.
    Null texts count as empty; repeated rows are scored, and learned from, each
    time; rows for which ``may_learn`` is null are not learned from. Other columns
    are ignored. Without any row to learn from, every token has probability 1.
    """
    with Scratch(spark, "suffix_tree") as scratch:
        return _score(scratch, documents, may_learn, (least_uses, cost))


def _score(scratch: Scratch, documents: DataFrame, may_learn: Column, settings: tuple[int, float]) -> DataFrame:
    """`score_texts`, with all tables but the result in ``scratch``."""
    table, blocks, name = _blocks(scratch, documents, may_learn)
    tokens, distinct = 0.0, 0

    def tree(step: int, texts: pa.Table, replies: pa.Table | None) -> Tree:
        found: dict[int, list[bytes]] = {kind: [] for answered in KINDS[:step] for kind in answered}
        if replies is not None:
            for row in replies.sort_by([("kind", "ascending"), ("part", "ascending")]).to_pylist():
                found[row["kind"]].append(row["sums"])
        sums = {k: np.concatenate([np.zeros(0), *(unpacked(p, np.float64) for p in parts)]) for k, parts in found.items()}
        totals = {k: s.reshape(-1, 2 if k in (AFTER_WORDS, AFTER_PAIRS) else 1) for k, s in sums.items()}
        return Tree(texts["text"].to_pylist(), texts["learned"].to_numpy(), totals, tokens, distinct, settings)

    def sending(step: int):
        def send(texts: pa.Table, replies: pa.Table | None) -> pa.Table:
            rows = []
            for kind, keys, values in tree(step, texts, replies).entries(step):
                part = ((keys >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
                edges = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(keys)] if len(keys) else np.zeros(1, dtype=int)
                for a, b in zip(edges, edges[1:]):
                    rows.append((texts["block"][0].as_py(), kind, int(part[a]), packed(keys[a:b]), packed(values[a:b])))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
            return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["block", "kind", "part", "keys", "sums"])

        return send

    def score(texts: pa.Table, replies: pa.Table) -> pa.Table:
        found = tree(len(KINDS), texts, replies).scores()
        return pa.table([texts["doc_id"], texts["learned"], *map(pa.array, found.values())], ["doc_id", "learned", *found])

    def with_replies(replies: DataFrame):
        return table.groupBy("block").cogroup(replies.select("block", "kind", "part", "sums").groupBy("block"))

    first = table.groupBy("block").applyInArrow(lambda texts: sending(0)(texts, None), SENT_SCHEMA)
    replies = scratch.saved(_added_up(first))
    learned = replies.where(F.col("kind") == WORDS).agg(F.sum("uses").alias("uses"), F.sum("known").alias("known")).first()
    tokens, distinct = learned.uses or 0.0, learned.known or 0
    for step in (1, 2):
        sent = with_replies(replies).applyInArrow(sending(step), SENT_SCHEMA)
        replies = replies.unionByName(scratch.saved(_added_up(sent)))
    schema = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"
    scores = saved(scratch.spark, with_replies(replies).applyInArrow(score, schema), "scores")
    scratch.spark.sql(f"DROP TABLE {name}")
    return scores.withColumn("train_tokens", F.lit(int(tokens)).cast("long"))
