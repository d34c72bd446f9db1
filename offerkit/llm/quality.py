"""Document quality without hand-made labels.

Several rough labellers vote good, bad or nothing on each document. Expectation
maximisation estimates how accurate each one is from how they agree over the whole
corpus, and so how likely a document with given votes is good. Those
probabilities train a linear scorer over hashed word features on a bounded sample;
the scorer then judges every document.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.session import saved

GOOD, BAD, NONE = 1, 0, 2

BUCKETS = 1 << 12
SYMBOLS = b"#$%&*|<>{}[]=^~@\\_"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Letters and digits by kind, to see the shape of words in any language.
_SHAPES = re.compile(r"([^\W\d_]+)|(\d+)")


def _band(value: float, good: float, bad: float) -> int:
    """Vote on a value that is better when small."""
    return GOOD if value <= good else BAD if value >= bad else NONE


def votes(text: str) -> list[int]:
    """What each labeller says: symbols, capitals, repeated words, lone signs, endings of sentences, word length."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n, size = len(words), max(len(data), 1)
    if not n:
        return [BAD] * 6
    symbols = (size - len(data.translate(None, SYMBOLS))) / n
    capitals = (size - len(data.translate(None, UPPER))) / size
    again = sum(map(bytes.__eq__, words, words[1:])) / n
    lone = sum(data.count(b" " + bytes([c]) + b" ") for c in SYMBOLS)
    ends = sum(data.count(c) for c in (b". ", b".\n", b"! ", b"? ")) + data.endswith((b".", b"!", b"?"))
    return [
        _band(symbols, 0.05, 0.3),
        _band(capitals, 0.06, 0.2),
        _band(again, 0.03, 0.2),
        _band(lone / n, 0.03, 0.2),
        GOOD if 3 <= n / max(ends, 1) <= 40 else BAD if n > 60 else NONE,
        NONE if 2.5 <= (size - n) / n <= 10 else BAD,
    ]


def labeller_model(counts: dict[tuple[int, ...], int], steps: int = 100) -> dict[tuple[int, ...], float]:
    """Probability of good quality for each pattern of votes, given how often each occurs.

    Every labeller has its own chances of each vote on good and on bad documents;
    they start from a majority vote and are fitted by expectation maximisation.
    """
    patterns = np.array(list(counts), dtype=int)
    weight = np.array(list(counts.values()), dtype=float)
    said = np.stack([patterns == v for v in (BAD, GOOD, NONE)], axis=2).astype(float)
    lean = said[:, :, GOOD].sum(axis=1) - 2 * said[:, :, BAD].sum(axis=1)
    good = 1 / (1 + np.exp(-lean))
    for _ in range(steps):
        chance = []
        for member in (1 - good, good):
            share = np.einsum("p,plv->lv", weight * member, said) + 0.5
            chance.append((np.log((weight * member).sum() + 1), np.log(share / share.sum(axis=1, keepdims=True))))
        odds = [prior + np.einsum("plv,lv->p", said, logs) for prior, logs in chance]
        good = 1 / (1 + np.exp(np.clip(odds[0] - odds[1], -50, 50)))
    return {tuple(p): float(g) for p, g in zip(patterns.tolist(), good)}


def hashed_features(text: str) -> np.ndarray:
    """Unit vector of hashed word shapes, pairs of shapes, and words said twice in a row."""
    words = text.split()
    shapes = _SHAPES.sub(lambda m: ("A" if m[0].isupper() else "a") if m[1] else "0", text).split()
    found = Counter(shapes)
    found.update(map(" ".join, zip(shapes, shapes[1:])))
    found["twice"] = sum(map(str.__eq__, words, words[1:]))
    vector = np.zeros(BUCKETS)
    for shape, n in found.items():
        vector[zlib.crc32(shape.encode("utf-8", "surrogatepass")) % BUCKETS] += n
    length = np.linalg.norm(vector)
    return vector / length if length else vector


def fit_scorer(texts: list[str], targets: list[float], passes: int = 300, rate: float = 8.0) -> np.ndarray:
    """Weights (the last one constant) of a logistic scorer trained on probabilities."""
    points = np.array([np.r_[hashed_features(t), 1.0] for t in texts]).reshape(-1, BUCKETS + 1)
    wanted, weights = np.array(targets), np.zeros(BUCKETS + 1)
    for _ in range(passes):
        chance = 1 / (1 + np.exp(-np.clip(points @ weights, -30, 30)))
        weights -= rate * (points.T @ (chance - wanted) / max(len(texts), 1) + 1e-5 * weights)
    return weights


def classify(spark: SparkSession, documents: DataFrame, sample_rows: int = 4000, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``keep`` (score at least ``threshold``) of every row.

    Votes are counted over all documents; at most ``sample_rows`` documents,
    picked by a hash of their id, train the scorer. Null texts count as empty and
    empty texts score 0. Repeated rows stay repeated; other columns are ignored.
    """

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([votes(t.as_py() or "") for t in batch.column(1)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), found], ["doc_id", "votes"])

    ballots = saved(spark, documents.select("doc_id", "text").mapInArrow(voted, "doc_id long, votes array<long>"), "votes")
    # At most three to the power of the number of labellers.
    counts = {tuple(r.votes): r["count"] for r in ballots.groupBy("votes").count().collect()}
    if not counts:
        return spark.createDataFrame([], "doc_id long, score double, keep boolean")
    quality = labeller_model(counts)
    picked = F.broadcast(ballots.orderBy(F.xxhash64("doc_id")).limit(sample_rows).dropDuplicates(["doc_id"]))
    sample = documents.select("doc_id", "text").join(picked, "doc_id").select("text", "votes").limit(sample_rows).toArrow().to_pydict()
    weights = fit_scorer([t or "" for t in sample["text"]], [quality[tuple(v)] for v in sample["votes"]])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text in batch.column(1):
                text = text.as_py() or ""
                height = hashed_features(text) @ weights[:-1] + weights[-1]
                scores.append(float(1 / (1 + np.exp(-np.clip(height, -30, 30)))) if text.strip() else 0.0)
            keep = [s >= threshold for s in scores]
            columns = [batch.column(0).cast(pa.int64()), pa.array(scores, pa.float64()), pa.array(keep, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "keep"])

    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double, keep boolean")
