"""Toxicity scores from a weighted grammar of clauses.

Small transducers for targets, negation, reported speech, threats and insults
read a clause side by side. Their joint state weighs each insult or threat where it
stands: aimed at someone it counts more, denied or quoted it counts less. A
document is scored by its clauses, not by isolated words. The insults' stems and
weights, and the step from clause scores to a probability, are learned from
labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words that set the grammar's states, in English, German, French and Spanish.
TARGETS = frozenset("you your youre he she they du dein ihr euch sie tu toi ton vous votre tú usted ustedes vosotros".split())
NEGATIONS = frozenset("not no never isnt arent nicht kein keine nie pas jamais aucun nunca jamás ningún".split())
REPORTS = frozenset("said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())
THREATS = frozenset("kill hurt destroy murder töten umbringen verprügeln tuer frapper détruire matar golpear destruir".split())

AIMED, DENIED, QUOTED = 1.25, 0.5, 0.5

#: Words after a negation that it reaches.
NEGATION_REACH = 3

STEM_LENGTHS = range(3, 10)

#: Words whose weight a Python worker remembers; when full, it starts afresh.
REMEMBERED = 500_000

TOKENS = re.compile(r"\w+|[.!?;\n]")


def stems(word: str) -> list[str]:
    """The beginnings of a word and, marked with ``$``, the word itself."""
    return [word[:n] for n in STEM_LENGTHS if n < len(word)] + [word + "$"]


@dataclass
class ToxicityModel:
    """Insult stems with weights, and the logistic curve over clause features."""

    stems: dict[str, float]
    curve: np.ndarray = field(default_factory=lambda: np.array([-3.0, 1.0, 1.0, 1.0]))

    def __post_init__(self):
        self.seen: set[str] = set()
        self.insults: dict[str, float] = {}

    def _learn_words(self, words: set[str]) -> None:
        if len(self.seen) > REMEMBERED:
            self.seen, self.insults = set(), {}
        for word in words - self.seen:
            weight = max((self.stems.get(s, 0.0) for s in stems(word)), default=0.0)
            if weight > 0:
                self.insults[word] = weight
        self.seen |= words

    def clause(self, words: list[str]) -> tuple[float, float]:
        """Insult and threat score of one clause."""
        aim = AIMED if not TARGETS.isdisjoint(words) else 1.0
        denied, quoted, insult, threat = 0, 1.0, 0.0, 0.0
        for word in words:
            weight = aim * quoted * (DENIED if denied else 1.0)
            denied = NEGATION_REACH if word in NEGATIONS else max(denied - 1, 0)
            if word in REPORTS:
                quoted = QUOTED
            insult += weight * self.insults.get(word, 0.0)
            if word in THREATS and aim > 1:
                threat += weight
        return insult, threat

    def features(self, text: str) -> np.ndarray:
        """One, total insult score (logarithm), worst clause, and threats of a whole text."""
        tokens = TOKENS.findall(text.lower())
        words = set(tokens)
        self._learn_words(words)
        if self.insults.keys().isdisjoint(words) and THREATS.isdisjoint(words):
            return np.array([1.0, 0.0, 0.0, 0.0])
        total = worst = threats = 0.0
        clause: list[str] = []
        for token in [*tokens, "."]:
            if token in ".!?;\n":
                insult, threat = self.clause(clause)
                total, worst, threats = total + insult, max(worst, insult), threats + threat
                clause = []
            else:
                clause.append(token)
        return np.array([1.0, math.log1p(total), math.log1p(worst), math.log1p(threats)])

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.features(text or "") @ self.curve, -30, 30))))


def telling_stems(texts: list[str], toxic: list[int], least_documents: int) -> tuple[dict[str, float], list[list[str]]]:
    """Weights of the stems that toxic texts hold more often than clean ones, and those stems in each toxic text.

    A stem's weight is the lower end of its log odds ratio. Stems are counted one
    length at a time over numbered words, which keeps memory near that of the texts.
    """
    numbers: dict[str, int] = {}
    held = [np.array([numbers.setdefault(w, len(numbers)) for w in set(TOKENS.findall(t.lower()))], dtype=np.int64) for t in texts]
    text = np.repeat(np.arange(len(texts)), [len(h) for h in held])
    word = np.concatenate(held) if held else np.zeros(0, dtype=np.int64)
    label = np.array(toxic, dtype=np.int64)
    yes, no = label.sum() + 1, len(label) - label.sum() + 1
    weights: dict[str, float] = {}
    found: list[list[str]] = [[] for _ in texts]
    for n in (*STEM_LENGTHS, None):
        names: dict[str, int] = {}
        stem = np.array([-1 if n and len(w) <= n else names.setdefault(w[:n] if n else w + "$", len(names)) for w in numbers], dtype=np.int64)
        known = stem[word] >= 0
        pairs = np.unique(text[known] * max(len(names), 1) + stem[word][known])
        where, which = pairs // max(len(names), 1), pairs % max(len(names), 1)
        inside = np.bincount(which, weights=label[where], minlength=len(names))
        outside = np.bincount(which, minlength=len(names)) - inside
        a, b = inside + 0.5, outside + 0.5
        weight = np.log(a / yes) - np.log(b / no) - 1.5 * np.sqrt(1 / a + 1 / b)
        telling = (inside >= least_documents) & (weight > 0.5)
        by_number = {i: s for s, i in names.items() if telling[i]}
        weights.update((s, float(weight[i])) for i, s in by_number.items())
        for at in np.flatnonzero(telling[which] & (label[where] == 1)):
            found[where[at]].append(by_number[which[at]])
    return weights, [f for f, toxic_text in zip(found, toxic) if toxic_text]


def insult_stems(texts: list[str], toxic: list[int], least_documents: int = 4, depth: int = 4) -> dict[str, float]:
    """Weighted stems that set toxic documents apart from clean ones.

    Stems are picked one by one for the toxic documents that are not yet explained
    by ``depth`` others, so words that merely come along in copies of a toxic
    document are left out. Of stems that continue each other, only the first
    picked is kept.
    """
    weights, found = telling_stems(texts, toxic, least_documents)
    left = Counter(s for f in found for s in f)
    open_texts = [(set(f), [depth]) for f in found]
    picked: dict[str, float] = {}
    while left:
        best = max(left, key=lambda s: (left[s] * weights[s], len(s), s))
        if left[best] < least_documents:
            break
        picked[best] = weights[best]
        plain = best.rstrip("$")
        for stem in [s for s in left if s.startswith(plain) or plain.startswith(s)]:
            del left[stem]
        for stems_of_text, need in open_texts:
            if need[0] and best in stems_of_text:
                need[0] -= 1
                if not need[0]:
                    left.subtract(s for s in stems_of_text if s in left)
    return picked


def learn(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """A model from labelled texts: insult stems, then the curve over clause features.

    The curve is a logistic regression held near the default weights, which stand
    where a feature was never seen. Each half of the texts is read with stems
    learned from the other half, so the curve meets scores as new texts give them.
    """
    model = ToxicityModel(insult_stems(texts, toxic))
    if len(set(toxic)) == 2:
        halves = [ToxicityModel(insult_stems(texts[i::2], toxic[i::2])) for i in (1, 0)]
        points = np.array([halves[i % 2].features(t) for i, t in enumerate(texts)])
        labels = np.array(toxic, dtype=float)
        prior, curve = model.curve, model.curve.copy()
        for _ in range(30):
            chance = 1 / (1 + np.exp(-np.clip(points @ curve, -30, 30)))
            slope = points.T @ (chance - labels) + 0.5 * (curve - prior)
            bend = (points * (chance * (1 - chance))[:, None]).T @ points + 0.5 * np.eye(len(curve))
            curve = curve - np.clip(np.linalg.solve(bend, slope), -2, 2)
        model.curve = curve
    return model


def train(
    documents: DataFrame, labels: DataFrame, may_learn: Column, most_toxic: int = 2000, most_clean: int = 4000
) -> ToxicityModel:
    """Learn from labelled documents that ``may_learn`` allows (a condition on ``doc_id``).

    At most ``most_toxic`` and ``most_clean`` ids are used, picked by a hash, and no
    more rows than that in all, also where rows share an id; the model itself is small and goes through Spark's driver.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & may_learn).select("doc_id", "toxic").distinct()
    picked = [
        known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for value, most in ((1, most_toxic), (0, most_clean))
    ]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))
    rows = documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").limit(most_toxic + most_clean).toArrow().to_pydict()
    return learn([t or "" for t in rows["text"]], rows["toxic"])


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null texts score as empty ones. Other columns are ignored."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def without_toxic(spark: SparkSession, documents: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``documents`` whose text scores below ``threshold``; rows and columns stay as they are."""

    @F.pandas_udf("boolean")
    def clean(texts):
        return texts.map(lambda t: model.score(t) < threshold)

    return documents.where(clean(F.coalesce("text", F.lit(""))))
