"""Gradient-boosted trees over encoded attributes, for several targets at a time.

A tree splits on attributes, and a one-hot block is one attribute: counting a row costs
one step per attribute, however many categories there are. All targets share each pass over
the rows, which sums every node's errors by attribute value; only these sums leave the
executors. Row sampling, losses and stopping rules are those of Spark's own boosted trees.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A smaller gain is rounding.
LEAST_GAIN = 1e-12

# From so many partitions, sums go to the driver without a shuffle.
DIRECT_SUMS = 32

# A pass reads the blocks of a task one after another, so these bound its time, not its memory.
BLOCKS_PER_TASK = 16


def _param(name: str, doc: str, convert=TypeConverters.identity) -> Param:
    return Param(Params._dummy(), name, doc, convert)


class _TreeParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol):
    """Settings that an estimator passes on to its model."""

    loss = _param("loss", "'squared' for amounts, 'logistic' for labels 0 and 1", TypeConverters.toString)
    maxIter = _param("maxIter", "number of trees", TypeConverters.toInt)
    maxDepth = _param("maxDepth", "most splits between a tree's root and a leaf", TypeConverters.toInt)
    stepSize = _param("stepSize", "weight of each tree after the first", TypeConverters.toFloat)
    subsamplingRate = _param("subsamplingRate", "share of rows that a tree is grown on", TypeConverters.toFloat)
    minInstancesPerNode = _param("minInstancesPerNode", "fewest rows on a side of a split", TypeConverters.toInt)
    minInfoGain = _param("minInfoGain", "least drop in variance for a split", TypeConverters.toFloat)
    maxBins = _param("maxBins", "most ranges that an integer attribute is split into", TypeConverters.toInt)
    seed = _param("seed", "seed of the row sampling", TypeConverters.toInt)

    def getMaxDepth(self) -> int:
        return self.getOrDefault(self.maxDepth)

    def getMinInfoGain(self) -> float:
        return self.getOrDefault(self.minInfoGain)


class BoostedTrees(Estimator, _TreeParams):
    """Boosted trees for one target; `fit_together` fits many in the same passes."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        return fit_together(dataset, [self])[0]


class BoostedTreesModel(Model, _TreeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees. Each is a list of split slots, one of thresholds and one of leaf values.

    Splits are listed by level, each level being complete; a row with more than the threshold
    in the split's slot of the feature vector goes right."""

    trees = _param("trees", "slots, thresholds and leaf values of each tree")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = [(np.array(slots, np.int64), np.array(cuts), np.array(values)) for slots, cuts, values in self.getOrDefault(self.trees)]

        @F.arrow_udf("double")
        def total(features: pa.Array) -> pa.Array:
            return pa.array(_sum_of_leaves(features, trees))

        output = total(vector_to_array(F.col(self.getFeaturesCol())))
        if self.getOrDefault(self.loss) == "squared":
            return dataset.withColumn(self.getPredictionCol(), output)
        chance = 1 / (1 + F.exp(-2 * output))
        probability = self.getProbabilityCol()
        return dataset.withColumn(probability, array_to_vector(F.array(1 - chance, chance))).withColumn(
            self.getPredictionCol(), (vector_to_array(F.col(probability))[1] > 0.5).cast("double")
        )


def _sum_of_leaves(features: pa.Array, trees: list) -> np.ndarray:
    """For each feature vector, the sum of the leaf values that it reaches."""
    rows = len(features)
    out = np.zeros(rows)
    if not rows:
        return out
    flat = features.flatten().to_numpy(zero_copy_only=False)
    first = np.arange(rows) * (len(flat) // rows)
    for slots, cuts, values in trees:
        node, level = np.zeros(rows, np.int64), 1
        while level < len(values):
            split = node + level - 1
            node = 2 * node + (flat[first + slots[split]] > cuts[split])
            level *= 2
        out += values[node]
    return out


# ------------------------------------------------------------------ attributes


@dataclass(frozen=True)
class Attribute:
    """Neighbouring slots of the feature vector that hold one attribute, and its values' codes.

    A one-hot block (no ``cuts``) has code ``base`` for no category, then one for each slot.
    A number has one code for each range between its cuts."""

    slot: int
    width: int
    base: int
    cuts: np.ndarray | None

    @property
    def end(self) -> int:
        return self.base + 1 + (self.width if self.cuts is None else len(self.cuts))

    def codes(self, features: np.ndarray) -> np.ndarray:
        if self.cuts is not None:
            return self.base + np.searchsorted(self.cuts, features[:, self.slot])
        hot = features[:, self.slot : self.slot + self.width] != 0
        return self.base + np.where(hot.any(axis=1), hot.argmax(axis=1) + 1, 0)


def _cuts(encoded: DataFrame, features: str, slots: list[int], bins: int) -> dict[int, np.ndarray]:
    """Thresholds for numbers: between all values where there are at most ``bins``, else at quantiles."""
    if not slots:
        return {}
    values = vector_to_array(F.col(features))
    long = encoded.select(F.inline(F.array(*[F.struct(F.lit(s).alias("slot"), values[s].alias("value")) for s in slots])))
    sizes = {r.slot: r.n for r in long.groupBy("slot").agg(F.count_distinct("value").alias("n")).collect()}
    few = [s for s in slots if sizes[s] <= bins]
    cuts = {s: np.zeros(0) for s in slots}
    known: dict[int, list] = {s: [] for s in few}
    for r in long.where(F.col("slot").isin(few)).distinct().collect():
        known[r.slot].append(r.value)
    for s, found in known.items():
        found = np.sort(found)
        cuts[s] = (found[1:] + found[:-1]) / 2
    quantiles = F.percentile_approx("value", [i / bins for i in range(1, bins)], 10_000)
    for r in long.where(~F.col("slot").isin(few)).groupBy("slot").agg(quantiles.alias("cuts")).collect():
        cuts[r.slot] = np.unique(r.cuts)
    return cuts


def _attributes(encoded: DataFrame, features: str, one_hot: list[int], bins: int) -> list[Attribute]:
    """The attributes of a feature vector that starts with one-hot blocks of the given widths."""
    size = encoded.select(F.size(vector_to_array(F.col(features))).alias("n")).first().n
    cuts = _cuts(encoded, features, list(range(sum(one_hot), size)), bins)
    out, slot, base = [], 0, 0
    for width in [*one_hot, *[1] * len(cuts)]:
        out.append(Attribute(slot, width, base, cuts.get(slot)))
        slot, base = slot + width, out[-1].end
    return out


# ------------------------------------------------------------------ growing trees


@dataclass(frozen=True)
class Level:
    """The splits of one level of a tree: rows whose code of ``attribute`` is in [low, high) go right."""

    attribute: np.ndarray
    low: np.ndarray
    high: np.ndarray


@dataclass
class Tree:
    levels: list[Level]
    slots: list[int]
    cuts: list[float]
    values: np.ndarray
    grown: bool = False


@dataclass(frozen=True)
class Block:
    """Training rows of one partition: codes by attribute, distinct targets, and by head
    the number of its target and its present outputs."""

    number: int
    codes: np.ndarray
    targets: list[np.ndarray]
    target: list[int]
    outputs: np.ndarray


def _leaf(codes: np.ndarray, levels: list[Level]) -> np.ndarray:
    """The node that each row reaches below ``levels``."""
    rows = np.arange(codes.shape[1])
    node = np.zeros(len(rows), np.int64)
    for level in levels:
        code = codes.take(level.attribute.take(node) * len(rows) + rows)
        node = 2 * node + ((code >= level.low.take(node)) & (code < level.high.take(node)))
    return node


def _errors(loss: str, target: np.ndarray, output: np.ndarray, first: bool) -> np.ndarray:
    """What the next tree learns: the target at first, then the loss's downward slope."""
    if loss == "squared":
        return target if first else 2 * (target - output)
    sign = 2 * target - 1
    return sign if first else 4 * sign / (1 + np.exp(2 * sign * output))


def _compact(target: np.ndarray) -> np.ndarray:
    """``target`` in one byte a row where it is a label: every pass reads all targets."""
    return target.astype(np.int8) if np.isin(target, (0, 1)).all() else target


def _blocks(encoded: DataFrame, heads: list[BoostedTrees], attributes: list[Attribute]) -> RDD:
    """One `Block` for each partition of ``encoded``, dealt out for short passes.

    A pass takes milliseconds a block, much less than starting a task. So each core gets
    one task with several blocks, unless these are too many."""
    small = np.min_scalar_type(attributes[-1].end)
    targets = list(dict.fromkeys(h.getLabelCol() for h in heads))
    labels = [F.col(t).cast("double").alias(f"target_{i}") for i, t in enumerate(targets)]
    target = [targets.index(h.getLabelCol()) for h in heads]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, labelled = [], []
        for batch in batches:
            if batch.num_rows:
                features = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                codes.append(np.stack([a.codes(features) for a in attributes]).astype(small))
                labelled.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]]))
        if codes:
            rows = pickle.dumps((np.concatenate(codes, axis=1), [_compact(t) for t in np.concatenate(labelled, axis=1)]))
            yield pa.RecordBatch.from_arrays([pa.array([rows], pa.binary())], ["rows"])

    def block(number: int, packed: Iterator) -> Iterator[Block]:
        for row in packed:
            codes, labelled = pickle.loads(row.rows)
            yield Block(number, codes, labelled, target, np.zeros((len(target), codes.shape[1]), np.float32))

    features = vector_to_array(F.col(heads[0].getFeaturesCol())).alias("features")
    blocks = encoded.select(features, *labels).mapInArrow(pack, "rows binary").rdd.mapPartitionsWithIndex(block)
    return blocks.coalesce(max(blocks.context.defaultParallelism, -(-blocks.getNumPartitions() // BLOCKS_PER_TASK)))


def _sums(block: Block, number: int, growing: dict[int, list[Level]], heads: list[dict], codes: int) -> np.ndarray:
    """Errors and rows of tree ``number``'s sample, summed by head, node of the last level and attribute value."""
    samples, at_root, out = {}, {}, []
    for h, levels in growing.items():
        head = heads[h]
        sampling = head["seed"], head["subsamplingRate"]
        if sampling not in samples:
            draws = np.random.default_rng([abs(head["seed"]), number, block.number]).random(block.codes.shape[1])
            kept = np.flatnonzero(draws < head["subsamplingRate"])
            samples[sampling] = kept, block.codes.take(kept, axis=1).astype(np.int64)
        kept, values = samples[sampling]
        target = block.targets[block.target[h]].take(kept).astype(np.float64)
        errors = _errors(head["loss"], target, block.outputs[h].take(kept), number == 0)
        first, size = _leaf(values, levels) * codes, codes << len(levels)
        sums, rows = np.zeros(size), np.zeros(size)
        # Before the first split, heads with the same sample have the same rows.
        counted = not levels and sampling in at_root
        for value in values:
            place = first + value
            sums += np.bincount(place, errors, size)
            if not counted:
                rows += np.bincount(place, minlength=size)
        if not levels:
            rows = at_root.setdefault(sampling, rows)
        out += [sums, rows]
    return np.concatenate(out)


def _grow(tree: Tree, head: dict, sums: np.ndarray, rows: np.ndarray, attributes: list[Attribute]) -> None:
    """Add the best splits of the last level's nodes, given their sums by attribute value."""
    first = attributes[0]
    all_sums = sums[:, first.base : first.end].sum(axis=1, keepdims=True)
    all_rows = rows[:, first.base : first.end].sum(axis=1, keepdims=True)
    if not tree.levels:
        tree.values = all_sums[:, 0] / np.maximum(all_rows[:, 0], 1)
    # What would go right at each code: its category, or all numbers above its range.
    right_sums, right_rows = sums.copy(), rows.copy()
    attribute, low, high, slots, cuts = [], [], [], [], []
    for i, a in enumerate(attributes):
        codes = np.arange(a.base, a.end)
        attribute.append(np.full(len(codes), i))
        if a.cuts is None:
            right_rows[:, a.base] = 0
            low.append(codes), high.append(codes + 1)
            slots.append(a.slot + codes - a.base - 1), cuts.append(np.zeros(len(codes)))
        else:
            for right, every, part in ((right_sums, all_sums, sums), (right_rows, all_rows, rows)):
                right[:, a.base : a.end] = every - np.cumsum(part[:, a.base : a.end], axis=1)
            low.append(codes + 1), high.append(np.full(len(codes), a.end))
            slots.append(np.full(len(codes), a.slot)), cuts.append(np.append(a.cuts, 0.0))
    left_sums, left_rows = all_sums - right_sums, all_rows - right_rows
    fewest = max(1, head["minInstancesPerNode"])
    allowed = (left_rows >= fewest) & (right_rows >= fewest)
    left, right = left_sums / np.maximum(left_rows, 1), right_sums / np.maximum(right_rows, 1)
    gain = left_rows * right_rows / np.maximum(all_rows, 1) ** 2 * (left - right) ** 2
    gain = np.where(allowed & (gain >= max(head["minInfoGain"], LEAST_GAIN)), gain, -1.0)
    best, nodes = gain.argmax(axis=1), np.arange(len(gain))
    splits = gain[nodes, best] > 0
    if not splits.any() or len(tree.levels) == head["maxDepth"]:
        tree.grown = True
        return
    # A node that doesn't split passes all its rows and its value on to the left.
    pick = lambda parts, other: np.where(splits, np.concatenate(parts)[best], other)
    tree.levels.append(Level(pick(attribute, 0), pick(low, 0), pick(high, 0)))
    tree.slots += pick(slots, 0).tolist()
    tree.cuts += pick(cuts, sys.float_info.max).tolist()
    values = [np.where(splits, side[nodes, best], tree.values) for side in (left, right)]
    tree.values = np.stack(values, axis=1).ravel()
    tree.grown = len(tree.levels) == head["maxDepth"]


def _with_tree(block: Block, trees: dict[int, tuple[list[Level], np.ndarray]]) -> Block:
    """``block`` with the outputs of new trees added."""
    outputs = block.outputs.copy()
    for h, (levels, values) in trees.items():
        outputs[h] += values[_leaf(block.codes, levels)] if levels else values[0]
    return replace(block, outputs=outputs)


def fit_together(encoded: DataFrame, heads: list[BoostedTrees], one_hot: list[int] = ()) -> list[BoostedTreesModel]:
    """Fit ``heads``, which read the same feature vector, in shared passes over ``encoded``.

    ``one_hot`` gives the widths of the one-hot blocks that the vector starts with; each
    further slot is a number. A tree takes one pass for each of its levels."""
    settings = [{p.name: h.getOrDefault(p) for p in h.params if h.isDefined(p)} for h in heads]
    attributes = _attributes(encoded, heads[0].getFeaturesCol(), list(one_hot), max(s["maxBins"] for s in settings))
    codes = attributes[-1].end
    blocks = _blocks(encoded, heads, attributes).persist(StorageLevel.MEMORY_AND_DISK)
    fitted: list[list] = [[] for _ in heads]
    before = None
    for number in range(max(s["maxIter"] for s in settings)):
        trees = {h: Tree([], [], [], np.zeros(1)) for h, s in enumerate(settings) if number < s["maxIter"]}
        while growing := {h: t.levels for h, t in trees.items() if not t.grown}:
            sums = _total(blocks, number, growing, settings, codes)
            for h, levels in growing.items():
                size = codes << len(levels)
                part, sums = sums[: 2 * size].reshape(2, -1, codes), sums[2 * size :]
                _grow(trees[h], settings[h], *part, attributes)
            if before is not None:
                before.unpersist()
                before = None
        for h, tree in trees.items():
            tree.values = tree.values * (settings[h]["stepSize"] if number else 1.0)
            fitted[h].append([tree.slots, tree.cuts, tree.values.tolist()])
        before, blocks = blocks, _next(blocks, {h: (t.levels, t.values) for h, t in trees.items()})
    before.unpersist()
    return [h._copyValues(BoostedTreesModel())._set(trees=trees) for h, trees in zip(heads, fitted)]


def _total(blocks: RDD, number: int, growing: dict, settings: list[dict], codes: int) -> np.ndarray:
    sums = blocks.map(lambda b: _sums(b, number, growing, settings, codes))
    return sums.treeReduce(np.add, depth=1 if blocks.getNumPartitions() <= DIRECT_SUMS else 2)


def _next(blocks: RDD, trees: dict) -> RDD:
    return blocks.map(lambda b: _with_tree(b, trees)).persist(StorageLevel.MEMORY_AND_DISK)
