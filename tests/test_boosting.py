"""Boosted trees against a plain version, and how many passes over the rows they take."""

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from offerkit.operators.boosting import BoostedTrees, _attributes, _blocks, fit_together

SETTINGS = dict(featuresCol="x", maxDepth=3, stepSize=0.1, subsamplingRate=1.0, minInstancesPerNode=5, minInfoGain=0.01,
                maxBins=32, seed=1)


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: a one-hot block of three slots (or none set), a number, an amount and a label."""
    rng = np.random.default_rng(5)
    kind, age = rng.integers(0, 4, 400), rng.integers(0, 9, 400)
    x = np.column_stack([*[(kind == k) * 2.5 for k in range(3)], age / 3])
    amount = 10.0 * (kind == 1) + age * (kind != 2) + rng.normal(0, 1, 400)
    return x, amount, (amount > 6).astype(float)


@pytest.fixture(scope="module")
def table(spark, rows):
    x, amount, label = rows
    return spark.createDataFrame([(Vectors.dense(v), float(a), float(b)) for v, a, b in zip(x, amount, label)],
                                 ["x", "amount", "label"]).repartition(3).persist()


def plain_tree(x, errors, depth=3):
    """What a tree predicts for its own rows, trying every split of every slot."""
    best = None
    for slot in range(x.shape[1]):
        found = np.unique(x[:, slot])
        for cut in (found[1:] + found[:-1]) / 2:
            right = x[:, slot] > cut
            if min(right.sum(), (~right).sum()) >= 5:
                gain = right.mean() * (~right).mean() * (errors[right].mean() - errors[~right].mean()) ** 2
                if gain >= 0.01 and (best is None or gain > best[0] + 1e-9):
                    best = gain, right
    out = np.full(len(x), errors.mean())
    if best and depth:
        for side in (best[1], ~best[1]):
            out[side] = plain_tree(x[side], errors[side], depth - 1)
    return out


def test_equals_plain_boosting(table, rows):
    x, amount, label = rows
    heads = [BoostedTrees(**SETTINGS, maxIter=6, labelCol="amount", predictionCol="p", loss="squared"),
             BoostedTrees(**SETTINGS, maxIter=6, labelCol="label", predictionCol="q", probabilityCol="chance", loss="logistic")]
    price, use = fit_together(table, heads, [3])
    total, sign = plain_tree(x, amount), 2 * label - 1
    margin = plain_tree(x, sign)
    for _ in range(5):
        total = total + 0.1 * plain_tree(x, 2 * (amount - total))
        margin = margin + 0.1 * plain_tree(x, 4 * sign / (1 + np.exp(2 * sign * margin)))
    got = {(tuple(r.x), r.amount): (r.p, r.chance[1], r.q) for r in use.transform(price.transform(table)).collect()}
    for v, a, t, m in zip(x, amount, total, margin):
        p, chance, q = got[tuple(v), a]
        assert abs(p - t) < 1e-4 and abs(chance - 1 / (1 + np.exp(-2 * m))) < 1e-4 and q == (chance > 0.5)


def test_more_heads_take_no_more_passes(spark, table):
    context = spark.sparkContext
    head = BoostedTrees(**SETTINGS, maxIter=3, labelCol="amount", predictionCol="p", loss="squared")
    jobs = []
    for heads in (1, 6):
        context.setJobGroup(f"heads-{heads}", "fitting")
        fit_together(table, [head] * heads, [3])
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"heads-{heads}")))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[0] == jobs[1]


def test_a_pass_starts_one_task_per_core(spark, table):
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    cores = context.defaultParallelism
    head = BoostedTrees(**SETTINGS, maxIter=2, labelCol="amount", predictionCol="p", loss="squared")
    context.setJobGroup("many-parts", "fitting")
    fit_together(table.repartition(5 * cores), [head], [3])
    context.setLocalProperty("spark.jobGroup.id", None)
    last = tracker.getJobInfo(max(tracker.getJobIdsForGroup("many-parts")))
    assert tracker.getStageInfo(max(last.stageIds)).numTasks == cores


def test_labels_take_one_byte_a_row(table):
    heads = [BoostedTrees(**SETTINGS, labelCol=target) for target in ("amount", "label")]
    block = _blocks(table, heads, _attributes(table, "x", [3], 32)).first()
    assert [t.dtype.itemsize for t in block.targets] == [8, 1]
