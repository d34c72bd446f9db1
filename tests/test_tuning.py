"""Choosing tree settings on validation users, against plain versions."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from offerkit.plans import tuning
from offerkit.plans.model import load_model
from offerkit.plans.tuning import Trial, rank_auc
from offerkit.spec import DEFAULT_SPEC, FUNCTION_LABELS, PREDICTION_COLUMNS, TreeSettings
from test_model import past_users

QUICK = DEFAULT_SPEC.__class__(regressor=TreeSettings(max_iter=4, max_depth=4), classifier=TreeSettings(max_iter=4, max_depth=4))


def test_rank_auc_counts_ties_half(spark):
    rng = np.random.default_rng(3)
    rows = [(int(y), float(p)) for y, p in zip(rng.integers(0, 2, 300), rng.integers(0, 9, 300) / 8)]
    scored = spark.createDataFrame(rows, "y int, p double")
    wins = [(a > b) + 0.5 * (a == b) for y, a in rows for z, b in rows if y and not z]
    assert abs(rank_auc(scored, "y", "p") - np.mean(wins)) < 1e-9
    assert rank_auc(scored.where("y = 1"), "y", "p") is None
    assert rank_auc(scored.limit(0), "y", "p") is None


def test_preference_among_trials():
    trial = lambda value, depth, gain, metric="auc": Trial("t", TreeSettings(max_depth=depth, min_info_gain=gain), metric, value)
    best = lambda *trials: min(trials, key=Trial.preference)
    assert best(trial(0.7, 3, 0.1), trial(0.8, 5, 0.0)).value == 0.8
    assert best(trial(0.7, 3, 0.1, "rmse"), trial(0.8, 5, 0.0, "rmse")).value == 0.7
    assert best(trial(0.7, 5, 0.1), trial(0.7, 3, 0.0), trial(0.7, 3, 0.1)).settings == TreeSettings(max_depth=3, min_info_gain=0.1)
    assert best(trial(None, 3, 0.1), trial(0.1, 5, 0.0)).value == 0.1


def test_tuned_model_is_saved_with_the_chosen_settings(spark):
    root = tempfile.mkdtemp(prefix="tuning-test-")
    # Made-up users; the last label equals is_organic.
    users = past_users(spark, 1200).withColumn("invite_second_parent_cnt", F.col("is_organic"))
    users.write.parquet(os.path.join(root, "user_experience.parquet"))
    rows = tuning.tune_offer_model(spark, root, os.path.join(root, "model"), QUICK).collect()
    assert len(rows) == len({(r.target, r.max_depth, r.min_gain) for r in rows}) == 32
    digest = F.substring(F.md5(F.concat(F.lit("43:"), "user_id")), 1, 4)
    train = F.substring(F.md5(F.concat(F.lit("42:"), "user_id")), 1, 4) < "cccd"
    assert {r.validation_rows for r in rows} == {users.where(train & (digest < "3333")).count()}
    chosen = {r.target: r for r in rows if r.chosen}
    assert len(chosen) == sum(r.chosen for r in rows) == 8
    for r in rows:
        best = chosen[r.target].value
        assert r.value >= best if r.metric == "rmse" else 0 <= r.value <= best
    assert chosen["function_invite_second_parent"].value > 0.9
    model = load_model(os.path.join(root, "model"))
    heads = dict(zip([*QUICK.regression_heads, *FUNCTION_LABELS], model.stages[-8:]))
    for target, head in heads.items():
        assert (head.getMaxDepth(), head.getMinInfoGain()) == (chosen[target].max_depth, chosen[target].min_gain)
    # The model fills missing attributes itself.
    bare = users.limit(5).withColumns({"platform": F.lit(None).cast("string"), "child_age": F.lit(None).cast("int")})
    assert model.transform(bare).select(*PREDICTION_COLUMNS).dropna().count() == 5
