"""Calibrated probabilities of optional features: laws, and fewer errors on users not used for fitting."""

import os
import tempfile
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from offerkit.plans import tuning
from offerkit.plans.calibration import calibrate_function_probabilities, calibrated_column
from offerkit.plans.model import fit_heads, load_model
from offerkit.plans.tuning import GAINS
from offerkit.spec import DEFAULT_SPEC, FUNCTION_LABELS, TreeSettings
from test_model import past_users

# A few large steps make the classifiers too sure of themselves.
HASTY = DEFAULT_SPEC.__class__(
    regressor=TreeSettings(max_iter=1, max_depth=3),
    classifier=TreeSettings(max_iter=6, max_depth=3, step_size=1.0),
)


def test_calibrated_probabilities(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(tuning, "fit_heads", lambda encoder, train, estimators, *rest: (
        fitted.extend(e.getLabelCol() for e in estimators), fit_heads(encoder, train, estimators, *rest))[1])
    root = tempfile.mkdtemp(prefix="calibration-test-")
    # Made-up users; a noisy label follows is_organic three times out of four.
    noisy = F.when(F.pmod(F.xxhash64("user_id"), F.lit(4)) > 0, F.col("is_organic")).otherwise(1 - F.col("is_organic"))
    users = past_users(spark, 2400).withColumn("invite_second_parent_cnt", noisy)
    users.write.parquet(os.path.join(root, "user_experience.parquet"))
    path = os.path.join(root, "model")
    out = calibrate_function_probabilities(spark, root, path, HASTY)
    # Only classifiers are tried, and the best ones are used as they are.
    assert sorted(fitted) == sorted(label for label in FUNCTION_LABELS for _ in GAINS)
    rows = defaultdict(list)
    for r in out.collect():
        rows[r.label_name, r.split].append((r.probability, r.calibrated, r.label))
    assert set(rows) == {(label, split) for label in FUNCTION_LABELS for split in ("validation", "test")}
    for label in FUNCTION_LABELS:
        both = np.array(sorted(rows[label, "validation"] + rows[label, "test"]))
        assert ((both[:, 1] >= 0) & (both[:, 1] <= 1)).all()
        assert (np.diff(both[:, 1]) >= -1e-12).all()
        assert len({(p, c) for p, c, _ in both}) == len({p for p, _, _ in both})
        p, c, y = np.array(rows[label, "validation"]).T
        assert abs(c.mean() - y.mean()) < 1e-9
        assert ((c - y) ** 2).mean() <= ((p - y) ** 2).mean() + 1e-12
    p, c, y = np.array(rows["function_invite_second_parent", "test"]).T
    assert ((c - y) ** 2).mean() < ((p - y) ** 2).mean()
    # The saved model calibrates by itself, also where attributes are missing.
    bare = users.limit(5).withColumn("platform", F.lit(None).cast("string"))
    assert load_model(path).transform(bare).select(*map(calibrated_column, FUNCTION_LABELS)).dropna().count() == 5
