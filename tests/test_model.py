"""Offer model invariants on the smallest table set (DuckDB cannot train trees)."""

import os
import tempfile
import threading
import time

import pytest
from pyspark.sql import functions as F

from offerkit.operators.messages import valid_registrations_fast
from offerkit.operators.features import fit_encoder
from offerkit.plans import model as offer_model
from offerkit.plans.model import PreparedTraining, fit_offer_model, load_model, save_model, score
from offerkit.plans.training import evaluate
from offerkit.spec import DEFAULT_SPEC, FUNCTION_LABELS, PREDICTION_COLUMNS, TreeSettings


def past_users(spark, n=800):
    """Made-up past users whose outcomes depend on their attributes, plus odd rows."""
    import random

    rng = random.Random(7)
    rows = []
    for i in range(n):
        ios = i % 3 == 0
        age = 4 + i % 13
        price = (12.0 if ios else 3.0) + 0.2 * age + rng.gauss(0, 0.5)
        days = 30 + 10 * age + (60 if ios else 0)
        counters = [int(ios) * 3, int(age < 10) * 2, int(not ios), int(age >= 10), int(ios), 0]
        rows.append(
            (i + 1, "br" if i % 2 else None, "br", "pt", "iOS" if ios else "Android", "App Store" if ios else "Google Play",
             "acme", i % 2, age, "" if i % 5 == 0 else "zen", price if i % 41 else float("nan"), days, *counters)
        )
    schema = (
        "user_id bigint, ip_country string, device_country string, device_language string, platform string, "
        "platform_store string, smartphone_brand string, is_organic int, child_age int, child_smartphone_brand string, "
        "total_payments_usd double, subscription_days_amount int, zones_place_create_cnt int, noise_sent_cnt int, "
        "listen_live_cnt int, open_function_history_cnt int, sos_push_cnt int, invite_second_parent_cnt int"
    )
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def trained(spark):
    prepared = PreparedTraining(past_users(spark))
    model = fit_offer_model(prepared.train)
    return prepared, model


def test_regressors_beat_the_mean(trained):
    prepared, model = trained
    metrics = {r["target"]: r for r in evaluate(model, prepared.test).collect()}
    stds = prepared.test.agg(
        F.stddev_samp("total_payments_usd").alias("total_payments_usd"),
        F.stddev_samp("subscription_days_amount").alias("subscription_days_amount"),
    ).first()
    for target in ("total_payments_usd", "subscription_days_amount"):
        assert metrics[target]["value"] < stds[target]
    aucs = [metrics[label]["value"] for label in FUNCTION_LABELS]
    assert all(v is None or 0.0 <= v <= 1.0 for v in aucs)
    assert sum(1 for v in aucs if v is not None and v > 0.5) >= 3


def test_classes_are_zero_or_one_and_match_probability(trained):
    prepared, model = trained
    scored = model.transform(prepared.test)
    for label in FUNCTION_LABELS:
        bad = scored.where(~F.col(f"predicted_{label}").isin(0.0, 1.0)).count()
        assert bad == 0
        from pyspark.ml.functions import vector_to_array

        p = vector_to_array(F.col(f"probability_{label}"))[1]
        assert scored.where((p > 0.5) != (F.col(f"predicted_{label}") == 1.0)).count() == 0


def test_save_load_and_staged_scoring(trained):
    prepared, model = trained
    path = os.path.join(tempfile.mkdtemp(prefix="model-test-"), "m")
    save_model(model, path)
    save_model(model, path)  # replacing what is there
    loaded = load_model(path)
    a = {r["user_id"]: tuple(r[c] for c in PREDICTION_COLUMNS) for r in model.transform(prepared.test).collect()}
    b = {r["user_id"]: tuple(r[c] for c in PREDICTION_COLUMNS) for r in loaded.transform(prepared.test).collect()}
    assert a == b
    enc = score(model, prepared.test, upto=5)
    assert "scaled_features" in enc.columns and "predicted_cost" not in enc.columns


def test_model_job_reports_every_head(spark, small_dir):
    from offerkit.plans.training import train_offer_model

    rows = {r["target"]: r for r in train_offer_model(spark, small_dir).collect()}
    assert len(rows) == 8
    assert {r["metric"] for r in rows.values()} == {"rmse", "auc"}
    assert all(r["test_rows"] > 0 for r in rows.values())
    assert all(r["value"] is None or r["metric"] == "rmse" or 0 <= r["value"] <= 1 for r in rows.values())


def test_unseen_categories_still_score(spark, trained, small_dir):
    _, model = trained
    log = spark.read.parquet(os.path.join(small_dir, "registration_log.parquet"))
    valid = valid_registrations_fast(log).withColumn("platform", F.lit("never-seen platform"))
    out = model.transform(valid).select(*PREDICTION_COLUMNS)
    assert out.count() == valid.count()
    assert out.where(F.col("predicted_cost").isNull() | F.isnan("predicted_cost")).count() == 0


def test_changed_data_or_settings_get_their_own_model(spark, small_dir):
    from offerkit.plans.training import model_path_for

    root = tempfile.mkdtemp(prefix="model-key-")
    users = spark.read.parquet(os.path.join(small_dir, "user_experience.parquet"))
    table = os.path.join(root, "user_experience.parquet")
    users.write.parquet(table)
    first = model_path_for(spark, root)
    assert model_path_for(spark, root) == first
    assert model_path_for(spark, root, DEFAULT_SPEC.__class__(regressor=TreeSettings(max_iter=3))) != first
    users.limit(10).write.mode("append").parquet(table)
    assert model_path_for(spark, root) != first


def test_auc_from_probabilities(trained):
    from offerkit.plans.training import evaluate_probabilities

    prepared, model = trained
    auc = evaluate_probabilities(model, prepared.test)
    assert set(auc) == set(FUNCTION_LABELS)
    assert all(v is None or 0 <= v <= 1 for v in auc.values())


class Fits:
    """Stands in for an estimator and notes the rows of each partition it is given."""

    def __init__(self):
        self.partitions = []

    def fit(self, encoded):
        self.partitions = [r["count"] for r in encoded.groupBy(F.spark_partition_id()).count().collect()]
        return self


def test_many_users_are_fitted_in_parts_that_a_task_can_read(spark):
    copies = past_users(spark).crossJoin(spark.range(300).withColumnRenamed("id", "copy"))
    train = PreparedTraining(copies.withColumn("user_id", F.col("user_id") + 1000 * F.col("copy"))).train
    head, = offer_model.fit_heads(fit_encoder(train), train, [Fits()])
    assert sum(head.partitions) == train.count() > 150_000
    assert max(head.partitions) < 120_000


def test_no_more_heads_at_once_than_fit_in_memory(trained, monkeypatch):
    prepared, model = trained
    running, most = set(), []

    class Slow:
        """Stands in for an estimator and notes how many others run."""

        def fit(self, encoded):
            running.add(threading.get_ident())
            most.append(len(running))
            time.sleep(0.2)
            running.discard(threading.get_ident())
            return self

    estimators = [Slow() for _ in range(6)]
    encoder = offer_model.PipelineModel(stages=model.stages[:5])
    for memory, heads in ((0, 1), (1 << 40, 4)):
        monkeypatch.setattr(offer_model, "cache_memory", lambda spark: memory)
        most.clear()
        assert offer_model.fit_heads(encoder, prepared.train, estimators, parallelism=4) == estimators
        assert max(most) == heads
    # Ten heads of a million users with 125 features take 5.8 GB.
    assert offer_model.heads_at_once(10_000_000_000, 1_000_000, 125, 100) == 10
