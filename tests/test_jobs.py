"""Laws of the scoring, store and streaming jobs on the smallest tables."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import Observation
from pyspark.sql import functions as F
from offerkit.operators.messages import coerce_user_ids, decode_registration_payloads, validate_registrations
from offerkit.operators.registrations import latest_registration_per_user
from offerkit.plans import offers, registrations, training
from offerkit.plans.model import PreparedTraining
from offerkit.spec import FUNCTION_PREDICTIONS, PREDICTION_COLUMNS, REGISTRATION_FIELDS


def _read(spark, d, name):
    return spark.read.parquet(os.path.join(d, f"{name}.parquet"))


def test_score_batch_laws(spark, small_dir):
    scored = offers.score_registrations_batch(spark, small_dir).cache()
    valid = validate_registrations(_read(spark, small_dir, "registration_log"))
    assert scored.count() == valid.count()
    assert scored.select("msg_partition", "msg_offset").distinct().count() == scored.count()
    for c in FUNCTION_PREDICTIONS:
        assert scored.where(~F.col(c).isin(0.0, 1.0)).count() == 0
    assert scored.where(F.isnan("predicted_cost") | F.col("predicted_cost").isNull()).count() == 0
    # equal nine fields give equal predictions
    joined = valid.join(scored, (valid["partition"] == scored["msg_partition"]) & (valid["offset"] == scored["msg_offset"]))
    per_fields = joined.groupBy(*REGISTRATION_FIELDS).agg(
        *[F.count_distinct(c).alias(c) for c in PREDICTION_COLUMNS]
    )
    assert per_fields.where(" OR ".join(f"{c} > 1" for c in PREDICTION_COLUMNS)).count() == 0
    again = offers.score_registrations_batch(spark, small_dir)
    assert again.exceptAll(scored).count() == 0


def test_save_and_reload_scores_the_same(spark, small_dir):
    reloaded = training.save_and_reload_offer_model(spark, small_dir)
    model = training.offer_model(spark, small_dir)
    prepared = PreparedTraining(_read(spark, small_dir, "user_experience"))
    in_memory = model.transform(prepared.test).select("user_id", *PREDICTION_COLUMNS)
    assert reloaded.count() == in_memory.count()
    assert reloaded.exceptAll(in_memory).count() == 0


def test_dropped_messages_are_counted_and_set_aside(spark, small_dir):
    drops = Observation()
    valid = registrations.validate_registrations(spark, small_dir, drops)
    bad = registrations.quarantine_invalid_registrations(spark, small_dir)
    assert drops.get["dropped"] == bad.count() > 0
    assert drops.get["messages"] == bad.count() + valid.count()
    assert all(os.path.exists(f.removeprefix("file://")) for f in bad.inputFiles()) and bad.inputFiles()


def test_describe_requested_offers_text_depends_on_functions(spark, small_dir):
    out = offers.describe_requested_offers(spark, small_dir)
    assert out.select("request_id").distinct().count() == out.count()
    texts = out.groupBy(*FUNCTION_PREDICTIONS).agg(
        F.count_distinct(F.coalesce("selected_functions", F.lit("<none>"))).alias("a"),
        F.count_distinct("tariff_description").alias("b"),
    )
    assert texts.where("a > 1 OR b > 1").count() == 0


def test_command_line_train_and_score(spark, small_dir, capsys):
    from offerkit.__main__ import main

    root = tempfile.mkdtemp(prefix="cli-")
    model, out = os.path.join(root, "model"), os.path.join(root, "offers")
    main(["train", "--input", os.path.join(small_dir, "user_experience.parquet"), "--model", model])
    main(["score", "--log", os.path.join(small_dir, "registration_log.parquet"), "--model", model, "--output", out])
    printed = capsys.readouterr().out
    assert "dropped:" in printed and "rmse" in printed
    valid = validate_registrations(_read(spark, small_dir, "registration_log"))
    assert spark.read.parquet(out).count() == valid.count()
    assert os.path.isdir(os.path.join(model, "profile", "summary"))
