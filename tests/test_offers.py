"""Offer texts, served-offer metrics and the two stores on small built rows."""

import datetime as dt
import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerkit.functions import text
from offerkit.operators import offers as O
from offerkit.spec import PREDICTION_COLUMNS

CATALOG = [
    ("en", "app_blocking", "mandatory", 0, "Blocking", None),
    ("en", "screen_time", "mandatory", 1, "Screen time", None),
    ("en", "function_map", "optional", 1, "Map", "zones_place_create_cnt"),
    ("en", "function_sos_signal", "optional", 0, "SOS", "sos_push_cnt"),
    ("en", "mandatory_heading", "phrase", 0, "Included: ", None),
    ("en", "extra_heading", "phrase", 1, "Extras: ", None),
    ("en", "none", "phrase", 2, "none", None),
    ("xx", "app_blocking", "mandatory", 0, "Blöckung", None),
    ("xx", "function_map", "optional", 0, "Kärte", None),
    ("xx", "mandatory_heading", "phrase", 0, "M: ", None),
    ("xx", "extra_heading", "phrase", 1, "E: ", None),
    ("xx", "none", "phrase", 2, "nix", None),
]
T0 = dt.datetime(2026, 3, 1)


def scored_rows(spark, rows):
    """rows: (batch_id, user_id, partition, offset, minute, cost, map, sos)."""
    out = []
    for b, u, p, o, minute, cost, m, s in rows:
        preds = [cost, 30.0, m, 0.0, 0.0, 0.0, s, 0.0]
        out.append((b, u, p, o, T0 + dt.timedelta(minutes=minute), *preds))
    schema = "batch_id bigint, user_id bigint, msg_partition int, msg_offset bigint, msg_timestamp timestamp, " + ", ".join(
        f"{c} double" for c in PREDICTION_COLUMNS
    )
    return spark.createDataFrame(out, schema)


def catalog(spark):
    return spark.createDataFrame(CATALOG, "lang string, code string, kind string, position int, label string, usage_counter string")


def test_descriptions(spark):
    offers = scored_rows(spark, [(1, 1, 0, 1, 0, 1.0, 1.0, 1.0), (1, 2, 0, 2, 0, 1.0, 0.5, 0.0)])
    out = {(r["msg_offset"], r["lang"]): r for r in text.describe_offers(offers, catalog(spark), keep=["msg_offset"]).collect()}
    assert out[(1, "en")]["selected_functions"] == "SOS, Map"  # catalogue position order
    assert out[(1, "en")]["tariff_description"] == "Included: Blocking, Screen time. Extras: SOS, Map"
    assert out[(2, "en")]["selected_functions"] is None  # exactly 0.5 is not selected
    assert out[(2, "en")]["tariff_description"] == "Included: Blocking, Screen time. Extras: none"
    assert out[(1, "xx")]["tariff_description"] == "M: Blöckung. E: Kärte"


def test_auc_null_with_one_class(spark):
    scored = scored_rows(spark, [(1, 1, 0, 1, 0, 1.0, 1.0, 0.0), (1, 2, 0, 2, 0, 1.0, 0.0, 0.0)])
    users = spark.createDataFrame([(1, 5, 1, 10.0, 30), (2, 0, 0, 2.0, 20)],
                                  "user_id bigint, zones_place_create_cnt int, sos_push_cnt int, total_payments_usd double, subscription_days_amount int")
    for c in ["noise_sent_cnt", "listen_live_cnt", "open_function_history_cnt", "invite_second_parent_cnt"]:
        users = users.withColumn(c, F.lit(0))
    auc = {r["label_name"]: r["auc"] for r in O.evaluate_function_auc(scored, users).collect()}
    assert auc["function_map"] == 1.0
    assert auc["function_sos_signal"] is None or auc["function_sos_signal"] == 0.5
    assert auc["function_ignore_sound"] is None  # only negatives
    rmse = {r["target"]: r["rmse"] for r in O.evaluate_offer_rmse(scored, users).collect()}
    assert abs(rmse["total_payments_usd"] - ((81 + 1) / 2) ** 0.5) < 1e-9


def test_preview_and_stamp(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string")
    assert [r["k"] for r in O.preview(df, 2, ["k"]).collect()] == [1, 2]
    assert O.preview(df, 5).count() == 3
    at = dt.datetime(2026, 4, 1, 0, 0, 0, 750000)
    row = O.stamp_ingest_time(df, at).first()
    assert row["_inserted_datetime"] == dt.datetime(2026, 4, 1) and row["inserted_datetime"] == 1775001600


def test_timeline_periods(spark):
    rows = [(1, 3, 1.0), (1, 1, 1.0), (1, 1, 0.5), (1, 2, 1.0), (1, 4, 2.0), (1, 4, 2.0), (1, 5, 1.0), (2, 1, float("nan")), (2, 2, float("nan"))]
    offers = [(u, dt.datetime(2026, 3, d), *[p] * len(PREDICTION_COLUMNS)) for u, d, p in rows]
    schema = "user_id long, _inserted_datetime timestamp, " + ", ".join(f"{c} float" for c in PREDICTION_COLUMNS)
    got = O.offer_timeline_per_user(spark.createDataFrame(offers, schema)).orderBy("user_id", "valid_from").collect()
    assert [(r.user_id, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got] == [(1, 1, 4), (1, 4, 5), (1, 5, None), (2, 1, None)]
