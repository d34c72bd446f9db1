"""Cleaning, labelling, splitting and encoding on small built tables."""

import math

import pytest
from pyspark.ml.functions import vector_to_array

from offerkit.operators import training as T
from offerkit.operators.features import SCALED, encoding_stages, fit_encoder, index_categories
from offerkit.spec import OfferSpec


def test_integer_means_truncate_toward_zero(spark):
    df = spark.createDataFrame([(1, 1, -1), (2, 2, -2), (3, 2, -2), (4, None, None)], "user_id bigint, a int, b int")
    out = T.impute_numeric_means(df, ["a", "b"]).orderBy("user_id").collect()
    assert [r["a"] for r in out] == [1, 2, 2, 1]
    assert [r["b"] for r in out] == [-1, -2, -2, -1]


def test_double_mean_ignores_nan(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, None), (4, 2.0)], "user_id bigint, x double")
    out = T.impute_numeric_means(df, ["x"]).orderBy("user_id").collect()
    assert [r["x"] for r in out] == [1.0, 1.5, 1.5, 2.0]


def test_all_null_column_left_alone(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "user_id bigint, x int")
    assert [r["x"] for r in T.impute_numeric_means(df, ["x"]).collect()] == [None, None]


def test_fill_unknown_keeps_empty_strings(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " br")], "user_id bigint, ip_country string")
    got = [r["ip_country"] for r in T.fill_unknown_categories(df, ["ip_country"]).orderBy("user_id").collect()]
    assert got == ["Unknown", "", " br"]


def test_labels_from_counters(spark):
    df = spark.createDataFrame([(1, 0), (2, 3), (3, None), (4, -1)], "user_id bigint, zones_place_create_cnt int")
    out = T.derive_function_labels(df, {"function_map": "zones_place_create_cnt"}).orderBy("user_id").collect()
    assert [r["function_map"] for r in out] == [0, 1, 0, 0]


def test_keyed_split_is_stable(spark):
    df = spark.range(1, 2001).withColumnRenamed("id", "user_id")
    a = {r["user_id"]: r["split"] for r in T.split_train_test_keyed(df).collect()}
    b = {r["user_id"]: r["split"] for r in T.split_train_test_keyed(df.repartition(7).union(df)).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert abs(share - 0.8) < 4 * math.sqrt(0.16 / len(a))


def test_random_split_share(spark):
    df = spark.range(20000).withColumnRenamed("id", "user_id")
    n_train = T.split_train_test_random(df).where("split = 'train'").count()
    assert abs(n_train / 20000 - 0.8) < 4 * math.sqrt(0.16 / 20000)


def test_index_order_and_ties(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "platform string")
    got = {r["category"]: r["category_index"] for r in index_categories(df, ["platform"]).collect()}
    assert got == {"c": 0, "a": 1, "b": 2}


def _spec():
    return OfferSpec(categories=("platform",), integers=("is_organic", "child_age"))


def test_unseen_and_empty_categories_encode_as_zero_block(spark):
    train = spark.createDataFrame(
        [("b", 0, 1), ("a", 1, 3), ("c", 0, 5), ("c", 1, 5), ("", 0, 2)], "platform string, is_organic int, child_age int"
    )
    enc = fit_encoder(train, _spec())
    serve = spark.createDataFrame([("zz", 0, 1), ("c", 0, 1)], "platform string, is_organic int, child_age int")
    rows = enc.transform(serve).select(vector_to_array("features").alias("f")).collect()
    assert list(rows[0]["f"]) == [0.0, 0.0, 0.0, 0.0, 0.0, 1.0]  # 4 seen categories, all-zero block; two integers
    assert list(rows[1]["f"]) == [1.0, 0.0, 0.0, 0.0, 0.0, 1.0]


def test_scaling_without_centring(spark):
    df = spark.createDataFrame([("x", 1, 5), ("x", 3, 5)], "platform string, is_organic int, child_age int")
    enc = fit_encoder(df, _spec())
    rows = enc.transform(df).select(vector_to_array(SCALED).alias("f")).collect()
    iso = [r["f"][-2] for r in rows]
    age = [r["f"][-1] for r in rows]
    assert iso == pytest.approx([0.7071, 2.1213], abs=1e-4)
    assert age == [0.0, 0.0]


def test_spec_rejects_leaking_features():
    with pytest.raises(ValueError):
        OfferSpec(integers=("is_organic", "total_payments_usd")).check()
    assert len(encoding_stages()) == 5


def test_profile_summary_types(spark):
    df = spark.createDataFrame([(1, "b", float("nan")), (2, "a", 2.0), (3, None, None)], "user_id bigint, s string, x double")
    rows = {r["column_name"]: r for r in T.profile_summary(df).collect()}
    assert rows["x"]["count"] == 2 and rows["x"]["mean"] == 2.0 and rows["x"]["stddev"] is None
    assert rows["s"]["min_text"] == "a" and rows["s"]["max_text"] == "b" and rows["s"]["mean"] is None
    nulls = {r["column_name"]: (r["data_type"], r["nulls"]) for r in T.profile_nulls(df).collect()}
    assert nulls == {"user_id": ("bigint", 0), "s": ("string", 1), "x": ("double", 1)}


def test_quantiles_skip_nan(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 101)] + [(float("nan"),), (None,)], "x double")
    rows = {r["p"]: r["value"] for r in T.approx_quantiles(df, ["x"], (0.5, 0.99)).collect()}
    assert abs(rows[0.5] - 50) <= 1 and abs(rows[0.99] - 99) <= 1


def test_generic_split_helper(spark):
    df = spark.range(1, 5001).withColumnRenamed("id", "user_id")
    train, test = T.split_train_test(df, (0.8, 0.2), 42, key="user_id")
    assert train.count() + test.count() == 5000
    assert train.join(test, "user_id").count() == 0
    keyed = {r["user_id"] for r in T.split_train_test_keyed(df).where("split = 'train'").collect()}
    assert {r["user_id"] for r in train.collect()} == keyed
    r_train, r_test = T.split_train_test(df, (0.8, 0.2), 42)
    assert r_train.count() + r_test.count() == 5000
    assert abs(r_train.count() / 5000 - 0.8) < 4 * math.sqrt(0.16 / 5000)
