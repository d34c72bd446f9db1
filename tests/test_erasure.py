"""Erasing users: the right rows go, all others stay as they are."""

import os
import tempfile
from collections import Counter

import pytest

from offerkit.functions.ids import clean_user_key
from offerkit.operators.erasure import COUNTS, decimal_id
from offerkit.operators.messages import coerce_user_ids
from offerkit.plans.erasure import erase_requested_users


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_erased_users_are_gone_and_other_rows_unchanged(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    target = os.path.join(tempfile.mkdtemp(prefix="erasure-test-"), "tables")
    report = {r.user_id: r for r in erase_requested_users(spark, data_dir, target).collect()}
    tables = {name: spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in COUNTS}
    lookups = tables["offer_lookups"].select("*", clean_user_key("user_key").alias("user")).collect()
    assert set(report) == {r.user for r in lookups if r.channel == "support"} - {None} and report

    payload_ids = {(r.partition, r.offset): r.user_id for r in coerce_user_ids(tables["registration_log"]).collect()}

    def names(name, row):
        if name == "registration_log":
            key = bytes(row.key).decode("utf-8", "replace") if row.key is not None else None
            return {u for u in report if str(u) == key or payload_ids[row.partition, row.offset] == u}
        if name == "offer_store":
            return {u for u in report if str(u) == row.key}
        return {row.user_id} & set(report)

    for name, column in COUNTS.items():
        gone, kept = Counter(), Counter()
        if name == "offer_lookups":
            gone.update(r.user for r in lookups if r.user in report)
            kept.update(repr(r[:-1]) for r in lookups if r.user not in report)
        else:
            for row in tables[name].collect():
                users = names(name, row)
                gone.update(users)
                if not users:
                    kept[repr(tuple(row))] += 1
        assert {u: n for u, r in report.items() if (n := r[column])} == gone
        left = spark.read.parquet(os.path.join(target, f"{name}.parquet"))
        assert left.columns == tables[name].columns
        assert Counter(repr(tuple(r)) for r in left.collect()) == kept
    # Nobody is left who could ask again.
    assert erase_requested_users(spark, target).count() == 0


def test_decimal_ids(spark):
    rows = spark.createDataFrame([("7",), ("07",), (" 7",), ("+7",), ("7.0",), ("",), (None,), ("9" * 30,)], "text string")
    assert [r[0] for r in rows.select(decimal_id(rows["text"])).collect()] == [7] + [None] * 7
