"""Streaming jobs equal their batch counterparts, across restarts and failures."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from offerkit.operators.messages import validate_registrations
from offerkit.plans.model import PreparedTraining, fit_offer_model
from offerkit.spec import DEFAULT_SPEC, TreeSettings


@pytest.fixture(scope="module")
def parts(spark, small_dir):
    """The small topic export cut into three files by offset (copies included)."""
    log = spark.read.parquet(os.path.join(small_dir, "registration_log.parquet"))
    root = tempfile.mkdtemp(prefix="stream-input-")
    cut = log.withColumn("__f", F.ntile(3).over(Window.orderBy("offset", "partition")))
    paths = []
    for i in (1, 2, 3):
        path = os.path.join(root, f"part{i}")
        cut.where(F.col("__f") == i).drop("__f").coalesce(1).write.parquet(path)
        paths.append(path)
    return log, paths


def stage_files(paths, upto):
    """A fresh source folder holding the first ``upto`` parts (made for the test)."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    for i, p in enumerate(paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(src, f"p{i}-{f}"))
    return src


def add_files(src, paths, start):
    for i, p in enumerate(paths[start:], start=start):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(src, f"p{i}-{f}"))


@pytest.fixture(scope="module")
def model(spark, small_dir):
    spec = DEFAULT_SPEC.__class__(regressor=TreeSettings(max_iter=3, max_depth=3), classifier=TreeSettings(max_iter=3, max_depth=3))
    users = spark.read.parquet(os.path.join(small_dir, "user_experience.parquet"))
    return fit_offer_model(PreparedTraining(users, spec).train, spec)


def test_streams_read_files_and_folders_alike(spark, small_dir):
    from offerkit.plans import streams

    root = tempfile.mkdtemp(prefix="folder-tables-")
    for name, parts in (("registration_log", 3), ("scored_batches", 4), ("feature_catalog", 1)):
        table = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        table.repartition(parts).write.parquet(os.path.join(root, f"{name}.parquet"))
    for job in (streams.land_registration_log, streams.signups_per_hour_stream, streams.describe_offers_stream):
        one, several = job(spark, small_dir), job(spark, root)
        assert one.count() > 0
        assert one.exceptAll(several).count() == several.exceptAll(one).count() == 0
