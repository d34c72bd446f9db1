"""Reading the Parquet tables the jobs run on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "registration_log",
    "user_experience",
    "offer_history",
    "offer_store",
    "scored_batches",
    "offer_lookups",
    "feature_catalog",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def table_schema(spark: SparkSession, data_dir: str, name: str):
    return read_table(spark, data_dir, name).schema
