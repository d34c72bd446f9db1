"""The job that erases users who asked for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.operators.erasure import COUNTS, erasure_requests, rows_per_user, without_users
from offerkit.session import fresh_dir, saved
from offerkit.sources.tables import read_table, table_path


def erase_requested_users(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write all tables to ``target_dir`` without the users who asked support to be erased.

    Returns per user how many rows were removed from each table. The tables under
    ``data_dir`` stay as they are until the caller replaces them; the job fails if a row of
    an erased user is left in the new ones."""
    target = target_dir or fresh_dir(spark, "erased")
    tables = {name: read_table(spark, data_dir, name) for name in COUNTS}
    users = saved(spark, erasure_requests(tables["offer_lookups"]), "erasure_requests")
    report = saved(spark, rows_per_user(tables, users), "erasure_report")
    for name, table in tables.items():
        without_users(name, table, users).write.parquet(table_path(target, name))
    written = {name: spark.read.schema(table.schema).parquet(table_path(target, name)) for name, table in tables.items()}
    left = rows_per_user(written, users).where(F.greatest(*COUNTS.values()) > 0).count()
    if left:
        raise RuntimeError(f"rows of {left} erased users are left under {target}")
    return report
