"""Removing everything held on given users from the tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerkit.functions.ids import clean_user_key
from offerkit.operators.messages import decode_messages

#: Each table with the column of the report that counts its rows.
COUNTS = {
    "registration_log": "log_rows",
    "user_experience": "experience_rows",
    "offer_history": "history_rows",
    "offer_store": "store_rows",
    "scored_batches": "batch_rows",
    "offer_lookups": "lookup_rows",
}


def decimal_id(text: Column) -> Column:
    """The id that ``text`` writes as a plain decimal number, else null."""
    number = text.try_cast("bigint")
    return F.when(number.cast("string") == text, number)


def with_named_users(name: str, table: DataFrame) -> DataFrame:
    """The table's rows as ``row``, with the user each one names as ``named`` and a second one as ``also``.

    Only a sign-up message can name two, in its key and in its payload. Either is null where
    nobody (else) is named."""
    row, nobody = F.struct(*table.columns).alias("row"), F.lit(None).cast("bigint").alias("also")
    if name == "registration_log":
        named, payload = decimal_id(F.col("key").cast("string")), F.col("user_id").cast("bigint")
        decoded = decode_messages(table.withColumn("row", row))
        return decoded.select("row", named.alias("named"), F.when(~payload.eqNullSafe(named), payload).alias("also"))
    if name == "offer_store":
        return table.select(row, decimal_id(F.col("key")).alias("named"), nobody)
    user = clean_user_key(F.col("user_key")) if name == "offer_lookups" else F.col("user_id")
    return table.select(row, user.cast("bigint").alias("named"), nobody)


def erasure_requests(lookups: DataFrame, channel: str = "support") -> DataFrame:
    """The users named by requests of one channel, once each."""
    asked = lookups.where(F.col("channel") == channel)
    return asked.select(clean_user_key(F.col("user_key")).cast("bigint").alias("user_id")).dropna().distinct()


def without_users(name: str, table: DataFrame, users: DataFrame) -> DataFrame:
    """The table's rows that name none of ``users``, unchanged and in full number."""
    kept = with_named_users(name, table)
    for column in ("named", "also") if name == "registration_log" else ("named",):
        kept = kept.join(users.select(F.col("user_id").alias(column)), column, "left_anti")
    return kept.select("row.*")


def rows_per_user(tables: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """For each of ``users``, the number of rows that name them in each table; zeros where there are none."""
    named = [
        with_named_users(name, table).select(F.explode(F.array("named", "also")).alias("user_id"), F.lit(name).alias("table"))
        for name, table in tables.items()
    ]
    held = reduce(DataFrame.unionByName, named).where(F.col("user_id").isNotNull())
    counts = held.groupBy("user_id").agg(*[F.count_if(F.col("table") == name).alias(COUNTS[name]) for name in tables])
    return users.join(counts, "user_id", "left").fillna(0)
