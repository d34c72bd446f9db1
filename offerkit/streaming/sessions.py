"""Sign-up attempts of each user as sessions, kept up to date by a stream.

A session ends when the user's next attempt is more than a gap away. Time is cut into
slots as long as the gap, so that attempts in one slot always belong together. The stream
only keeps totals per user and slot, which don't depend on the order of arrival: a late
attempt changes its slot, and may thereby join two sessions. Sessions are runs of slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerkit.operators.messages import MESSAGE_KEY, decode_messages
from offerkit.sinks.keyed import KeyedTable
from offerkit.streaming.offers import merge_updates

GAP_SECONDS = 1800

SLOT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("slot", T.LongType()),
        T.StructField("first_at", T.TimestampType()),
        T.StructField("last_at", T.TimestampType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("valid_attempts", T.LongType()),
        T.StructField("first_valid_at", T.TimestampType()),
    ]
)
SLOT_KEY = ["user_id", "slot"]


def attempt_slots(messages: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Totals per user and slot over distinct messages that name a user, of a table or a stream."""
    spread = messages.select(*MESSAGE_KEY, "timestamp", "value").repartition(*MESSAGE_KEY)
    attempts = (
        decode_messages(spread)
        .where(F.col("user_id").isNotNull())
        .select(*MESSAGE_KEY, "timestamp", "user_id", F.col("reason").isNull().alias("valid"))
        .dropDuplicates(MESSAGE_KEY)
    )
    at = F.unix_micros("timestamp")
    slot = at - F.pmod(at, F.lit(gap_seconds * 1_000_000))
    return attempts.groupBy("user_id", slot.alias("slot")).agg(
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("valid").alias("valid_attempts"),
        F.min(F.when(F.col("valid"), F.col("timestamp"))).alias("first_valid_at"),
    )


def attempt_slots_stream(messages: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True):
    """Keep the slots of a message stream in ``table``, with `SLOT_SCHEMA` and `SLOT_KEY`."""
    return merge_updates(attempt_slots(messages), table, checkpoint, available_now)


def sessions(slots: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per session: user, first and last attempt, attempts, complete ones and the first of those.

    A user has no more slots than the time covered holds, however many attempts they sent.
    """
    by_time = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(by_time))
    starts = slots.withColumn("starts", F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("int"))
    numbered = starts.withColumn("session", F.sum("starts").over(by_time))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first_at").alias("session_start"),
        F.max("last_at").alias("session_end"),
        F.sum("attempts").alias("attempts"),
        F.sum("valid_attempts").alias("valid_attempts"),
        F.min("first_valid_at").alias("first_valid_at"),
    ).drop("session")
