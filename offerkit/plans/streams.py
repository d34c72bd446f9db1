"""Streaming jobs run to completion over the exported topic and scored batches.

Each job reads its input as a file stream (the same columns a Kafka source
gives), runs with a fresh checkpoint under the session's work folder and
returns the final state of its sink.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.plans.training import offer_model
from offerkit.session import fresh_dir, path_exists
from offerkit.sinks.history import OfferHistory
from offerkit.sinks.keyed import KeyedTable
from offerkit.sinks.store import OfferStore
from offerkit.sources.tables import read_table, table_path
from offerkit.streaming import offers as S
from offerkit.streaming import sessions
from offerkit.streaming.sources import TOPIC_SCHEMA, read_files
from offerkit.spec import PREDICTION_COLUMNS

log = logging.getLogger(__name__)


def _topic(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return read_files(spark, table_path(data_dir, "registration_log"), TOPIC_SCHEMA, max_files)


def _scored_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    schema = read_table(spark, data_dir, "scored_batches").schema
    return read_files(spark, table_path(data_dir, "scored_batches"), schema, max_files)


def score_registration_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Score the sign-up stream from its earliest offset into the history and the
    current-offer store; returns the scored messages, one per distinct valid message.

    ``max_files_per_trigger`` optionally caps each micro-batch (the file-source
    counterpart of Kafka's ``maxOffsetsPerTrigger``)."""
    root = run_dir or fresh_dir(spark, "offer_stream")
    model = offer_model(spark, data_dir)
    history = OfferHistory(spark, os.path.join(root, "offer_history"))
    history.create()
    store = OfferStore(spark, os.path.join(root, "offer_store"))
    scored_path = os.path.join(root, "scored_messages")
    drops = S.DropCounter()
    spark.streams.addListener(drops)
    q = S.run_offer_stream(_topic(spark, data_dir, max_files_per_trigger), model,
                           S.offer_sinks(history, store, scored_path),
                           os.path.join(root, "checkpoint"))
    try:
        S.await_all(q)
        seen = drops.totals(q)
    finally:
        spark.streams.removeListener(drops)
    log.warning("offer stream: %s of %s messages dropped", seen["dropped"], seen["messages"])
    return read_scored(spark, scored_path)


def read_scored(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], S.SCORED_SCHEMA).select("msg_partition", "msg_offset", "user_id", *PREDICTION_COLUMNS)
    return spark.read.parquet(path).select("msg_partition", "msg_offset", "user_id", *PREDICTION_COLUMNS)


def sink_offer_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan scored micro-batches out to the history and the store; per batch id,
    the rows the history holds and the users the batch wrote to the store."""
    root = fresh_dir(spark, "sink_stream")
    history = OfferHistory(spark, os.path.join(root, "offer_history"))
    history.create(read_table(spark, data_dir, "offer_history"))
    store = OfferStore(spark, os.path.join(root, "offer_store"))
    store.seed(read_table(spark, data_dir, "offer_store"))
    q = S.run_sink_stream(_scored_stream(spark, data_dir), S.scored_batch_sinks(history, store),
                          os.path.join(root, "checkpoint"))
    S.await_all(q)
    return sink_summary(history, read_table(spark, data_dir, "scored_batches"))


def sink_summary(history: OfferHistory, scored: DataFrame) -> DataFrame:
    written = history.read().where(F.col("batch_id").isNotNull()).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("history_rows")
    )
    users = scored.groupBy("batch_id").agg(F.count_distinct("user_id").alias("store_users"))
    return users.join(written, "batch_id", "left").select(
        "batch_id", F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows"), "store_users"
    )


def land_registration_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic into an append-only table, once per message."""
    root = fresh_dir(spark, "landing")
    path = os.path.join(root, "registration_log")
    S.await_all(S.land_stream(_topic(spark, data_dir), path, os.path.join(root, "checkpoint")))
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def first_registration_per_user_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's first valid registration, kept as streaming state."""
    root = fresh_dir(spark, "first_registration")
    table = KeyedTable(spark, os.path.join(root, "table"), S.FIRST_SCHEMA, ["user_id"])
    S.await_all(S.first_registration_stream(_topic(spark, data_dir), table, os.path.join(root, "checkpoint")))
    return table.read()


def signups_per_hour_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sign-ups and distinct users per hour of broker time, as a running stream."""
    root = fresh_dir(spark, "signups_per_hour")
    table = KeyedTable(spark, os.path.join(root, "table"), S.HOURLY_SCHEMA, ["window_start", "user_id"])
    S.await_all(S.hourly_signups_stream(_topic(spark, data_dir), table, os.path.join(root, "checkpoint")))
    return S.hourly_from_state(table)


def signups_per_hour_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sign-ups per hour of device time, late rows beyond a 2-hour watermark dropped."""
    root = fresh_dir(spark, "signups_event_time")
    table = KeyedTable(spark, os.path.join(root, "table"), S.EVENT_TIME_SCHEMA, ["window_start"])
    S.await_all(S.event_time_hourly_stream(_topic(spark, data_dir), table, os.path.join(root, "checkpoint")))
    return table.read()


def signup_attempt_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's sign-up attempts as sessions, to see who retries and who gives up."""
    root = fresh_dir(spark, "attempt_sessions")
    slots = KeyedTable(spark, os.path.join(root, "table"), sessions.SLOT_SCHEMA, sessions.SLOT_KEY)
    S.await_all(sessions.attempt_slots_stream(_topic(spark, data_dir), slots, os.path.join(root, "checkpoint")))
    return sessions.sessions(slots.read())


def describe_offers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """English descriptions of scored messages as they stream in, once per message."""
    root = fresh_dir(spark, "describe_stream")
    path = os.path.join(root, "table")
    catalog = read_table(spark, data_dir, "feature_catalog")
    S.await_all(S.describe_stream(_scored_stream(spark, data_dir), catalog, path, os.path.join(root, "checkpoint")))
    return spark.read.schema(
        "msg_partition int, msg_offset bigint, lang string, selected_functions string, tariff_description string"
    ).parquet(path)


def publish_registrations(spark: SparkSession, data_dir: str, at: str = "2026-04-01T00:00:00Z") -> DataFrame:
    """Encode past users as sign-up messages and write them to a message table."""
    from offerkit.sinks.topic import encode_registrations, write_messages

    msgs = encode_registrations(read_table(spark, data_dir, "user_experience"), at)
    path = os.path.join(fresh_dir(spark, "published"), "messages")
    write_messages(msgs, path)
    return spark.read.parquet(path).select("key", "value")
