"""Message-level operators over the raw sign-up topic.

Input everywhere is a table with the Kafka source's columns (``key``,
``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``). A message is named by (topic, partition, offset); rows
sharing those are verbatim copies of one message and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from offerkit.functions.envelope import with_envelope, with_payload_fields, with_validation
from offerkit.spec import REGISTRATION_FIELDS

MESSAGE_KEY = ["topic", "partition", "offset"]
REASONS = ("malformed", "no_payload", "bad_user_id", "missing_field")


def spread(df: DataFrame, keys=MESSAGE_KEY) -> DataFrame:
    """Hash-partition a batch input by message key when it has fewer splits than
    the cluster has cores.

    Decoding is CPU-bound; an export held in a few large row groups would
    otherwise be parsed by a few tasks. Partitioning by the message key also
    lets the later de-duplication reuse this partitioning instead of
    shuffling again. Inputs with enough splits (the large-scale case) and
    streams are left as they are.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


def _input(log: DataFrame, *cols: str) -> DataFrame:
    return spread(log.select(*MESSAGE_KEY, *cols))


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message.

    Rows sharing a message key are verbatim copies, so whole-row
    ``distinct`` collapses them exactly. It runs as a hash aggregate (a
    key-only de-duplication would keep the other columns with ``first`` and
    fall back to a sort-based aggregate), and it reuses an input already
    hash-partitioned by the message key instead of shuffling again.
    """
    return df.distinct()


def decode_messages(log: DataFrame) -> DataFrame:
    """Envelope, payload fields, coerced id and validation outcome for every row."""
    return with_validation(with_payload_fields(with_envelope(log)))


def decode_envelopes(log: DataFrame) -> DataFrame:
    """partition, offset, schema_type, schema_optional and payload text per message."""
    env = with_envelope(_input(log, "value"))
    out = env.select(*MESSAGE_KEY, "schema_type", "schema_optional", "payload")
    return distinct_messages(out).drop("topic")


def decode_registration_payloads(log: DataFrame) -> DataFrame:
    """The ten typed registration fields of each message's payload."""
    dec = with_payload_fields(with_envelope(_input(log, "value")))
    out = dec.select(*MESSAGE_KEY, "user_id_text", *REGISTRATION_FIELDS)
    out = out.select(
        *MESSAGE_KEY,
        "user_id_text",
        *[c for c in ("ip_country", "device_country", "device_language", "platform", "platform_store",
                      "smartphone_brand", "is_organic", "child_age", "child_smartphone_brand")],
    )
    return distinct_messages(out).drop("topic")


def coerce_user_ids(log: DataFrame) -> DataFrame:
    """Each payload's id text and the non-negative 32-bit id it denotes (or null)."""
    dec = decode_messages(_input(log, "value"))
    return distinct_messages(dec.select(*MESSAGE_KEY, "user_id_text", "user_id")).drop("topic")


VALID_COLUMNS = ["partition", "offset", "timestamp", "user_id", *REGISTRATION_FIELDS, "event_time"]


def outcomes(log: DataFrame) -> DataFrame:
    """One row per distinct message with its validation reason (null when valid)
    and the decoded fields; the common input of validation reports."""
    dec = decode_messages(_input(log, "timestamp", "value"))
    return distinct_messages(
        dec.select(*MESSAGE_KEY, "timestamp", "user_id", *REGISTRATION_FIELDS, "event_time",
                   "reason", "missing_field", "text")
    )


def validate_registrations(log: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Complete registrations: a valid id and all nine fields present.

    Verbatim copies count once. When ``observation`` is given it receives
    ``messages`` (distinct messages seen) and ``dropped`` once an action runs.
    """
    dec = decode_messages(_input(log, "timestamp", "value"))
    slim = distinct_messages(
        dec.select(*MESSAGE_KEY, "timestamp", "user_id", *REGISTRATION_FIELDS, "event_time", "reason")
    )
    if observation is not None:
        slim = slim.observe(
            observation,
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("reason").isNotNull()).alias("dropped"),
        )
    return slim.where(F.col("reason").isNull()).select(*VALID_COLUMNS)


def valid_registrations_fast(log: DataFrame) -> DataFrame:
    """Valid registrations without a drop count: filters before the shuffle so
    only valid rows are de-duplicated."""
    dec = decode_messages(_input(log, "timestamp", "value"))
    valid = dec.where(F.col("reason").isNull()).select(*MESSAGE_KEY, *VALID_COLUMNS[2:])
    return distinct_messages(valid).select(*VALID_COLUMNS)


def quarantine_invalid_registrations(log: DataFrame) -> DataFrame:
    """Every message validation drops, with the first reason that applies."""
    dec = decode_messages(_input(log, "value"))
    bad = dec.where(F.col("reason").isNotNull()).select(
        *MESSAGE_KEY,
        "reason",
        F.col("missing_field").alias("field"),
        F.col("text").alias("raw_value"),
    )
    return distinct_messages(bad).drop("topic")


def registration_drop_counts(log: DataFrame) -> DataFrame:
    """Distinct messages per validation outcome, plus 'copy' for repeated rows."""
    dec = decode_messages(_input(log, "value"))
    per_message = dec.groupBy(*MESSAGE_KEY, F.coalesce("reason", F.lit("valid")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_outcome = per_message.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("messages"), F.sum(F.col("n") - 1).alias("copies")
    )
    names = log.sparkSession.createDataFrame([(o,) for o in ("valid",) + REASONS + ("copy",)], "outcome string")
    # 'copy' gathers the repeated rows of every outcome; the other rows count messages.
    folded = per_outcome.select(
        F.explode(
            F.array(
                F.struct(F.col("outcome"), F.col("messages")),
                F.struct(F.lit("copy").alias("outcome"), F.col("copies").alias("messages")),
            )
        ).alias("r")
    ).groupBy("r.outcome").agg(F.sum("r.messages").alias("messages"))
    filled = names.join(folded, "outcome", "left").select(
        "outcome", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages")
    )
    return filled
