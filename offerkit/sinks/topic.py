"""Publishing registrations as sign-up messages (the topic's envelope format)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import datetime as dt

from offerkit.spec import REGISTRATION_FIELDS


def encode_registrations(users: DataFrame, at: str, id_column: str = "user_id") -> DataFrame:
    """One message per row: key is the decimal id as UTF-8, value the JSON envelope.

    The payload carries the id as a decimal string, the category fields as
    strings, is_organic and child_age as numbers and ``timestamp`` as
    ``yyyy-MM-dd'T'HH:mm:ss'Z'`` in UTC. Null fields are left out.
    """
    instant = dt.datetime.fromisoformat(at.replace("Z", "+00:00")).astimezone(dt.timezone.utc)
    ts = F.lit(instant.strftime("%Y-%m-%dT%H:%M:%SZ"))
    payload = F.struct(
        F.col(id_column).cast("string").alias("user_id"),
        *[F.col(c) for c in REGISTRATION_FIELDS],
        ts.alias("timestamp"),
    )
    envelope = F.struct(
        F.struct(F.lit("string").alias("type"), F.lit(False).alias("optional")).alias("schema"),
        payload.alias("payload"),
    )
    return users.select(
        F.encode(F.col(id_column).cast("string"), "UTF-8").alias("key"),
        F.encode(F.to_json(envelope, {"ignoreNullFields": "true"}), "UTF-8").alias("value"),
    )


def write_messages(messages: DataFrame, path: str) -> None:
    """Write messages to a Parquet message table (the offline stand-in for the topic)."""
    messages.write.mode("errorifexists").parquet(path)


def publish_to_kafka(messages: DataFrame, brokers: str, topic: str) -> None:
    """Publish messages to a Kafka topic (needs the Kafka connector on the classpath)."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic).save()
