"""Jobs over the raw sign-up topic export (``registration_log``).

Each function takes a session and the folder holding the tables and returns
the job's result as a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from offerkit.operators import messages, registrations
from offerkit.session import saved
from offerkit.sources.tables import read_table

log = logging.getLogger(__name__)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registration_log")


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.valid_registrations_fast(_log(spark, data_dir))


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelope schema fields and payload text of every distinct message."""
    return messages.decode_envelopes(_log(spark, data_dir))


def decode_registration_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten typed registration fields of every distinct message."""
    return messages.decode_registration_payloads(_log(spark, data_dir))


def coerce_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id text and coerced 32-bit id of every distinct message."""
    return messages.coerce_user_ids(_log(spark, data_dir))


def validate_registrations(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    """Complete registrations, as a table of their own.

    The numbers of messages read and dropped are logged and left in ``observation``."""
    drops = observation or Observation()
    return saved_with_drops(spark, messages.validate_registrations(_log(spark, data_dir), drops), drops,
                            "valid_registrations")


def saved_with_drops(spark: SparkSession, df: DataFrame, drops: Observation, name: str) -> DataFrame:
    """Write ``df``, log what validation dropped on the way and read the table back."""
    table = saved(spark, df, name)
    log.warning("%s: %s of %s messages dropped", name, drops.get["dropped"], drops.get["messages"])
    return table


def quarantine_invalid_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that fail validation, with the first failing reason, as a table of their own."""
    return saved(spark, messages.quarantine_invalid_registrations(_log(spark, data_dir)), "quarantined_registrations")


def registration_drop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages per validation outcome and repeated rows."""
    return messages.registration_drop_counts(_log(spark, data_dir))


def latest_registration_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest valid registration (last write wins) and their count."""
    return registrations.latest_registration_per_user(valid(spark, data_dir))


def top_registering_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 users sending the most valid sign-ups."""
    return registrations.top_registering_users(valid(spark, data_dir), 20)


def partition_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset gaps, copies and time coverage per topic partition."""
    return registrations.partition_offset_gaps(_log(spark, data_dir))


def registration_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose attributes change between registrations."""
    return registrations.registration_attribute_changes(valid(spark, data_dir))


def late_registration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid registrations whose device time lags broker time by over an hour."""
    return registrations.late_registrations(valid(spark, data_dir), 3600.0)


def redelivered_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer re-sends of one key and value at several offsets."""
    return registrations.redelivered_messages(_log(spark, data_dir))


def payload_type_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrongly typed and wrongly named payload fields."""
    return registrations.payload_type_errors(_log(spark, data_dir))


def approx_distinct_registrants_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily registrations and an HLL++ estimate of daily distinct users."""
    return registrations.approx_distinct_registrants_daily(valid(spark, data_dir))


def unseen_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of registrations per category column with values training never saw."""
    return registrations.unseen_category_rates(read_table(spark, data_dir, "user_experience"), valid(spark, data_dir))


def category_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of category columns, training vs serving."""
    return registrations.category_drift_psi(read_table(spark, data_dir, "user_experience"), valid(spark, data_dir))
