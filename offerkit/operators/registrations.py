"""Reports over valid registrations and the raw topic.

Per-user results are built with grouped aggregates that combine map-side
(``max``/``min`` of a struct, counts), so a user holding a large share of all
sign-ups never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerkit.functions.ids import coerce_user_id
from offerkit.operators.messages import MESSAGE_KEY, decode_messages, distinct_messages, spread, with_envelope
from offerkit.spec import CATEGORY_COLUMNS, REGISTRATION_FIELDS

REGISTRATION_COLUMNS = ["partition", "offset", "timestamp", "user_id", *REGISTRATION_FIELDS]


def latest_registration_per_user(valid: DataFrame) -> DataFrame:
    """Each user's registration with the greatest (timestamp, partition, offset),
    and their number of distinct valid messages."""
    order = F.struct("timestamp", "partition", "offset", *REGISTRATION_FIELDS)
    agg = valid.groupBy("user_id").agg(F.max(order).alias("r"), F.count(F.lit(1)).alias("registrations"))
    return agg.select(
        F.col("r.partition").alias("partition"),
        F.col("r.offset").alias("offset"),
        F.col("r.timestamp").alias("timestamp"),
        "user_id",
        *[F.col(f"r.{c}").alias(c) for c in REGISTRATION_FIELDS],
        "registrations",
    )


def first_registration_per_user(valid: DataFrame) -> DataFrame:
    """Each user's earliest registration by (timestamp, partition, offset)."""
    order = F.struct("timestamp", "partition", "offset", *REGISTRATION_FIELDS)
    agg = valid.groupBy("user_id").agg(F.min(order).alias("r"))
    return agg.select(
        F.col("r.partition").alias("partition"),
        F.col("r.offset").alias("offset"),
        F.col("r.timestamp").alias("timestamp"),
        "user_id",
        *[F.col(f"r.{c}").alias(c) for c in REGISTRATION_FIELDS],
    )


def latest_incomplete_registration_per_user(log: DataFrame) -> DataFrame:
    """The latest message of each user who never sent a complete registration, with the
    number of missing fields. Messages without a usable id belong to nobody."""
    messages = decode_messages(spread(log.select(*MESSAGE_KEY, "timestamp", "value"))).where(F.col("user_id").isNotNull())
    order = F.struct("timestamp", "partition", "offset", *REGISTRATION_FIELDS)
    users = messages.groupBy("user_id").agg(F.max(order).alias("r"), F.count_if(F.col("reason").isNull()).alias("complete"))
    missing = sum(F.col(f"r.{c}").isNull().cast("int") for c in REGISTRATION_FIELDS)
    return users.where("complete = 0").select("user_id", "r.*", missing.alias("missing"))


def top_registering_users(valid: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` users with the most distinct valid messages, ranked, with their share."""
    per_user = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("messages"))
    total = per_user.agg(F.sum("messages")).scalar()
    top = per_user.orderBy(F.col("messages").desc(), F.col("user_id").asc()).limit(n)
    ranked = top.select(
        F.row_number().over(_global_order(F.col("messages").desc(), F.col("user_id").asc())).alias("rank"),
        "user_id",
        "messages",
    )
    return ranked.select(
        F.col("rank").cast("int"), "user_id", "messages", (F.col("messages") / total).alias("share")
    )


def _global_order(*cols):
    from pyspark.sql import Window

    return Window.orderBy(*cols)


def partition_offset_gaps(log: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets, gaps, copies, time range."""
    per_offset = log.groupBy(*MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")
    )
    agg = per_offset.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("n") - 1).alias("copies"),
        F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"),
    )
    return agg.select(
        "topic",
        "partition",
        "first_offset",
        "last_offset",
        "messages",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
        F.col("copies").cast("bigint").alias("copies"),
        "first_time",
        "last_time",
    )


def _as_text(c: str):
    return F.col(c).cast("string")


def registration_attribute_changes(valid: DataFrame) -> DataFrame:
    """(user, field) pairs whose registrations hold more than one distinct value,
    with the value in the user's latest registration."""
    long = valid.select(
        "user_id",
        F.struct("timestamp", "partition", "offset").alias("o"),
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("field"), _as_text(c).alias("value")) for c in REGISTRATION_FIELDS])
        ),
    )
    # Pre-aggregate to distinct values per (user, field) before counting them.
    per_value = long.groupBy("user_id", "field", "value").agg(F.max("o").alias("o"))
    agg = per_value.groupBy("user_id", "field").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.max_by("value", "o").alias("latest_value"),
    )
    return agg.where(F.col("distinct_values") > 1)


def late_registrations(valid: DataFrame, max_lag_seconds: float = 3600.0) -> DataFrame:
    """Valid registrations whose device time lags broker time by more than the limit."""
    lag = (F.unix_micros("timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    out = valid.where(F.col("event_time").isNotNull()).select(
        "partition", "offset", "user_id", "event_time", "timestamp", lag.alias("lag_seconds")
    )
    return out.where(F.col("lag_seconds") > max_lag_seconds)


def redelivered_messages(log: DataFrame) -> DataFrame:
    """Producer re-sends: equal key and value bytes at two or more offsets of a partition."""
    msgs = distinct_messages(
        log.where(F.col("value").isNotNull() & (F.length("value") > 0)).select(*MESSAGE_KEY, "key", "value")
    )
    grouped = msgs.groupBy("topic", "partition", "key", "value").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
    )
    return grouped.where(F.col("messages") >= 2).select(
        "partition",
        F.col("key").cast("string").alias("key"),
        "first_offset",
        "last_offset",
        "messages",
    )


def payload_type_errors(log: DataFrame) -> DataFrame:
    """Per payload field: values present, present with an unusable JSON type or
    range, and messages carrying the field only under a wrongly-cased name."""
    env = distinct_messages(with_envelope(spread(log.select(*MESSAGE_KEY, "value"))).select(*MESSAGE_KEY, "payload"))
    obj = env.select("payload", F.try_parse_json("payload").alias("p")).where(
        F.col("p").isNotNull() & F.col("payload").rlike(r"\A[ \t\r\n]*\{")
    )
    fields = ["user_id", *REGISTRATION_FIELDS]
    keys = F.json_object_keys("payload")
    lower_keys = F.transform(keys, lambda k: F.lower(k))
    parts = []
    for name in fields:
        v = F.try_variant_get("p", f"$.{name}", "variant")
        kind = F.schema_of_variant(v)
        present = v.isNotNull() & (kind != "VOID")
        if name == "user_id":
            wrong = coerce_user_id(F.try_variant_get("p", "$.user_id", "string")).isNull()
        elif name in ("is_organic", "child_age"):
            as_int = F.try_variant_get("p", f"$.{name}", "int")
            wrong = ~kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | as_int.isNull()
        else:
            wrong = kind != "STRING"
        exact = F.array_contains(keys, F.lit(name))
        misnamed = ~exact & F.array_contains(lower_keys, F.lit(name.lower()))
        parts.append(
            F.struct(
                F.lit(name).alias("field"),
                present.alias("present"),
                (present & wrong).alias("wrong"),
                misnamed.alias("misnamed"),
            )
        )
    long = obj.select(F.inline(F.array(*parts)))
    return long.groupBy("field").agg(
        F.count_if("present").alias("present"),
        F.count_if("wrong").alias("wrong_type"),
        F.count_if("misnamed").alias("misnamed"),
    )


def approx_distinct_registrants_daily(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of broker time: exact distinct messages and an HLL++ estimate of distinct users."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    return valid.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("registrations"),
        F.approx_count_distinct("user_id", rsd).alias("approx_users"),
    )


def hour_start(ts_col: str):
    """Start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts_col) / 3600) * 3600)


def signups_per_hour(valid: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Distinct valid messages and distinct users per UTC hour of ``ts_col``."""
    return valid.groupBy(hour_start(ts_col).alias("window_start")).agg(
        F.count(F.lit(1)).alias("registrations"), F.count_distinct("user_id").alias("users")
    )


def _category_long(df: DataFrame, columns=CATEGORY_COLUMNS, fill: str | None = None) -> DataFrame:
    vals = [F.struct(F.lit(c).alias("column_name"), (F.coalesce(F.col(c), F.lit(fill)) if fill else F.col(c)).alias("value")) for c in columns]
    return df.select(F.inline(F.array(*vals)))


def unseen_category_rates(training: DataFrame, valid: DataFrame) -> DataFrame:
    """Per category column: how many valid registrations carry a value training never saw."""
    seen = _category_long(training).where(F.col("value").isNotNull()).distinct().withColumn("seen", F.lit(True))
    served = _category_long(valid).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    joined = served.join(seen, ["column_name", "value"], "left")
    agg = joined.groupBy("column_name").agg(
        F.sum("n").alias("registrations"),
        F.sum(F.when(F.col("seen").isNull(), F.col("n")).otherwise(0)).alias("unseen"),
        F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias("empty"),
    )
    names = training.sparkSession.createDataFrame([(c,) for c in CATEGORY_COLUMNS], "column_name string")
    out = names.join(agg, "column_name", "left").select(
        "column_name",
        F.coalesce("registrations", F.lit(0)).cast("bigint").alias("registrations"),
        F.coalesce("unseen", F.lit(0)).cast("bigint").alias("unseen"),
        F.coalesce("empty", F.lit(0)).cast("bigint").alias("empty"),
    )
    return out.withColumn(
        "unseen_share", F.when(F.col("registrations") > 0, F.col("unseen") / F.col("registrations"))
    )


def category_drift_psi(training: DataFrame, valid: DataFrame, floor: float = 0.0001) -> DataFrame:
    """Population stability index of each category column, training vs serving."""
    t = _category_long(training, fill="Unknown").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("nt"))
    s = _category_long(valid).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("ns"))
    both = t.join(s, ["column_name", "value"], "full")
    w_tot = both.groupBy("column_name").agg(F.sum("nt").alias("tt"), F.sum("ns").alias("ts"))
    shares = both.join(w_tot, "column_name").select(
        "column_name",
        "value",
        (F.coalesce("nt", F.lit(0)) / F.col("tt")).alias("pt"),
        (F.coalesce("ns", F.lit(0)) / F.col("ts")).alias("ps"),
    )
    pt = F.when(F.coalesce(F.col("pt"), F.lit(0.0)) == 0, F.lit(floor)).otherwise(F.col("pt"))
    ps = F.when(F.coalesce(F.col("ps"), F.lit(0.0)) == 0, F.lit(floor)).otherwise(F.col("ps"))
    terms = shares.select(
        "column_name",
        "value",
        ((ps - pt) * F.ln(ps / pt)).alias("term"),
        F.abs(F.coalesce(F.col("ps"), F.lit(0.0)) - F.coalesce(F.col("pt"), F.lit(0.0))).alias("shift"),
    )
    return terms.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("values"),
        F.sum("term").alias("psi"),
        F.min_by("value", F.struct(-F.col("shift"), F.col("value"))).alias("top_shift"),
    )
