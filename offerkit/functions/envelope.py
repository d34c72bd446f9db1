"""Decoding sign-up messages: bytes -> envelope -> typed registration fields.

A message value is a UTF-8 JSON envelope ``{"schema": {...}, "payload": ...}``
whose payload is either an object or a string holding one. Each value is
parsed once for the envelope and once for the payload. What a step works out is
expanded with ``inline(array(...))``, so that later filters and columns read it
instead of repeating the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerkit.functions.ids import coerce_user_id
from offerkit.spec import REGISTRATION_FIELDS

CORRUPT = "_corrupt_record"

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField(
            "schema",
            T.StructType(
                [T.StructField("type", T.StringType()), T.StructField("optional", T.StringType())]
            ),
        ),
        T.StructField("payload", T.StringType()),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

STRING_FIELDS = (
    "ip_country",
    "device_country",
    "device_language",
    "platform",
    "platform_store",
    "smartphone_brand",
    "child_smartphone_brand",
)
INT_FIELDS = ("is_organic", "child_age")

# Payload fields as read: strings keep their text (a JSON number gives its
# literal); integers accept only JSON integers within 32-bit range.
PAYLOAD_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in STRING_FIELDS[:6]]
    + [T.StructField(c, T.IntegerType()) for c in INT_FIELDS]
    + [T.StructField("child_smartphone_brand", T.StringType()), T.StructField("timestamp", T.StringType())]
)

PAYLOAD_SCHEMA_WITH_CORRUPT = T.StructType(PAYLOAD_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])

# ISO-8601 instant with an optional fraction; it must end in Z or a numeric offset, colon or not.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS][XXX][XX]"
HAS_OFFSET = r"(Z|[+-]\d{2}:?\d{2})\z"

def _worked_out(**columns: Column) -> Column:
    """``columns`` for a ``select``, each worked out once per row however often it is used later.

    Spark moves a filter below a plain projection and evaluates the projected expressions
    again in it; it does not move one below a generator."""
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


_JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def _payload_is_json_string(text: Column) -> Column:
    """True when the envelope's payload is a JSON string (slow path, rare rows)."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), "$.payload", "variant")) == F.lit(
        "STRING"
    )


def _is_json_object(text: Column, corrupt: Column) -> Column:
    """True when ``text`` is a JSON object.

    ``from_json`` flags both syntax errors and field type errors as corrupt,
    so only flagged rows pay for a second, strict parse. It also reads no
    further than the end of the first object; text that may go on after it is
    read as the one element of an array.
    """
    # The plain comparisons spare nearly all rows a search.
    looks_like_object = text.startswith("{") | text.rlike(r"\A[ \t\r\n]*\{")
    may_go_on = ~(text.endswith("}") | text.rlike(r"\}[ \t\r\n]*\z")) | text.rlike(r"\}[ \t\r\n,]*\{")
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
    return looks_like_object & (corrupt.isNull() | F.try_parse_json(text).isNotNull()) & (~may_go_on | alone)


def with_envelope(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``text``, ``schema_type``, ``schema_optional``, ``payload`` and
    ``envelope_state`` to a message table.

    ``envelope_state`` is 'malformed' when the value is null, empty or not a
    JSON object (all three envelope columns are then null), else 'ok'.
    ``payload`` is the JSON text of an object payload or the unescaped text of
    a string payload; other payload types give null.
    """
    text = F.col(value_col).cast("string")
    parsed = df.select("*", text.alias("text")).select(
        "*", F.inline(F.array(F.from_json(F.col("text"), ENVELOPE_SCHEMA, _JSON_OPTIONS)))
    )
    raw = F.col("payload")
    object_text = raw.startswith("{")
    payload = F.when(object_text, raw).when(raw.isNotNull() & _payload_is_json_string(F.col("text")), raw)
    malformed = F.coalesce(~_is_json_object(F.col("text"), F.col(CORRUPT)), F.lit(True))
    return parsed.select(
        *[c for c in df.columns],
        F.col("text"),
        F.when(~malformed, F.col("schema.type")).alias("schema_type"),
        F.when(~malformed, F.col("schema.optional")).alias("schema_optional"),
        F.when(~malformed, payload).alias("payload"),
        F.when(malformed, F.lit("malformed")).otherwise(F.lit("ok")).alias("envelope_state"),
    )


def _as_written(field: str, message: str) -> Column:
    """A text field's value; a JSON number as it stands in the message.

    Parsing turns ``1e3`` into ``1000.0``. Only values of that look are searched for in
    the message again; a JSON string of the same look has a quote where the number would be."""
    value = F.col(field)
    parsed_number = value.contains(".") & value.rlike(r"\A-?\d+\.\d+(E-?\d+)?\z")
    literal = F.regexp_extract(message, rf'"{field}\\?"\s*:\s*(-?\d[\d.eE+-]*)', 1)
    return F.when(parsed_number & (literal != ""), literal).otherwise(value)


def with_payload_fields(df: DataFrame) -> DataFrame:
    """Parse ``payload`` into ``user_id_text``, the nine fields and ``event_time``.

    Adds ``payload_state`` ('malformed', 'no_payload' or 'ok'): a payload that
    is absent, null or not text of a JSON object counts as 'no_payload'.
    """
    clash = [c for c in df.columns if c in PAYLOAD_SCHEMA_WITH_CORRUPT.fieldNames()]
    renamed = df.withColumnsRenamed({c: f"__in_{c}" for c in clash}) if clash else df
    parsed = renamed.select(
        "*",
        F.inline(F.array(F.from_json(F.col("payload"), PAYLOAD_SCHEMA_WITH_CORRUPT, _JSON_OPTIONS))),
    )
    message = "text" if "text" in df.columns else "payload"
    parsed = parsed.select("*", _worked_out(__is_object=F.coalesce(_is_json_object(F.col("payload"), F.col(CORRUPT)), F.lit(False))))
    is_object = F.col("__is_object")
    fields = {c: F.when(is_object, F.col(c) if c in INT_FIELDS else _as_written(c, message)) for c in REGISTRATION_FIELDS}
    state = (
        F.when(F.col("envelope_state") == "malformed", F.lit("malformed"))
        .when(~is_object, F.lit("no_payload"))
        .otherwise(F.lit("ok"))
    )
    keep = [F.col(f"__in_{c}").alias(c) if c in clash else F.col(c) for c in df.columns]
    event_time = F.when(
        is_object & F.col("timestamp").rlike(HAS_OFFSET), F.try_to_timestamp(F.col("timestamp"), F.lit(EVENT_TIME_FORMAT))
    )
    return parsed.select(
        *keep,
        _worked_out(
            user_id_text=F.when(is_object, _as_written("user_id", message)),
            **fields,
            event_time=event_time,
            event_time_text=F.when(is_object, F.col("timestamp")),
            payload_state=state,
        ),
    )


def with_validation(df: DataFrame) -> DataFrame:
    """Add ``user_id`` (coerced), ``reason`` (first failing check or null) and
    ``missing_field`` (first null field for 'missing_field')."""
    df = df.select("*", _worked_out(user_id=coerce_user_id(F.col("user_id_text"))))
    first_missing = F.coalesce(
        *[F.when(F.col(c).isNull(), F.lit(c)) for c in REGISTRATION_FIELDS]
    )
    reason = (
        F.when(F.col("payload_state") != "ok", F.col("payload_state"))
        .when(F.col("user_id").isNull(), F.lit("bad_user_id"))
        .when(first_missing.isNotNull(), F.lit("missing_field"))
    )
    return df.select("*", _worked_out(reason=reason, missing_field=F.when(reason == "missing_field", first_missing)))
