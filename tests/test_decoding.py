"""Message decoding and validation on small hand-built messages, odd ones included.

All messages here are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from offerkit.functions.ids import clean_user_key, coerce_user_id
from offerkit.operators import messages
from offerkit.operators.registrations import (
    approx_distinct_registrants_daily,
    late_registrations,
    latest_registration_per_user,
    registration_attribute_changes,
    top_registering_users,
)
from offerkit.plans import offers, training

GOOD = {
    "user_id": "42", "ip_country": "br", "device_country": "br", "device_language": "pt", "platform": "iOS",
    "platform_store": "App Store", "smartphone_brand": "acme", "is_organic": 1, "child_age": 7,
    "child_smartphone_brand": "acme", "timestamp": "2026-03-01T10:00:00.250+00:00",
}
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def envelope(payload, schema=True):
    env = {"payload": payload}
    if schema:
        env["schema"] = {"type": "string", "optional": False}
    return json.dumps(env)


def with_(**kw):
    p = dict(GOOD)
    for k, v in kw.items():
        if v is ...:
            p.pop(k)
        else:
            p[k] = v
    return p


CASES = [
    # (offset, value text or None, expected reason)
    (1, envelope(GOOD), None),
    (2, envelope(json.dumps(GOOD)), None),  # payload as an escaped JSON string
    (3, envelope(GOOD, schema=False), None),
    (4, envelope(with_(extra="x")), None),
    (5, '{"schema": {"type": "string"', "malformed"),  # truncated
    (6, "", "malformed"),
    (7, None, "malformed"),
    (8, json.dumps({"schema": {"type": "string"}}), "no_payload"),
    (9, json.dumps({"payload": 123}), "no_payload"),
    (10, envelope(with_(user_id="abc")), "bad_user_id"),
    (11, envelope(with_(user_id="")), "bad_user_id"),
    (12, envelope(with_(user_id="3.7")), "bad_user_id"),
    (13, envelope(with_(user_id="2147483648")), "bad_user_id"),
    (14, envelope(with_(user_id="-4")), "bad_user_id"),
    (15, envelope(with_(user_id="1e3")), "bad_user_id"),
    (16, envelope(with_(user_id=5)), None),  # a JSON number id
    (17, envelope(with_(child_age="7")), "missing_field"),
    (18, envelope(with_(child_age=7.5)), "missing_field"),
    (19, envelope(with_(child_age=True)), "missing_field"),
    (20, envelope(with_(child_age=3000000000)), "missing_field"),
    (21, envelope(with_(platform=...)), "missing_field"),
    (22, envelope(with_(platform=..., Platform="iOS")), "missing_field"),  # wrong letter case
    (23, envelope(with_(platform="")), None),  # empty strings are valid
    (24, envelope(with_(child_age=-1)), None),
    (25, envelope(with_(user_id="007")), None),
]


def test_coerce_user_id(spark):
    df = spark.createDataFrame(
        [("5",), ("007",), ("2147483647",), ("2147483648",), ("-4",), ("3.7",), ("",), (None,), ("1e3",), (" 5",),
         ("0000000000002",), ("12\n",)],
        "t string",
    )
    got = [r[0] for r in df.select(coerce_user_id(F.col("t"))).collect()]
    assert got == [5, 7, 2147483647, None, None, None, None, None, None, None, 2, None]


def test_clean_user_key(spark):
    df = spark.createDataFrame([(" 10 ",), ("0012",), ("user-12",), ("",), (None,), ("12345678901",), ("2147483648",)], "t string")
    got = [r[0] for r in df.select(clean_user_key(F.col("t"))).collect()]
    assert got == [10, 12, None, None, None, None, None]


def test_published_messages_decode_to_their_fields(spark):
    from offerkit.sinks.topic import encode_registrations

    users = spark.createDataFrame(
        [(1, "br", "br", "pt", "iOS", "App Store", "acme", 1, 7, "zen"),
         (2, None, "ua", "uk", "Android", "", "ñandú \u00e9", 0, None, "x")],
        "user_id bigint, ip_country string, device_country string, device_language string, platform string, "
        "platform_store string, smartphone_brand string, is_organic int, child_age int, child_smartphone_brand string",
    )
    msgs = encode_registrations(users, "2026-04-01T00:00:00Z")
    env = json.loads(bytes(msgs.orderBy("key").first()["value"]).decode())
    assert env["schema"] == {"type": "string", "optional": False}
    assert env["payload"]["timestamp"] == "2026-04-01T00:00:00Z" and env["payload"]["user_id"] == "1"
    log = msgs.select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.col("key").cast("string").cast("bigint").alias("offset"), F.lit(T0).alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    back = messages.decode_registration_payloads(log).orderBy("offset").collect()
    src = users.orderBy("user_id").collect()
    for b, u in zip(back, src):
        assert b["user_id_text"] == str(u["user_id"])
        for c in ("ip_country", "platform_store", "smartphone_brand", "child_age", "is_organic"):
            assert b[c] == u[c]


def _python_user_id(text):
    """Brute-force statement of the id rule: ASCII digits only, value <= 2^31 - 1."""
    if text is None or text == "" or any(ch not in "0123456789" for ch in text):
        return None
    value = int(text)
    return value if value <= 2147483647 else None


def _python_user_key(text):
    if text is None:
        return None
    stripped = text.strip(" \t\n\x0b\f\r")
    if not 1 <= len(stripped) <= 10 or any(ch not in "0123456789" for ch in stripped):
        return None
    value = int(stripped)
    return value if value <= 2147483647 else None


def test_id_rules_match_brute_force(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("0123456789") + ["0", "0", "-", "+", " ", ".", "e", "a", "\t", "٣", "\n"])
    texts = st.lists(st.one_of(st.none(), st.text(alphabet, max_size=14)), min_size=50, max_size=200)

    @settings(max_examples=5, deadline=None)
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "t string")
        got = [tuple(r) for r in df.select(coerce_user_id(F.col("t")), clean_user_key(F.col("t"))).collect()]
        assert got == [(_python_user_id(v), _python_user_key(v)) for v in values]

    check()


def _python_fields(payload):
    """Brute-force statement of payload decoding for one payload object."""
    out = {}
    for name in ("user_id", "ip_country", "device_country", "device_language", "platform", "platform_store",
                 "smartphone_brand", "child_smartphone_brand"):
        v = payload.get(name)
        out[name] = None if v is None else (v if isinstance(v, str) else json.dumps(v))
    for name in ("is_organic", "child_age"):
        v = payload.get(name)
        ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
        out[name] = v if ok else None
    return out


def test_only_whole_json_objects_are_envelopes(spark):
    from offerkit.functions.envelope import with_envelope

    good = ['{"payload": {"a": 1}}', ' {"payload": "}{"} ', '{"payload": {"a": [{"b": 1}, {"c": 2}]}}']
    bad = ["{'payload': {'a': 1}}", '{"payload": {"a": 1}} junk', '{"payload": {}}{"payload": {}}', '{"payload": {}},{"payload": {}}']
    rows = spark.createDataFrame([(t.encode(),) for t in good + bad], "value binary")
    states = [r.envelope_state for r in with_envelope(rows).collect()]
    assert states == ["ok"] * len(good) + ["malformed"] * len(bad)


def test_event_time_offsets(spark):
    from offerkit.functions.envelope import with_payload_fields
    from pyspark.sql import functions as F

    times = ["2026-03-01T10:00:00+0300", "2026-03-01T10:00:00.5+03:00", "2026-03-01T07:00:00Z", "2026-03-01T07:00:00"]
    rows = spark.createDataFrame([("ok", '{"timestamp": "%s"}' % t) for t in times], "envelope_state string, payload string")
    hours = [r[0] for r in with_payload_fields(rows).select(F.date_format("event_time", "HH:mm")).collect()]
    assert hours == ["07:00", "07:00", "07:00", None]


def test_numbers_keep_their_literal_text(spark):
    rows = []
    for literal in ("1e3", "1E+2", "-0.50", "3.7", "12345678901234567890", "7"):
        text = json.dumps({"payload": with_(user_id="ID", child_smartphone_brand="9.50", smartphone_brand="ID")}).replace('"ID"', literal)
        nested = json.dumps({"payload": json.dumps(with_(user_id="ID")).replace('"ID"', literal)})
        rows += [(text, literal), (nested, literal)]
    sent = spark.createDataFrame([(bytearray(t.encode()), "t", 0, i, T0, 0, None) for i, (t, _) in enumerate(rows)],
                                 "value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int, key binary")
    got = {r.offset: r for r in messages.decode_registration_payloads(sent).collect()}
    assert [got[i].user_id_text for i in range(len(rows))] == [literal for _, literal in rows]
    assert all(r.child_smartphone_brand in ("9.50", "acme") for r in got.values())
    assert [got[i].smartphone_brand for i in range(0, len(rows), 2)] == [literal for _, literal in rows[::2]]


REPORTS = [
    registration_attribute_changes,
    late_registrations,
    latest_registration_per_user,
    top_registering_users,
    approx_distinct_registrants_daily,
]


def searching_filters(df):
    """Filters of the plan that search or parse text: a filter that Spark moved below the
    decoding would do so for every message again."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    filters = [line for line in lines if line.lstrip(" :+-").startswith("Filter")]
    assert filters
    return [f for f in filters if "RLIKE" in f or "regexp" in f or "gettimestamp" in f]


def test_offer_mix_decodes_each_message_once(spark, small_dir):
    assert not searching_filters(offers.offer_mix_by_segment(spark, small_dir))


def test_encoded_features_decode_each_message_once(spark, small_dir):
    assert not searching_filters(training.encode_registration_features(spark, small_dir))
