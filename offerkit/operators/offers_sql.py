"""DuckDB statements of what the offer jobs return (tables registered as views)."""

from offerkit.operators.registrations_sql import LATEST_REGISTRATION_PER_USER

_PRED = ("predicted_cost, predicted_subscription, predicted_function_map, predicted_function_ignore_sound, "
         "predicted_function_listen_sound, predicted_function_detailed_routes, predicted_function_sos_signal, "
         "predicted_function_invite_second_parent")

OFFER_MIX_DAILY = """
SELECT CAST(timezone('UTC', _inserted_datetime) AS DATE) AS day, count(*) AS offers, count(DISTINCT user_id) AS users,
  avg(predicted_cost::DOUBLE) AS mean_cost, avg(predicted_subscription::DOUBLE) AS mean_subscription,
  avg(CASE WHEN predicted_function_map > 0.5 THEN 1.0 ELSE 0.0 END) AS share_map,
  avg(CASE WHEN predicted_function_ignore_sound > 0.5 THEN 1.0 ELSE 0.0 END) AS share_ignore_sound,
  avg(CASE WHEN predicted_function_listen_sound > 0.5 THEN 1.0 ELSE 0.0 END) AS share_listen_sound,
  avg(CASE WHEN predicted_function_detailed_routes > 0.5 THEN 1.0 ELSE 0.0 END) AS share_detailed_routes,
  avg(CASE WHEN predicted_function_sos_signal > 0.5 THEN 1.0 ELSE 0.0 END) AS share_sos_signal,
  avg(CASE WHEN predicted_function_invite_second_parent > 0.5 THEN 1.0 ELSE 0.0 END) AS share_invite_second_parent
FROM offer_history GROUP BY 1
"""

LATEST_SCORED = """
latest_scored AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) AS rn
    FROM scored_batches) WHERE rn = 1
)"""

DEDUPE_OFFER_HISTORY = f"""
SELECT user_id, {_PRED}, min(_inserted_datetime) AS first_inserted, max(_inserted_datetime) AS last_inserted,
       count(*) AS copies
FROM offer_history GROUP BY ALL
"""

_LATEST_HISTORY = f"""
latest_history AS (
  SELECT user_id, {_PRED}, epoch(_inserted_datetime)::BIGINT AS inserted_datetime FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY _inserted_datetime DESC, {_PRED.replace(',', ' DESC,')} DESC) AS rn
    FROM offer_history) WHERE rn = 1
)"""

REBUILD_CURRENT_OFFERS_FROM_HISTORY = "WITH " + _LATEST_HISTORY + "\nSELECT * FROM latest_history"

_STORE = f"""
store AS (
  SELECT key,
    CASE WHEN regexp_matches(value, '^\\s*\\{{\\s*''') THEN 'legacy' ELSE 'json' END AS format,
    CASE WHEN regexp_matches(value, '^\\s*\\{{\\s*''') THEN replace(value, '''', '"') ELSE value END AS j
  FROM offer_store WHERE regexp_full_match(key, '[0-9]+')
), parsed AS (
  SELECT key, format,
    CAST(j->>'user_id' AS BIGINT) AS user_id,
    CAST(j->>'predicted_cost' AS DOUBLE) AS predicted_cost,
    CAST(j->>'predicted_subscription' AS DOUBLE) AS predicted_subscription,
    CAST(j->>'predicted_function_map' AS DOUBLE) AS predicted_function_map,
    CAST(j->>'predicted_function_ignore_sound' AS DOUBLE) AS predicted_function_ignore_sound,
    CAST(j->>'predicted_function_listen_sound' AS DOUBLE) AS predicted_function_listen_sound,
    CAST(j->>'predicted_function_detailed_routes' AS DOUBLE) AS predicted_function_detailed_routes,
    CAST(j->>'predicted_function_sos_signal' AS DOUBLE) AS predicted_function_sos_signal,
    CAST(j->>'predicted_function_invite_second_parent' AS DOUBLE) AS predicted_function_invite_second_parent,
    CAST(j->>'inserted_datetime' AS BIGINT) AS inserted_datetime
  FROM store
)"""

MIGRATE_OFFER_STORE_VALUES = "WITH " + _STORE + "\nSELECT * FROM parsed"

RECONCILE_STORE_WITH_HISTORY = "WITH " + _STORE + "," + _LATEST_HISTORY + """
, s AS (SELECT CAST(key AS BIGINT) AS user_id, * EXCLUDE (user_id) FROM parsed)
SELECT COALESCE(s.user_id, h.user_id) AS user_id,
  CASE WHEN h.user_id IS NULL THEN 'store_only' WHEN s.user_id IS NULL THEN 'history_only'
       WHEN d = 0 THEN 'match' ELSE 'differs' END AS status,
  CAST(CASE WHEN s.user_id IS NOT NULL AND h.user_id IS NOT NULL THEN d END AS INTEGER) AS differing
FROM s FULL JOIN latest_history h ON s.user_id = h.user_id,
LATERAL (SELECT
  (CASE WHEN s.predicted_cost::FLOAT IS DISTINCT FROM h.predicted_cost THEN 1 ELSE 0 END) +
  (CASE WHEN s.predicted_subscription::FLOAT IS DISTINCT FROM h.predicted_subscription THEN 1 ELSE 0 END) +
  (CASE WHEN s.predicted_function_map::FLOAT IS DISTINCT FROM h.predicted_function_map THEN 1 ELSE 0 END) +
  (CASE WHEN s.predicted_function_ignore_sound::FLOAT IS DISTINCT FROM h.predicted_function_ignore_sound THEN 1 ELSE 0 END) +
  (CASE WHEN s.predicted_function_listen_sound::FLOAT IS DISTINCT FROM h.predicted_function_listen_sound THEN 1 ELSE 0 END) +
  (CASE WHEN s.predicted_function_detailed_routes::FLOAT IS DISTINCT FROM h.predicted_function_detailed_routes THEN 1 ELSE 0 END) +
  (CASE WHEN s.predicted_function_sos_signal::FLOAT IS DISTINCT FROM h.predicted_function_sos_signal THEN 1 ELSE 0 END) +
  (CASE WHEN s.predicted_function_invite_second_parent::FLOAT IS DISTINCT FROM h.predicted_function_invite_second_parent THEN 1 ELSE 0 END) AS d)
"""

PREVIEW_OFFER_HISTORY = f"""
SELECT CAST(row_number() OVER (ORDER BY user_id, _inserted_datetime, {_PRED}) AS INTEGER) AS rank,
       user_id, {_PRED}, _inserted_datetime
FROM offer_history ORDER BY user_id, _inserted_datetime, {_PRED} LIMIT 10
"""

LOOKUP_OFFERS = "WITH " + _STORE + f"""
, req AS (
  SELECT request_id, trim(user_key, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS k FROM offer_lookups
), r AS (
  SELECT request_id,
    CASE WHEN regexp_full_match(k, '[0-9]{{1,10}}') AND CAST(k AS BIGINT) <= 2147483647 THEN CAST(k AS BIGINT) END AS user_id
  FROM req
)
SELECT r.request_id, r.user_id, p.key IS NOT NULL AS found, p.{_PRED.replace(', ', ', p.')}, p.inserted_datetime
FROM r LEFT JOIN parsed p ON CAST(r.user_id AS VARCHAR) = p.key
"""

ENCODE_OFFER_KEY_VALUES = "WITH " + LATEST_SCORED + f"""
SELECT CAST(user_id AS VARCHAR) AS key,
  json_object('user_id', user_id, 'predicted_cost', predicted_cost, 'predicted_subscription', predicted_subscription,
    'predicted_function_map', predicted_function_map, 'predicted_function_ignore_sound', predicted_function_ignore_sound,
    'predicted_function_listen_sound', predicted_function_listen_sound,
    'predicted_function_detailed_routes', predicted_function_detailed_routes,
    'predicted_function_sos_signal', predicted_function_sos_signal,
    'predicted_function_invite_second_parent', predicted_function_invite_second_parent,
    'inserted_datetime', 1775001600)::VARCHAR AS value
FROM latest_scored
"""

_SELECTED = """
msgs AS (SELECT DISTINCT ON (msg_partition, msg_offset) * FROM scored_batches),
opt AS (SELECT lang, code, label, position FROM (SELECT DISTINCT ON (lang, code) * FROM feature_catalog) WHERE kind = 'optional'),
sel AS (
  SELECT m.msg_partition, m.msg_offset, o.lang,
    string_agg(CASE WHEN (CASE o.code
        WHEN 'function_map' THEN m.predicted_function_map
        WHEN 'function_ignore_sound' THEN m.predicted_function_ignore_sound
        WHEN 'function_listen_sound' THEN m.predicted_function_listen_sound
        WHEN 'function_detailed_routes' THEN m.predicted_function_detailed_routes
        WHEN 'function_sos_signal' THEN m.predicted_function_sos_signal
        WHEN 'function_invite_second_parent' THEN m.predicted_function_invite_second_parent END) > 0.5
      THEN o.label END, ', ' ORDER BY o.position) AS selected_functions
  FROM msgs m CROSS JOIN opt o GROUP BY ALL
)"""

LABEL_SELECTED_FUNCTIONS = "WITH " + _SELECTED + """
SELECT s.msg_partition, s.msg_offset, m.user_id, s.selected_functions
FROM sel s JOIN msgs m USING (msg_partition, msg_offset) WHERE s.lang = 'en'
"""

_DESCRIBE = "WITH " + _SELECTED + """,
cat AS (SELECT DISTINCT ON (lang, code) * FROM feature_catalog),
phr AS (
  SELECT lang,
    max(CASE WHEN kind = 'phrase' AND code = 'mandatory_heading' THEN label END) AS mh,
    max(CASE WHEN kind = 'phrase' AND code = 'extra_heading' THEN label END) AS eh,
    max(CASE WHEN kind = 'phrase' AND code = 'none' THEN label END) AS nn,
    string_agg(CASE WHEN kind = 'mandatory' THEN label END, ', ' ORDER BY position) AS mand
  FROM cat GROUP BY lang
)
SELECT s.msg_partition, s.msg_offset, s.lang, s.selected_functions,
  p.mh || p.mand || '. ' || p.eh || CASE WHEN s.selected_functions IS NULL OR s.selected_functions = '' THEN p.nn ELSE s.selected_functions END AS tariff_description
FROM sel s JOIN phr p USING (lang)
"""

DESCRIBE_OFFERS = _DESCRIBE

DESCRIBE_OFFERS_STREAM = "SELECT * FROM (" + _DESCRIBE + ") WHERE lang = 'en'"

BATCH_DELIVERY_AUDIT = """
WITH pairs AS (SELECT DISTINCT batch_id, msg_partition, msg_offset FROM scored_batches),
first AS (SELECT msg_partition, msg_offset, min(batch_id) AS fb FROM pairs GROUP BY ALL),
rep AS (SELECT p.batch_id, count(*) FILTER (WHERE p.batch_id > f.fb) AS replayed FROM pairs p JOIN first f USING (msg_partition, msg_offset) GROUP BY 1),
per AS (SELECT batch_id, count(*) AS rows, count(DISTINCT (msg_partition, msg_offset)) AS messages,
               count(DISTINCT user_id) AS users FROM scored_batches GROUP BY 1)
SELECT per.batch_id, rows, messages, users, rows > messages AS redelivered, CAST(COALESCE(replayed, 0) AS BIGINT) AS replayed
FROM per LEFT JOIN rep USING (batch_id)
"""

_PAIRS = "WITH " + LATEST_SCORED + """,
users AS (SELECT DISTINCT * FROM user_experience),
pairs AS (SELECT * FROM latest_scored JOIN users USING (user_id))
"""

EVALUATE_OFFER_RMSE = _PAIRS + """
SELECT 'total_payments_usd' AS target,
  count(*) FILTER (WHERE total_payments_usd IS NOT NULL AND NOT isnan(total_payments_usd)) AS pairs,
  sqrt(avg(CASE WHEN total_payments_usd IS NOT NULL AND NOT isnan(total_payments_usd) THEN pow(total_payments_usd - predicted_cost, 2) END)) AS rmse
FROM pairs
UNION ALL
SELECT 'subscription_days_amount',
  count(*) FILTER (WHERE subscription_days_amount IS NOT NULL),
  sqrt(avg(CASE WHEN subscription_days_amount IS NOT NULL THEN pow(subscription_days_amount - predicted_subscription, 2) END))
FROM pairs
"""

_AUC = """SELECT '{l}' AS label_name, count({c}) AS pairs, count(*) FILTER (WHERE {c} > 0) AS positives,
  CASE WHEN count(*) FILTER (WHERE {c} > 0) > 0 AND count(*) FILTER (WHERE {c} <= 0) > 0 THEN
    ((count(*) FILTER (WHERE {c} > 0 AND predicted_{l} > 0.5)) / (count(*) FILTER (WHERE {c} > 0))
     + (count(*) FILTER (WHERE {c} <= 0 AND NOT predicted_{l} > 0.5)) / (count(*) FILTER (WHERE {c} <= 0))) / 2 END AS auc
FROM pairs"""
_LABELS = [("function_map", "zones_place_create_cnt"), ("function_ignore_sound", "noise_sent_cnt"),
           ("function_listen_sound", "listen_live_cnt"), ("function_detailed_routes", "open_function_history_cnt"),
           ("function_sos_signal", "sos_push_cnt"), ("function_invite_second_parent", "invite_second_parent_cnt")]
EVALUATE_FUNCTION_AUC = _PAIRS + "\nUNION ALL\n".join(_AUC.format(l=l, c=c) for l, c in _LABELS)

OFFER_MIX_BY_SEGMENT_TAIL = """
SELECT l.platform, l.device_country, count(*) AS users, avg(s.predicted_cost) AS mean_cost,
       avg(s.predicted_subscription) AS mean_subscription
FROM latest_scored s JOIN latest_reg l ON s.user_id = l.user_id
GROUP BY 1, 2
"""

SINK_OFFER_BATCHES = """
SELECT batch_id, count(DISTINCT (msg_partition, msg_offset)) AS history_rows, count(DISTINCT user_id) AS store_users
FROM scored_batches GROUP BY batch_id
"""

OFFER_MIX_BY_SEGMENT = (
    "WITH " + LATEST_SCORED + ", latest_reg AS (SELECT user_id, platform, device_country FROM ("
    + LATEST_REGISTRATION_PER_USER
    + "))" + OFFER_MIX_BY_SEGMENT_TAIL
)

LOOKUP_COVERAGE_BY_CHANNEL = """
WITH l AS (""" + LOOKUP_OFFERS + """)
SELECT o.channel, count(*) AS requests, count(l.user_id) AS with_user, count(*) FILTER (WHERE l.found) AS found,
       (count(*) FILTER (WHERE l.found)) / count(*) AS found_share
FROM offer_lookups o JOIN l USING (request_id) GROUP BY o.channel
"""

STORE_KEY_AUDIT = r"""
WITH k AS (
  SELECT key, value,
    CASE WHEN regexp_full_match(key, '[0-9]+') THEN 'offer'
         WHEN contains(key, ':') THEN split_part(key, ':', 1) ELSE 'other' END AS key_class,
    regexp_matches(value, '^\s*\{\s*''') AS legacy
  FROM offer_store
), j AS (
  SELECT *, CASE WHEN legacy THEN replace(value, '''', '"') ELSE value END AS j FROM k
)
SELECT key_class,
  CASE WHEN key_class = 'offer' THEN
    CASE WHEN NOT json_valid(j) THEN 'unparsable'
         WHEN TRY_CAST(json_extract_string(j, '$.user_id') AS BIGINT) IS NULL THEN 'unparsable'
         WHEN legacy THEN 'legacy' ELSE 'json' END END AS value_format,
  count(*) AS entries
FROM j GROUP BY ALL
"""

LOOKUP_LATENCY_BY_CHANNEL = r"""
WITH asked AS (
  SELECT *, regexp_replace(user_key, '^\s+|\s+$', '', 'g') AS typed FROM offer_lookups
), named AS (
  SELECT channel, requested_at,
         CASE WHEN regexp_full_match(typed, '[0-9]{1,10}') AND try_cast(typed AS BIGINT) <= 2147483647
              THEN try_cast(typed AS BIGINT) END AS user_id
  FROM asked
), aged AS (
  SELECT n.channel, (epoch_us(n.requested_at) - epoch_us(h._inserted_datetime)) / 1e6 AS age
  FROM named n ASOF LEFT JOIN (SELECT DISTINCT user_id, _inserted_datetime FROM offer_history) h
    ON n.user_id = h.user_id AND n.requested_at >= h._inserted_datetime
)
SELECT channel, count(*) AS requests, count(age) AS found, count(age) / count(*) AS found_share,
       avg(age) AS mean_age_seconds, max(age) AS max_age_seconds
FROM aged GROUP BY channel
"""

OFFER_HISTORY_RETENTION = """
SELECT user_id, max(_inserted_datetime) AS last_inserted,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(max(_inserted_datetime))) / 86400000000) AS INTEGER) AS age_days
FROM offer_history GROUP BY user_id
HAVING epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(max(_inserted_datetime)) > 14 * 86400000000
"""
