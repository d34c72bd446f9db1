"""DuckDB statements of what the training-table jobs return (tables as views)."""

PROFILE_NULLS = """
SELECT column_name, data_type, nulls FROM (
  SELECT 'user_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE user_id IS NULL) AS nulls, 0 AS o FROM user_experience
  UNION ALL SELECT 'ip_country', 'string', count(*) FILTER (WHERE ip_country IS NULL), 1 FROM user_experience
  UNION ALL SELECT 'device_country', 'string', count(*) FILTER (WHERE device_country IS NULL), 2 FROM user_experience
  UNION ALL SELECT 'device_language', 'string', count(*) FILTER (WHERE device_language IS NULL), 3 FROM user_experience
  UNION ALL SELECT 'platform', 'string', count(*) FILTER (WHERE platform IS NULL), 4 FROM user_experience
  UNION ALL SELECT 'platform_store', 'string', count(*) FILTER (WHERE platform_store IS NULL), 5 FROM user_experience
  UNION ALL SELECT 'smartphone_brand', 'string', count(*) FILTER (WHERE smartphone_brand IS NULL), 6 FROM user_experience
  UNION ALL SELECT 'is_organic', 'int', count(*) FILTER (WHERE is_organic IS NULL), 7 FROM user_experience
  UNION ALL SELECT 'child_age', 'int', count(*) FILTER (WHERE child_age IS NULL), 8 FROM user_experience
  UNION ALL SELECT 'child_smartphone_brand', 'string', count(*) FILTER (WHERE child_smartphone_brand IS NULL), 9 FROM user_experience
  UNION ALL SELECT 'total_payments_usd', 'double', count(*) FILTER (WHERE total_payments_usd IS NULL), 10 FROM user_experience
  UNION ALL SELECT 'subscription_days_amount', 'int', count(*) FILTER (WHERE subscription_days_amount IS NULL), 11 FROM user_experience
  UNION ALL SELECT 'zones_place_create_cnt', 'int', count(*) FILTER (WHERE zones_place_create_cnt IS NULL), 12 FROM user_experience
  UNION ALL SELECT 'noise_sent_cnt', 'int', count(*) FILTER (WHERE noise_sent_cnt IS NULL), 13 FROM user_experience
  UNION ALL SELECT 'listen_live_cnt', 'int', count(*) FILTER (WHERE listen_live_cnt IS NULL), 14 FROM user_experience
  UNION ALL SELECT 'open_function_history_cnt', 'int', count(*) FILTER (WHERE open_function_history_cnt IS NULL), 15 FROM user_experience
  UNION ALL SELECT 'sos_push_cnt', 'int', count(*) FILTER (WHERE sos_push_cnt IS NULL), 16 FROM user_experience
  UNION ALL SELECT 'invite_second_parent_cnt', 'int', count(*) FILTER (WHERE invite_second_parent_cnt IS NULL), 17 FROM user_experience
) ORDER BY o
"""

_NUM = """SELECT '{c}' AS column_name, count({c}) AS count,
       avg(CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END) AS mean,
       stddev_samp(CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END) AS stddev,
       min(CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END) AS min_number,
       max(CASE WHEN NOT isnan({c}::DOUBLE) THEN {c}::DOUBLE END) AS max_number,
       NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM user_experience"""
_TXT = """SELECT '{c}' AS column_name, count({c}) AS count, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
       min({c}) AS min_text, max({c}) AS max_text FROM user_experience"""
_NUMERIC = ["user_id", "is_organic", "child_age", "total_payments_usd", "subscription_days_amount",
            "zones_place_create_cnt", "noise_sent_cnt", "listen_live_cnt", "open_function_history_cnt",
            "sos_push_cnt", "invite_second_parent_cnt"]
_TEXT = ["ip_country", "device_country", "device_language", "platform", "platform_store", "smartphone_brand",
         "child_smartphone_brand"]

PROFILE_SUMMARY = "\nUNION ALL\n".join([_NUM.format(c=c) for c in _NUMERIC] + [_TXT.format(c=c) for c in _TEXT])

_MEANS = """
WITH m AS (
  SELECT avg(is_organic) AS is_organic, avg(child_age) AS child_age,
         avg(CASE WHEN NOT isnan(total_payments_usd) THEN total_payments_usd END) AS total_payments_usd,
         avg(subscription_days_amount) AS subscription_days_amount,
         avg(zones_place_create_cnt) AS zones_place_create_cnt, avg(noise_sent_cnt) AS noise_sent_cnt,
         avg(listen_live_cnt) AS listen_live_cnt, avg(open_function_history_cnt) AS open_function_history_cnt,
         avg(sos_push_cnt) AS sos_push_cnt, avg(invite_second_parent_cnt) AS invite_second_parent_cnt
  FROM user_experience
)
"""

IMPUTE_NUMERIC_MEANS = _MEANS + """
SELECT u.user_id, u.ip_country, u.device_country, u.device_language, u.platform, u.platform_store, u.smartphone_brand,
  COALESCE(u.is_organic, CAST(trunc(m.is_organic) AS INTEGER)) AS is_organic,
  COALESCE(u.child_age, CAST(trunc(m.child_age) AS INTEGER)) AS child_age,
  u.child_smartphone_brand,
  CASE WHEN u.total_payments_usd IS NULL OR isnan(u.total_payments_usd) THEN m.total_payments_usd ELSE u.total_payments_usd END AS total_payments_usd,
  COALESCE(u.subscription_days_amount, CAST(trunc(m.subscription_days_amount) AS INTEGER)) AS subscription_days_amount,
  COALESCE(u.zones_place_create_cnt, CAST(trunc(m.zones_place_create_cnt) AS INTEGER)) AS zones_place_create_cnt,
  COALESCE(u.noise_sent_cnt, CAST(trunc(m.noise_sent_cnt) AS INTEGER)) AS noise_sent_cnt,
  COALESCE(u.listen_live_cnt, CAST(trunc(m.listen_live_cnt) AS INTEGER)) AS listen_live_cnt,
  COALESCE(u.open_function_history_cnt, CAST(trunc(m.open_function_history_cnt) AS INTEGER)) AS open_function_history_cnt,
  COALESCE(u.sos_push_cnt, CAST(trunc(m.sos_push_cnt) AS INTEGER)) AS sos_push_cnt,
  COALESCE(u.invite_second_parent_cnt, CAST(trunc(m.invite_second_parent_cnt) AS INTEGER)) AS invite_second_parent_cnt
FROM user_experience u CROSS JOIN m
"""

FILL_UNKNOWN_CATEGORIES = """
SELECT user_id, COALESCE(ip_country, 'Unknown') AS ip_country, COALESCE(device_country, 'Unknown') AS device_country,
  COALESCE(device_language, 'Unknown') AS device_language, COALESCE(platform, 'Unknown') AS platform,
  COALESCE(platform_store, 'Unknown') AS platform_store, COALESCE(smartphone_brand, 'Unknown') AS smartphone_brand,
  is_organic, child_age, COALESCE(child_smartphone_brand, 'Unknown') AS child_smartphone_brand,
  total_payments_usd, subscription_days_amount, zones_place_create_cnt, noise_sent_cnt, listen_live_cnt,
  open_function_history_cnt, sos_push_cnt, invite_second_parent_cnt
FROM user_experience
"""

DERIVE_FUNCTION_LABELS = """
SELECT user_id,
  CASE WHEN zones_place_create_cnt > 0 THEN 1 ELSE 0 END AS function_map,
  CASE WHEN noise_sent_cnt > 0 THEN 1 ELSE 0 END AS function_ignore_sound,
  CASE WHEN listen_live_cnt > 0 THEN 1 ELSE 0 END AS function_listen_sound,
  CASE WHEN open_function_history_cnt > 0 THEN 1 ELSE 0 END AS function_detailed_routes,
  CASE WHEN sos_push_cnt > 0 THEN 1 ELSE 0 END AS function_sos_signal,
  CASE WHEN invite_second_parent_cnt > 0 THEN 1 ELSE 0 END AS function_invite_second_parent
FROM user_experience
"""

_BAL = """SELECT '{l}' AS label_name, '{c}' AS counter_name, count({c}) AS rows, count(*) FILTER (WHERE {c} > 0) AS positives,
  CASE WHEN count({c}) > 0 THEN (count(*) FILTER (WHERE {c} > 0)) / count({c}) END AS positive_share FROM d"""
_LABELS = [("function_map", "zones_place_create_cnt"), ("function_ignore_sound", "noise_sent_cnt"),
           ("function_listen_sound", "listen_live_cnt"), ("function_detailed_routes", "open_function_history_cnt"),
           ("function_sos_signal", "sos_push_cnt"), ("function_invite_second_parent", "invite_second_parent_cnt")]
TRAINING_LABEL_BALANCE = "WITH d AS (SELECT DISTINCT * FROM user_experience)\n" + "\nUNION ALL\n".join(
    _BAL.format(l=l, c=c) for l, c in _LABELS
)

SPLIT_TRAIN_TEST_KEYED = """
SELECT user_id, CASE WHEN substr(md5('42:' || CAST(user_id AS VARCHAR)), 1, 4) < 'cccd' THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT user_id FROM user_experience)
"""

INDEX_CATEGORIES = """
WITH long AS (
  SELECT column_name, category FROM (
    SELECT COALESCE(ip_country, 'Unknown') AS ip_country, COALESCE(device_country, 'Unknown') AS device_country,
           COALESCE(device_language, 'Unknown') AS device_language, COALESCE(platform, 'Unknown') AS platform,
           COALESCE(platform_store, 'Unknown') AS platform_store, COALESCE(smartphone_brand, 'Unknown') AS smartphone_brand,
           COALESCE(child_smartphone_brand, 'Unknown') AS child_smartphone_brand FROM user_experience)
  UNPIVOT (category FOR column_name IN (ip_country, device_country, device_language, platform, platform_store,
                                         smartphone_brand, child_smartphone_brand))
), c AS (SELECT column_name, category, count(*) AS frequency FROM long GROUP BY ALL)
SELECT column_name, category, frequency,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, category) - 1 AS INTEGER) AS category_index
FROM c
"""

READ_TRAINING_CSV = """
SELECT CAST(user_id AS INTEGER) AS user_id, ip_country, device_country, device_language, platform, platform_store,
       smartphone_brand, is_organic, child_age, child_smartphone_brand, total_payments_usd, subscription_days_amount,
       zones_place_create_cnt, noise_sent_cnt, listen_live_cnt, open_function_history_cnt, sos_push_cnt,
       invite_second_parent_cnt
FROM user_experience
"""
