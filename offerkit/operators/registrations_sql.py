"""DuckDB statements of what the registration jobs return.

They run over the same tables registered as views under their names and
serve as independent checks of the Spark jobs. ``DECODED`` states message
decoding and validation once; each report builds on it.
"""

# Distinct messages, decoded: envelope, payload, typed fields, coerced id, outcome.
DECODED = r"""
WITH raw AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", key, value
  FROM registration_log
), txt AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS text FROM raw
), env AS (
  SELECT *,
    CASE WHEN text IS NULL OR text = '' THEN false
         WHEN json_valid(text) THEN json_type(text) = 'OBJECT' ELSE false END AS env_ok
  FROM txt
), env2 AS (
  SELECT *, CASE WHEN env_ok THEN json_type(text, '$.payload') END AS ptype FROM env
), env3 AS (
  SELECT *,
    CASE WHEN ptype = 'OBJECT' THEN json_extract(text, '$.payload')::VARCHAR
         WHEN ptype = 'VARCHAR' THEN json_extract_string(text, '$.payload') END AS payload,
    CASE WHEN env_ok THEN json_extract_string(text, '$.schema.type') END AS schema_type,
    CASE WHEN env_ok THEN json_extract(text, '$.schema.optional')::VARCHAR END AS schema_optional_raw,
    CASE WHEN env_ok THEN json_type(text, '$.schema.optional') END AS schema_optional_type
  FROM env2
), pl AS (
  SELECT *, CASE WHEN payload IS NULL THEN false
                 WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS pobj FROM env3
), fl AS (
  SELECT *,
    CASE WHEN pobj THEN (CASE WHEN json_type(payload, '$.user_id') = 'VARCHAR' THEN json_extract_string(payload, '$.user_id')
                              WHEN json_type(payload, '$.user_id') <> 'NULL' THEN json_extract(payload, '$.user_id')::VARCHAR END) END AS user_id_text,
    CASE WHEN pobj AND json_type(payload, '$.ip_country') = 'VARCHAR' THEN json_extract_string(payload, '$.ip_country')
         WHEN pobj AND json_type(payload, '$.ip_country') <> 'NULL' THEN json_extract(payload, '$.ip_country')::VARCHAR END AS ip_country,
    CASE WHEN pobj AND json_type(payload, '$.device_country') = 'VARCHAR' THEN json_extract_string(payload, '$.device_country')
         WHEN pobj AND json_type(payload, '$.device_country') <> 'NULL' THEN json_extract(payload, '$.device_country')::VARCHAR END AS device_country,
    CASE WHEN pobj AND json_type(payload, '$.device_language') = 'VARCHAR' THEN json_extract_string(payload, '$.device_language')
         WHEN pobj AND json_type(payload, '$.device_language') <> 'NULL' THEN json_extract(payload, '$.device_language')::VARCHAR END AS device_language,
    CASE WHEN pobj AND json_type(payload, '$.platform') = 'VARCHAR' THEN json_extract_string(payload, '$.platform')
         WHEN pobj AND json_type(payload, '$.platform') <> 'NULL' THEN json_extract(payload, '$.platform')::VARCHAR END AS platform,
    CASE WHEN pobj AND json_type(payload, '$.platform_store') = 'VARCHAR' THEN json_extract_string(payload, '$.platform_store')
         WHEN pobj AND json_type(payload, '$.platform_store') <> 'NULL' THEN json_extract(payload, '$.platform_store')::VARCHAR END AS platform_store,
    CASE WHEN pobj AND json_type(payload, '$.smartphone_brand') = 'VARCHAR' THEN json_extract_string(payload, '$.smartphone_brand')
         WHEN pobj AND json_type(payload, '$.smartphone_brand') <> 'NULL' THEN json_extract(payload, '$.smartphone_brand')::VARCHAR END AS smartphone_brand,
    CASE WHEN pobj AND json_type(payload, '$.is_organic') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract(payload, '$.is_organic')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract(payload, '$.is_organic')::VARCHAR AS INTEGER) END AS is_organic,
    CASE WHEN pobj AND json_type(payload, '$.child_age') IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(json_extract(payload, '$.child_age')::VARCHAR AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(json_extract(payload, '$.child_age')::VARCHAR AS INTEGER) END AS child_age,
    CASE WHEN pobj AND json_type(payload, '$.child_smartphone_brand') = 'VARCHAR' THEN json_extract_string(payload, '$.child_smartphone_brand')
         WHEN pobj AND json_type(payload, '$.child_smartphone_brand') <> 'NULL' THEN json_extract(payload, '$.child_smartphone_brand')::VARCHAR END AS child_smartphone_brand,
    CASE WHEN pobj AND json_type(payload, '$.timestamp') = 'VARCHAR' THEN json_extract_string(payload, '$.timestamp') END AS event_time_text
  FROM pl
), c AS (
  SELECT *,
    CASE WHEN regexp_full_match(user_id_text, '[0-9]+')
              AND length(regexp_replace(user_id_text, '^0+', '')) <= 10
              AND CAST(CASE WHEN regexp_replace(user_id_text, '^0+', '') = '' THEN '0' ELSE regexp_replace(user_id_text, '^0+', '') END AS BIGINT) <= 2147483647
         THEN CAST(CASE WHEN regexp_replace(user_id_text, '^0+', '') = '' THEN '0' ELSE regexp_replace(user_id_text, '^0+', '') END AS INTEGER) END AS user_id,
    CASE WHEN regexp_full_match(event_time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})')
         THEN TRY_CAST(event_time_text AS TIMESTAMPTZ) END AS event_time
  FROM fl
), decoded AS (
  SELECT *,
    CASE WHEN NOT env_ok THEN 'malformed'
         WHEN NOT pobj THEN 'no_payload'
         WHEN user_id IS NULL THEN 'bad_user_id'
         WHEN ip_country IS NULL OR device_country IS NULL OR device_language IS NULL OR platform IS NULL
              OR platform_store IS NULL OR smartphone_brand IS NULL OR is_organic IS NULL OR child_age IS NULL
              OR child_smartphone_brand IS NULL THEN 'missing_field' END AS reason,
    CASE WHEN ip_country IS NULL THEN 'ip_country' WHEN device_country IS NULL THEN 'device_country'
         WHEN device_language IS NULL THEN 'device_language' WHEN platform IS NULL THEN 'platform'
         WHEN platform_store IS NULL THEN 'platform_store' WHEN smartphone_brand IS NULL THEN 'smartphone_brand'
         WHEN is_organic IS NULL THEN 'is_organic' WHEN child_age IS NULL THEN 'child_age'
         WHEN child_smartphone_brand IS NULL THEN 'child_smartphone_brand' END AS first_missing
  FROM c
), valid AS (
  SELECT "partition", "offset", "timestamp", user_id, ip_country, device_country, device_language, platform,
         platform_store, smartphone_brand, is_organic, child_age, child_smartphone_brand, event_time
  FROM decoded WHERE reason IS NULL
)
"""

DECODE_ENVELOPES = DECODED + """
SELECT "partition", "offset", schema_type,
       CASE WHEN schema_optional_type = 'VARCHAR' THEN json_extract_string(text, '$.schema.optional')
            ELSE schema_optional_raw END AS schema_optional,
       payload
FROM decoded
"""

DECODE_REGISTRATION_PAYLOADS = DECODED + """
SELECT "partition", "offset", user_id_text, ip_country, device_country, device_language, platform, platform_store,
       smartphone_brand, is_organic, child_age, child_smartphone_brand
FROM decoded
"""

COERCE_USER_IDS = DECODED + """
SELECT "partition", "offset", user_id_text, user_id FROM decoded
"""

VALIDATE_REGISTRATIONS = DECODED + """
SELECT * FROM valid
"""

QUARANTINE_INVALID_REGISTRATIONS = DECODED + """
SELECT "partition", "offset", reason, CASE WHEN reason = 'missing_field' THEN first_missing END AS field, text AS raw_value
FROM decoded WHERE reason IS NOT NULL
"""

REGISTRATION_DROP_COUNTS = DECODED + """
, outcomes AS (
  SELECT COALESCE(reason, 'valid') AS outcome, count(*) AS n FROM decoded GROUP BY 1
), names(outcome) AS (VALUES ('valid'), ('malformed'), ('no_payload'), ('bad_user_id'), ('missing_field'))
SELECT names.outcome, CAST(COALESCE(n, 0) AS BIGINT) AS messages FROM names LEFT JOIN outcomes USING (outcome)
UNION ALL
SELECT 'copy', CAST((SELECT count(*) FROM registration_log) - (SELECT count(*) FROM decoded) AS BIGINT)
"""

LATEST_REGISTRATION_PER_USER = DECODED + """
SELECT "partition", "offset", "timestamp", user_id, ip_country, device_country, device_language, platform,
       platform_store, smartphone_brand, is_organic, child_age, child_smartphone_brand, registrations
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn,
         count(*) OVER (PARTITION BY user_id) AS registrations
  FROM valid
) WHERE rn = 1
"""

TOP_REGISTERING_USERS = DECODED + """
SELECT CAST(row_number() OVER (ORDER BY messages DESC, user_id) AS INTEGER) AS rank, user_id, messages,
       messages / (SELECT count(*) FROM valid) AS share
FROM (SELECT user_id, count(*) AS messages FROM valid GROUP BY user_id)
ORDER BY messages DESC, user_id LIMIT 20
"""

PARTITION_OFFSET_GAPS = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(DISTINCT "offset") AS messages,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS copies,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM registration_log GROUP BY topic, "partition"
"""

REGISTRATION_ATTRIBUTE_CHANGES = DECODED + """
, long AS (
  SELECT user_id, "timestamp", "partition", "offset", field, value FROM valid
  UNPIVOT (value FOR field IN (
    ip_country, device_country, device_language, platform, platform_store, smartphone_brand,
    CAST(is_organic AS VARCHAR) AS is_organic, CAST(child_age AS VARCHAR) AS child_age, child_smartphone_brand))
)
SELECT user_id, field, count(DISTINCT value) AS distinct_values,
       arg_max(value, ("timestamp", "partition", "offset")) AS latest_value
FROM long GROUP BY user_id, field HAVING count(DISTINCT value) > 1
"""

LATE_REGISTRATION_REPORT = DECODED + """
SELECT "partition", "offset", user_id, event_time, "timestamp",
       (epoch_us("timestamp") - epoch_us(event_time)) / 1000000.0 AS lag_seconds
FROM valid
WHERE event_time IS NOT NULL AND (epoch_us("timestamp") - epoch_us(event_time)) / 1000000.0 > 3600
"""

REDELIVERED_MESSAGE_REPORT = """
WITH m AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value
  FROM registration_log WHERE value IS NOT NULL AND octet_length(value) > 0
)
SELECT "partition", decode(key) AS key, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages
FROM m GROUP BY topic, "partition", key, value HAVING count(*) >= 2
"""

APPROX_DISTINCT_REGISTRANTS_DAILY = DECODED + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS registrations,
       count(DISTINCT user_id) AS approx_users
FROM valid GROUP BY 1
"""

UNSEEN_CATEGORY_RATES = DECODED + """
, seen AS (
  SELECT DISTINCT column_name, value FROM user_experience
  UNPIVOT (value FOR column_name IN (ip_country, device_country, device_language, platform, platform_store,
                                      smartphone_brand, child_smartphone_brand))
), served AS (
  SELECT column_name, value FROM valid
  UNPIVOT (value FOR column_name IN (ip_country, device_country, device_language, platform, platform_store,
                                      smartphone_brand, child_smartphone_brand))
), names(column_name) AS (VALUES ('ip_country'), ('device_country'), ('device_language'), ('platform'),
                                 ('platform_store'), ('smartphone_brand'), ('child_smartphone_brand'))
SELECT n.column_name,
       CAST(count(s.value) AS BIGINT) AS registrations,
       CAST(count(s.value) FILTER (WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.column_name = s.column_name AND seen.value = s.value)) AS BIGINT) AS unseen,
       CAST(count(s.value) FILTER (WHERE s.value = '') AS BIGINT) AS empty,
       CASE WHEN count(s.value) > 0 THEN
         count(s.value) FILTER (WHERE NOT EXISTS (SELECT 1 FROM seen WHERE seen.column_name = s.column_name AND seen.value = s.value)) / count(s.value) END AS unseen_share
FROM names n LEFT JOIN served s ON s.column_name = n.column_name
GROUP BY n.column_name
"""

CATEGORY_DRIFT_PSI = DECODED + """
, t AS (
  SELECT column_name, value, count(*) AS nt FROM (
    SELECT COALESCE(ip_country, 'Unknown') AS ip_country, COALESCE(device_country, 'Unknown') AS device_country,
           COALESCE(device_language, 'Unknown') AS device_language, COALESCE(platform, 'Unknown') AS platform,
           COALESCE(platform_store, 'Unknown') AS platform_store, COALESCE(smartphone_brand, 'Unknown') AS smartphone_brand,
           COALESCE(child_smartphone_brand, 'Unknown') AS child_smartphone_brand FROM user_experience)
  UNPIVOT (value FOR column_name IN (ip_country, device_country, device_language, platform, platform_store,
                                      smartphone_brand, child_smartphone_brand))
  GROUP BY ALL
), s AS (
  SELECT column_name, value, count(*) AS ns FROM valid
  UNPIVOT (value FOR column_name IN (ip_country, device_country, device_language, platform, platform_store,
                                      smartphone_brand, child_smartphone_brand))
  GROUP BY ALL
), u AS (
  SELECT COALESCE(t.column_name, s.column_name) AS column_name, COALESCE(t.value, s.value) AS value,
         COALESCE(nt, 0) AS nt, COALESCE(ns, 0) AS ns
  FROM t FULL JOIN s ON t.column_name = s.column_name AND t.value = s.value
), sh AS (
  SELECT column_name, value,
         nt / sum(nt) OVER (PARTITION BY column_name) AS pt0,
         ns / sum(ns) OVER (PARTITION BY column_name) AS ps0
  FROM u
), f AS (
  SELECT *, CASE WHEN pt0 = 0 THEN 0.0001 ELSE pt0 END AS pt, CASE WHEN COALESCE(ps0, 0) = 0 THEN 0.0001 ELSE ps0 END AS ps,
         abs(COALESCE(ps0, 0) - pt0) AS shift
  FROM sh
)
SELECT column_name, count(*) AS "values", sum((ps - pt) * ln(ps / pt)) AS psi,
       arg_min(value, (-shift, value)) AS top_shift
FROM f GROUP BY column_name
"""

PAYLOAD_TYPE_ERRORS = DECODED + """
, objs AS (SELECT payload FROM decoded WHERE pobj), keys AS (SELECT payload, json_keys(payload) AS ks FROM objs),
fields(field, kind) AS (VALUES ('user_id', 'id'), ('ip_country', 's'), ('device_country', 's'), ('device_language', 's'),
  ('platform', 's'), ('platform_store', 's'), ('smartphone_brand', 's'), ('is_organic', 'i'), ('child_age', 'i'),
  ('child_smartphone_brand', 's')),
x AS (
  SELECT f.field, f.kind, json_type(k.payload, '$.' || f.field) AS t,
         CASE WHEN json_type(k.payload, '$.' || f.field) = 'VARCHAR' THEN json_extract_string(k.payload, '$.' || f.field)
              ELSE json_extract(k.payload, '$.' || f.field)::VARCHAR END AS v,
         list_contains(k.ks, f.field) AS exact,
         len(list_filter(k.ks, lambda e: lower(e) = lower(f.field))) > 0 AS ci
  FROM keys k CROSS JOIN fields f
)
SELECT field,
  count(*) FILTER (WHERE t IS NOT NULL AND t <> 'NULL') AS present,
  count(*) FILTER (WHERE t IS NOT NULL AND t <> 'NULL' AND (
      (kind = 's' AND t <> 'VARCHAR')
   OR (kind = 'i' AND NOT (t IN ('BIGINT', 'UBIGINT') AND TRY_CAST(v AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
   OR (kind = 'id' AND NOT (regexp_full_match(v, '[0-9]+') AND length(regexp_replace(v, '^0+', '')) <= 10
                            AND TRY_CAST(v AS HUGEINT) <= 2147483647)))) AS wrong_type,
  count(*) FILTER (WHERE NOT exact AND ci) AS misnamed
FROM x GROUP BY field
"""

SIGNUPS_PER_HOUR = DECODED + """
SELECT to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS window_start, count(*) AS registrations,
       count(DISTINCT user_id) AS users
FROM valid GROUP BY 1
"""

FIRST_REGISTRATION_PER_USER = DECODED + """
SELECT "partition", "offset", "timestamp", user_id, ip_country, device_country, device_language, platform,
       platform_store, smartphone_brand, is_organic, child_age, child_smartphone_brand
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", "partition", "offset") AS rn FROM valid
) WHERE rn = 1
"""

LAND_REGISTRATION_LOG = """
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM registration_log
"""
