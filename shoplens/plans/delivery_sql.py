"""Reference SQL (DuckDB dialect) for the ingest and delivery queries in ``delivery``."""

CLEAN_PRODUCTS_SQL = """
SELECT DISTINCT product_id,
  CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
       THEN CAST(trim(price) AS DOUBLE) END AS price
FROM products WHERE product_id <> 'product_id'
"""

INVALID_ITEM_KEYS_SQL = """
SELECT customer_id, membership_type, city,
  CASE WHEN membership_type IS NULL THEN 'partition_key' ELSE 'sort_key' END AS reason
FROM shoppers WHERE membership_type IS NULL OR city IS NULL
"""

WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[\\s\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+')) AS word
      FROM documents WHERE text IS NOT NULL)
WHERE word <> ''
GROUP BY word
"""

# The customer messages decoded positionally, as the CSV message parser does.
_INT = "CASE WHEN regexp_full_match(p[{i}], '[+-]?[0-9]+') THEN TRY_CAST(p[{i}] AS {t}) END"
_DBL = "CASE WHEN regexp_full_match(p[{i}], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(p[{i}] AS DOUBLE) END"
_BOOL = "CASE lower(p[{i}]) WHEN 'true' THEN true WHEN 'false' THEN false END"

PARSED_MESSAGES_SQL = f"""
SELECT msg_partition, msg_offset,
  {_INT.format(i=1, t='BIGINT')} AS customer_id,
  p[2] AS gender,
  {_INT.format(i=3, t='INTEGER')} AS age,
  p[4] AS city,
  p[5] AS membership_type,
  {_DBL.format(i=6)} AS total_spend,
  {_INT.format(i=7, t='INTEGER')} AS items_purchased,
  {_DBL.format(i=8)} AS average_rating,
  {_BOOL.format(i=9)} AS discount_applied,
  {_INT.format(i=10, t='INTEGER')} AS days_since_last_purchase,
  p[11] AS satisfaction_level
FROM (SELECT msg_partition, msg_offset,
             string_split(regexp_replace(decode(value), '\\r$', ''), ',') AS p
      FROM shopper_messages)
"""

_AGE_GROUP = (
    "CASE WHEN age < 35 THEN 'Under 35' WHEN age BETWEEN 35 AND 50 THEN 'Between 35-50' ELSE 'Over 50' END"
)
_MEAN_SPEND = "avg(CAST(CASE WHEN NOT isnan(total_spend) THEN total_spend END AS DECIMAL(38,12)))"

CUSTOMER_METRICS_SQL = f"""
SELECT customer_id,
  CAST(sum(CAST(CASE WHEN NOT isnan(total_spend) THEN total_spend END AS DECIMAL(38,12))) AS DOUBLE) AS total_spend,
  CAST(sum(items_purchased) AS BIGINT) AS total_items_purchased,
  avg(CASE WHEN NOT isnan(average_rating) THEN average_rating END) AS avg_rating,
  count(customer_id) AS purchase_count
FROM ({PARSED_MESSAGES_SQL}) GROUP BY customer_id
"""

STREAM_CUSTOMER_METRICS_SQL = f"""
SELECT customer_id,
  CAST(sum(CAST(CASE WHEN NOT isnan(total_spend) THEN total_spend END AS DECIMAL(38,12))) AS DOUBLE) AS total_spend,
  CAST(sum(items_purchased) AS BIGINT) AS total_items_purchased,
  avg(CASE WHEN NOT isnan(average_rating) THEN average_rating END) AS avg_rating,
  count(*) AS n_messages
FROM ({PARSED_MESSAGES_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

STREAM_SEGMENTS_SQL = f"""
SELECT membership_type, {_AGE_GROUP} AS age_group, city, {_MEAN_SPEND} AS avg_total_spend,
  CAST(sum(items_purchased) AS BIGINT) AS total_items_purchased
FROM ({PARSED_MESSAGES_SQL}) GROUP BY 1, 2, 3
"""

STREAM_CITY_SEGMENTS_SQL = f"""
SELECT city, {_MEAN_SPEND} AS avg_total_spend, CAST(sum(items_purchased) AS BIGINT) AS total_items_purchased
FROM ({PARSED_MESSAGES_SQL}) GROUP BY city
"""

STREAM_ALERTS_SQL = f"""
SELECT msg_partition, msg_offset, customer_id, city, total_spend, days_since_last_purchase, satisfaction_level
FROM ({PARSED_MESSAGES_SQL})
WHERE days_since_last_purchase > 30 AND satisfaction_level = 'Unsatisfied'
"""

STREAM_AT_RISK_SQL = f"""
SELECT customer_id, city, total_spend, days_since_last_purchase, satisfaction_level FROM ({STREAM_ALERTS_SQL})
"""

BATCHED_STREAM_REPORTS_SQL = f"""
SELECT msg_partition, CAST(floor(msg_offset / 10) AS BIGINT) AS batch_no, membership_type,
  {_AGE_GROUP} AS age_group, city, {_MEAN_SPEND} AS avg_total_spend,
  CAST(sum(items_purchased) AS BIGINT) AS total_items_purchased
FROM ({PARSED_MESSAGES_SQL}) GROUP BY 1, 2, 3, 4, 5
"""

WRITE_SEGMENTS_SQL = f"""
SELECT membership_type, {_AGE_GROUP} AS age_group, city, {_MEAN_SPEND} AS avg_total_spend,
  CAST(sum(items_purchased) AS BIGINT) AS total_items_purchased
FROM shoppers GROUP BY 1, 2, 3
"""

SPOOL_LANDING_SQL = """
SELECT strftime(arrival_ts, '%y-%m-%d') AS day,
  strftime(time_bucket(INTERVAL 10 MINUTE, arrival_ts), '%H%M') AS bucket,
  regexp_replace(line, '\\r$', '') AS line
FROM spool_lines
"""

STREAM_READ_SPOOL_SQL = """
SELECT file_path, regexp_replace(line, '\\r$', '') AS line FROM spool_lines
"""

HOURLY_CITIES_SQL = f"""
SELECT date_trunc('hour', msg_ts) AS hour_start, city, count(*) AS n_messages, {_MEAN_SPEND} AS avg_total_spend,
  count(*) FILTER (days_since_last_purchase > 30 AND satisfaction_level = 'Unsatisfied') AS n_alerts
FROM (SELECT DISTINCT p.*, m.msg_ts FROM ({PARSED_MESSAGES_SQL}) p JOIN shopper_messages m USING (msg_partition, msg_offset))
GROUP BY 1, 2
"""

_JSON_KINDS = {"BIGINT": ["BIGINT", "UBIGINT"], "INTEGER": ["BIGINT", "UBIGINT"], "DOUBLE": ["BIGINT", "UBIGINT", "DOUBLE"], "VARCHAR": ["VARCHAR"], "BOOLEAN": ["BOOLEAN"]}
_RECORD = {
    "customer_id": "BIGINT", "gender": "VARCHAR", "age": "INTEGER", "city": "VARCHAR", "membership_type": "VARCHAR",
    "total_spend": "DOUBLE", "items_purchased": "INTEGER", "average_rating": "DOUBLE", "discount_applied": "BOOLEAN",
    "days_since_last_purchase": "INTEGER", "satisfaction_level": "VARCHAR",
}
_FROM_JSON = ", ".join(
    f"CASE WHEN json_type(text, '$.{n}') IN {tuple(_JSON_KINDS[t] * 2)} THEN TRY_CAST(json_extract_string(text, '$.{n}') AS {t}) END AS {n}"
    for n, t in _RECORD.items()
)

MESSAGE_INTAKE_SQL = f"""
WITH messages AS (
  SELECT DISTINCT msg_partition, msg_offset, decode(value) AS text FROM shopper_messages),
sorted AS (
  SELECT *, CASE WHEN text IS NULL OR trim(text, E' \\t\\r\\n') = '' THEN 'empty'
    WHEN ltrim(text, E' \\t\\r\\n') LIKE '{{%' THEN CASE WHEN json_valid(text) THEN 'json' ELSE 'malformed' END
    WHEN len(string_split(text, ',')) <> 11 THEN 'malformed' ELSE 'csv' END AS kind
  FROM messages),
fields AS (
  SELECT msg_partition, msg_offset, {_FROM_JSON} FROM (SELECT * FROM sorted WHERE kind = 'json')
  UNION ALL SELECT DISTINCT p.* FROM ({PARSED_MESSAGES_SQL}) p JOIN sorted USING (msg_partition, msg_offset) WHERE kind = 'csv'),
complete AS (
  SELECT * FROM fields WHERE COLUMNS(*) IS NOT NULL
    AND trim(gender) <> '' AND trim(city) <> '' AND trim(membership_type) <> '' AND trim(satisfaction_level) <> '')
SELECT msg_partition, msg_offset,
  CASE WHEN kind IN ('empty', 'malformed') THEN kind WHEN customer_id IS NULL THEN 'invalid' ELSE 'ok' END AS status,
  {", ".join(_RECORD)}
FROM sorted LEFT JOIN complete USING (msg_partition, msg_offset)
"""
