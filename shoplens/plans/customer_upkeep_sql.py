"""Reference SQL (DuckDB dialect) for the queries in ``customer_upkeep``."""

from shoplens.plans.delivery_sql import PARSED_MESSAGES_SQL

_SPACE = "[\\s\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0B}]+"
_TEXTS = ["gender", "city", "membership_type", "satisfaction_level"]
_STRIPPED = ", ".join(f"regexp_replace({c}, '^{_SPACE}|{_SPACE}$', '', 'g') AS {c}" for c in _TEXTS)
_COMMON = ", ".join(
    f"""{c}_spellings AS (SELECT lower({c}) AS low, arg_min({c}, (-n, encode({c}))) AS common
    FROM (SELECT {c}, count(*) AS n FROM complete GROUP BY {c}) GROUP BY low)"""
    for c in _TEXTS
)

CUSTOMER_MASTER_SQL = f"""
WITH complete AS (
  SELECT * FROM (SELECT * REPLACE ({_STRIPPED}) FROM shoppers)
  WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(total_spend) AND NOT isnan(average_rating)
    AND {" AND ".join(f"{c} <> ''" for c in _TEXTS)}),
{_COMMON}
SELECT customer_id, g.common AS gender, age, c.common AS city, m.common AS membership_type, total_spend, items_purchased,
  average_rating, discount_applied, days_since_last_purchase, s.common AS satisfaction_level
FROM complete
JOIN gender_spellings g ON lower(gender) = g.low JOIN city_spellings c ON lower(city) = c.low
JOIN membership_type_spellings m ON lower(membership_type) = m.low JOIN satisfaction_level_spellings s ON lower(satisfaction_level) = s.low
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY total_spend DESC, days_since_last_purchase) = 1
"""

# The dropped files hold no quoted fields, so a plain split on commas is enough here.
_INT = "CASE WHEN regexp_full_match(f[{i}], '[+-]?[0-9]+') THEN TRY_CAST(f[{i}] AS {t}) END"
_DBL = "CASE WHEN regexp_full_match(f[{i}], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(f[{i}] AS DOUBLE) END"
_BOOL = "CASE lower(f[{i}]) WHEN 'true' THEN true WHEN 'false' THEN false END"
_FIELDS = [
    ("customer_id", _INT.format(i=1, t="BIGINT")),
    ("gender", "nullif(f[2], '')"),
    ("age", _INT.format(i=3, t="INTEGER")),
    ("city", "nullif(f[4], '')"),
    ("membership_type", "nullif(f[5], '')"),
    ("total_spend", _DBL.format(i=6)),
    ("items_purchased", _INT.format(i=7, t="INTEGER")),
    ("average_rating", _DBL.format(i=8)),
    ("discount_applied", _BOOL.format(i=9)),
    ("days_since_last_purchase", _INT.format(i=10, t="INTEGER")),
    ("satisfaction_level", "nullif(f[11], '')"),
]

SNAPSHOT_REFRESH_SQL = f"""
WITH lines AS (
  SELECT regexp_replace(line, '\\r$', '') AS text, min((arrival_ts, file_path, line_no)) AS place
  FROM spool_lines WHERE line_no > 1 GROUP BY text HAVING trim(text) <> ''),
typed AS (
  SELECT place, f, {", ".join(f"{e} AS {n}" for n, e in _FIELDS)}
  FROM (SELECT place, string_split(text, ',') AS f FROM lines) WHERE len(f) = 11),
latest AS (
  SELECT * EXCLUDE (place, f) FROM typed
  WHERE customer_id IS NOT NULL
    AND {" AND ".join(f"(f[{i}] = '' OR {n} IS NOT NULL)" for i, (n, _) in enumerate(_FIELDS, 1))}
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY place DESC) = 1)
SELECT * FROM latest
UNION ALL SELECT {", ".join(n for n, _ in _FIELDS)} FROM shoppers WHERE customer_id NOT IN (SELECT customer_id FROM latest)
"""

_NAMES = ", ".join(n for n, _ in _FIELDS)
CUSTOMER_HISTORY_SQL = f"""
WITH lines AS (
  SELECT regexp_replace(line, '\\r$', '') AS text, min((arrival_ts, file_path, line_no)) AS place, min(arrival_ts) AS valid_from
  FROM spool_lines WHERE line_no > 1 GROUP BY text HAVING trim(text) <> ''),
typed AS (
  SELECT place, valid_from, f, {", ".join(f"{e} AS {n}" for n, e in _FIELDS)}
  FROM (SELECT place, valid_from, string_split(text, ',') AS f FROM lines) WHERE len(f) = 11),
records AS (
  SELECT * EXCLUDE (place, f), ({_NAMES}) AS record FROM typed
  WHERE customer_id IS NOT NULL
    AND {" AND ".join(f"(f[{i}] = '' OR {n} IS NOT NULL)" for i, (n, _) in enumerate(_FIELDS, 1))}
  QUALIFY row_number() OVER (PARTITION BY customer_id, valid_from ORDER BY place DESC) = 1),
periods AS (
  SELECT * FROM records QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY customer_id ORDER BY valid_from))
SELECT {_NAMES}, valid_from, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to FROM periods
"""

INFERRED_CSV_SCHEMA_SQL = """
WITH split AS (
  SELECT file_path, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f,
    line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header
  FROM spool_lines),
headers AS (
  SELECT file_path, unnest(f) AS name, generate_subscripts(f, 1) AS i FROM split WHERE is_header),
records AS (SELECT * FROM split WHERE NOT is_header AND trim(array_to_string(f, ',')) <> ''),
cells AS (
  SELECT replace(lower(name), ' ', '_') AS column_name, nullif(f[i], '') AS v
  FROM headers LEFT JOIN records USING (file_path))
SELECT column_name,
  CASE WHEN count(v) = 0 THEN 'STRING'
    WHEN bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) FILTER (v IS NOT NULL) THEN 'BIGINT'
    WHEN bool_and(regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')) THEN 'DOUBLE'
    WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'BOOLEAN' ELSE 'STRING' END AS data_type,
  count(v) AS n_values, (SELECT count(*) FROM records) - count(v) AS n_missing
FROM cells GROUP BY column_name
"""

AT_RISK_HISTORY_SQL = f"""
WITH messages AS (
  SELECT DISTINCT p.*, m.msg_ts FROM ({PARSED_MESSAGES_SQL}) p JOIN shopper_messages m USING (msg_partition, msg_offset)
  WHERE customer_id IS NOT NULL AND days_since_last_purchase IS NOT NULL AND satisfaction_level IS NOT NULL),
marked AS (
  SELECT *, days_since_last_purchase > 30 AND satisfaction_level = 'Unsatisfied' AS at_risk,
    row_number() OVER w AS place, lead(msg_ts) OVER w AS next_ts
  FROM messages WINDOW w AS (PARTITION BY customer_id ORDER BY msg_ts, msg_partition, msg_offset)),
runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY customer_id, at_risk ORDER BY place) AS run FROM marked)
SELECT customer_id, min(msg_ts) AS started_at, max(msg_ts) AS last_seen_at, count(*) AS n_messages,
  (array_agg(next_ts ORDER BY place DESC))[1] AS recovered_at
FROM runs WHERE at_risk GROUP BY customer_id, run
"""

OBSOLETE_AT_RISK_ITEMS_SQL = """
SELECT partition_key, sort_key, written_at, CASE WHEN known THEN 'recovered' ELSE 'unknown' END AS reason
FROM (SELECT *, partition_key IN (SELECT CAST(customer_id AS VARCHAR) FROM shoppers) AS known FROM store_items)
WHERE store_table = 'at_risk_customers' AND partition_key NOT IN (
  SELECT CAST(customer_id AS VARCHAR) FROM shoppers WHERE days_since_last_purchase > 30 AND satisfaction_level = 'Unsatisfied')
"""

ATTRIBUTE_CORRELATIONS_SQL = """
WITH numbered AS (
  SELECT row_number() OVER () AS id, CAST(age AS DOUBLE) AS age, total_spend, CAST(items_purchased AS DOUBLE) AS items_purchased,
    average_rating, CAST(days_since_last_purchase AS DOUBLE) AS days_since_last_purchase,
    CAST(CAST(discount_applied AS INTEGER) AS DOUBLE) AS discount_applied,
    CAST(CASE satisfaction_level WHEN 'Satisfied' THEN 3 WHEN 'Neutral' THEN 2 WHEN 'Unsatisfied' THEN 1 END AS DOUBLE) AS satisfaction_level
  FROM shoppers),
long AS (SELECT * FROM (UNPIVOT numbered ON COLUMNS(* EXCLUDE id) INTO NAME name VALUE v) WHERE isfinite(v))
SELECT a.name AS attribute_a, b.name AS attribute_b, count(*) AS n_rows,
  CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM long a JOIN long b ON a.id = b.id AND a.name < b.name GROUP BY ALL
"""
