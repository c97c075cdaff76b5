"""Reference SQL (DuckDB dialect, tables as views by name) for the customer reports.

Each constant states what the report of the same name in ``customer_reports``
returns; the tests compare the Spark result with it.
"""

from shoplens.schema import CATEGORICAL_COLUMNS, CUSTOMER_COLUMNS

_AGE_GROUP_SQL = (
    "CASE WHEN age < 35 THEN 'Under 35' WHEN age BETWEEN 35 AND 50 THEN 'Between 35-50' "
    "ELSE 'Over 50' END"
)
_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in CUSTOMER_COLUMNS) + (
    " AND NOT isnan(total_spend) AND NOT isnan(average_rating)"
)

SEGMENTS_OF_COMPLETE_ROWS_SQL = f"""
SELECT membership_type, {_AGE_GROUP_SQL} AS age_group, city,
       avg(CAST(total_spend AS DECIMAL(38,12))) AS avg_total_spend,
       CAST(sum(items_purchased) AS BIGINT) AS total_items_purchased
FROM shoppers WHERE {_COMPLETE_SQL}
GROUP BY 1, 2, 3
"""

CITY_SEGMENTS_SQL = """
SELECT city, avg(CAST(CASE WHEN NOT isnan(total_spend) THEN total_spend END AS DECIMAL(38,12))) AS avg_total_spend,
       CAST(sum(items_purchased) AS BIGINT) AS total_items_purchased
FROM shoppers GROUP BY city
"""

AT_RISK_SQL = """
SELECT * FROM shoppers
WHERE days_since_last_purchase > 30 AND satisfaction_level = 'Unsatisfied'
"""

YOUNG_CUSTOMER_COUNT_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE age < 30) AS n_under_30 FROM shoppers
"""

AGE_GROUPS_SQL = f"SELECT customer_id, age, {_AGE_GROUP_SQL} AS age_group FROM shoppers"

SPEND_TIERS_SQL = """
SELECT customer_id, total_spend, items_purchased,
  CASE WHEN total_spend IS NULL THEN NULL
       WHEN isnan(total_spend) THEN 'Low'
       WHEN total_spend > 1000 AND items_purchased IS NULL THEN NULL
       WHEN total_spend > 1000 AND items_purchased > 50 THEN 'Premium'
       WHEN total_spend > 500 THEN 'High'
       WHEN total_spend > 200 THEN 'Medium'
       ELSE 'Low' END AS customer_segment
FROM shoppers
"""

_SCORE_SQL = (
    "CASE satisfaction_level WHEN 'Satisfied' THEN 3 WHEN 'Neutral' THEN 2 "
    "WHEN 'Unsatisfied' THEN 1 ELSE 0 END"
)

SATISFACTION_SCORES_SQL = f"""
SELECT customer_id, satisfaction_level, CAST({_SCORE_SQL} AS INTEGER) AS satisfaction_score FROM shoppers
"""

CUSTOMER_VALUE_SQL = f"""
SELECT customer_id,
  CASE WHEN age IS NULL OR total_spend IS NULL THEN NULL
       WHEN age < 30 THEN 0.5 * total_spend + 10 * ({_SCORE_SQL})
       WHEN age < 60 THEN 0.8 * total_spend + 5 * ({_SCORE_SQL})
       ELSE 0.3 * total_spend + 8 * ({_SCORE_SQL}) END AS customer_value
FROM shoppers
"""

MEMBERSHIP_CODES_SQL = """
SELECT customer_id, membership_type,
  CAST(CASE membership_type WHEN 'Bronze' THEN 0 WHEN 'Silver' THEN 1 WHEN 'Gold' THEN 2 END AS INTEGER)
    AS membership_code
FROM shoppers
"""

COMPLETE_SHOPPERS_SQL = f"SELECT * FROM shoppers WHERE {_COMPLETE_SQL}"

ITEMS_BY_CITY_AND_TIER_SQL = """
SELECT city, membership_type, CAST(sum(items_purchased) AS BIGINT) AS total_items_purchased
FROM shoppers GROUP BY 1, 2
"""

TOP_SPENDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY s DESC NULLS LAST, items_purchased DESC NULLS LAST, customer_id) AS INTEGER)
         AS position, customer_id, total_spend, items_purchased
FROM (SELECT *, CASE WHEN isnan(total_spend) THEN NULL ELSE total_spend END AS s FROM shoppers)
ORDER BY position LIMIT 20
"""

_TOTALS_SQL = """
SELECT customer_id, CAST(sum(CAST(CASE WHEN NOT isnan(total_spend) THEN total_spend END AS DECIMAL(38,12))) AS DOUBLE) AS total_spend
FROM shoppers WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

SPEND_ZSCORES_SQL = f"""
WITH t AS ({_TOTALS_SQL}),
m AS (SELECT avg(total_spend) AS mu, stddev_samp(total_spend) AS sd FROM t)
SELECT customer_id, total_spend,
  CASE WHEN sd > 0 THEN (total_spend - mu) / sd END AS z_score
FROM t, m
"""

SPEND_OUTLIERS_REMOVED_SQL = f"""
SELECT * FROM ({SPEND_ZSCORES_SQL}) WHERE z_score IS NULL OR abs(z_score) <= 2
"""

SPEND_BY_GENDER_PIVOT_SQL = """
SELECT customer_id,
  sum(CASE WHEN gender = 'Female' AND NOT isnan(total_spend) THEN total_spend END) AS female,
  sum(CASE WHEN gender = 'Male' AND NOT isnan(total_spend) THEN total_spend END) AS male
FROM shoppers GROUP BY customer_id
"""

SPEND_BY_GENDER_UNPIVOT_SQL = """
SELECT customer_id, gender, sum(total_spend) AS total_spend
FROM shoppers
WHERE gender IN ('Female', 'Male') AND total_spend IS NOT NULL AND NOT isnan(total_spend)
GROUP BY 1, 2
"""

SHOPPER_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in ("total_spend", "average_rating") else "")
    + ") AS n_missing FROM shoppers"
    for c in CUSTOMER_COLUMNS
)

DISTINCT_ATTRIBUTE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS attribute, {c} AS value, count(*) AS n_rows FROM shoppers GROUP BY {c}"
    for c in CATEGORICAL_COLUMNS
)

AGE_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(age AS DOUBLE) AS a FROM shoppers WHERE age IS NOT NULL),
b AS (SELECT min(a) AS lo, max(a) AS hi FROM v),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(20) t(i), b WHERE b.hi > b.lo OR i = 0),
c AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(CAST(floor((a - lo) / ((hi - lo) / 20)) AS INTEGER), 19) END AS bin,
             count(*) AS n FROM v, b GROUP BY 1)
SELECT bins.bin,
  CASE WHEN hi = lo THEN lo ELSE lo + bins.bin * (hi - lo) / 20 END AS lower,
  CASE WHEN hi = lo OR bins.bin = 19 THEN hi ELSE lo + (bins.bin + 1) * (hi - lo) / 20 END AS upper,
  CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM bins CROSS JOIN b LEFT JOIN c ON bins.bin = c.bin
"""

SHOPPER_PROFILE_SQL = " UNION ALL ".join(
    [
        f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
  min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
  quantile_cont(v, 0.75) AS p75, max(v) AS max, CAST(NULL AS BIGINT) AS n_unique,
  CAST(NULL AS VARCHAR) AS top, CAST(NULL AS BIGINT) AS freq
FROM (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS v FROM shoppers)"""
        for c in ["customer_id", "age", "total_spend", "items_purchased", "average_rating", "days_since_last_purchase"]
    ]
    + [
        f"""SELECT '{c}', sum(n), NULL, NULL, NULL, NULL, NULL, NULL, NULL, count(*),
  arg_min(v, (-n, v)), max(n)
FROM (SELECT {'lower(CAST(' + c + ' AS VARCHAR))' if c == 'discount_applied' else c} AS v, count(*) AS n
      FROM shoppers WHERE {c} IS NOT NULL GROUP BY 1)"""
        for c in ["gender", "city", "membership_type", "discount_applied", "satisfaction_level"]
    ]
)

CUSTOMER_RANK_SQL = """
SELECT customer_id, total_spend, items_purchased,
  row_number() OVER (ORDER BY CASE WHEN isnan(total_spend) THEN NULL ELSE total_spend END DESC NULLS LAST,
                     items_purchased DESC NULLS LAST, customer_id ASC NULLS LAST) AS rank
FROM shoppers
"""
