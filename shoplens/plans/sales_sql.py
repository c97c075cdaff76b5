"""Reference SQL (DuckDB dialect) for the queries in ``sales``."""

_PRICES = """prices AS (
  SELECT upper(trim(product_id)) AS product_id, max(TRY_CAST(trim(price) AS DECIMAL(12,2))) AS price
  FROM products WHERE product_id <> 'product_id' GROUP BY 1)"""

PRODUCT_SALES_SQL = f"""
WITH {_PRICES},
sold AS (
  SELECT upper(trim(product_id)) AS product_id, sum(greatest(count, 0)) AS sold, sum(greatest(-count, 0)) AS returned,
    count(DISTINCT CASE WHEN count > 0 THEN user_id END) AS buyers
  FROM purchases WHERE product_id IS NOT NULL AND count IS NOT NULL GROUP BY 1),
report AS (
  SELECT product_id, price, CAST(coalesce(sold, 0) AS BIGINT) AS units_sold, CAST(coalesce(returned, 0) AS BIGINT) AS units_returned,
    coalesce(buyers, 0) AS n_buyers, CAST(price * CAST(coalesce(sold, 0) - coalesce(returned, 0) AS BIGINT) AS DECIMAL(38,2)) AS revenue
  FROM sold FULL JOIN prices USING (product_id))
SELECT *, CASE WHEN revenue IS NOT NULL THEN rank() OVER (ORDER BY revenue DESC NULLS LAST) END AS revenue_rank FROM report
"""

RFM_SCORES_SQL = f"""
WITH {_PRICES},
bought AS (
  SELECT user_id AS customer_id, count(DISTINCT transaction_id) AS frequency,
    CAST(sum(coalesce(price * CAST(count AS BIGINT), 0)) AS DECIMAL(38,2)) AS monetary
  FROM purchases p LEFT JOIN prices ON upper(trim(p.product_id)) = prices.product_id
  WHERE user_id IS NOT NULL AND p.product_id IS NOT NULL AND count IS NOT NULL GROUP BY 1),
recency AS (
  SELECT customer_id, min(days_since_last_purchase) AS recency_days FROM shoppers GROUP BY 1 HAVING recency_days IS NOT NULL)
SELECT customer_id, recency_days, frequency, monetary,
  CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM bought JOIN recency USING (customer_id)
"""

PRODUCT_RECOMMENDATIONS_SQL = """
WITH bought AS (
  SELECT DISTINCT user_id, upper(trim(product_id)) AS product_id FROM purchases
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND count > 0),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
both_bought AS (
  SELECT a.product_id AS a, b.product_id AS b, count(*) AS n
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id GROUP BY 1, 2 HAVING count(*) > 1),
linked AS (
  SELECT a, b, p.n / (x.n + y.n - p.n) AS similarity
  FROM both_bought p JOIN buyers x ON a = x.product_id JOIN buyers y ON b = y.product_id),
scores AS (
  SELECT user_id, b AS product_id, max(similarity) AS score FROM bought JOIN linked ON product_id = a GROUP BY 1, 2)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER) AS rank, product_id, score
FROM scores ANTI JOIN bought USING (user_id, product_id)
QUALIFY rank <= 10
"""

# Rules between two products only.
PAIR_RULES_SQL = """
WITH items AS (
  SELECT DISTINCT transaction_id, upper(trim(product_id)) AS product_id FROM purchases WHERE product_id IS NOT NULL AND count > 0),
total AS (SELECT count(DISTINCT transaction_id) AS baskets FROM items),
holding AS (SELECT product_id, count(*) AS n FROM items GROUP BY 1),
pairs AS (
  SELECT a.product_id AS a, b.product_id AS b, count(*) AS n
  FROM items a JOIN items b ON a.transaction_id = b.transaction_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT [a] AS antecedent, b AS consequent, pairs.n AS n_baskets, pairs.n / x.n AS confidence, pairs.n / x.n / (y.n / baskets) AS lift
FROM pairs JOIN holding x ON a = x.product_id JOIN holding y ON b = y.product_id, total
WHERE pairs.n >= 2 AND pairs.n * 10000 >= baskets AND pairs.n * 10 >= x.n
"""

SEGMENT_AFFINITY_SQL = """
WITH members AS (
    SELECT DISTINCT customer_id, membership_type, city,
           CASE WHEN age < 35 THEN 'Under 35' WHEN age <= 50 THEN 'Between 35-50' ELSE 'Over 50' END AS age_group
    FROM shoppers
), bought AS (
    SELECT DISTINCT user_id AS customer_id, upper(trim(product_id)) AS product_id FROM purchases
    WHERE product_id IS NOT NULL AND count > 0 AND user_id IN (SELECT customer_id FROM shoppers)
), joined AS (
    SELECT hash(membership_type, age_group, city) AS segment, * FROM members JOIN bought USING (customer_id)
), segments AS (
    SELECT segment, count(DISTINCT customer_id) AS n FROM joined GROUP BY ALL
), sold AS (
    SELECT product_id, count(*) AS n FROM bought GROUP BY ALL
)
SELECT membership_type, age_group, city, j.product_id, count(*) AS n_buyers, count(*) / any_value(s.n) AS buyer_share,
       count(*) / any_value(s.n) / (any_value(p.n) / (SELECT count(DISTINCT customer_id) FROM bought)) AS lift
FROM joined j JOIN segments s USING (segment) JOIN sold p ON p.product_id = j.product_id
GROUP BY membership_type, age_group, city, j.product_id
"""
