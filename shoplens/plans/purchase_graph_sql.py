"""Reference SQL (DuckDB dialect) for the purchase-graph queries in ``purchase_graph``."""

USER_ITEM_TOTALS_SQL = """
SELECT user_id, CAST(sum("count") AS BIGINT) AS total_items FROM purchases GROUP BY user_id
"""

_EDGES_SQL = """
WITH l AS (SELECT user_id, product_id, "count" FROM purchases
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND "count" IS NOT NULL),
t AS (SELECT user_id, sum("count") AS total FROM l GROUP BY user_id)
SELECT l.user_id AS src, l.product_id AS dst, CAST(l."count" AS DOUBLE) / t.total AS weight
FROM l JOIN t USING (user_id)
WHERE t.total <> 0 AND CAST(l."count" AS DOUBLE) / t.total > 0.0001
"""

PURCHASE_EDGES_SQL = _EDGES_SQL

GRAPH_VERTICES_SQL = """
SELECT DISTINCT CAST(user_id AS VARCHAR) AS id, 'user' AS kind FROM purchases WHERE user_id IS NOT NULL
UNION ALL
SELECT DISTINCT product_id AS id, 'product' AS kind FROM purchases WHERE product_id IS NOT NULL
"""

GRAPH_TRIPLETS_SQL = f"""
SELECT CAST(src AS VARCHAR) AS src_id, 'user' AS src_kind, dst AS dst_id, 'product' AS dst_kind, weight
FROM ({_EDGES_SQL})
"""

SHARED_SOURCE_PAIRS_SQL = f"""
WITH e AS ({_EDGES_SQL})
SELECT a.src, a.dst AS product_b, b.dst AS product_c, a.weight AS weight_b, b.weight AS weight_c
FROM e a JOIN e b ON a.src = b.src AND a.dst <> b.dst
"""

CO_PURCHASE_COUNTS_SQL = f"""
WITH e AS ({_EDGES_SQL})
SELECT a.dst AS product_b, b.dst AS product_c, count(*) AS n_pairs
FROM e a JOIN e b ON a.src = b.src AND a.dst <> b.dst
GROUP BY 1, 2 HAVING count(*) > 1
"""

CO_PURCHASE_COUNTS_BY_USERS_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({_EDGES_SQL}))
SELECT a.dst AS product_b, b.dst AS product_c, count(*) AS n_users
FROM e a JOIN e b ON a.src = b.src AND a.dst <> b.dst
GROUP BY 1, 2 HAVING count(*) > 1
"""

VERTEX_DEGREES_SQL = f"""
WITH e AS ({_EDGES_SQL}), v AS ({GRAPH_VERTICES_SQL}),
o AS (SELECT CAST(src AS VARCHAR) AS id, count(*) AS n FROM e GROUP BY 1),
i AS (SELECT dst AS id, count(*) AS n FROM e GROUP BY 1)
SELECT v.id, v.kind,
       CAST(CASE WHEN v.kind = 'product' THEN coalesce(i.n, 0) ELSE 0 END AS BIGINT) AS in_degree,
       CAST(CASE WHEN v.kind = 'user' THEN coalesce(o.n, 0) ELSE 0 END AS BIGINT) AS out_degree
FROM v LEFT JOIN o ON v.kind = 'user' AND v.id = o.id
LEFT JOIN i ON v.kind = 'product' AND v.id = i.id
"""
