"""Reference SQL (DuckDB dialect) for the returns and fraud jobs."""

from marketloom.functions.columns import seeded_uniform_sql

BASE_CTE = """
ords AS (SELECT DISTINCT * FROM order_lines),
rets AS (SELECT DISTINCT * FROM return_requests),
cust AS (SELECT * FROM shop_customers),
roll AS (
  SELECT c.customer_id, CAST(COUNT(o.order_id) AS BIGINT) AS total_orders,
         CAST(COUNT(o.order_id) FILTER (WHERE o.was_returned) AS BIGINT) AS total_returns,
         COALESCE(COUNT(o.order_id) FILTER (WHERE o.was_returned) / NULLIF(COUNT(o.order_id), 0), 0.0)
           AS lifetime_return_rate
  FROM cust c LEFT JOIN ords o USING (customer_id) GROUP BY c.customer_id
),
ids AS (
  SELECT c.customer_id,
    CAST(CASE WHEN c.address_id IS NULL THEN 0
              ELSE (SELECT COUNT(*) FROM cust x WHERE x.address_id = c.address_id) - 1 END AS BIGINT)
      AS shared_address_count,
    CAST(CASE WHEN c.payment_hash IS NULL THEN 0
              ELSE (SELECT COUNT(*) FROM cust x WHERE x.payment_hash = c.payment_hash) - 1 END AS BIGINT)
      AS shared_payment_count
  FROM cust c
),
links AS (
  SELECT a.customer_id AS s, b.customer_id AS t FROM cust a JOIN cust b ON a.address_id = b.address_id
  UNION SELECT a.customer_id, b.customer_id FROM cust a JOIN cust b ON a.payment_hash = b.payment_hash
),
reach AS (
  SELECT customer_id AS s, customer_id AS t FROM cust
  UNION SELECT s, t FROM links
),
comp AS (
  SELECT customer_id, component_id, CAST(COUNT(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size
  FROM (
    WITH RECURSIVE r(node, lbl) AS (
      SELECT s, t FROM reach
      UNION
      SELECT r.node, l.t FROM r JOIN links l ON l.s = r.lbl
    )
    SELECT node AS customer_id, MIN(lbl) AS component_id FROM r GROUP BY node
  )
)"""

CUSTOMER_ROLLUP_SQL = "WITH " + BASE_CTE + "\nSELECT * FROM roll"

POINT_IN_TIME_ROLLUP_SQL = "WITH " + BASE_CTE + """
SELECT o.order_id,
  CAST((SELECT COUNT(*) FROM ords p WHERE p.customer_id = o.customer_id AND p.order_date < o.order_date) AS BIGINT)
    AS prior_orders,
  CAST((SELECT COUNT(*) FROM ords p WHERE p.customer_id = o.customer_id AND p.order_date < o.order_date
        AND p.was_returned) AS BIGINT) AS prior_returns,
  COALESCE((SELECT COUNT(*) FILTER (WHERE p.was_returned) / NULLIF(COUNT(*), 0) FROM ords p
            WHERE p.customer_id = o.customer_id AND p.order_date < o.order_date), 0.0) AS prior_return_rate
FROM ords o
"""

ORDER_RISK_FEATURES_SQL = "WITH " + BASE_CTE + """
SELECT o.order_id, o.item_price, o.quantity, o.category, o.channel,
  CAST(COALESCE(c.account_age_days, 365) AS INTEGER) AS account_age_days,
  COALESCE(r.lifetime_return_rate, 0.12) AS lifetime_return_rate,
  CAST(COALESCE(r.total_orders, 1) AS BIGINT) AS total_orders, o.was_returned
FROM ords o LEFT JOIN cust c USING (customer_id) LEFT JOIN roll r USING (customer_id)
"""

SHARED_IDENTITY_COUNTS_SQL = "WITH " + BASE_CTE + "\nSELECT * FROM ids"

CUSTOMER_COMPONENTS_SQL = "WITH " + BASE_CTE + "\nSELECT customer_id, component_id, component_size FROM comp"

GRAPH_CTE = BASE_CTE + """,
graph AS (
  SELECT r.return_id, r.customer_id,
    CAST(COALESCE(i.shared_address_count, 0) AS BIGINT) AS shared_address_count,
    CAST(COALESCE(i.shared_payment_count, 0) AS BIGINT) AS shared_payment_count,
    CAST(COALESCE(c.component_size, 0) AS BIGINT) AS component_size
  FROM rets r LEFT JOIN ids i USING (customer_id) LEFT JOIN comp c USING (customer_id)
)"""

RETURN_GRAPH_FEATURES_SQL = "WITH " + GRAPH_CTE + "\nSELECT * FROM graph"

FRAUD_FEATURES_SQL = "WITH " + GRAPH_CTE + """,
base AS (
  SELECT r.return_id, CAST(r.days_to_return AS INTEGER) AS days_to_return,
    CASE WHEN r.condition = 'used' THEN 1 ELSE 0 END AS is_used,
    CASE WHEN r.condition = 'damaged' THEN 1 ELSE 0 END AS is_damaged,
    CASE WHEN o.category IN ('apparel', 'footwear', 'electronics') THEN 1 ELSE 0 END AS is_expensive_category,
    CAST(o.item_price AS DOUBLE) AS item_price, CAST(c.account_age_days AS DOUBLE) AS account_age_days,
    CAST(ro.total_orders AS DOUBLE) AS total_orders, CAST(ro.total_returns AS DOUBLE) AS total_returns,
    CAST(ro.lifetime_return_rate AS DOUBLE) AS lifetime_return_rate,
    g.shared_address_count, g.shared_payment_count, g.component_size,
    CASE WHEN r.exchange_requested THEN 1 ELSE 0 END AS exchange_requested, CAST(o.quantity AS DOUBLE) AS quantity
  FROM rets r LEFT JOIN ords o USING (order_id) LEFT JOIN roll ro ON ro.customer_id = r.customer_id
  LEFT JOIN cust c ON c.customer_id = r.customer_id JOIN graph g USING (return_id)
),
med AS (
  SELECT quantile_cont(item_price, 0.5) AS m1, quantile_cont(account_age_days, 0.5) AS m2,
         quantile_cont(total_orders, 0.5) AS m3, quantile_cont(total_returns, 0.5) AS m4,
         quantile_cont(lifetime_return_rate, 0.5) AS m5 FROM base
)
SELECT return_id, days_to_return, is_used, is_damaged, is_expensive_category,
  COALESCE(item_price, m1) AS item_price, COALESCE(account_age_days, m2) AS account_age_days,
  COALESCE(total_orders, m3) AS total_orders, COALESCE(total_returns, m4) AS total_returns,
  COALESCE(lifetime_return_rate, m5) AS lifetime_return_rate, shared_address_count, shared_payment_count,
  component_size, exchange_requested, quantity
FROM base, med
"""

SCORED_CTE = BASE_CTE + """,
scored0 AS (
  SELECT r.*, o.category, o.item_price,
    (CASE WHEN r.condition = 'damaged' THEN 0.30 WHEN r.condition = 'used' THEN 0.15 ELSE 0.0 END)::DOUBLE
  + (CASE WHEN r.reason_code = 'defective' AND r.condition = 'damaged' THEN 0.25
          WHEN r.reason_code = 'changed_mind' AND r.days_to_return > 25 THEN 0.20
          WHEN r.reason_code = 'not_as_described' THEN 0.10 ELSE 0.0 END)::DOUBLE
  + (CASE WHEN r.reason_code = 'defective' AND r.days_to_return <= 3 THEN 0.15
          WHEN r.condition IN ('used', 'damaged') AND r.days_to_return >= 25 THEN 0.15 ELSE 0.0 END)::DOUBLE
  + (CASE WHEN o.category = 'electronics' AND o.item_price > 150 THEN 0.15
          WHEN r.condition = 'used' AND o.category IN ('clothing', 'shoes') AND r.days_to_return > 20 THEN 0.10
          ELSE 0.0 END)::DOUBLE AS raw
  FROM rets r LEFT JOIN ords o USING (order_id)
),
scored AS (
  SELECT *, least(raw, 1.0) AS risk_score,
    CASE WHEN least(raw, 1.0) < 0.25 THEN 'Low' WHEN least(raw, 1.0) < 0.55 THEN 'Medium' ELSE 'High' END
      AS risk_label
  FROM scored0
)"""

RULE_RISK_SCORES_SQL = "WITH " + SCORED_CTE + "\nSELECT return_id, risk_score, risk_label FROM scored"

RING_SUMMARY_SQL = "WITH " + BASE_CTE + """,
per AS (SELECT address_id, COUNT(*) AS n FROM cust WHERE address_id IS NOT NULL GROUP BY 1)
SELECT 'address_size' AS kind, CAST(n AS VARCHAR) AS "group", CAST(COUNT(*) AS DOUBLE) AS value
FROM per WHERE n >= 2 GROUP BY n
UNION ALL
SELECT 'archetype', c.archetype, AVG(k.component_size) FROM cust c JOIN comp k USING (customer_id)
GROUP BY c.archetype
"""

RATES_BY_DIMENSION_SQL = "WITH " + BASE_CTE + """
SELECT 'category' AS dimension, category AS value, COUNT(*) AS n, AVG(CAST(was_returned AS DOUBLE)) AS rate
FROM ords GROUP BY category
UNION ALL
SELECT 'archetype', c.archetype, COUNT(*), AVG(CAST(o.was_returned AS DOUBLE))
FROM ords o JOIN cust c USING (customer_id) GROUP BY c.archetype
UNION ALL
SELECT 'condition', condition, COUNT(*), AVG(CAST(is_fraud AS DOUBLE)) FROM rets GROUP BY condition
"""

FRAUD_SIGNAL_PROFILE_SQL = "WITH " + BASE_CTE + """
SELECT r.is_fraud, COUNT(*) AS n, AVG(r.days_to_return) AS mean_days_to_return,
  AVG(CASE WHEN r.condition <> 'new' THEN 1.0 ELSE 0.0 END) AS share_not_new,
  CAST(quantile_cont(o.item_price, 0.5) AS DOUBLE) AS median_price
FROM rets r JOIN ords o USING (order_id) GROUP BY r.is_fraud
"""

COHORT_FRAUD_RATES_SQL = "WITH " + BASE_CTE + """,
rates AS (
  SELECT c.archetype, COUNT(*) AS n_returns, AVG(CAST(r.is_fraud AS DOUBLE)) AS fraud_rate
  FROM rets r JOIN cust c USING (customer_id) GROUP BY c.archetype
),
addr AS (
  SELECT archetype, arg_min(address_id, (-n, address_id)) AS largest_ring_address FROM (
    SELECT archetype, address_id, COUNT(*) AS n FROM cust WHERE address_id IS NOT NULL GROUP BY 1, 2
  ) GROUP BY archetype
)
SELECT r.archetype, n_returns, fraud_rate,
  fraud_rate - (SELECT fraud_rate FROM rates WHERE archetype = 'normal') AS gap_to_normal, largest_ring_address
FROM rates r LEFT JOIN addr a USING (archetype)
"""

SPLIT_BY_TIME_RANK_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date FROM order_lines)
SELECT order_id, CASE WHEN ROW_NUMBER() OVER (ORDER BY order_date, order_id) <= floor(0.8 * COUNT(*) OVER ())
  THEN 'train' ELSE 'test' END AS part
FROM o
"""

NUMERIC_PROFILE_SQL = """
SELECT category, COUNT(*) AS n, AVG(item_price) AS mean, stddev_samp(item_price) AS std, MIN(item_price) AS min,
  quantile_cont(item_price, 0.25) AS p25, quantile_cont(item_price, 0.5) AS p50,
  quantile_cont(item_price, 0.75) AS p75, MAX(item_price) AS max
FROM (SELECT DISTINCT * FROM order_lines) WHERE item_price IS NOT NULL GROUP BY category
"""

VALUE_SHARES_SQL = """
WITH r AS (SELECT DISTINCT * FROM return_requests)
SELECT reason_code, COUNT(*) AS n, COUNT(*) / (SELECT COUNT(*) FROM r) AS share FROM r GROUP BY reason_code
"""

DAYS_HISTOGRAM_SQL = """
WITH r AS (SELECT DISTINCT * FROM return_requests),
b AS (SELECT is_fraud, CAST(least(floor(least(CAST(days_to_return AS DOUBLE), 60.0) / 3.0) + 1, 20) AS INTEGER) AS bin
      FROM r)
SELECT is_fraud, bin, COUNT(*) AS n, COUNT(*) / (SELECT COUNT(*) FROM r x WHERE x.is_fraud = b.is_fraud) AS density
FROM b GROUP BY is_fraud, bin
"""


SAMPLE_EXACT_SQL = f"""
WITH o AS (SELECT DISTINCT order_id FROM order_lines),
r AS (
  SELECT order_id, ROW_NUMBER() OVER (ORDER BY {seeded_uniform_sql('order_id', 'holdout-42')}, order_id) AS rn,
         COUNT(*) OVER () AS n
  FROM o
)
SELECT order_id, CASE WHEN rn <= greatest(1, floor(0.2 * n)) THEN 'holdout' ELSE 'rest' END AS part FROM r
"""


PARQUET_ROUNDTRIP_SQL = """
SELECT 'shop_customers' AS table_name, COUNT(*) AS rows_read FROM shop_customers
UNION ALL SELECT 'order_lines', COUNT(*) FROM (SELECT DISTINCT order_id FROM order_lines)
UNION ALL SELECT 'return_requests', COUNT(*) FROM (SELECT DISTINCT return_id FROM return_requests)
"""


RING_ALERTS_SQL = "WITH " + BASE_CTE + """,
per_return AS (
  SELECT k.component_id, r.return_id, r.is_fraud, o.item_price, o.quantity
  FROM rets r JOIN comp k USING (customer_id) LEFT JOIN ords o USING (order_id)
),
rings AS (SELECT DISTINCT component_id, component_size FROM comp WHERE component_size >= 3)
SELECT g.component_id, CAST(g.component_size AS BIGINT) AS component_size,
  CAST(COUNT(p.return_id) AS BIGINT) AS n_returns,
  CAST(COUNT(p.return_id) FILTER (WHERE p.is_fraud) AS BIGINT) AS n_fraud_returns,
  CASE WHEN COUNT(p.return_id) > 0
       THEN CAST(COUNT(p.return_id) FILTER (WHERE p.is_fraud) AS DOUBLE) / COUNT(p.return_id) END AS fraud_share,
  COALESCE(CAST(SUM(p.item_price * p.quantity) AS DOUBLE), 0.0) AS refund_value
FROM rings g LEFT JOIN per_return p USING (component_id)
GROUP BY g.component_id, g.component_size
"""


RETURN_REASON_TRENDS_SQL = "WITH " + BASE_CTE + """,
per AS (
  SELECT CAST(date_trunc('week', r.return_date) AS DATE) AS week, o.category, r.reason_code,
         CAST(COUNT(*) AS BIGINT) AS n_returns
  FROM rets r JOIN ords o USING (order_id) GROUP BY 1, 2, 3
)
SELECT week, category, reason_code, n_returns,
       n_returns / SUM(n_returns) OVER (PARTITION BY week, category) AS share_of_week
FROM per
"""

INGEST_RETURNS_DATA_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_lines), r AS (SELECT DISTINCT * FROM return_requests),
known AS (SELECT order_id, bool_or(was_returned) AS returned FROM o WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT 'orders' AS source, order_id AS record_id, 'unknown_customer' AS rule, customer_id AS ref_id
FROM o WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION SELECT 'returns', return_id, 'unknown_customer', customer_id
FROM r WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = r.customer_id)
UNION SELECT 'returns', return_id, 'unknown_order', order_id
FROM r WHERE NOT EXISTS (SELECT 1 FROM known WHERE known.order_id = r.order_id)
UNION SELECT 'returns', return_id, 'order_not_returned', r.order_id FROM r JOIN known USING (order_id) WHERE NOT returned
"""
