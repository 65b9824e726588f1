"""Reference SQL (DuckDB dialect) for the inventory jobs.

Normal quantiles are written with the same AS 241 expression the jobs use.
"""

from marketloom.functions.columns import normal_quantile_sql
from marketloom.plans.forecast_sql import INTERVALS_CTE

Z95 = normal_quantile_sql("0.95e0")
Z_NV = normal_quantile_sql("(5.0e0 / (5.0e0 + 1.0e0))")

PROFILE_SQL = "SELECT id, mu, greatest(sigma_raw, 1e-9) AS sigma, sigma_raw / (mu + 1e-9) AS cv FROM profile"

DEMAND_PROFILE_SQL = "WITH " + INTERVALS_CTE + "\n" + PROFILE_SQL

LEVELS_CTE = INTERVALS_CTE + f""",
prof AS ({PROFILE_SQL}),
lv AS (
  SELECT id, mu, sigma, greatest({Z95} * sigma * sqrt(7.0), 0.0) AS ss FROM prof
),
lv2 AS (SELECT id, mu, sigma, ss AS safety_stock, mu * 7.0 + ss AS reorder_point,
               mu * 7.0 + ss + mu * 7.0 AS order_up_to FROM lv)"""

STOCK_LEVELS_SQL = "WITH " + LEVELS_CTE + "\nSELECT id, safety_stock, reorder_point, order_up_to FROM lv2"

NEWSVENDOR_ORDERS_SQL = "WITH " + LEVELS_CTE + f"""
SELECT id, greatest(mu * 7.0 + {Z_NV} * greatest(sigma * sqrt(7.0), 1e-9), 0.0) AS newsvendor_q FROM prof
"""


def _r(expr: str, places: int) -> str:
    scale = f"{10 ** places}.0"
    return f"floor(({expr}) * {scale} + 0.5) / {scale}"


SKU_POLICIES_SQL = "WITH " + LEVELS_CTE + f"""
SELECT id, {_r('mu', 4)} AS mean_daily_demand, {_r('sigma', 4)} AS std_daily_demand,
  {_r('safety_stock', 2)} AS safety_stock, {_r('reorder_point', 2)} AS reorder_point,
  {_r('order_up_to', 2)} AS order_up_to,
  {_r(f'greatest(mu * 7.0 + {Z_NV} * greatest(sigma * sqrt(7.0), 1e-9), 0.0)', 2)} AS newsvendor_q,
  0.95 AS service_level, 7 AS lead_time_days
FROM lv2
"""

ZL = normal_quantile_sql("r.service_level")

REORDER_DECISIONS_SQL = "WITH " + LEVELS_CTE + f""",
ids AS (SELECT DISTINCT id FROM sales_wide),
req AS (SELECT DISTINCT * FROM stock_requests),
res AS (
  SELECT r.request_id,
    COALESCE(MIN(i.id) FILTER (WHERE i.id = r.item_id || '_' || r.store_id || '_evaluation'),
             MIN(i.id) FILTER (WHERE starts_with(i.id, r.item_id || '_' || r.store_id))) AS series_id
  FROM req r LEFT JOIN ids i ON starts_with(i.id, r.item_id || '_' || r.store_id)
  GROUP BY r.request_id
),
v AS (
  SELECT r.request_id, res.series_id, CAST(r.current_inventory AS DOUBLE) AS inv,
         CAST(r.lead_time_days AS DOUBLE) AS lt, p.mu, p.sigma,
         greatest({ZL} * p.sigma * sqrt(CAST(r.lead_time_days AS DOUBLE)), 0.0) AS ss
  FROM req r JOIN res USING (request_id) JOIN prof p ON p.id = res.series_id
  WHERE r.current_inventory IS NOT NULL AND r.current_inventory >= 0 AND r.lead_time_days >= 1
    AND r.service_level > 0 AND r.service_level < 1
)
SELECT request_id, series_id, inv <= mu * lt + ss AS reorder,
  CAST(CASE WHEN inv <= mu * lt + ss THEN greatest(0, ceil(mu * lt + ss + mu * 7.0 - inv)) ELSE 0 END AS BIGINT) AS order_qty,
  CAST(ceil(ss) AS BIGINT) AS safety_stock, CAST(ceil(mu * lt + ss) AS BIGINT) AS reorder_point
FROM v
"""

ZG = normal_quantile_sql("g.service_level")

SERVICE_FRONTIER_SQL = "WITH " + LEVELS_CTE + f""",
g AS (SELECT CASE WHEN i = 49 THEN 0.99e0 ELSE 0.5e0 + i * ((0.99e0 - 0.5e0) / 49) END AS service_level
      FROM range(0, 50) t(i))
SELECT id, g.service_level, greatest({ZG} * sigma * sqrt(7.0), 0.0) AS safety_stock,
       mu * 7.0 + greatest({ZG} * sigma * sqrt(7.0), 0.0) AS reorder_point
FROM prof, g
"""

ZR = normal_quantile_sql("(g.cost_ratio / (1.0e0 + g.cost_ratio))")

NEWSVENDOR_SENSITIVITY_SQL = "WITH " + LEVELS_CTE + f""",
g AS (SELECT CASE WHEN i = 199 THEN 10.0e0 ELSE 0.1e0 + i * ((10.0e0 - 0.1e0) / 199) END AS cost_ratio
      FROM range(0, 200) t(i))
SELECT id, g.cost_ratio, greatest(mu * 7.0 + {ZR} * greatest(sigma * sqrt(7.0), 1e-9), 0.0) AS newsvendor_q
FROM prof, g
"""


LATEST_PER_KEY_SQL = """
SELECT store_id, item_id, request_id, current_inventory, lead_time_days, service_level, requested_at, n_requests
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY store_id, item_id ORDER BY requested_at DESC, request_id DESC) AS rn,
         COUNT(*) OVER (PARTITION BY store_id, item_id) AS n_requests
  FROM stock_requests
) WHERE rn = 1
"""
