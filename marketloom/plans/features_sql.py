"""Reference SQL (DuckDB dialect) for the forecasting feature jobs."""

import math

from marketloom.plans.demand_sql import LONG_SALES_CTE

ENRICHED_CTE = LONG_SALES_CTE + """,
prices AS (SELECT DISTINCT store_id, item_id, wm_yr_wk, sell_price FROM item_prices),
enriched AS (
  SELECT l.*, c.wm_yr_wk, c.event_name_1, c.snap_CA, c.snap_TX, c.snap_WI, p.sell_price
  FROM long l
  LEFT JOIN trade_calendar c ON c.d = l.d
  LEFT JOIN prices p ON p.store_id = l.store_id AND p.item_id = l.item_id AND p.wm_yr_wk = c.wm_yr_wk
)"""

CALENDAR_COLUMNS = """
  isodow(date) - 1 AS day_of_week, dayofmonth(date) AS day_of_month, dayofyear(date) AS day_of_year,
  weekofyear(date) AS week_of_year, month(date) AS month, quarter(date) AS quarter, year(date) AS year,
  CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END AS is_weekend"""


def _fourier_columns() -> str:
    parts = []
    for k in range(1, 4):
        for name, t, period in (("weekly", "(isodow(date) - 1)", 7.0), ("annual", "dayofyear(date)", 365.25)):
            parts.append(f"sin({2 * math.pi * k!r} * {t} / {period!r}) AS fourier_{name}_sin_{k}")
            parts.append(f"cos({2 * math.pi * k!r} * {t} / {period!r}) AS fourier_{name}_cos_{k}")
    return ",\n  ".join(parts)


FOURIER_COLUMNS = _fourier_columns()

CALENDAR_FEATURES_SQL = "WITH " + LONG_SALES_CTE + f"""
SELECT id, date, {CALENDAR_COLUMNS} FROM long
"""

FOURIER_FEATURES_SQL = "WITH " + LONG_SALES_CTE + f"""
SELECT date, {FOURIER_COLUMNS} FROM (SELECT DISTINCT date FROM long)
"""

LAG_COLUMNS = ", ".join(f"LAG(sales, {k}) OVER s AS sales_lag_{k}" for k in (7, 14, 28, 91, 364))

LAG_FEATURES_SQL = "WITH " + LONG_SALES_CTE + f"""
SELECT id, date, sales, {LAG_COLUMNS}
FROM long WINDOW s AS (PARTITION BY id ORDER BY date)
"""

ROLLING_FEATURES_SQL = "WITH " + LONG_SALES_CTE + """
SELECT id, date,
  AVG(sales) OVER (s ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS sales_roll_7_mean,
  stddev_samp(sales) OVER (s ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS sales_roll_7_std,
  AVG(sales) OVER (s ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS sales_roll_28_mean,
  stddev_samp(sales) OVER (s ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS sales_roll_28_std
FROM long WINDOW s AS (PARTITION BY id ORDER BY date)
"""


def _aggregate_columns(windows=(7, 28)) -> str:
    return ", ".join(f"{name}(sales) OVER (s ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) AS sales_roll_{w}_{name}"
                     for w in windows for name in ("min", "max", "sum", "count", "median"))


ROLLING_AGGREGATES_SQL = "WITH " + LONG_SALES_CTE + f"""
SELECT id, date, {_aggregate_columns()}
FROM long WINDOW s AS (PARTITION BY id ORDER BY date)
"""


def _shifted_columns(shift: int = 7, windows=(7, 14, 28, 91)) -> str:
    parts = []
    for w in windows:
        frame = f"(s ROWS BETWEEN {shift + w - 1} PRECEDING AND {shift} PRECEDING)"
        need = max(1, w // 2)
        parts.append(f"CASE WHEN COUNT(sales) OVER {frame} >= {need} THEN AVG(sales) OVER {frame} END"
                     f" AS sales_rmean_{w}")
        parts.append(f"CASE WHEN COUNT(sales) OVER {frame} >= {max(need, 2)} THEN stddev_samp(sales) OVER {frame}"
                     f" END AS sales_rstd_{w}")
        parts.append(f"CASE WHEN COUNT(sales) OVER {frame} >= {need} THEN CAST(MAX(sales) OVER {frame} AS DOUBLE)"
                     f" END AS sales_rmax_{w}")
    return ",\n  ".join(parts)


SHIFTED_COLUMNS = _shifted_columns()

ROLLING_SHIFTED_SQL = "WITH " + LONG_SALES_CTE + f"""
SELECT id, date, {SHIFTED_COLUMNS}
FROM long WINDOW s AS (PARTITION BY id ORDER BY date)
"""

PRICE_COLUMNS = """
  AVG(sell_price) OVER (s ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS price_ref_28"""

PRICE_FEATURES_SQL = "WITH " + ENRICHED_CTE + f""",
r AS (SELECT id, date, sell_price, {PRICE_COLUMNS} FROM enriched WINDOW s AS (PARTITION BY id ORDER BY date))
SELECT id, date, sell_price, price_ref_28,
  (sell_price - price_ref_28) / greatest(price_ref_28, 1e-6) AS price_change_pct,
  CASE WHEN sell_price < price_ref_28 * 0.99 THEN 1 ELSE 0 END AS is_price_discount
FROM r
"""

EVENT_COLUMNS = """
  CASE WHEN event_name_1 IS NOT NULL AND event_name_1 <> '' THEN 1 ELSE 0 END AS has_event,
  CASE state_id WHEN 'CA' THEN snap_CA WHEN 'TX' THEN snap_TX WHEN 'WI' THEN snap_WI END AS snap_day"""

EVENT_FLAGS_SQL = "WITH " + ENRICHED_CTE + f"""
SELECT id, date, {EVENT_COLUMNS} FROM enriched
"""

CODES_CTE = """
vals AS (
  SELECT DISTINCT 'item_id' AS column_name, item_id AS value FROM sales_wide WHERE item_id IS NOT NULL
  UNION SELECT DISTINCT 'dept_id', dept_id FROM sales_wide WHERE dept_id IS NOT NULL
  UNION SELECT DISTINCT 'cat_id', cat_id FROM sales_wide WHERE cat_id IS NOT NULL
  UNION SELECT DISTINCT 'store_id', store_id FROM sales_wide WHERE store_id IS NOT NULL
  UNION SELECT DISTINCT 'state_id', state_id FROM sales_wide WHERE state_id IS NOT NULL
),
codes AS (
  SELECT column_name, value,
         CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
  FROM vals
)"""

CATEGORY_CODES_SQL = "WITH " + CODES_CTE + """
SELECT column_name, value, code FROM codes
"""

FORECAST_MATRIX_SQL = "WITH " + ENRICHED_CTE + "," + CODES_CTE + f""",
f AS (
  SELECT id, item_id, dept_id, cat_id, store_id, state_id, date, sales,
    {CALENDAR_COLUMNS},
    {FOURIER_COLUMNS},
    {LAG_COLUMNS},
    {SHIFTED_COLUMNS},
    sell_price, {PRICE_COLUMNS},
    {EVENT_COLUMNS}
  FROM enriched WINDOW s AS (PARTITION BY id ORDER BY date)
)
SELECT f.* EXCLUDE (item_id, dept_id, cat_id, store_id, state_id, sell_price, price_ref_28),
  (sell_price - price_ref_28) / greatest(price_ref_28, 1e-6) AS price_change_pct,
  CASE WHEN sell_price < price_ref_28 * 0.99 THEN 1 ELSE 0 END AS is_price_discount,
  (SELECT code FROM codes WHERE column_name = 'item_id' AND value = f.item_id) AS item_id_code,
  (SELECT code FROM codes WHERE column_name = 'dept_id' AND value = f.dept_id) AS dept_id_code,
  (SELECT code FROM codes WHERE column_name = 'cat_id' AND value = f.cat_id) AS cat_id_code,
  (SELECT code FROM codes WHERE column_name = 'store_id' AND value = f.store_id) AS store_id_code,
  (SELECT code FROM codes WHERE column_name = 'state_id' AND value = f.state_id) AS state_id_code
FROM f
WHERE sales_lag_7 IS NOT NULL AND sales_lag_14 IS NOT NULL AND sales_lag_28 IS NOT NULL
  AND sales_lag_91 IS NOT NULL AND sales_lag_364 IS NOT NULL
"""
