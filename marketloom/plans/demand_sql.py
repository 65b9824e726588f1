"""Reference SQL (DuckDB dialect) for the demand jobs, used by the tests.

Each constant states the job's result over the raw tables registered as
views under their own names.
"""

# Long sales: distinct wide rows unpivoted to one row per series and day.
LONG_SALES_CTE = """
wide AS (SELECT DISTINCT * FROM sales_wide),
long AS (
  SELECT id, item_id, dept_id, cat_id, store_id, state_id, d,
         CAST(sales AS INTEGER) AS sales,
         CAST(DATE '2023-01-01' + (CAST(substr(d, 3) AS INTEGER) - 1) AS DATE) AS date
  FROM wide UNPIVOT INCLUDE NULLS (sales FOR d IN (COLUMNS('^d_[0-9]+$')))
),
totals AS (
  SELECT date, CAST(COALESCE(SUM(sales), 0) AS BIGINT) AS units FROM long GROUP BY date
)"""

INGEST_STORE_SALES_SQL = "WITH " + LONG_SALES_CTE + """,
prices AS (SELECT DISTINCT store_id, item_id, wm_yr_wk, sell_price FROM item_prices)
SELECT l.id, l.item_id, l.dept_id, l.cat_id, l.store_id, l.state_id, l.d, l.date, l.sales,
       c.wm_yr_wk, c.weekday, c.event_name_1, c.event_type_1, c.snap_CA, c.snap_TX, c.snap_WI,
       p.sell_price
FROM long l
LEFT JOIN trade_calendar c ON c.d = l.d
LEFT JOIN prices p ON p.store_id = l.store_id AND p.item_id = l.item_id AND p.wm_yr_wk = c.wm_yr_wk
"""

SALES_BY_DATE_SQL = "WITH " + LONG_SALES_CTE + """
SELECT 'total' AS level, CAST(NULL AS VARCHAR) AS cat_id, date, units FROM totals
UNION ALL
SELECT 'cat_id', cat_id, date, CAST(COALESCE(SUM(sales), 0) AS BIGINT) FROM long GROUP BY cat_id, date
"""

SERIES_PIVOT_SQL = """
SELECT date, CAST(COALESCE(COLUMNS(* EXCLUDE (date)), 0) AS BIGINT) FROM (
  PIVOT (
    WITH """ + LONG_SALES_CTE + """
    SELECT date, id, sales FROM long
    WHERE id IN (SELECT id FROM (SELECT DISTINCT id FROM sales_wide) ORDER BY id LIMIT 10)
  ) ON id USING SUM(sales) GROUP BY date
)
"""

ACTIVE_ITEMS_SQL = "WITH " + LONG_SALES_CTE + """
SELECT id, COUNT(*) FILTER (WHERE sales > 0) AS nonzero_days
FROM long GROUP BY id HAVING COUNT(*) FILTER (WHERE sales > 0) >= 30
"""

SPLIT_BY_DAYS_SQL = "WITH " + LONG_SALES_CTE + """,
b AS (SELECT CAST(MAX(date) - INTERVAL 27 DAY AS DATE) AS boundary FROM long)
SELECT id, date, sales, CASE WHEN date >= boundary THEN 'test' ELSE 'train' END AS part
FROM long, b
"""

HISTORY_TAIL_SQL = "WITH " + LONG_SALES_CTE + """
SELECT id, date, sales FROM (
  SELECT id, date, sales, ROW_NUMBER() OVER (PARTITION BY id ORDER BY date DESC) AS rn FROM long
) WHERE rn <= 500
"""

FUTURE_FRAME_SQL = "WITH " + LONG_SALES_CTE + """,
prices AS (SELECT DISTINCT store_id, item_id, wm_yr_wk, sell_price FROM item_prices),
enriched AS (
  SELECT l.*, p.sell_price FROM long l
  LEFT JOIN trade_calendar c ON c.d = l.d
  LEFT JOIN prices p ON p.store_id = l.store_id AND p.item_id = l.item_id AND p.wm_yr_wk = c.wm_yr_wk
),
last AS (
  SELECT id, item_id, dept_id, cat_id, store_id, state_id, MAX(date) AS last_date,
         arg_max(sell_price, date) FILTER (WHERE sell_price IS NOT NULL) AS sell_price
  FROM enriched GROUP BY ALL
)
SELECT id, item_id, dept_id, cat_id, store_id, state_id,
       CAST(last_date + h * INTERVAL 1 DAY AS DATE) AS date, c.wm_yr_wk, sell_price,
       CAST(NULL AS INTEGER) AS sales
FROM last, range(1, 29) t(h)
LEFT JOIN trade_calendar c ON c.date = CAST(last_date + h * INTERVAL 1 DAY AS DATE)
"""

RESOLVE_SERIES_SQL = """
WITH ids AS (SELECT DISTINCT id FROM sales_wide),
req AS (SELECT DISTINCT request_id, item_id || '_' || store_id AS k FROM stock_requests),
m AS (
  SELECT r.request_id,
         MIN(i.id) FILTER (WHERE i.id = r.k || '_evaluation') AS exact_id,
         MIN(i.id) FILTER (WHERE starts_with(i.id, r.k)) AS prefix_id
  FROM req r LEFT JOIN ids i ON starts_with(i.id, r.k)
  GROUP BY r.request_id
)
SELECT request_id, COALESCE(exact_id, prefix_id) AS series_id,
       CASE WHEN exact_id IS NOT NULL THEN 'exact' WHEN prefix_id IS NOT NULL THEN 'prefix'
            ELSE 'none' END AS matched
FROM m
"""

POLICIES_BY_CATEGORY_SQL = """
SELECT NULLIF(regexp_extract(id, '^[A-Z]+', 0), '') AS category, COUNT(DISTINCT id) AS n_series
FROM sales_wide GROUP BY 1
"""

ZERO_RATE_SQL = "WITH " + LONG_SALES_CTE + """
SELECT CAST(NULL AS VARCHAR) AS cat_id, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE sales = 0) / COUNT(*) AS zero_rate FROM long
UNION ALL
SELECT cat_id, COUNT(*), COUNT(*) FILTER (WHERE sales = 0) / COUNT(*) FROM long GROUP BY cat_id
"""

DATASET_SUMMARY_SQL = "WITH " + LONG_SALES_CTE + """,
s AS (
  SELECT COUNT(DISTINCT id) AS n_series, COUNT(DISTINCT date) AS n_days,
         COUNT(*) FILTER (WHERE sales = 0) / COUNT(*) AS zero_rate,
         CAST(quantile_cont(sales, 0.5) FILTER (WHERE sales > 0) AS DOUBLE) AS median_nonzero_sale,
         MIN(date) AS first_date, MAX(date) AS last_date FROM long
),
c AS (SELECT COUNT(DISTINCT customer_id) AS n_customers FROM shop_customers),
o AS (SELECT COUNT(DISTINCT order_id) AS n_orders FROM order_lines),
r AS (SELECT COUNT(*) AS n_returns, AVG(CAST(is_fraud AS DOUBLE)) AS fraud_rate
      FROM (SELECT DISTINCT * FROM return_requests))
SELECT * FROM s, c, o, r
"""

WEEKDAY_PROFILE_SQL = "WITH " + LONG_SALES_CTE + """,
med AS (
  SELECT dayname(date) AS weekday, CAST(quantile_cont(units, 0.5) AS DOUBLE) AS median_units
  FROM totals GROUP BY 1
),
lift AS (
  SELECT AVG(median_units) FILTER (WHERE weekday IN ('Saturday', 'Sunday'))
       / AVG(median_units) FILTER (WHERE weekday NOT IN ('Saturday', 'Sunday')) - 1 AS weekend_lift
  FROM med
)
SELECT weekday, median_units, weekend_lift FROM med, lift
"""

AUTOCORRELATION_SQL = "WITH " + LONG_SALES_CTE + """,
lags AS (SELECT unnest([7, 14, 28, 91, 182, 364]) AS lag),
pairs AS (
  SELECT lags.lag, CAST(a.units AS DOUBLE) AS x, CAST(b.units AS DOUBLE) AS y
  FROM lags JOIN totals a ON TRUE JOIN totals b ON b.date = CAST(a.date - lags.lag * INTERVAL 1 DAY AS DATE)
),
st AS (
  SELECT lag, covar_samp(x, y) AS cv, stddev_samp(x) AS sx, stddev_samp(y) AS sy FROM pairs GROUP BY lag
)
SELECT lags.lag, CASE WHEN sx > 0 AND sy > 0 THEN cv / (sx * sy) END AS autocorr
FROM lags LEFT JOIN st ON st.lag = lags.lag
"""

CENTERED_TREND_SQL = "WITH " + LONG_SALES_CTE + """
SELECT date, units,
       CASE WHEN COUNT(units) OVER w = 28 THEN AVG(units) OVER w END AS trend
FROM totals
WINDOW w AS (ORDER BY date RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 13 DAY FOLLOWING)
"""

NOTABLE_SERIES_SQL = "WITH " + LONG_SALES_CTE + """,
st AS (
  SELECT id, CAST(COALESCE(SUM(sales), 0) AS BIGINT) AS units, AVG(sales) AS mu,
         COUNT(*) FILTER (WHERE sales = 0) / COUNT(*) AS zero_share
  FROM long GROUP BY id
),
med AS (SELECT quantile_cont(mu, 0.5) AS m FROM st)
(SELECT 'top_volume' AS kind, id, units, mu FROM st ORDER BY units DESC, id LIMIT 10)
UNION ALL
(SELECT 'most_intermittent', id, units, mu FROM st ORDER BY zero_share DESC, id LIMIT 10)
UNION ALL
(SELECT 'fast', id, units, mu FROM st WHERE mu > 2 ORDER BY units DESC, id LIMIT 1)
UNION ALL
(SELECT 'slow', id, units, mu FROM st WHERE mu < 0.5 ORDER BY units DESC, id LIMIT 1)
UNION ALL
(SELECT 'median', id, units, mu FROM st, med WHERE mu IS NOT NULL
 ORDER BY abs(mu - m), units DESC, id LIMIT 1)
"""
