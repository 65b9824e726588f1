"""Reference SQL (DuckDB dialect) for the baseline forecasts, metrics and backtests."""

from marketloom.plans.demand_sql import LONG_SALES_CTE

SPLIT_CTE = LONG_SALES_CTE + """,
bnd AS (SELECT CAST(MAX(date) - INTERVAL 27 DAY AS DATE) AS boundary FROM long),
split AS (SELECT long.*, CASE WHEN date >= boundary THEN 'test' ELSE 'train' END AS part FROM long, bnd),
train AS (SELECT * FROM split WHERE part = 'train'),
test AS (SELECT id, date, sales AS actual FROM split WHERE part = 'test'),
naive AS (
  SELECT t.id, t.date, t.actual,
         CASE WHEN v.x IS NOT NULL THEN greatest(v.x, 0.0) END AS forecast
  FROM test t LEFT JOIN (
    SELECT id, CAST(arg_max(sales, date) AS DOUBLE) AS x FROM train WHERE sales IS NOT NULL GROUP BY id
  ) v USING (id)
),
last_train AS (SELECT id, MAX(date) AS last FROM train GROUP BY id),
seasonal AS (
  SELECT t.id, t.date, t.actual,
         CASE WHEN tr.sales IS NOT NULL THEN greatest(CAST(tr.sales AS DOUBLE), 0.0) END AS forecast
  FROM test t JOIN last_train l USING (id)
  LEFT JOIN train tr ON tr.id = t.id AND tr.date = CAST(t.date - CAST(ceil(greatest(t.date - l.last, 1) / 7.0) * 7
                                                   AS INTEGER) * INTERVAL 1 DAY AS DATE)
),
ma_val AS (
  SELECT id, AVG(sales) AS x FROM (
    SELECT id, sales, ROW_NUMBER() OVER (PARTITION BY id ORDER BY date DESC) AS rn FROM train
  ) WHERE rn <= 28 GROUP BY id
),
ma AS (
  SELECT t.id, t.date, t.actual, CASE WHEN m.x IS NOT NULL THEN greatest(m.x, 0.0) END AS forecast
  FROM test t LEFT JOIN ma_val m USING (id)
)"""

FORECAST_NAIVE_SQL = "WITH " + SPLIT_CTE + "\nSELECT id, date, actual, forecast FROM naive"
FORECAST_SEASONAL_NAIVE_SQL = "WITH " + SPLIT_CTE + "\nSELECT id, date, actual, forecast FROM seasonal"
FORECAST_MOVING_AVERAGE_SQL = "WITH " + SPLIT_CTE + "\nSELECT id, date, actual, forecast FROM ma"

FORECAST_LEADERBOARD_SQL = "WITH " + SPLIT_CTE + """,
stacked AS (
  SELECT 'Naive' AS model, * FROM naive UNION ALL SELECT 'SeasonalNaive(m=7)', * FROM seasonal
  UNION ALL SELECT 'MovingAverage(28d)', * FROM ma
),
day AS (
  SELECT model, date, CAST(COALESCE(SUM(actual), 0) AS DOUBLE) AS a, COALESCE(SUM(forecast), 0.0) AS f
  FROM stacked GROUP BY model, date
),
s AS (SELECT date, COALESCE(SUM(forecast), 0.0) AS s FROM seasonal GROUP BY date),
tt AS (SELECT date, CAST(COALESCE(SUM(sales), 0) AS DOUBLE) AS u FROM train GROUP BY date),
scale AS (SELECT AVG(power(a.u - b.u, 2)) AS scale FROM tt a JOIN tt b ON b.date = CAST(a.date - INTERVAL 7 DAY AS DATE)),
per AS (
  SELECT model, SUM(abs(a - f)) AS num, SUM(abs(a)) AS den, AVG(abs(a - f)) AS mae, AVG(abs(a - s)) AS smae,
         AVG(power(a - f, 2)) AS mse
  FROM day JOIN s USING (date) GROUP BY model
),
m AS (
  SELECT model, CASE WHEN den <> 0 THEN num / den END AS wmape,
    CASE WHEN smae = 0 AND mae = 0 THEN 0.0 WHEN smae = 0 THEN 'inf'::DOUBLE ELSE mae / smae END AS mase,
    sqrt(CASE WHEN scale = 0 AND mse = 0 THEN 0.0 WHEN scale = 0 THEN 'inf'::DOUBLE ELSE mse / scale END) AS rmsse
  FROM per, scale
)
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY wmape NULLS LAST, model) AS INTEGER) AS rank FROM m
"""

SERIES_WMAPE_SQL = "WITH " + SPLIT_CTE + """,
per AS (
  SELECT id, CAST(SUM(actual) AS BIGINT) AS volume, SUM(abs(actual - COALESCE(forecast, 0.0))) / SUM(actual) AS wmape
  FROM ma WHERE actual IS NOT NULL GROUP BY id HAVING SUM(actual) > 0
)
SELECT id, CAST(NULL AS VARCHAR) AS stat, volume, wmape FROM per
UNION ALL SELECT NULL, 'median', NULL, quantile_cont(wmape, 0.5) FROM per
UNION ALL SELECT NULL, 'p75', NULL, quantile_cont(wmape, 0.75) FROM per
UNION ALL SELECT NULL, 'p90', NULL, quantile_cont(wmape, 0.9) FROM per
"""

SERIES_ACCURACY_SQL = "WITH " + SPLIT_CTE + """,
rows AS (
  SELECT m.id, m.actual, m.forecast AS f, s.forecast AS s FROM ma m JOIN seasonal s USING (id, date)
  WHERE m.actual IS NOT NULL AND m.forecast IS NOT NULL AND s.forecast IS NOT NULL
),
per AS (SELECT id, AVG(abs(actual - f)) AS mae, AVG(abs(actual - s)) AS smae, AVG(power(actual - f, 2)) AS mse
        FROM rows GROUP BY id),
vals AS (SELECT id, date, sales, LAG(sales, 7) OVER (PARTITION BY id ORDER BY date) AS prev
         FROM train WHERE sales IS NOT NULL),
sc AS (
  SELECT id, CASE WHEN COUNT(*) > 7 THEN AVG(power(sales - prev, 2))
                  WHEN COUNT(*) >= 2 THEN CAST(power(arg_max(sales, date) - arg_min(sales, date), 2) AS DOUBLE) END AS scale
  FROM vals GROUP BY id
)
SELECT id,
  CASE WHEN smae = 0 AND mae = 0 THEN 0.0 WHEN smae = 0 THEN 'inf'::DOUBLE ELSE mae / smae END AS mase,
  sqrt(CASE WHEN scale = 0 AND mse = 0 THEN 0.0 WHEN scale = 0 THEN 'inf'::DOUBLE ELSE mse / scale END) AS rmsse
FROM per LEFT JOIN sc USING (id)
"""

FOLDS_CTE = LONG_SALES_CTE + """,
span AS (SELECT MIN(date) AS lo, MAX(date) AS hi, MAX(date) - MIN(date) + 1 AS n FROM long),
folds AS (SELECT k AS fold, 365 + 28 * k AS ntrain FROM span, range(0, 100000) r(k) WHERE 365 + 28 * k + 28 <= n),
grid AS (
  SELECT CAST(fold AS INTEGER) AS fold, CAST(lo + o * INTERVAL 1 DAY AS DATE) AS date,
         CASE WHEN o < ntrain THEN 'train' ELSE 'test' END AS role, ntrain - o AS before_end
  FROM folds, span, range(0, 100000) q(o) WHERE o < ntrain + 28
)"""

WALK_FORWARD_FOLDS_SQL = "WITH " + FOLDS_CTE + "\nSELECT fold, date, role FROM grid"

BACKTEST_CTE = FOLDS_CTE + """,
tail AS (
  SELECT g.fold, l.id, AVG(l.sales) AS x FROM grid g JOIN long l USING (date)
  WHERE g.role = 'train' AND g.before_end <= 28 GROUP BY g.fold, l.id
),
bt AS (
  SELECT g.fold, l.id, l.date, l.sales AS actual, CASE WHEN t.x IS NOT NULL THEN greatest(t.x, 0.0) END AS forecast
  FROM grid g JOIN long l USING (date) LEFT JOIN tail t ON t.fold = g.fold AND t.id = l.id
  WHERE g.role = 'test'
)"""

BACKTEST_SQL = "WITH " + BACKTEST_CTE + "\nSELECT fold, id, date, actual, forecast FROM bt"

BACKTEST_SUMMARY_SQL = "WITH " + BACKTEST_CTE + """,
day AS (SELECT fold, date, CAST(COALESCE(SUM(actual), 0) AS DOUBLE) AS a, COALESCE(SUM(forecast), 0.0) AS f
        FROM bt GROUP BY fold, date),
per AS (SELECT fold, CASE WHEN SUM(abs(a)) <> 0 THEN SUM(abs(a - f)) / SUM(abs(a)) END AS wmape FROM day GROUP BY fold)
SELECT fold, wmape, CAST(NULL AS DOUBLE) AS wmape_std FROM per
UNION ALL SELECT NULL, AVG(wmape), stddev_samp(wmape) FROM per
"""

INTERVALS_CTE = SPLIT_CTE + """,
bounds AS (
  SELECT id, quantile_cont(sales, 0.1) AS q1, quantile_cont(sales, 0.9) AS q9
  FROM train WHERE sales IS NOT NULL GROUP BY id
),
iv AS (
  SELECT m.id, m.date, m.actual, m.forecast, least(b.q1, m.forecast) AS lower_80,
         greatest(b.q9, m.forecast) AS upper_80
  FROM ma m JOIN bounds b USING (id)
),
profile AS (
  SELECT id, AVG(forecast) AS mu, (AVG(upper_80) - AVG(lower_80)) / 2 / 1.282 AS sigma_raw FROM iv GROUP BY id
)"""

INTERVAL_COVERAGE_SQL = "WITH " + INTERVALS_CTE + """,
cov AS (SELECT AVG(CASE WHEN lower_80 <= actual AND actual <= upper_80 THEN 1.0 ELSE 0.0 END) AS coverage
        FROM iv WHERE actual IS NOT NULL),
day AS (SELECT date, CAST(COALESCE(SUM(actual), 0) AS DOUBLE) AS a, SUM(forecast) AS f FROM iv GROUP BY date),
sd AS (SELECT stddev_samp(a - f) AS resid_std FROM day),
inside AS (SELECT AVG(CASE WHEN greatest(f - 1.282 * resid_std, 0.0) <= a AND a <= f + 1.282 * resid_std
                      THEN 1.0 ELSE 0.0 END) AS total_coverage FROM day, sd)
SELECT coverage, resid_std, total_coverage FROM cov, sd, inside
"""

PINBALL_LOSS_SQL = "WITH " + INTERVALS_CTE + """
SELECT 0.1 AS quantile, AVG(CASE WHEN actual - lower_80 >= 0 THEN 0.1 * (actual - lower_80)
                                 ELSE (0.1 - 1) * (actual - lower_80) END) AS pinball
FROM iv WHERE actual IS NOT NULL
UNION ALL
SELECT 0.9, AVG(CASE WHEN actual - upper_80 >= 0 THEN 0.9 * (actual - upper_80)
                     ELSE (0.9 - 1) * (actual - upper_80) END)
FROM iv WHERE actual IS NOT NULL
"""
