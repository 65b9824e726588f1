"""Reference SQL (DuckDB dialect) for score evaluation against the fraud label."""

from marketloom.plans.returns_sql import SCORED_CTE

POINTS_CTE = SCORED_CTE + """,
s AS (SELECT return_id AS key, risk_score AS score, CAST(is_fraud AS INTEGER) AS label FROM scored),
per AS (SELECT score, CAST(SUM(label) AS DOUBLE) AS pos, CAST(SUM(1 - label) AS DOUBLE) AS neg FROM s GROUP BY score),
pts AS (
  SELECT score, pos, neg, SUM(pos) OVER w AS tp, SUM(neg) OVER w AS fp,
         (SELECT SUM(pos) FROM per) AS P, (SELECT SUM(neg) FROM per) AS N
  FROM per WINDOW w AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

PR_CURVE_SQL = "WITH " + POINTS_CTE + """
SELECT score AS threshold, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall FROM pts
UNION ALL SELECT NULL, 1.0, 0.0
"""

RANKING_METRICS_SQL = "WITH " + POINTS_CTE + """,
q AS (
  SELECT *, tp - pos AS ptp, fp - neg AS pfp FROM pts
),
a AS (
  SELECT SUM((tp / P - ptp / P) * (tp / (tp + fp) + CASE WHEN ptp + pfp = 0 THEN 1.0 ELSE ptp / (ptp + pfp) END) / 2)
           AS pr_auc,
         SUM((tp / P - ptp / P) * tp / (tp + fp)) AS average_precision,
         SUM((fp / N - pfp / N) * (tp / P + ptp / P) / 2) AS roc_auc, MAX(P) AS P, MAX(N) AS N
  FROM q
)
SELECT CASE WHEN P > 0 AND N > 0 THEN pr_auc END AS pr_auc,
       CASE WHEN P > 0 AND N > 0 THEN average_precision END AS average_precision,
       CASE WHEN P > 0 AND N > 0 THEN roc_auc END AS roc_auc FROM a
"""

PRECISION_AT_K_SQL = "WITH " + POINTS_CTE + """
SELECT 100 AS k, AVG(CAST(label AS DOUBLE)) AS precision_at_k
FROM (SELECT label FROM s ORDER BY score DESC, key ASC LIMIT 100)
"""

RECALL_AT_FPR_SQL = "WITH " + POINTS_CTE + """
SELECT 0.01 AS target_fpr, COALESCE(MAX(CASE WHEN fp / N <= 0.01 THEN tp / P END), 0.0) AS recall FROM pts
"""

COST_THRESHOLD_SQL = "WITH " + POINTS_CTE + """,
g AS (SELECT CASE WHEN j = 199 THEN 0.99e0 ELSE 0.01e0 + j * ((0.99e0 - 0.01e0) / 199) END AS threshold
      FROM range(0, 200) t(j)),
c AS (
  SELECT threshold, 5.0 * COUNT(*) FILTER (WHERE score >= threshold AND label = 0)
                  + 50.0 * COUNT(*) FILTER (WHERE score < threshold AND label = 1) AS total_cost
  FROM g, s GROUP BY threshold
)
SELECT threshold, total_cost, total_cost / (SELECT COUNT(*) FROM s) AS cost_per_row
FROM c ORDER BY total_cost, threshold LIMIT 1
"""

CALIBRATION_BINS_SQL = "WITH " + POINTS_CTE + """,
b AS (
  SELECT score, label, CASE WHEN score <= 0.1e0 THEN 1 WHEN score <= 0.2e0 THEN 2 WHEN score <= 0.3e0 THEN 3
    WHEN score <= 0.4e0 THEN 4 WHEN score <= 0.5e0 THEN 5 WHEN score <= 0.6e0 THEN 6 WHEN score <= 0.7e0 THEN 7
    WHEN score <= 0.8e0 THEN 8 WHEN score <= 0.9e0 THEN 9 WHEN score <= 1.0e0 THEN 10 END AS bin
  FROM s WHERE score >= 0 AND score <= 1
)
SELECT bin, AVG(score) AS mean_score, AVG(CAST(label AS DOUBLE)) AS observed_rate, COUNT(*) AS n FROM b GROUP BY bin
"""

CLASSIFICATION_REPORT_SQL = "WITH " + SCORED_CTE + """,
c AS (
  SELECT COUNT(*) FILTER (WHERE is_fraud AND risk_label = 'High') AS tp,
         COUNT(*) FILTER (WHERE NOT is_fraud AND risk_label = 'High') AS fp,
         COUNT(*) FILTER (WHERE is_fraud AND risk_label <> 'High') AS fn,
         COUNT(*) FILTER (WHERE NOT is_fraud AND risk_label <> 'High') AS tn FROM scored
),
m AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
            CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
            CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
            tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS n FROM c
),
f AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
            CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0 FROM m
)
SELECT 'false' AS class, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT 'true', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END, n FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN n = 0 THEN 0.0 ELSE (p0 * s0 + p1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (r0 * s0 + r1 * s1) / n END,
  CASE WHEN n = 0 THEN 0.0 ELSE (f0 * s0 + f1 * s1) / n END, n FROM f
"""
