"""Reference SQL (DuckDB dialect) for the uplift experiment and targeting jobs."""

from marketloom.functions.columns import seeded_uniform_sql

EXPERIMENT_SUMMARY_SQL = """
WITH a AS (SELECT (AVG(conversion) FILTER (WHERE treatment = 1)) - (AVG(conversion) FILTER (WHERE treatment = 0)) AS ate
           FROM uplift_trials)
SELECT CAST(treatment AS INTEGER) AS treatment, COUNT(*) AS n, AVG(visit) AS visit_rate,
       AVG(conversion) AS conversion_rate, AVG(treatment) AS treatment_share, ate
FROM uplift_trials, a GROUP BY treatment, ate
UNION ALL
SELECT NULL, COUNT(*), AVG(visit), AVG(conversion), AVG(treatment), ate FROM uplift_trials, a GROUP BY ate
"""

SEGMENT_EFFECTS_SQL = """
SELECT segment, COUNT(*) AS n, AVG(conversion) AS conversion_rate,
  (AVG(conversion) FILTER (WHERE treatment = 1)) - (AVG(conversion) FILTER (WHERE treatment = 0)) AS effect
FROM uplift_trials GROUP BY segment
"""


def _std_col(c: str) -> str:
    return (f"CASE WHEN s.sd_{c} IS NULL OR s.sd_{c} = 0 THEN CAST(t.{c} AS DOUBLE) "
            f"ELSE least(greatest((t.{c} - s.m_{c}) / s.sd_{c}, -5.0), 5.0) END AS {c}")


_F = [f"f{i}" for i in range(12)]

STANDARDIZE_CLIP_SQL = (
    "WITH s AS (SELECT " + ", ".join(f"AVG({c}) AS m_{c}, stddev_samp({c}) AS sd_{c}" for c in _F)
    + " FROM uplift_trials)\nSELECT t.row_id, " + ", ".join(_std_col(c) for c in _F)
    + "\nFROM uplift_trials t, s"
)

SPLIT_RANDOM_SQL = f"""
SELECT row_id, CASE WHEN {seeded_uniform_sql('row_id', 'split-42')} < 0.2 THEN 'test' ELSE 'train' END AS part
FROM uplift_trials
"""

EXPERIMENT_SAMPLE_SQL = f"""
SELECT * FROM uplift_trials WHERE {seeded_uniform_sql('row_id', 'sample-42')} < 0.1
"""

SCORE_SQL = {
    "base": "f0 + 0.6 * f1 + 0.3 * f2",
    "uplift": "f4 + 0.7 * f5 - 0.5 * f0",
    "oracle": "CASE WHEN segment = 'persuadable' THEN 1.0 ELSE 0.0 END",
}


def _ranked_cte(name: str = "uplift") -> str:
    return f"""
r0 AS (SELECT row_id, segment, CAST({SCORE_SQL[name]} AS DOUBLE) AS score, treatment AS t, conversion AS y
       FROM uplift_trials),
r AS (
  SELECT *, ROW_NUMBER() OVER w AS rank, SUM(t * y) OVER w AS yt, SUM((1 - t) * y) OVER w AS yc,
         SUM(t) OVER w AS nt, SUM(1 - t) OVER w AS nc
  FROM r0 WINDOW w AS (ORDER BY score DESC, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
tot AS (SELECT COUNT(*) AS n, CAST(SUM(t) AS DOUBLE) AS arm_t, CAST(SUM(1 - t) AS DOUBLE) AS arm_c FROM r0),
g AS (SELECT r.*, yt - yc * arm_t / greatest(arm_c, 1.0) AS G, n FROM r, tot)"""


QINI_POINTS_CTE = _ranked_cte() + """,
grid AS (SELECT j AS point, j * (1.0e0 / 100) AS fraction FROM range(0, 101) t(j)),
gn AS (SELECT G AS g_n FROM g WHERE rank = n),
pts AS (
  SELECT CAST(point AS INTEGER) AS point, fraction,
         CASE WHEN point = 0 THEN 0.0 ELSE (SELECT G FROM g WHERE g.rank = least(floor(fraction * tot.n) + 1, tot.n)) END
           AS gain,
         fraction * g_n AS baseline
  FROM grid, tot, gn
)"""

QINI_CURVE_SQL = "WITH " + QINI_POINTS_CTE + "\nSELECT * FROM pts"

QINI_METRICS_SQL = "WITH " + QINI_POINTS_CTE + """,
q AS (SELECT (SUM(G) - ((SELECT G FROM g WHERE rank = 1) + (SELECT g_n FROM gn)) / 2.0) / MAX(n)
           - (SELECT g_n FROM gn) * (1.0 - 1.0 / (MAX(n) * MAX(n))) / 2.0 AS qini FROM g),
a AS (
  SELECT SUM((fraction - pf) * ((gain - baseline) + pd) / 2) AS auuc FROM (
    SELECT fraction, gain, baseline, LAG(fraction) OVER (ORDER BY point) AS pf,
           LAG(gain - baseline) OVER (ORDER BY point) AS pd FROM pts)
),
cuts AS (SELECT DISTINCT CAST(floor(j * n / 60) AS BIGINT) AS k, n FROM range(0, 61) t(j), tot),
lp AS (
  SELECT CAST(k AS DOUBLE) / n AS x,
         CASE WHEN k = 0 THEN 0.0 ELSE (SELECT yt - yc * nt / greatest(nc, 1) FROM r WHERE r.rank = cuts.k) END AS gv
  FROM cuts
),
ld AS (SELECT x, gv - (SELECT arg_max(gv, x) FROM lp) * x AS d FROM lp),
l AS (SELECT SUM((x - px) * (d + pd) / 2) AS qini_local FROM (
        SELECT x, d, LAG(x) OVER (ORDER BY x) AS px, LAG(d) OVER (ORDER BY x) AS pd FROM ld))
SELECT qini, auuc, qini_local FROM q, a, l
"""

_BUDGETS = (0.05, 0.10, 0.15, 0.20, 0.25, 0.30, 0.40, 0.50)


def _targeting(name: str) -> str:
    ks = ", ".join(f"({k!r}e0)" for k in _BUDGETS)
    return f"""
SELECT '{name}' AS model, k, m AS n_targeted,
  floor(rate * 1000000.0 + 0.5) / 1000000.0 AS uplift_at_k, floor(rate * m * 10.0 + 0.5) / 10.0 AS incremental
FROM (
  SELECT k, m, CASE WHEN nt > 0 AND nc > 0 THEN yt / nt - yc / nc ELSE 0.0 END AS rate
  FROM (SELECT k, CAST(greatest(1, floor(n * k)) AS BIGINT) AS m, n FROM (VALUES {ks}) b(k), tot_{name}) c
  JOIN r_{name} ON r_{name}.rank = c.m
)"""


def _named_ranked(name: str) -> str:
    return f"""
r0_{name} AS (SELECT row_id, segment, CAST({SCORE_SQL[name]} AS DOUBLE) AS score, treatment AS t, conversion AS y
       FROM uplift_trials),
r_{name} AS (
  SELECT *, ROW_NUMBER() OVER w AS rank, SUM(t * y) OVER w AS yt, SUM((1 - t) * y) OVER w AS yc,
         SUM(t) OVER w AS nt, SUM(1 - t) OVER w AS nc
  FROM r0_{name} WINDOW w AS (ORDER BY score DESC, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
tot_{name} AS (SELECT COUNT(*) AS n FROM r0_{name})"""


ALL_RANKED = ",".join(_named_ranked(n) for n in SCORE_SQL)

TARGETING_COMPARISON_SQL = "WITH " + ALL_RANKED + "\n" + "\nUNION ALL\n".join(_targeting(n) for n in SCORE_SQL)


def _budget(name: str) -> str:
    return f"""
SELECT '{name}' AS model, CAST(pct AS INTEGER) AS pct, m AS n_targeted,
  CASE WHEN m = 0 THEN 0.0 ELSE (SELECT yt - yc * nt / greatest(nc, 1) FROM r_{name} WHERE rank = m) END AS gain
FROM (SELECT pct, CAST(n * pct // 100 AS BIGINT) AS m FROM range(5, 55, 5) p(pct), tot_{name})"""


BUDGET_ALLOCATION_SQL = "WITH " + ALL_RANKED + "\n" + "\nUNION ALL\n".join(_budget(n) for n in SCORE_SQL)


def _mix(name: str) -> str:
    return f"""
SELECT '{name}' AS model, segment, COUNT(*) / MAX(m) AS share
FROM r_{name}, (SELECT CAST(greatest(1, floor(n * 0.2e0)) AS BIGINT) AS m FROM tot_{name}) c
WHERE rank <= m GROUP BY segment"""


TARGETED_SEGMENT_MIX_SQL = "WITH " + ALL_RANKED + "\n" + "\nUNION ALL\n".join(_mix(n) for n in SCORE_SQL)
