"""Reference SQL (DuckDB dialect) for the exchange jobs."""

from marketloom.plans.exchange import SIZE_LADDER

_LADDER_VALUES = ", ".join(f"('{v}', {i})" for i, v in enumerate(SIZE_LADDER))

CATALOG_CTE = f"""
ords AS (SELECT DISTINCT * FROM order_lines),
rets AS (SELECT DISTINCT * FROM return_requests),
catalog AS (
  SELECT item_id, category, CAST(SUM(quantity) AS BIGINT) AS popularity, AVG(item_price) AS avg_price,
         CAST(RANK() OVER (PARTITION BY category ORDER BY SUM(quantity) DESC) AS INTEGER) AS popularity_rank
  FROM ords GROUP BY item_id, category
),
ladder AS (SELECT * FROM (VALUES {_LADDER_VALUES}) t(variant, pos)),
ids AS (SELECT DISTINCT item_id FROM ords WHERE item_id IS NOT NULL),
parsed AS (
  SELECT item_id,
    CASE WHEN strpos(item_id, '_') = 0 THEN item_id ELSE substr(item_id, 1, strpos(item_id, '_') - 1) END
      AS id_category,
    CASE WHEN strpos(item_id, '_') = 0 THEN NULL
         WHEN strpos(substr(item_id, strpos(item_id, '_') + 1), '_') = 0 THEN substr(item_id, strpos(item_id, '_') + 1)
         ELSE substr(substr(item_id, strpos(item_id, '_') + 1), 1,
                     strpos(substr(item_id, strpos(item_id, '_') + 1), '_') - 1) END AS style,
    CASE WHEN strpos(item_id, '_') = 0 THEN NULL
         WHEN strpos(substr(item_id, strpos(item_id, '_') + 1), '_') = 0 THEN NULL
         ELSE substr(substr(item_id, strpos(item_id, '_') + 1),
                     strpos(substr(item_id, strpos(item_id, '_') + 1), '_') + 1) END AS variant
  FROM ids
),
variants AS (
  SELECT p.item_id, p.id_category, p.style, p.variant,
    (SELECT i.item_id FROM ids i JOIN ladder u ON u.pos = l.pos + 1
     WHERE p.style IS NOT NULL AND i.item_id = p.id_category || '_' || p.style || '_' || u.variant) AS size_up,
    (SELECT i.item_id FROM ids i JOIN ladder d ON d.pos = l.pos - 1
     WHERE p.style IS NOT NULL AND i.item_id = p.id_category || '_' || p.style || '_' || d.variant) AS size_down
  FROM parsed p LEFT JOIN ladder l ON l.variant = p.variant
)"""

ITEM_CATALOG_SQL = "WITH " + CATALOG_CTE + "\nSELECT * FROM catalog"

CATALOG_VARIANTS_SQL = "WITH " + CATALOG_CTE + "\nSELECT * FROM variants"


def _candidates_cte(k: int) -> str:
    return f""",
req AS (
  SELECT r.return_id, r.reason_code, o.item_id, o.category, o.item_price AS p
  FROM rets r JOIN ords o USING (order_id) WHERE r.exchange_requested
),
rv AS (SELECT req.*, v.id_category, v.style, v.size_up, v.size_down FROM req LEFT JOIN variants v USING (item_id)),
first_k AS (
  SELECT category, item_id AS cand, ROW_NUMBER() OVER (PARTITION BY category ORDER BY item_id) AS pos FROM catalog
  QUALIFY pos <= {k}
),
popular AS (
  SELECT category, item_id AS cand,
         ROW_NUMBER() OVER (PARTITION BY category ORDER BY popularity_rank, item_id) AS pos FROM catalog
  QUALIFY pos <= {k}
),
sized AS (
  SELECT *, CASE WHEN reason_code = 'too_small' THEN size_up ELSE size_down END AS hit
  FROM rv WHERE reason_code IN ('too_small', 'too_large')
),
same AS (
  SELECT rv.return_id, rv.item_id, v.item_id AS cand,
         ROW_NUMBER() OVER (PARTITION BY rv.return_id ORDER BY v.item_id) AS pos
  FROM rv JOIN variants v ON v.id_category = rv.id_category AND v.style = rv.style AND v.item_id <> rv.item_id
  WHERE rv.reason_code = 'wrong_color'
  QUALIFY pos <= {k}
),
cands AS (
  SELECT return_id, item_id, hit AS cand, 1 AS pos,
         CASE WHEN reason_code = 'too_small' THEN 'size_up' ELSE 'size_down' END AS rule_applied
  FROM sized WHERE hit IS NOT NULL
  UNION ALL
  SELECT return_id, item_id, cand, pos, 'same_style' FROM same
  UNION ALL
  SELECT r.return_id, r.item_id, f.cand, f.pos, 'fallback' FROM rv r JOIN first_k f USING (category)
  WHERE (r.reason_code IN ('too_small', 'too_large')
         AND CASE WHEN r.reason_code = 'too_small' THEN r.size_up ELSE r.size_down END IS NULL)
     OR (r.reason_code = 'wrong_color' AND NOT EXISTS (SELECT 1 FROM same s WHERE s.return_id = r.return_id))
  UNION ALL
  SELECT r.return_id, r.item_id, q.cand, q.pos, 'popular' FROM rv r JOIN popular q USING (category)
  WHERE r.reason_code IS NULL OR r.reason_code NOT IN ('defective', 'too_small', 'too_large', 'wrong_color')
),
kept AS (SELECT * FROM cands WHERE cand <> item_id)"""


EXCHANGE_CANDIDATES_SQL = "WITH " + CATALOG_CTE + _candidates_cte(10) + """
SELECT return_id, cand AS item_id, rule_applied FROM kept
"""

OFFERS_CTE = CATALOG_CTE + _candidates_cte(9) + """,
pool AS (
  SELECT k.return_id, k.cand, k.rule_applied, r.p, c.popularity, c.avg_price, c.popularity_rank
  FROM kept k JOIN req r USING (return_id) JOIN catalog c ON c.item_id = k.cand AND c.category = r.category
  WHERE r.p IS NOT NULL
),
mx AS (
  SELECT *, CASE WHEN MAX(popularity) OVER w > 0 THEN MAX(popularity) OVER w ELSE 1 END AS maxpop,
            CASE WHEN MAX(popularity_rank) OVER w > 0 THEN MAX(popularity_rank) OVER w ELSE 1 END AS maxrank
  FROM pool WINDOW w AS (PARTITION BY return_id)
),
sc AS (
  SELECT return_id, cand, rule_applied,
    floor((0.5 * popularity / maxpop + 0.3 * (1.0 - least(abs(avg_price - p), p) / (p + 1e-6))
           + 0.2 * (1.0 - (popularity_rank - 1) / maxrank)) * 10000.0 + 0.5) / 10000.0 AS score
  FROM mx
),
offers AS (
  SELECT return_id, CAST(ROW_NUMBER() OVER (PARTITION BY return_id ORDER BY score DESC, cand) AS INTEGER) AS rank,
         cand AS item_id, score, rule_applied
  FROM sc QUALIFY rank <= 3
)"""

EXCHANGE_RECOMMENDATIONS_SQL = "WITH " + OFFERS_CTE + "\nSELECT * FROM offers"

EXCHANGE_COVERAGE_SQL = "WITH " + OFFERS_CTE + """
SELECT rule_applied, COUNT(*) AS n_returns, AVG(score) AS mean_top_score, CAST(NULL AS BIGINT) AS n_requests
FROM offers WHERE rank = 1 GROUP BY rule_applied
UNION ALL
SELECT NULL, COUNT(*), AVG(score), (SELECT COUNT(*) FROM rets WHERE exchange_requested) FROM offers WHERE rank = 1
"""
