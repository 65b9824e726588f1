"""Reference SQL (DuckDB dialect) for the shipping-price jobs."""

CURVES_CTE = """
menu AS (SELECT * FROM (VALUES (0, 'Free Shipping', 0.00e0), (1, 'Standard', 4.99e0), (2, 'Expedited', 7.99e0),
                               (3, 'Express', 12.99e0)) t(position, option, price)),
coef AS (SELECT * FROM (VALUES ('sure_thing', 2.3e0, 0.06e0), ('persuadable', 0.35e0, 0.28e0),
                               ('lost_cause', -2.7e0, 0.02e0), ('sleeping_dog', -0.35e0, -0.07e0)) t(segment, b, s)),
curves AS (
  SELECT c.session_id, c.segment, m.position, m.option, m.price,
    1.0 / (1.0 + exp(-(k.b + 0.003e0 * (c.cart_value - 85.0) + 0.25e0 * CAST(c.is_returning AS DOUBLE) - k.s * m.price)))
      AS p_convert, c.cart_value
  FROM checkout_sessions c JOIN coef k USING (segment), menu m
),
cm AS (SELECT *, p_convert * (0.35e0 * cart_value + price - 4.50e0) AS expected_margin FROM curves),
best AS (
  SELECT session_id, segment, arg_max(option, (expected_margin, -position)) AS option,
         arg_max(p_convert, (expected_margin, -position)) AS p_convert,
         MAX(expected_margin) AS expected_margin
  FROM cm GROUP BY session_id, segment
),
cmp AS (
  SELECT policy, AVG(expected_margin) AS em, AVG(p_convert) AS p FROM (
    SELECT CASE option WHEN 'Standard' THEN 'flat' WHEN 'Free Shipping' THEN 'always_free' ELSE 'always_express' END
             AS policy, p_convert, expected_margin FROM cm WHERE option IN ('Standard', 'Free Shipping', 'Express')
    UNION ALL SELECT 'optimized', p_convert, expected_margin FROM best
  ) GROUP BY policy
),
cmpr AS (
  SELECT policy, floor(em * 10000.0 + 0.5) / 10000.0 AS mean_expected_margin,
         floor(p * 10000.0 + 0.5) / 10000.0 AS mean_p_convert,
         floor(em / greatest(p, 1e-6) * 10000.0 + 0.5) / 10000.0 AS margin_per_converted
  FROM cmp
)"""

PRICE_CURVES_SQL = "WITH " + CURVES_CTE + "\nSELECT session_id, option, price, p_convert, expected_margin FROM cm"

SHIPPING_RECOMMENDATIONS_SQL = "WITH " + CURVES_CTE + """,
rr AS (SELECT session_id, position, option, price, floor(p_convert * 10000.0 + 0.5) / 10000.0 AS p,
              floor(expected_margin * 100.0 + 0.5) / 100.0 AS em FROM cm),
el AS (SELECT *, CASE WHEN p >= 0.0 THEN 1 ELSE 0 END AS eligible FROM rr)
SELECT session_id, arg_max(option, (eligible, em, -position)) AS option,
  arg_max(price, (eligible, em, -position)) AS price, arg_max(p, (eligible, em, -position)) AS p_convert,
  arg_max(em, (eligible, em, -position)) AS expected_margin,
  arg_max(em, (eligible, em, -position)) - MAX(em) FILTER (WHERE option = 'Standard') AS gain_vs_flat
FROM el GROUP BY session_id
"""

PRICING_COMPARISON_SQL = "WITH " + CURVES_CTE + "\nSELECT * FROM cmpr"

PRICING_LIFT_SQL = "WITH " + CURVES_CTE + """
SELECT CASE WHEN f.mean_expected_margin <> 0
            THEN (o.mean_expected_margin - f.mean_expected_margin) * 100.0 / abs(f.mean_expected_margin) END
         AS margin_gain_pct,
       (o.mean_p_convert - f.mean_p_convert) * 100.0 AS conversion_change_pts
FROM cmpr f, cmpr o WHERE f.policy = 'flat' AND o.policy = 'optimized'
"""

SEGMENT_OPTION_MIX_SQL = "WITH " + CURVES_CTE + """,
tot AS (SELECT segment, COUNT(*) AS t FROM best GROUP BY segment),
cnt AS (SELECT segment, option, COUNT(*) AS c FROM best GROUP BY segment, option)
SELECT tot.segment, menu.option, floor(COALESCE(c, 0) / t * 1000.0 + 0.5) / 1000.0 AS share
FROM tot CROSS JOIN menu LEFT JOIN cnt ON cnt.segment = tot.segment AND cnt.option = menu.option
"""

SEGMENT_PRICE_CURVES_SQL = "WITH " + CURVES_CTE + """,
grid AS (SELECT i * 0.5e0 AS price FROM range(0, 27) t(i)),
s AS (
  SELECT c.segment, g.price,
    1.0 / (1.0 + exp(-(k.b + 0.003e0 * (c.cart_value - 85.0) + 0.25e0 * CAST(c.is_returning AS DOUBLE) - k.s * g.price)))
      AS p, c.cart_value
  FROM checkout_sessions c JOIN coef k USING (segment), grid g
),
per AS (SELECT segment, price, AVG(p) AS mean_p_convert, AVG(p * (0.35e0 * cart_value + price - 4.50e0))
          AS mean_expected_margin FROM s GROUP BY segment, price),
b AS (SELECT segment, arg_min(price, (-mean_expected_margin, price)) AS bp FROM per GROUP BY segment)
SELECT per.*, per.price = b.bp AS is_best FROM per JOIN b USING (segment)
"""

OBSERVED_PRICE_RESPONSE_SQL = """
SELECT segment, shipping_price, COUNT(*) AS n, AVG(CAST(converted AS DOUBLE)) AS conversion_rate
FROM checkout_sessions GROUP BY segment, shipping_price
"""

SEGMENT_PROFILE_SQL = """
SELECT segment, COUNT(*) AS n, AVG(cart_value) AS cart_value, AVG(time_on_checkout) AS time_on_checkout,
  AVG(shipping_price) AS shipping_price, AVG(n_items) AS n_items, AVG(CAST(converted AS DOUBLE)) AS conversion_rate
FROM checkout_sessions GROUP BY segment
"""

SAMPLE_PER_GROUP_SQL = """
SELECT session_id, segment, CAST(rank AS INTEGER) AS rank FROM (
  SELECT session_id, segment, ROW_NUMBER() OVER (PARTITION BY segment ORDER BY session_id) AS rank
  FROM checkout_sessions
) WHERE rank <= 50
"""
