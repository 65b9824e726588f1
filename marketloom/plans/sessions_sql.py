"""Reference SQL (DuckDB dialect) for session features."""

SESSION_FEATURES_SQL = """
WITH e AS (SELECT DISTINCT * FROM clickstream)
SELECT session_id,
  COUNT(*) FILTER (WHERE event_type = 'page_view') AS n_page_views,
  COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS n_add_to_cart,
  COUNT(*) FILTER (WHERE event_type = 'remove_from_cart') AS n_remove_from_cart,
  COUNT(*) FILTER (WHERE event_type = 'size_change') AS n_size_changes,
  MAX(CASE WHEN event_type = 'checkout_start' THEN 1 ELSE 0 END) AS has_checkout_start,
  COUNT(*) FILTER (WHERE event_type = 'purchase') AS converted,
  MAX(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS has_purchase,
  greatest(COUNT(*) FILTER (WHERE event_type = 'add_to_cart') - COUNT(*) FILTER (WHERE event_type = 'remove_from_cart'),
           0) AS cart_size,
  (epoch_us(MAX(timestamp)) - epoch_us(MIN(timestamp))) / 1e6 AS session_duration_seconds,
  MAX(price) AS price_max, AVG(price) AS price_mean
FROM e GROUP BY session_id
HAVING COUNT(*) FILTER (WHERE event_type IN ('page_view', 'add_to_cart', 'remove_from_cart', 'size_change',
                                             'checkout_start', 'purchase')) > 0
"""
