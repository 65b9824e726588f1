"""Reference SQL (DuckDB) for the metric export: the leaderboard as (model, metric, value) rows."""

from marketloom.plans.forecast_sql import FORECAST_LEADERBOARD_SQL

METRICS_EXPORT_SQL = f"""
WITH board AS ({FORECAST_LEADERBOARD_SQL})
SELECT model, 'wmape' AS metric, wmape AS value FROM board
UNION ALL SELECT model, 'mase', mase FROM board
UNION ALL SELECT model, 'rmsse', rmsse FROM board
"""
