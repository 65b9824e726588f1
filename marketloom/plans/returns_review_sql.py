"""Reference SQL (DuckDB) for the shifts between the training period and recent records."""

from marketloom.plans.returns import FRAUD_FEATURES
from marketloom.plans.returns_sql import FRAUD_FEATURES_SQL, ORDER_RISK_FEATURES_SQL

_ORDER_NUMBERS = ["item_price", "quantity", "account_age_days", "lifetime_return_rate", "total_orders", "was_returned"]


def _long(table: str, model: str, numbers: list[str], texts: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{model}' AS model, '{c}' AS feature, recent, {number} AS number, {text} AS word, {is_text} AS is_text FROM {table}"
        for columns, is_text in ((numbers, "FALSE"), (texts, "TRUE")) for c in columns
        for number, text in [("NULL::DOUBLE", f"{c}::VARCHAR") if is_text == "TRUE" else (f"{c}::DOUBLE", "NULL::VARCHAR")])


RETRAINING_CHECK_SQL = f"""
WITH o AS MATERIALIZED (SELECT f.*, row_number() OVER (ORDER BY d.order_date, d.order_id) > floor(0.8 * count(*) OVER ()) AS recent
           FROM ({ORDER_RISK_FEATURES_SQL}) f JOIN (SELECT DISTINCT order_id, order_date FROM order_lines) d USING (order_id)),
r AS MATERIALIZED (SELECT f.*, d.is_fraud, row_number() OVER (ORDER BY d.return_date, d.return_id) > floor(0.8 * count(*) OVER ()) AS recent
      FROM ({FRAUD_FEATURES_SQL}) f JOIN (SELECT DISTINCT return_id, return_date, is_fraud FROM return_requests) d USING (return_id)),
cells AS ({_long("o", "return_likelihood", _ORDER_NUMBERS, ["category", "channel"])}
          UNION ALL {_long("r", "fraud", [*FRAUD_FEATURES, "is_fraud"], [])}),
counts AS (SELECT model, feature, is_text, number, word, count(*) FILTER (NOT recent) AS b, count(*) FILTER (recent) AS n
           FROM cells GROUP BY ALL),
shares AS (SELECT *, b / sum(b) OVER f AS own_b, n / sum(n) OVER f AS own_n, sum(b) OVER upto / sum(b) OVER f AS to_b, sum(n) OVER upto / sum(n) OVER f AS to_n
           FROM counts WINDOW f AS (PARTITION BY model, feature), upto AS (PARTITION BY model, feature ORDER BY number NULLS FIRST)),
shifts AS (SELECT model, feature, sum(number * b) / sum(b) FILTER (number IS NOT NULL) AS baseline_mean,
                  sum(number * n) / sum(n) FILTER (number IS NOT NULL) AS recent_mean,
                  CASE WHEN any_value(is_text) THEN sum(abs(own_b - own_n)) / 2 ELSE max(abs(to_b - to_n)) END AS distance
           FROM shares GROUP BY model, feature)
SELECT s.*, abs(l.baseline_mean - l.recent_mean) > CASE WHEN s.model = 'fraud' THEN 0.005 ELSE 0.02 END AS retrain
FROM shifts s JOIN shifts l ON l.model = s.model AND l.feature = CASE WHEN s.model = 'fraud' THEN 'is_fraud' ELSE 'was_returned' END
"""
