"""Expected returns: counts against SQL, quality on the tables, and no influence of later records."""

import os

from marketloom.plans import return_volume

ACTUAL_SQL = """
WITH o AS (SELECT DISTINCT * FROM order_lines), t AS (SELECT max(order_date)::DATE - 28 AS t FROM o),
r AS (SELECT DISTINCT return_id, order_id, return_date::DATE AS d FROM return_requests),
w AS (SELECT unnest([1, 2, 3, 4]) AS week), c AS (SELECT DISTINCT category FROM o, t WHERE order_date <= t)
SELECT c.category, w.week, count(d) FILTER (order_date <= t) AS actual_open, count(d) FILTER (order_date > t) AS actual_new
FROM c CROSS JOIN w CROSS JOIN t LEFT JOIN (o JOIN r USING (order_id)) x
  ON x.category = c.category AND d BETWEEN t + 7 * week - 6 AND t + 7 * week GROUP BY ALL
"""


def test_chances_leave_young_orders_out_of_later_days(spark):
    # four orders of 10 days, one returned on day 2; four of 1 day, still open: 1 of 4 comes back on day 2
    rows = [("a", 10, 2)] + [("a", 10, None)] * 3 + [("a", 1, None)] * 4
    got = {r["day"]: r for r in return_volume.still_out(spark.createDataFrame(rows, "kind string, age int, delay int")).collect()}
    assert got[1]["out"] == 1.0 and got[2]["out"] == 0.75 and got[38]["out"] == 0.75
    assert got[1]["chance_1"] == 0.25 and got[1]["chance_2"] == 0.0 and got[10]["chance_1"] == 0.0
