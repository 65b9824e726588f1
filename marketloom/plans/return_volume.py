"""Returns expected in the coming weeks, from how long after their order returns have come so far.

For each category, every day after an order has a rate: of the orders that could still come back
on that day, the share that did. Orders too young to have reached a day do not count for it, so
recent orders neither lower the rates nor have to be left out. The product of the days without a
return is the share of orders still out, from which follow the chances of every open order and of
orders not placed yet. These tables have a row per category and day, whatever the number of orders.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.plans import returns
from marketloom.session import work_path
from marketloom.sources.stored import publish

WEEKS = 4
RATE_DAYS = 56
NO_CATEGORY = "\0"      # stands for null while tables are joined by category


def still_out(placed: DataFrame) -> DataFrame:
    """(kind, day, out, chance_1 .. chance_4): share of orders not returned up to ``day``, and an open order's chances per week after it.

    ``placed``: kind, age in days, and ``delay`` of the order's first return, null while it is open.
    """
    ends = placed.groupBy("kind", F.coalesce("delay", "age").alias("day")).agg(F.count("*").alias("n"), F.count("delay").alias("back"))
    oldest = placed.agg(F.max("age").alias("oldest"))
    days = ends.select("kind").distinct().crossJoin(F.broadcast(oldest)).select(
        "kind", F.explode(F.sequence(F.lit(0), F.col("oldest") + 7 * WEEKS)).alias("day"))
    by_day = Window.partitionBy("kind").orderBy("day")
    at_risk = F.sum("n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stays = 1 - F.coalesce(F.try_divide(F.col("back").cast("double"), at_risk.cast("double")), F.lit(0.0))
    curve = days.join(ends, ["kind", "day"], "left").withColumn("stays", stays).withColumn(
        "out", F.product("stays").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    later = lambda week: F.lead("out", 7 * week).over(by_day) if week else F.col("out")
    return curve.select("kind", "day", "out", *[
        F.coalesce(F.try_divide(later(w - 1) - later(w), F.col("out")), F.lit(0.0)).alias(f"chance_{w}") for w in range(1, WEEKS + 1)])


def volume_frame(ords: DataFrame, rets: DataFrame, chances_path: str) -> DataFrame:
    """Expected and actual returns per category and week; publishes the chance of every open order at ``chances_path``."""
    known = ords.agg(F.date_sub(F.max("order_date"), 7 * WEEKS)).first()[0]
    until = F.lit(known).cast("date")
    ords = ords.select("order_id", "order_date", F.coalesce("category", F.lit(NO_CATEGORY)).alias("kind"))
    first = rets.where(F.col("return_date") <= until).groupBy("order_id").agg(F.min("return_date").alias("first"))
    placed = ords.where(F.col("order_date") <= until).join(first, "order_id", "left").select(
        "order_id", "kind", F.datediff(until, "order_date").alias("age"), F.when(
            F.col("first").isNotNull(), F.greatest(F.datediff("first", "order_date"), F.lit(0))).alias("delay")).persist()
    chances = still_out(placed).persist()

    weeks = range(1, WEEKS + 1)
    open_orders = placed.where("delay is null").join(chances.withColumnRenamed("day", "age"), ["kind", "age"])
    publish(open_orders.select("order_id", F.nullif("kind", F.lit(NO_CATEGORY)).alias("category"),
                               reduce(add, [F.col(f"chance_{w}") for w in weeks]).alias("return_probability")), chances_path)
    per_week = lambda make: F.array(*[F.struct(F.lit(w).alias("week"), make(w).alias("expected")) for w in weeks])
    expected_open = open_orders.groupBy("kind").agg(per_week(lambda w: F.sum(f"chance_{w}")).alias("cells")).select("kind", F.inline("cells"))

    # An order of the coming weeks comes back in week w with the shares already back 7w-7 to 7w-1 days after it.
    back = chances.groupBy("kind").agg(per_week(lambda w: F.sum(
        F.when(F.col("day").between(7 * w - 7, 7 * w - 1), 1 - F.col("out")).otherwise(0.0))).alias("cells")).select("kind", F.inline("cells"))
    span = placed.agg(F.least(F.max("age") + 1, F.lit(RATE_DAYS)).alias("span"))
    daily = placed.where(F.col("age") < RATE_DAYS).groupBy("kind").agg(F.count("*").alias("n")).crossJoin(F.broadcast(span)).select(
        "kind", (F.col("n") / F.col("span")).alias("daily"))

    week = F.ceil(F.datediff("return_date", until) / 7).cast("int")
    actual = rets.select("order_id", "return_date").join(ords, "order_id").select("kind", "order_date", week.alias("week")).where(
        F.col("week").between(1, WEEKS)).groupBy("kind", "week").agg(
        F.count_if(F.col("order_date") <= until).alias("actual_open"), F.count_if(F.col("order_date") > until).alias("actual_new"))
    rows = back.withColumnRenamed("expected", "share").join(expected_open, ["kind", "week"], "left").join(daily, "kind", "left").join(
        actual, ["kind", "week"], "left")
    none = F.lit(0)
    return rows.select(
        F.nullif("kind", F.lit(NO_CATEGORY)).alias("category"), "week", F.date_add(until, 7 * F.col("week") - 6).alias("week_start"),
        F.coalesce("expected", F.lit(0.0)).alias("expected_open"), F.coalesce(F.col("daily") * F.col("share"), F.lit(0.0)).alias("expected_new"),
        F.coalesce("actual_open", none).cast("long").alias("actual_open"), F.coalesce("actual_new", none).cast("long").alias("actual_new"))


def return_volume_forecast(spark: SparkSession, folder: str, chances_path: str | None = None) -> DataFrame:
    """Returns per category in each of the four weeks after a day four weeks before the last order, expected and actual.

    Expectations rest on what was known on that day, separately for orders placed by then and later ones.
    """
    return volume_frame(returns.orders(spark, folder), returns.returns_table(spark, folder),
                        chances_path or work_path(spark, "open_order_chances"))
