"""Shipping-price choice: conversion curves, per-session offers and policy comparisons.

The option menu and segment coefficients are small literal tables joined by
broadcast; every session is scored at every option in one projection, and
per-session choices are aggregates keyed by session (no all-pairs work).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketloom.functions.columns import round_half_up, sigmoid
from marketloom.sources import tables

# Option menu in display order: (name, price); Standard is the flat rate.
MENU = [("Free Shipping", 0.00), ("Standard", 4.99), ("Expedited", 7.99), ("Express", 12.99)]
FLAT_OPTION = "Standard"
# Per-segment (base logit, price sensitivity) of the parametric conversion model.
SEGMENT_COEFFICIENTS = {
    "sure_thing": (2.3, 0.06),
    "persuadable": (0.35, 0.28),
    "lost_cause": (-2.7, 0.02),
    "sleeping_dog": (-0.35, -0.07),
}
MARGIN_RATE = 0.35
SHIPPING_COST = 4.50
PRICE_GRID = [i * 0.5 for i in range(27)]


def sessions(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_raw(spark, folder, "checkout_sessions")


def menu_frame(spark: SparkSession, menu=MENU) -> DataFrame:
    return spark.createDataFrame([(i, n, float(p)) for i, (n, p) in enumerate(menu)],
                                 "position int, option string, price double")


def coefficient_frame(spark: SparkSession, coefs=SEGMENT_COEFFICIENTS) -> DataFrame:
    return spark.createDataFrame([(k, float(b), float(s)) for k, (b, s) in coefs.items()],
                                 "segment string, _base double, _sens double")


def expected_margin(p, cart, price):
    return p * (F.lit(MARGIN_RATE) * cart + price - F.lit(SHIPPING_COST))


def parametric_scores(sess: DataFrame, prices: DataFrame) -> DataFrame:
    """Every session at every price row: p_convert and expected_margin (unknown segments dropped)."""
    coefs = coefficient_frame(sess.sparkSession)
    rows = sess.join(F.broadcast(coefs), "segment").crossJoin(F.broadcast(prices))
    logit = (F.col("_base") + F.lit(0.003) * (F.col("cart_value") - 85.0)
             + F.lit(0.25) * F.col("is_returning").cast("double") - F.col("_sens") * F.col("price"))
    rows = rows.withColumn("p_convert", sigmoid(logit))
    return rows.withColumn("expected_margin", expected_margin(F.col("p_convert"), F.col("cart_value"), F.col("price")))


def curves_frame(sess: DataFrame) -> DataFrame:
    return parametric_scores(sess, menu_frame(sess.sparkSession))


def price_curves(spark: SparkSession, folder: str) -> DataFrame:
    return curves_frame(sessions(spark, folder)).select("session_id", "option", "price", "p_convert",
                                                        "expected_margin")


def recommend_frame(curves: DataFrame, min_p_convert: float = 0.0, margins: dict[str, str] | None = None) -> DataFrame:
    """Per session: rounded p (4) and margin (2); best eligible margin, ties by menu order.

    ``margins`` names a column for the margin of each option that shall stand beside the offer.
    """
    margins = margins or {}
    r = curves.withColumn("_p", round_half_up("p_convert", 4)).withColumn("_em", round_half_up("expected_margin", 2))
    r = r.withColumn("_eligible", (F.col("_p") >= min_p_convert).cast("int"))
    pick = F.max_by(F.struct("option", "price", "_p", "_em"),
                    F.struct(F.col("_eligible"), F.col("_em"), -F.col("position")))
    agg = r.groupBy("session_id").agg(pick.alias("_best"),
                                      F.max(F.when(F.col("option") == FLAT_OPTION, F.col("_em"))).alias("_flat"),
                                      *[F.max(F.when(F.col("option") == o, F.col("_em"))).alias(name) for o, name in margins.items()])
    return agg.select("session_id", F.col("_best.option").alias("option"), F.col("_best.price").alias("price"),
                      F.col("_best._p").alias("p_convert"), F.col("_best._em").alias("expected_margin"),
                      (F.col("_best._em") - F.col("_flat")).alias("gain_vs_flat"), *margins.values())


def shipping_recommendations(spark: SparkSession, folder: str, min_p_convert: float = 0.0,
                             out_path: str | None = None) -> DataFrame:
    from marketloom.session import run_path
    recs = recommend_frame(curves_frame(sessions(spark, folder)), min_p_convert)
    path = out_path or run_path(spark, "shipping_recommendations")
    recs.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def optimized_choice(curves: DataFrame) -> DataFrame:
    """Per session the option with the highest unrounded margin, ties by menu order."""
    pick = F.max_by(F.struct("option", "p_convert", "expected_margin"),
                    F.struct(F.col("expected_margin"), -F.col("position")))
    return curves.groupBy("session_id", "segment").agg(pick.alias("_b")).select(
        "session_id", "segment", F.col("_b.option").alias("option"), F.col("_b.p_convert").alias("p_convert"),
        F.col("_b.expected_margin").alias("expected_margin"))


def comparison_frame(curves: DataFrame) -> DataFrame:
    fixed = curves.where(F.col("option").isin(FLAT_OPTION, "Free Shipping", "Express")).select(
        F.when(F.col("option") == FLAT_OPTION, "flat").when(F.col("option") == "Free Shipping", "always_free")
        .otherwise("always_express").alias("policy"), "p_convert", "expected_margin")
    best = optimized_choice(curves).select(F.lit("optimized").alias("policy"), "p_convert", "expected_margin")
    per = fixed.unionByName(best).groupBy("policy").agg(F.avg("expected_margin").alias("_em"),
                                                        F.avg("p_convert").alias("_p"))
    return per.select("policy", round_half_up("_em", 4).alias("mean_expected_margin"),
                      round_half_up("_p", 4).alias("mean_p_convert"),
                      round_half_up(F.col("_em") / F.greatest(F.col("_p"), F.lit(1e-6)), 4).alias("margin_per_converted"))


def pricing_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return comparison_frame(curves_frame(sessions(spark, folder)))


def lift_frame(comparison: DataFrame) -> DataFrame:
    c = comparison.agg(
        F.max(F.when(F.col("policy") == "flat", F.col("mean_expected_margin"))).alias("_fm"),
        F.max(F.when(F.col("policy") == "optimized", F.col("mean_expected_margin"))).alias("_om"),
        F.max(F.when(F.col("policy") == "flat", F.col("mean_p_convert"))).alias("_fp"),
        F.max(F.when(F.col("policy") == "optimized", F.col("mean_p_convert"))).alias("_op"))
    return c.select(F.when(F.col("_fm") != 0, (F.col("_om") - F.col("_fm")) * 100.0 / F.abs("_fm"))
                    .alias("margin_gain_pct"),
                    ((F.col("_op") - F.col("_fp")) * 100.0).alias("conversion_change_pts"))


def pricing_lift(spark: SparkSession, folder: str) -> DataFrame:
    return lift_frame(pricing_comparison(spark, folder))


def segment_option_mix(spark: SparkSession, folder: str) -> DataFrame:
    curves = curves_frame(sessions(spark, folder))
    best = optimized_choice(curves)
    counts = best.groupBy("segment", "option").agg(F.count(F.lit(1)).alias("_n"))
    totals = best.groupBy("segment").agg(F.count(F.lit(1)).alias("_t"))
    grid = totals.crossJoin(F.broadcast(menu_frame(spark)))
    out = grid.join(counts, ["segment", "option"], "left")
    return out.select("segment", "option",
                      round_half_up(F.coalesce(F.col("_n"), F.lit(0)) / F.col("_t"), 3).alias("share"))


def segment_price_curves(spark: SparkSession, folder: str) -> DataFrame:
    prices = spark.createDataFrame([(float(p),) for p in PRICE_GRID], "price double")
    rows = parametric_scores(sessions(spark, folder), prices)
    per = rows.groupBy("segment", "price").agg(F.avg("p_convert").alias("mean_p_convert"),
                                               F.avg("expected_margin").alias("mean_expected_margin"))
    best = per.groupBy("segment").agg(
        F.min_by("price", F.struct(-F.col("mean_expected_margin"), F.col("price"))).alias("_best"))
    return per.join(best, "segment").withColumn("is_best", F.col("price") == F.col("_best")).drop("_best")


def observed_price_response(spark: SparkSession, folder: str) -> DataFrame:
    return sessions(spark, folder).groupBy("segment", "shipping_price").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("converted").cast("double")).alias("conversion_rate"))


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return sessions(spark, folder).groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"), F.avg("cart_value").alias("cart_value"),
        F.avg("time_on_checkout").alias("time_on_checkout"), F.avg("shipping_price").alias("shipping_price"),
        F.avg("n_items").alias("n_items"), F.avg(F.col("converted").cast("double")).alias("conversion_rate"))


def sample_per_group(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("segment").orderBy("session_id"))
    return sessions(spark, folder).select("session_id", "segment", rank.alias("rank")).where(F.col("rank") <= n) \
        .withColumn("rank", F.col("rank").cast("int"))
