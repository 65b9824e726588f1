"""Shipping offers and policy comparison by the stored conversion model instead of the segment formula.

The model is loaded, or fitted and stored when the given folder has none yet. It is scored at every price of
the menu, so neither the price a session was shown nor its segment or outcome influences its offer.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.plans import classify, models, pricing
from marketloom.session import run_path
from marketloom.sources.metrics import metric_rows, write_metrics
from marketloom.sources.stored import model_exists

OFFER_COLUMNS = ["session_id", "option", "price", "p_convert", "expected_margin", "gain_vs_flat"]
MARGINS = {"Free Shipping": "margin_free", "Standard": "margin_standard", "Expedited": "margin_expedited", "Express": "margin_express"}


def stored_conversion(spark: SparkSession, folder: str, path: str) -> list[PipelineModel]:
    """The conversion model's folds at ``path``, fitted on the checkouts of ``folder`` if they are not all there."""
    folds = [f"{path}/fold_{k}" for k in range(models.FOLDS)]
    if not all(model_exists(spark, fold) for fold in folds):
        for model, fold in zip(models.train_conversion(models.conversion_rows(spark, folder).persist()), folds):
            models.save_model(model, fold)
    return [PipelineModel.load(fold) for fold in folds]


def learned_curves(fitted: list[PipelineModel], rows: DataFrame) -> DataFrame:
    """Conversion probability and expected margin of every row at every price of the menu."""
    menu = pricing.menu_frame(rows.sparkSession)
    at_menu = rows.crossJoin(F.broadcast(menu)).withColumn("x_shipping_price", F.col("price"))
    scored = models.score_conversion(fitted, at_menu)
    return scored.withColumn("expected_margin", pricing.expected_margin(F.col("p_convert"), F.col("cart_value"), F.col("price"))).select(
        *rows.columns, "position", "option", "price", "p_convert", "expected_margin")


def offers_frame(fitted: list[PipelineModel], sessions: DataFrame) -> DataFrame:
    """One offer per session: the option with the highest margin in cents, ties by menu order, beside all four margins."""
    curves = learned_curves(fitted, models.conversion_inputs(sessions).drop("label"))
    return pricing.recommend_frame(curves, margins=MARGINS)


def learned_shipping_offers(spark: SparkSession, folder: str, model_path: str | None = None, out_path: str | None = None) -> DataFrame:
    """Best shipping option of every checkout by the stored conversion model, written and read back."""
    fitted = stored_conversion(spark, folder, model_path or run_path(spark, "model-conversion_model"))
    path = out_path or run_path(spark, "learned_shipping_offers")
    offers_frame(fitted, pricing.sessions(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def learned_pricing_comparison(spark: SparkSession, folder: str, model_path: str | None = None,
                               metrics_path: str | None = None) -> DataFrame:
    """Mean margin and conversion of four shipping policies over the held-out checkouts.

    Also writes the model's average precision, the held-out conversion rate, and the optimized policy's margin
    gain over the flat rate in percent as a metrics table.
    """
    fitted = stored_conversion(spark, folder, model_path or run_path(spark, "model-conversion_model"))
    held_out = models.conversion_rows(spark, folder).where(F.col("part") == "test").drop("part", "fold").persist()
    compared = pricing.comparison_frame(learned_curves(fitted, held_out)).persist()
    scored = models.score_conversion(fitted, held_out).select("label", F.col("p_convert").alias("score"))
    metrics = classify.ranking_frame(scored).select("average_precision").crossJoin(
        held_out.agg(F.avg("label").alias("conversion_rate"))).crossJoin(
        pricing.lift_frame(compared).select("margin_gain_pct")).withColumn("model", F.lit("conversion"))
    write_metrics(metric_rows(metrics, ["average_precision", "conversion_rate", "margin_gain_pct"]),
                  metrics_path or run_path(spark, "learned_pricing_metrics"))
    return compared
