"""Per-session clickstream features: one grouped aggregate, no pivot or join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketloom.sources import tables

KNOWN_EVENTS = ("page_view", "add_to_cart", "remove_from_cart", "size_change", "checkout_start", "purchase")


def _count(kind: str) -> Column:
    return F.count_if(F.col("event_type") == kind).cast("long")


def session_aggregates() -> list[Column]:
    """Aggregate columns of the session feature row (used by batch and stream jobs)."""
    return [
        _count("page_view").alias("n_page_views"),
        _count("add_to_cart").alias("n_add_to_cart"),
        _count("remove_from_cart").alias("n_remove_from_cart"),
        _count("size_change").alias("n_size_changes"),
        F.max(F.when(F.col("event_type") == "checkout_start", 1).otherwise(0)).alias("has_checkout_start"),
        _count("purchase").alias("converted"),
        F.max(F.when(F.col("event_type") == "purchase", 1).otherwise(0)).alias("has_purchase"),
        F.greatest(_count("add_to_cart") - _count("remove_from_cart"), F.lit(0)).cast("long").alias("cart_size"),
        ((F.unix_micros(F.max("timestamp")) - F.unix_micros(F.min("timestamp"))) / 1e6).alias(
            "session_duration_seconds"),
        F.max("price").alias("price_max"),
        F.avg("price").alias("price_mean"),
        F.count_if(F.col("event_type").isin(*KNOWN_EVENTS)).alias("_known"),
    ]


FEATURE_COLUMNS = ["n_page_views", "n_add_to_cart", "n_remove_from_cart", "n_size_changes", "has_checkout_start",
                   "converted", "has_purchase", "cart_size", "session_duration_seconds", "price_max", "price_mean"]


def features_frame(events: DataFrame) -> DataFrame:
    agg = events.groupBy("session_id").agg(*session_aggregates())
    return agg.where(F.col("_known") > 0).select("session_id", *FEATURE_COLUMNS)


def session_features(spark: SparkSession, folder: str) -> DataFrame:
    return features_frame(tables.read(spark, folder, "clickstream"))
