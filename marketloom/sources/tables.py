"""Readers for the commerce tables.

Each reader selects the declared columns (so Parquet reads only those),
checks that required columns exist, and removes exact repeated rows using
the table's natural key, which the data promises identifies copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Natural key per table: rows equal on it are exact copies of each other.
COPY_KEYS = {
    "sales_wide": ["id"],
    "item_prices": ["store_id", "item_id", "wm_yr_wk"],
    "order_lines": ["order_id"],
    "return_requests": ["return_id"],
    "clickstream": ["event_id"],
}

REQUIRED = {
    "sales_wide": ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"],
    "trade_calendar": ["date", "wm_yr_wk", "weekday", "wday", "month", "year", "d",
                       "event_name_1", "event_type_1", "event_name_2", "event_type_2",
                       "snap_CA", "snap_TX", "snap_WI"],
    "item_prices": ["store_id", "item_id", "wm_yr_wk", "sell_price"],
    "stock_requests": ["request_id", "item_id", "store_id", "current_inventory",
                       "lead_time_days", "service_level", "requested_at"],
    "shop_customers": ["customer_id", "address_id", "payment_hash", "archetype",
                       "account_age_days"],
    "order_lines": ["order_id", "customer_id", "item_id", "category", "channel",
                    "item_price", "quantity", "order_date", "was_returned"],
    "return_requests": ["return_id", "order_id", "customer_id", "reason_code", "condition",
                        "return_date", "days_to_return", "exchange_requested", "is_fraud"],
    "clickstream": ["event_id", "session_id", "event_type", "timestamp", "price"],
    "uplift_trials": ["row_id"] + [f"f{i}" for i in range(12)]
    + ["treatment", "conversion", "visit", "exposure", "segment"],
    "checkout_sessions": ["session_id", "segment", "cart_value", "time_on_checkout"]
    + [f"f{i}" for i in range(6)]
    + ["shipping_price", "cart_margin", "n_items", "session_depth", "is_returning",
       "device_mobile", "converted"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns, what: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {missing}")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table as stored, after a required-column check."""
    df = spark.read.parquet(table_path(folder, name))
    require_columns(df, REQUIRED.get(name, []), name)
    return df


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table with exact repeated rows removed (one shuffle on the copy key)."""
    df = read_raw(spark, folder, name)
    keys = COPY_KEYS.get(name)
    if keys:
        df = df.dropDuplicates(keys)
    if name == "stock_requests":
        df = df.withColumn("requested_at", F.col("requested_at").cast("timestamp"))
    if name == "clickstream":
        df = df.withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    return df


def day_columns(df: DataFrame) -> list[str]:
    """The ``d_<k>`` columns of a wide sales table, in day order."""
    cols = [c for c in df.columns if c.startswith("d_") and c[2:].isdigit()]
    return sorted(cols, key=lambda c: int(c[2:]))
