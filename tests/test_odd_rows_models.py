"""Model and stream jobs over tables with nulls, repeated rows and repeated keys."""

from pyspark.sql import functions as F

from marketloom.plans import models
from marketloom.session import run_path
from marketloom.sources import tables


def _unique(df, keys):
    return df.groupBy(*keys).count().where(F.col("count") > 1).count() == 0


def test_fraud_flags_once_per_distinct_return(spark, odd_dir):
    out = models.fraud_flags(spark, odd_dir, model_path=run_path(spark, "odd-fraud-model"),
                             out_path=run_path(spark, "odd-fraud-flags"))
    rets = tables.read_raw(spark, odd_dir, "return_requests")
    assert out.count() == rets.select("return_id").distinct().count()
    assert _unique(out, ["return_id"])
    assert out.where(F.col("reason_1").isNull() | F.col("reason_2").isNull()).count() == 0


def test_point_in_time_scores_once_per_distinct_order(spark, odd_dir):
    out = models.return_likelihood_point_in_time(spark, odd_dir, model_path=run_path(spark, "odd-pit-model"),
                                                 out_path=run_path(spark, "odd-pit-scores"))
    orders = tables.read_raw(spark, odd_dir, "order_lines")
    assert out.count() == orders.select("order_id").distinct().count()
    assert _unique(out, ["order_id"])
    assert out.where(F.col("return_probability").isNull() | (F.col("return_probability") < 0)
                     | (F.col("return_probability") > 1)).count() == 0
    assert out.where(~F.col("risk_tier").isin("low", "medium", "high")).count() == 0
