import pytest
from pyspark.sql import functions as F


def test_prefix_is_exact_across_buckets(spark):
    from marketloom.operators.prefix import ordered_prefix
    rows = [(i, float(i % 37), 1.0) for i in range(5000)]
    df = spark.createDataFrame(rows, "k long, s double, v double").repartition(7)
    got = ordered_prefix(df, [("s", False), ("k", True)], {"cum": F.col("v")}, rows_per_bucket=300)
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    want = {r[0]: i + 1 for i, r in enumerate(ordered)}
    for r in got.collect():
        assert r["rank"] == want[r.k] and r.cum == float(want[r.k])
