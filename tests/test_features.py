import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketloom.plans import demand, features, features_sql
from tests.compare import assert_same, duck

CASES = [
    (features.calendar_features, features_sql.CALENDAR_FEATURES_SQL),
    (features.fourier_features, features_sql.FOURIER_FEATURES_SQL),
    (features.lag_features, features_sql.LAG_FEATURES_SQL),
    (features.rolling_features, features_sql.ROLLING_FEATURES_SQL),
    (features.rolling_aggregates, features_sql.ROLLING_AGGREGATES_SQL),
    (features.rolling_shifted, features_sql.ROLLING_SHIFTED_SQL),
    (features.price_features, features_sql.PRICE_FEATURES_SQL),
    (features.event_flags, features_sql.EVENT_FLAGS_SQL),
    (features.category_codes, features_sql.CATEGORY_CODES_SQL),
    (features.forecast_matrix, features_sql.FORECAST_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_features_match_reference(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql, tol=1e-7)


def _series(spark, values, start=dt.date(2023, 1, 1)):
    rows = [("A", "I", "S", "A", start + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id string, item_id string, store_id string, state_id string, "
                                       "date date, sales int")


def test_weekend_flags(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 6) + dt.timedelta(days=i),) for i in range(4)], "date date")
    got = [r.is_weekend for r in features.add_calendar(df).orderBy("date").collect()]
    assert got == [0, 1, 1, 0]


def test_rolling_mean_excludes_current_row(spark):
    df = _series(spark, [10, 20, 30, 40, 50])
    got = features.add_rolling(df, windows=(2,)).orderBy("date").collect()
    assert got[2]["sales_roll_2_mean"] == 15.0
    assert got[0]["sales_roll_2_mean"] is None


def test_shifted_window_bounds(spark):
    df = _series(spark, list(range(30)))
    got = features.add_rolling_shifted(df, windows=(7,)).orderBy("date").collect()
    assert got[20]["sales_rmean_7"] == sum(range(7, 14)) / 7


def test_discount_flag(spark):
    df = _series(spark, [1, 1, 1, 1, 1]).withColumn(
        "sell_price", F.element_at(F.array(*[F.lit(x) for x in [10.0, 10.0, 10.0, 10.0, 8.0]]),
                                   F.datediff("date", F.lit(dt.date(2023, 1, 1))) + 1))
    got = features.add_price(df, ref_window=4).orderBy("date").collect()
    assert got[-1]["is_price_discount"] == 1


def test_lags_do_not_cross_series(spark):
    a = _series(spark, [10, 20, 30])
    b = _series(spark, [100, 200, 300]).withColumn("id", F.lit("B")).withColumn("item_id", F.lit("J"))
    got = features.add_lags(a.unionByName(b), lags=(1,)).where("id = 'B'").orderBy("date").collect()
    assert got[0]["sales_lag_1"] is None and got[1]["sales_lag_1"] == 100


def test_small_code_tables_do_not_move_the_sales(spark, small_dir):
    long = demand.long_sales(spark, small_dir)
    coded = features.apply_codes(long, features.stored_codes(spark, small_dir))
    assert "SortMergeJoin" not in coded._jdf.queryExecution().executedPlan().toString()


def test_features_from_a_date_on_equal_those_of_the_whole_history(spark):
    long = _series(spark, [(i * i) % 23 if i % 11 else None for i in range(450)]).where(F.dayofmonth("date") != 9)
    first = dt.date(2024, 3, 10)
    got = features.sales_features(long, first).orderBy("date").collect()
    assert len(got) == 16
    assert got == features.sales_features(long).where(F.col("date") >= F.lit(first)).orderBy("date").collect()


def test_a_code_column_without_values_keeps_all_rows(spark):
    long = _series(spark, [1, 2, 3]).withColumn("state_id", F.lit(None).cast("string"))
    coded = features.apply_codes(long, features.code_table(long), ("item_id", "state_id"))
    assert [(row["item_id_code"], row["state_id_code"]) for row in coded.collect()] == [(0, 0)] * 3
