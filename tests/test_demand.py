import pytest

from marketloom.plans import demand, demand_sql
from tests.compare import assert_same, duck

CASES = [
    (demand.sales_by_date, demand_sql.SALES_BY_DATE_SQL),
    (demand.series_pivot, demand_sql.SERIES_PIVOT_SQL),
    (demand.active_items, demand_sql.ACTIVE_ITEMS_SQL),
    (demand.split_by_days, demand_sql.SPLIT_BY_DAYS_SQL),
    (demand.history_tail, demand_sql.HISTORY_TAIL_SQL),
    (demand.future_frame, demand_sql.FUTURE_FRAME_SQL),
    (demand.resolve_series, demand_sql.RESOLVE_SERIES_SQL),
    (demand.policies_by_category, demand_sql.POLICIES_BY_CATEGORY_SQL),
    (demand.zero_rate, demand_sql.ZERO_RATE_SQL),
    (demand.dataset_summary, demand_sql.DATASET_SUMMARY_SQL),
    (demand.weekday_profile, demand_sql.WEEKDAY_PROFILE_SQL),
    (demand.autocorrelation, demand_sql.AUTOCORRELATION_SQL),
    (demand.centered_trend, demand_sql.CENTERED_TREND_SQL),
    (demand.notable_series, demand_sql.NOTABLE_SERIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_demand_matches_reference(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_ingest_writes_partitioned_and_reruns(spark, odd_dir, tmp_path):
    out = str(tmp_path / "long")
    first = demand.ingest_store_sales(spark, odd_dir, out_path=out)
    n = first.count()
    again = demand.ingest_store_sales(spark, odd_dir, out_path=out)
    assert again.count() == n
    assert_same(again, duck(odd_dir), demand_sql.INGEST_STORE_SALES_SQL)


def test_missing_id_column_fails(spark, tmp_path, odd_dir):
    bad = spark.read.parquet(f"{odd_dir}/sales_wide.parquet").drop("store_id")
    bad.write.parquet(str(tmp_path / "sales_wide.parquet"))
    with pytest.raises(ValueError):
        demand.long_sales(spark, str(tmp_path))


def test_partitions_follow_the_number_of_series(spark, small_dir, monkeypatch):
    monkeypatch.setattr(demand, "SERIES_PER_PART", 1)
    n = demand.wide_series(spark, small_dir).count()
    assert demand.long_sales(spark, small_dir).rdd.getNumPartitions() >= n
