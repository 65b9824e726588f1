"""Loading of delimited text and of returns data that does not fit together; all rows are made up."""

import gzip

import pytest
from pyspark.errors import AnalysisException

from marketloom.plans import demand, uplift


@pytest.fixture
def sales_files(tmp_path):
    (tmp_path / "sales_wide.csv").write_text(
        'd_10,store_id,id,item_id,dept_id,cat_id,state_id,d_2\n'
        '5,S1,a,007," x,\\ ""y""",c,CA,\n5,S1,a,007," x,\\ ""y""",c,CA,\n1,S2,b,2023-01-01,"",c,TX,0\n')
    (tmp_path / "trade_calendar.csv").write_text(
        "date,wm_yr_wk,weekday,wday,month,year,d,event_name_1,event_type_1,event_name_2,event_type_2,snap_CA,snap_TX,snap_WI\n"
        "2023-01-02,1,Monday,3,1,2023,d_2,,,,,0,1,0\n2023-01-10,2,Tuesday,4,1,2023,d_10,Fair,Cultural,,,1,0,0\n")
    (tmp_path / "item_prices.csv").write_text("store_id,item_id,wm_yr_wk,sell_price\nS1,007,2,1.25\nS1,007,2,1.25\n")
    return tmp_path


def test_sales_files_follow_their_header(spark, sales_files):
    out = str(sales_files / "long")
    rows = {(r["id"], r["d"]): r for r in demand.ingest_sales_files(spark, str(sales_files), out_path=out).collect()}
    assert set(rows) == {("a", "d_2"), ("a", "d_10"), ("b", "d_2"), ("b", "d_10")}
    a = rows["a", "d_10"]
    assert (a["item_id"], a["dept_id"], a["sales"], a["sell_price"], a["event_name_1"]) == ("007", ' x,\\ "y"', 5, 1.25, "Fair")
    assert rows["a", "d_2"]["sales"] is None and rows["b", "d_2"]["sales"] == 0 and rows["b", "d_2"]["dept_id"] is None
    one = demand.ingest_sales_files(spark, str(sales_files), store_id="S2", out_path=out)
    assert {r["id"] for r in one.collect()} == {"b"} and one.count() == 2


def test_missing_sales_file_fails(spark, sales_files):
    with pytest.raises(AnalysisException):
        demand.ingest_sales_files(spark, str(sales_files / "nowhere"))


def test_experiment_rows_get_lasting_keys(spark, tmp_path):
    names = uplift.FEATURES[::-1] + ["treatment", "conversion", "visit", "exposure"]
    line = ",".join(["0.1"] * 11 + ["-2.5e-3", "1", "0", "1", "0"])
    with gzip.open(tmp_path / "trial.csv.gz", "wt") as file:
        file.write("\n".join([",".join(names)] + [line] * 50) + "\n")
    rows = uplift.ingest_experiment_file(spark, str(tmp_path / "trial.csv.gz"), str(tmp_path / "stored"))
    first = rows.collect()
    assert len({row["row_key"] for row in first}) == 50 and first[0]["f0"] == -0.0025 and first[0]["treatment"] == 1
    assert sorted(first) == sorted(spark.read.parquet(str(tmp_path / "stored")).collect())
    with pytest.raises(AnalysisException):
        uplift.ingest_experiment_file(spark, str(tmp_path / "absent.csv.gz"))
