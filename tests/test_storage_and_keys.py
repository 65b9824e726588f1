"""Latest row per key, stored-table reads and the metric file round trip."""

import datetime as dt


def test_session_settings_scale_with_input():
    from marketloom.session import PARTITION_BYTES, recommended_conf
    small, large = recommended_conf(10 ** 9), recommended_conf(100 * 2 ** 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert large["spark.sql.shuffle.partitions"] == str(100 * 2 ** 40 // PARTITION_BYTES)
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert "spark.sql.shuffle.partitions" not in recommended_conf()


def test_metrics_export_matches_reference(spark, odd_dir):
    from marketloom.plans import exports, exports_sql
    from tests.compare import assert_same, duck
    assert_same(exports.metrics_export(spark, odd_dir), duck(odd_dir), exports_sql.METRICS_EXPORT_SQL, tol=1e-7)


def test_rerun_drops_stores_that_left_the_input(spark, small_dir, tmp_path):
    from marketloom.plans import demand
    long = demand.long_sales_enriched(spark, small_dir).select(*demand.INGEST_COLUMNS)
    path = str(tmp_path / "long")
    demand.write_long_sales(long, path)
    one = long.select("store_id").first()[0]
    demand.write_long_sales(long.where(long.store_id == one), path)
    assert [row[0] for row in spark.read.parquet(path).select("store_id").distinct().collect()] == [one]


def test_part_written_table_and_model_count_as_unfinished(spark, tmp_path):
    from pyspark.ml.feature import VectorAssembler
    from marketloom.sources.stored import finished, model_exists, save_finished
    table, model = tmp_path / "table", tmp_path / "model"
    spark.range(100).repartition(4).write.parquet(str(table))
    assert finished(spark, str(table))
    (table / "_SUCCESS").unlink()
    assert not finished(spark, str(table))
    stage = VectorAssembler(inputCols=["id"], outputCol="x")
    stage.write().overwrite().save(str(model))
    assert not model_exists(spark, str(model))
    save_finished(stage, str(model))
    assert model_exists(spark, str(model)) and VectorAssembler.load(str(model)).getOutputCol() == "x"
