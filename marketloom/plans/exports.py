"""Export of model metric tables and their reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketloom.plans import forecast
from marketloom.sources.metrics import metric_rows, read_metrics, write_metrics

FORECAST_METRICS = ("wmape", "mase", "rmsse")


def metrics_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the forecast leaderboard as (model, metric, value) text rows and reload the folder."""
    from marketloom.session import run_path
    out_dir = out_dir or run_path(spark, "metrics")
    board = forecast.forecast_leaderboard(spark, folder)
    write_metrics(metric_rows(board, FORECAST_METRICS), f"{out_dir}/forecast_leaderboard")
    return read_metrics(spark, out_dir)
