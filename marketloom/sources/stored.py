"""Checks on tables and models stored in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """Whether a table in ``fmt`` can be read at ``path`` (a file or a folder)."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


def finished(spark: SparkSession, path: str) -> bool:
    """Whether the write of a table to ``path`` was committed.

    A write that stops during its commit can leave part of its files, so files alone
    prove nothing; the success marker is written last.
    """
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def store_rows(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing earlier rows there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_finished(model, path: str) -> None:
    """Save an MLlib model, replacing any earlier one, and mark it complete as the last step."""
    model.write().overwrite().save(path)
    SparkSession.active().range(1).coalesce(1).write.mode("overwrite").parquet(f"{path}/complete")


def model_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``save_finished`` stored a whole model at ``path``."""
    return finished(spark, f"{path}/complete")


def save_models(spark: SparkSession, models: dict[str, PipelineModel], path: str) -> None:
    """Store models that belong together, so that readers see all of one fit or all of another.

    Each call writes to a folder of its own; ``current``, written last, names the one to load.
    """
    version = uuid.uuid4().hex
    for name, model in models.items():
        model.save(f"{path}/{version}/{name}")
    spark.createDataFrame([(version, name) for name in models], "version string, name string").coalesce(1).write.mode(
        "overwrite").parquet(f"{path}/current")


def load_models(spark: SparkSession, path: str) -> dict[str, PipelineModel]:
    """The models last stored by ``save_models``, by name."""
    return {row["name"]: PipelineModel.load(f"{path}/{row['version']}/{row['name']}")
            for row in spark.read.parquet(f"{path}/current").collect()}


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the table published at ``path`` by ``df`` and read it back.

    As with models, each call writes a version of its own and ``current``, written last, names the one to
    read. Readers see one run's whole table, also while the next run writes or after it fails, and runs at
    the same time do not disturb each other. Earlier versions stay until the owner of ``path`` removes them.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{path}/{version}")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("overwrite").parquet(f"{path}/current")
    return spark.read.parquet(f"{path}/{version}")


def published(spark: SparkSession, path: str) -> DataFrame:
    """The table last published at ``path``."""
    return spark.read.parquet(f"{path}/{spark.read.parquet(f'{path}/current').first()['version']}")
