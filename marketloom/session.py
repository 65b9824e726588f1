"""Session settings and the shared work folder.

Jobs that must store a table (ingested long sales, models, component
snapshots, stream checkpoints) write below the folder named by the
session's ``spark.checkpoint.dir``; that folder is shared by the cluster,
so an executor loss or a rerun finds the same files. Unless the caller names
an output path, each run of a job writes to its own fresh folder, so jobs
running at the same time against the same checkpoint folder never replace
each other's files.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}
PARTITION_BYTES = 256 << 20
BROADCAST_BYTES = 64 << 20


def recommended_conf(input_bytes: int | None = None, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Session settings sized for ``input_bytes`` of table data.

    Scans split files into ``partition_bytes`` pieces; the initial shuffle
    width gives about one such piece per shuffle partition (AQE then merges
    small ones and splits skewed join partitions); only tables below
    ``BROADCAST_BYTES`` are broadcast automatically.
    """
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.files.maxPartitionBytes"] = str(partition_bytes)
    conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(partition_bytes)
    conf["spark.sql.autoBroadcastJoinThreshold"] = str(BROADCAST_BYTES)
    if input_bytes:
        width = -(-int(input_bytes) // partition_bytes)
        conf["spark.sql.shuffle.partitions"] = str(max(200, width))
    return conf


def configure(builder: SparkSession.Builder, input_bytes: int | None = None) -> SparkSession.Builder:
    """Apply ``recommended_conf`` to a session builder."""
    for key, value in recommended_conf(input_bytes).items():
        builder = builder.config(key, value)
    return builder


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, laptops) may use its own scratch folder.
        import tempfile
        path = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="marketloom-ckpt-"))
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below ``<checkpoint dir>/marketloom``."""
    return "/".join([checkpoint_root(spark), "marketloom", *parts])


def run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job (never reused, never cleared)."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Set the checkpoint folder only when the session has none (tests, laptops)."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        os.makedirs(fallback, exist_ok=True)
        spark.sparkContext.setCheckpointDir(fallback)
        current = fallback
    return current
