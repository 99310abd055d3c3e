"""Session settings the jobs rely on, and the shared folder they write scratch tables to."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A task sorts wide rows, which take several times their shuffled size in memory; larger partitions would spill.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Jobs of many steps would otherwise keep the shuffle files of all of them on disk.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Hash keys are hex digits, which only a codec with entropy coding makes smaller: to half their size.
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Hash keys are long expressions under many aliases; deriving constraints from them can exhaust the driver's memory.
    "spark.sql.constraintPropagation.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the vault jobs assume (UTC time zone, AQE, micro-second Parquet timestamps)."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "stratavault", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the vault settings; the UI stays off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the cluster's ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage. Where it is unset, local runs get a fresh local folder
    (registered, so that ``DataFrame.checkpoint`` works too) and runs on a cluster fail.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder on storage that all executors share")
        root = tempfile.mkdtemp(prefix="stratavault-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used location under the shared folder for one run of a job."""
    root = work_root(spark)
    path = f"{root}/stratavault/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
