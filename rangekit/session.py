"""Spark session defaults for rangekit jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

_PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def build_session(master: str | None = None, app_name: str = "rangekit",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are designed for.

    AQE stays on so that shuffle partitions are coalesced and skewed joins are split at run
    time; the UI is off because batch jobs need no web server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    # Python workers import rangekit for the Arrow and pandas stages; on a cluster install the
    # package on the executors or ship it with --py-files.
    worker_path = os.pathsep.join(p for p in [_PACKAGE_ROOT, os.environ.get("PYTHONPATH", "")] if p)
    conf["spark.executorEnv.PYTHONPATH"] = worker_path
    os.environ["PYTHONPATH"] = worker_path
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate results: the one the cluster names, else one in the warehouse."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def saved(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared folder, so that a lost executor costs no earlier step."""
    checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()
