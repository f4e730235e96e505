"""Session set-up and the shared folder that jobs write intermediate tables to.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can reach;
jobs cut long lineages and keep streaming progress there. Only when it is unset
(a local run or a test) is a fresh local folder created for it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "deskmetrics", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development, tests and the command line."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only if none is set."""
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(
        _CHECKPOINT_KEY, None
    )
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="deskmetrics-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str) -> str:
    """A folder for one job's outputs under the shared folder."""
    return os.path.join(shared_dir(spark), "deskmetrics", job)


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job under the shared folder."""
    return os.path.join(job_dir(spark, job), f"run-{uuid.uuid4().hex[:12]}")
