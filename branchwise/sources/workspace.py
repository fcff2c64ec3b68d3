"""Shared working folders for jobs that write state: stores, checkpoints and exports.

Jobs write below the folder the cluster names in ``spark.checkpoint.dir``, which must be shared by all
executors. Each run takes a fresh subfolder, so reruns never touch each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run of a job."""
    return f"{shared_root(spark)}/branchwise/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared folder named by the session."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/branchwise/rdd-checkpoints")
