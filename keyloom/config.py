"""Where jobs keep intermediate files: the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder named by ``spark.checkpoint.dir``."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return d.rstrip("/")


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run of one job, under the shared folder."""
    return f"{shared_dir(spark)}/keyloom-{purpose}-{uuid.uuid4().hex[:12]}"
