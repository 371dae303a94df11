"""Spark session settings for running the reports, and the shared scratch location.

Jobs write intermediate and result tables under the folder the cluster names in
``spark.checkpoint.dir``, which is shared by all executors; a machine-local temporary
folder would not survive the loss of an executor.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings the reports rely on: adaptive execution for skewed joins and shuffle
# partition coalescing, UTC as session zone, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shoplens", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set in ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path


def job_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """The stable output folder of a job over one input folder, under the shared folder.

    The same job over the same input always maps to the same folder, so a later
    run continues from there.
    """
    digest = hashlib.sha1(os.path.normpath(data_dir).encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "shoplens", job, digest)
