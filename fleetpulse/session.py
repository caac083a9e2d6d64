"""Session settings the jobs rely on, and where jobs keep the tables they write."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC reporting, adaptive execution (runtime
# coalescing of small shuffle partitions, skew-join splitting, broadcast
# conversion once real sizes are known) and Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "fleetpulse", **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` (keys with dots given as a dict splat)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that need a written table or a stream checkpoint keep them below this
    folder, which every executor can reach; a machine-local temporary folder
    would not survive the loss of an executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
    return d


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the shared folder, unique to one run of a job."""
    return os.path.join(shared_dir(spark), "fleetpulse", f"{label}-{uuid.uuid4().hex[:12]}")
