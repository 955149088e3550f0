"""Spark session settings and the shared folder the jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: UTC for zone-less timestamps, adaptive
# execution to coalesce small shuffles and to split skewed join partitions.
# Broadcasts chosen from size estimates are off: the jobs broadcast only sides
# whose row count they have checked, and adaptive execution may still turn a
# join into a broadcast when a shuffle it has measured is small.
RECOMMENDED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app: str = "skymart", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


class MissingCheckpointDir(RuntimeError):
    """The session names no shared folder for stored tables."""


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise MissingCheckpointDir("set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/skymart/{job}-{uuid.uuid4().hex[:12]}"
