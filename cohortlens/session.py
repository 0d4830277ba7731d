"""Session helpers: building a session, shared storage and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings that suit the cohort workload: adaptive execution re-plans joins and
# partition counts at run time and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cohortlens", conf: dict | None = None) -> SparkSession:
    """Get or create a session with the workload's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``; a folder set with
    ``SparkContext.setCheckpointDir`` is accepted as well.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise ValueError(f"{CHECKPOINT_KEY} is not set; name a folder that every executor can reach")
    return value.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/cohortlens/{purpose}-{uuid.uuid4().hex}"


def output_path(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """The folder for a job's outputs from ``data_dir``: the same for every run, so that a re-run replaces them."""
    return f"{shared_dir(spark)}/cohortlens/{purpose}-{hashlib.md5(data_dir.rstrip('/').encode()).hexdigest()}"


def broadcast_if_small(df: DataFrame, max_rows: int, weight: Column | None = None) -> DataFrame:
    """Hint a broadcast only when the side is proven small by measuring it.

    The side's size is its row count, or the sum of ``weight`` over its rows
    when rows vary in width (for example an array column). The side is
    persisted for the measurement, so the join that follows reads it from the
    cache instead of computing it again (lost cache blocks are recomputed from
    lineage). Beyond ``max_rows`` the cache is dropped and the side is returned
    unhinted, so the planner falls back to a shuffle join.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if weight is None:
        size = kept.count()
    else:
        size = kept.agg(F.coalesce(F.sum(weight), F.lit(0)).alias("size")).first()["size"]
    if size <= max_rows:
        return F.broadcast(kept)
    kept.unpersist()
    return df
