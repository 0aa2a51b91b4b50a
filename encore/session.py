"""Spark session helpers.

Everything that writes intermediate data (checkpoints, streaming state,
staging tables) keeps it under the session's checkpoint directory
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).  On a
cluster that is a shared, fault-tolerant folder, so lost executors never take
intermediate results with them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session settings every job relies on.  Calendar parts are computed with
#: UTC-independent arithmetic, but timestamps are rendered in UTC too.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "encore", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Raises when none is configured: writing intermediate data to a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint directory for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint directory.

    Used where a plan must see exactly the same rows twice (for example
    partition-local row numbers) or where iterative plans would otherwise
    grow without bound.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
