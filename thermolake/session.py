"""Session settings and the shared work folder.

Jobs that write intermediate tables (landing zones, clean zones, snapshots)
put them under the cluster's shared checkpoint folder, which the session names
in ``spark.checkpoint.dir``; machine-local temporary folders are never used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    If it is unset, a folder on the cluster's default file system is used.
    """
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not path:
        store = context._jvm.org.apache.hadoop.fs.FileSystem.get(context._jsc.hadoopConfiguration()).getUri().toString()
        path = f"{store.rstrip('/')}/tmp/checkpoints"
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/thermolake/{label}-{uuid.uuid4().hex[:12]}"


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are written for: adaptive execution, skew handling, UTC wall time."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",  # rows may hold long texts
    }


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings to a running session."""
    for key, value in recommended_conf().items():
        spark.conf.set(key, value)
    return spark
