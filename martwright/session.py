"""Session settings the jobs expect, and where they keep durable scratch data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the reports are tuned for.  Adaptive execution re-plans joins at run
# time (a side that turns out small is broadcast, a skewed partition is split)
# and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streams keep their progress and incremental jobs their state below it, so
    that a lost executor or a restarted application finds them again.  It is
    never invented here: a cluster must name shared storage.
    """
    context = spark.sparkContext
    value = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not value and context.master.startswith("local"):
        # A single-machine session (tests, a laptop) has no shared storage to
        # name; its own temporary folder is shared by all of its executors.
        context.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
        value = context.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS folder) before running this job"
        )
    return value.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint directory for one run."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
