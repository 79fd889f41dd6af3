"""Session helpers: recommended settings and the shared work folder.

Jobs that cut lineage or keep state write to the folder the cluster names in
``spark.checkpoint.dir``. That folder must be on shared storage (HDFS, object
store) so the work survives the loss of any executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints of passed steps go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "linkmass",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session with the settings the jobs are tuned for.

    Adaptive execution is on so that shuffle partitions are coalesced and a
    skewed join partition (a hub source) is split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, the place for lineage cuts and state.

    When the session has none and runs on a local master, a new folder under
    the system temporary directory is registered; on a cluster a missing
    setting is an error, because a machine-local folder would not survive the
    loss of the machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder"
        )
    folder = tempfile.mkdtemp(prefix="linkmass-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder path below the shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/linkmass/{label}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range buckets."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return int(os.cpu_count() or 8)
