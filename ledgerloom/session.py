"""Session settings and shared storage locations.

The library never starts or stops a session itself except through
:func:`local_session`, which is meant for tests and single-machine runs.
Stored tables and checkpoints live under the shared folder the cluster names
in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time for the timestamp columns,
# adaptive execution for partition sizing and skewed joins.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "ledgerloom") -> SparkSession:
    """A local session with the library's settings, for tests and small runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def apply_recommended_conf(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs assume to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings of an already started session cannot change.
            pass


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder, choosing a scratch one only in local mode.

    On a cluster the folder must be set by whoever runs the job; a folder on
    one machine's disk would be invisible to the executors.
    """
    value = checkpoint_dir(spark)
    if value:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(value)
        return value
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    value = tempfile.mkdtemp(prefix="ledgerloom-")
    spark.conf.set("spark.checkpoint.dir", value)
    spark.sparkContext.setCheckpointDir(value)
    return value


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared folder, unique to this call."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "ledgerloom", f"{name}-{uuid.uuid4().hex[:12]}")
