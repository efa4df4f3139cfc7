"""Session setup and the shared scratch folder.

All jobs compute times in UTC: message keys, window bounds and gateway
timestamps are defined in UTC, so the session time zone is pinned to UTC.

Streaming jobs need folders for their output and checkpoints. On a cluster
those must live on shared storage, so they are placed under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Streaming state on local disk through RocksDB, for jobs whose state (many
# distinct keys per window, or complete mode) does not fit in executor memory.
# It must be chosen before a query's first start; the checkpoint keeps it.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "rillet",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None,
                  rocksdb_state: bool = False) -> SparkSession:
    """Create or get a session with UTC time and adaptive execution on.

    ``shuffle_partitions`` also fixes the number of state partitions of a
    streaming query at its first start.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if rocksdb_state:
        settings.update(ROCKSDB_STATE)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which every job's time rules assume."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and streaming checkpoints.

    It is the session's checkpoint directory. A local session without one gets
    a fresh temporary folder; any other session must be given
    ``spark.checkpoint.dir``, because a machine-local folder would not be
    visible to executors or survive the loss of a node.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: streaming output and "
            "checkpoints cannot live on one machine's local disk")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rillet-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the scratch root for one run of a job."""
    root = scratch_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
