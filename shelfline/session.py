"""Session settings and the shared working folder for written tables.

Load jobs write their tables (raw, cleaned, checkpoint log, run log) under a root folder. On a
cluster that root must be shared storage; by default it is a fresh sub-folder of the folder the
cluster names in ``spark.checkpoint.dir``, which also receives ``DataFrame.checkpoint()`` data.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the library relies on: UTC day boundaries, adaptive execution (runtime
# broadcast of measured-small join sides, partition coalescing, skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


# Settings for large inputs on a cluster: read splits and shuffle partitions of a few hundred MB,
# adaptive coalescing and skew splitting, a broadcast threshold that lets the one-row-per-
# delivery side of the feed join be broadcast when its measured size allows, and streaming state on disk.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shuffle_partitions_for(input_bytes: int, cores: int, target_bytes: int = 256 * 1024 * 1024) -> int:
    """Initial shuffle partitions for an input of ``input_bytes``: about ``target_bytes`` each,
    and at least two per core; adaptive execution coalesces the ones that turn out small."""
    return max(2 * cores, -(-input_bytes // target_bytes))


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the library's recommended settings, for scripts and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName("shelfline")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from the session (``spark.checkpoint.dir`` or a directory already set on the
    context). When neither is set and Spark runs in local mode, a fresh local folder is made and
    set; on a cluster an unset folder is an error, because a machine-local folder would not
    survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running load jobs")
        configured = tempfile.mkdtemp(prefix="shelfline-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _local_path(path: str) -> str:
    """A plain path for the local file system ('file:/x' becomes '/x'); other URIs unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def fresh_workspace(spark: SparkSession, label: str) -> str:
    """A new, empty folder under the shared checkpoint folder for one job's tables."""
    root = _local_path(checkpoint_root(spark))
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
