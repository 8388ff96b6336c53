"""Session settings and the shared work folder for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SPLIT_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
#: Stored events take a few bytes a row, so a task that reads 128 MB of them, as Spark has it, unpacks gigabytes.
SPLIT_BYTES = 16 << 20
SHUFFLE_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SHUFFLE_PARTS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Shuffled data is cut into so many parts at least; small parts are then joined up to ``SPLIT_BYTES``.
SHUFFLE_PARTS = 200
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: UTC times, adaptive execution, and tasks that read ``SPLIT_BYTES`` of a table at most."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    _split_at_most(spark, SPLIT_BYTES_KEY)
    return spark


def _split_at_most(spark: SparkSession, key: str) -> None:
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(key)) > SPLIT_BYTES:
        spark.conf.set(key, f"{SPLIT_BYTES}b")


def configure_large_groups(spark: SparkSession) -> SparkSession:
    """Settings for jobs that group whole events by shipment: tasks that take about ``SPLIT_BYTES`` of shuffled data.

    A task keeps all its groups in memory, so with few and large parts it needs more memory the longer the log is.
    """
    configure(spark)
    _split_at_most(spark, SHUFFLE_BYTES_KEY)
    parts = int(spark.conf.get(SHUFFLE_PARTS_KEY, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(SHUFFLE_PARTS_KEY, str(max(parts, SHUFFLE_PARTS)))
    return spark


def configure_streaming(spark: SparkSession) -> SparkSession:
    """Streaming defaults for large state, applied only where the session has not chosen.

    Keyed state (windows, shipments, vehicles) can outgrow executor memory, so new
    queries keep it in RocksDB with changelog checkpointing. A query resumed
    from an existing checkpoint keeps the provider it was started with.
    """
    configure(spark)
    chosen = spark.conf.get(STATE_STORE_KEY, None) or spark.sparkContext.getConf().get(STATE_STORE_KEY, None)
    if not chosen:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Only a local-mode session without one gets a fresh
    folder of its own, since a machine-local folder is useless on a cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"{CHECKPOINT_DIR_KEY} is not set; name a shared folder for checkpoints and job outputs"
            )
        root = tempfile.mkdtemp(prefix="shipflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/shipflow-runs/{name}-{uuid.uuid4().hex[:12]}"
