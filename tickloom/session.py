"""Session helpers: a tuned local session and a shared working folder.

Jobs that write intermediate tables (feature tables, extracted archives,
stream sinks and checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so a lost
executor never takes written intermediates with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (seen trades, open bars) lives in RocksDB on local disk
    # and in the checkpoint, not on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each batch uploads only its changes; full snapshots are made in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "tickloom",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster, pass ``master=None`` and let ``spark-submit`` decide; the
    shuffle partition count should then be sized to the input
    (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, if one is configured."""
    sc = spark.sparkContext
    found = sc._jsc.sc().getCheckpointDir()
    if found.isDefined():
        return found.get()
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    return conf or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, creating a private one only when unset.

    A cluster names its shared folder in ``spark.checkpoint.dir``; that value
    is always used as is. Only a local session with nothing configured (a
    laptop or a test) gets a fresh folder of its own; a cluster session
    without one is an error, since a machine-local folder would not survive
    the loss of that machine.
    """
    root = checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors; "
                "jobs store intermediates and stream state there")
        root = tempfile.mkdtemp(prefix="tickloom-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        root = checkpoint_root(spark) or root
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/tickloom-work/{name}-{uuid.uuid4().hex[:12]}"


__all__ = [
    "SESSION_DEFAULTS", "build_session", "checkpoint_root", "ensure_checkpoint_dir",
    "work_dir",
]
