"""Session settings and the shared working folder.

Every job that writes (published tables, models, checkpoints, staged
uploads) writes under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage (HDFS, S3,
ABFS, ...) on a cluster so that a lost executor or a restarted driver
finds the same files. Only a local-mode session without that setting gets
a private scratch folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry; tests use them too.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Additional settings for a large cluster reading tens of terabytes. Shuffle
# partitions start high and adaptive execution coalesces them to about the
# advisory size; skewed partitions above the thresholds are split; file
# splits stay large enough to keep task counts manageable; streaming state
# lives in RocksDB on local disk with changelog checkpoints to shared storage.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "reelstats", cluster: bool = False) -> SparkSession:
    """A session with the recommended settings.

    With ``cluster`` the large-cluster settings are applied too (and
    ``shuffle_partitions`` is ignored); ``master`` is then usually left to
    the submitting environment.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if cluster:
        settings.update(CLUSTER_CONF)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this application's outputs.

    This is the value of ``spark.checkpoint.dir``. The SparkContext's
    checkpoint directory is pointed at it too, so ``DataFrame.checkpoint``
    lands there. When the setting is absent, a local-mode session gets a
    fresh private folder (as in tests); a cluster session without it is an
    error, since a machine-local folder would not survive the loss of an
    executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or \
        spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "before running jobs that write")
        app = sc.applicationId
        if app not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="reelstats-")
        configured = _LOCAL_FALLBACK[app]
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def subdir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder (not created; writers create it)."""
    return "/".join([shared_dir(spark), *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the shared folder for one run's scratch data."""
    return subdir(spark, *parts, uuid.uuid4().hex)


def table_path(root: str, name: str) -> str:
    """Path of a catalogue table stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")
