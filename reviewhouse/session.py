"""Spark session and storage locations.

Jobs never choose a machine-local folder on their own: stored tables and
lineage cuts go to the shared folder the cluster names in ``spark.checkpoint.dir``
(or to ``spark.reviewhouse.warehouse`` when a deployment sets it). Only a local
session with neither setting gets a fresh scratch folder, as in tests.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.reviewhouse.warehouse"
SNAPSHOT_CONF = "spark.reviewhouse.asOf"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


# Settings for a large cluster: shuffles start wide and adaptive execution
# coalesces them to ~256 MB partitions; scans split files at 256 MB; skewed join
# partitions above 512 MB are split; streaming state lives in RocksDB.
CLUSTER_SETTINGS = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def create_session(
    app_name: str = "reviewhouse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
    cluster: bool = False,
) -> SparkSession:
    """Session with adaptive execution, skew-join splitting and a UTC clock.

    ``cluster=True`` adds :data:`CLUSTER_SETTINGS`; ``extra`` overrides anything.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if cluster:
        conf.update(CLUSTER_SETTINGS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts; a scratch folder only for an unset local session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="reviewhouse-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _base_folder(spark: SparkSession) -> str:
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/") + "/reviewhouse"
    return checkpoint_root(spark).rstrip("/") + "/reviewhouse"


def warehouse_root(spark: SparkSession, source: str) -> str:
    """Folder holding the tables built from one input folder in this application.

    The folder is keyed by the input folder. Under a configured warehouse a later
    session finds the tables and stream progress of earlier ones; without one the
    application id keeps each session's scratch tables apart.
    """
    where = source if "://" in source else os.path.abspath(source)
    digest = hashlib.sha1(where.encode("utf-8")).hexdigest()[:12]
    if spark.conf.get(WAREHOUSE_CONF, None):
        return f"{_base_folder(spark)}/{digest}"
    app = spark.sparkContext.applicationId
    return f"{_base_folder(spark)}/{app}/{digest}"


def cut_lineage(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and return it read back.

    Used between rounds of iterative jobs: the next round starts from stored
    rows, so its plan stays small and a lost executor recomputes nothing
    before the cut. One write job, where ``checkpoint()`` would run two.
    Once the rows are stored nobody needs the shuffle files that led to them, so
    Spark deletes these at the end of the write instead of keeping all steps' files.
    :func:`release_cut` removes the table once nothing reads it any more; a table that
    a result still reads goes when the application ends.
    """
    spark = df.sparkSession
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/reviewhouse-{label}-{uuid.uuid4().hex}"
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.mode("error").parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(hadoop_path)
    stored = spark.read.schema(df.schema).parquet(path)
    stored._cut_path = path
    return stored


def release_cut(*frames: DataFrame) -> None:
    """Remove the tables that :func:`cut_lineage` wrote for ``frames`` in this run."""
    for df in frames:
        path = df.__dict__.pop("_cut_path", None)
        if path:
            hadoop_path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder, on whatever file system ``path`` names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory()]
