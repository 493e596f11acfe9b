"""Spark session settings and the shared work folder.

Jobs that persist intermediate tables (the load, the stream sinks, lineage
cuts) write below the folder named by ``spark.checkpoint.dir``: on a cluster
that is shared storage every executor can reach.  Only a local session may
fall back to a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects; AQE re-plans joins and splits skewed partitions
# at run time, which matters because one municipality holds a tenth of rows.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Streams remember every new person; this store keeps them on disk, not in the executors' heaps.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "paystar", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or return a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  When
    neither is set and the session is local, a fresh temporary folder is
    created and registered; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    # spark.checkpoint.dir is a core setting that a running session cannot
    # change; the context's checkpoint dir is what later calls read back.
    root = tempfile.mkdtemp(prefix="paystar-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/paystar/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def work_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """A fresh shared folder for intermediate tables, deleted when the block ends."""
    folder = new_work_dir(spark, label)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """``df`` written as a table below the shared work folder and read back.

    Cuts the lineage in files every executor can reach, so a lost executor
    costs one task's work; later plans prune its columns and take its size
    from the files instead of guessing from the inputs.  With ``folder``, one
    of ``work_folder``, the table goes when that folder does.
    """
    path = f"{folder}/{label}" if folder else new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = ["build_session", "checkpoint_root", "new_work_dir", "work_folder", "stored", "path_exists", "DEFAULT_CONF"]
