"""Session-level helpers: the shared checkpoint folder and numbered run folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and scratch tables go below it, because it is
    the folder every executor can reach.  The setting is fixed when a session starts,
    so a session without it is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("start the session with spark.checkpoint.dir set to a folder shared by the cluster")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path object, for any store."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def next_run_folder(spark: SparkSession, base: str) -> str:
    """``base/run=N`` with N the smallest number not yet used under ``base``.

    Uses the Hadoop file system API, so it works on any store Spark can write to.
    Earlier runs are never touched.
    """
    fs, hpath = hadoop_fs(spark, base)
    used = set()
    if fs.exists(hpath):
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name.startswith("run=") and name[4:].isdigit():
                used.add(int(name[4:]))
    n = 0
    while n in used:
        n += 1
    return f"{base.rstrip('/')}/run={n}"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Cuts the lineage of a result that several branches reuse: later stages read
    the written files instead of recomputing the shuffles, and a lost executor
    costs no recomputation of what came before.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def kept_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Within the block, compute ``df`` once for all queries that contain it.

    The rows stay on the executors' disks, so they take no memory from the tasks.
    """
    df.persist(StorageLevel.DISK_ONLY)
    try:
        yield df
    finally:
        df.unpersist()
