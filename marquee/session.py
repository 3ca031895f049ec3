"""Session helpers: building a session and finding the shared work folder.

Jobs that persist tables or cut lineage write below the folder the cluster
names in ``spark.checkpoint.dir``.  That folder must be shared storage on a
cluster (HDFS, object store); only a local-mode session without the setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "marquee",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    ``master`` and ``shuffle_partitions`` are set only if given: a submitted
    job keeps the cluster and the partition count that it was submitted with.

    Adaptive execution stays on so that shuffle partitions are coalesced,
    skewed join partitions are split and small join sides are turned into
    broadcasts from runtime sizes rather than guesses.  Streaming state
    (the request deduplication of the admission stream keeps every request
    id) lives in RocksDB, which spills to local disk and checkpoints only the
    changes of each batch, instead of in executor memory.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set from the config if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="marquee-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, below the shared checkpoint folder.

    Jobs write their tables here, so a rerun never overwrites or deletes a
    table that another run (or a reader) may still be using.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/marquee-runs/{job}/{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder; raises if there is nothing."""
    files, where = _file_system(spark, path)
    return files.getFileStatus(where).isDirectory()


def write_once(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a table unless an earlier run completed it.

    What a stopped run left is only its unfinished work folder, which readers
    skip.  A folder that holds data without the mark of a completed write is
    refused rather than changed.
    """
    files, where = _file_system(df.sparkSession, path)
    if files.exists(where):
        names = [status.getPath().getName() for status in files.listStatus(where)]
        if "_SUCCESS" in names:
            return
        if any(not name.startswith(("_", ".")) for name in names):
            raise RuntimeError(f"{path} holds data of an unfinished write; choose another folder")
    df.write.mode("append").partitionBy(*partition_by).parquet(path)


def run_together(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions as concurrent jobs; their results in order.

    Writes that only read tables already written need not queue behind each
    other: submitted together, their tasks share the executors.  The first
    failure is raised once every action has ended.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(action) for action in actions]
    return [f.result() for f in futures]
