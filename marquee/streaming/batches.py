"""Exactly-once output of micro-batches written by ``foreachBatch``.

A micro-batch that fails before Spark records it as done is run again with
the same batch id and the same rows.  Each run of a batch writes into a
fresh ``batch=<id>/attempt=<uuid>`` folder, and a folder counts only once
its ``_SUCCESS`` marker exists (the marker is written last, when the write
job commits).  Readers take, per batch id, the first committed attempt, so a
replayed batch is never counted twice and a half-written one never at all.
Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _batch_folders(spark: SparkSession, root: str) -> dict[int, object]:
    """batch id -> folder status of every ``batch=<id>`` folder under ``root``."""
    fs, base = _fs(spark, root)
    if not fs.exists(base):
        return {}
    return {int(st.getPath().getName().split("=", 1)[1]): st for st in fs.listStatus(base)
            if st.getPath().getName().startswith("batch=")}


def _first_committed(spark: SparkSession, batch_folder) -> str | None:
    fs, _ = _fs(spark, batch_folder.getPath().toString())
    attempts = sorted(a.getPath().toString() for a in fs.listStatus(batch_folder.getPath())
                      if a.getPath().getName().startswith("attempt="))
    done = [a for a in attempts if fs.exists(_fs(spark, f"{a}/_SUCCESS")[1])]
    return done[0] if done else None


def committed_attempts(spark: SparkSession, root: str, after: int = -1,
                       before: int | None = None) -> dict[int, str]:
    """batch id -> path of its first committed attempt, for batches after ``after``
    (and below ``before`` if given) under ``root``.

    Only the batch folders in that range are opened.
    """
    found: dict[int, str] = {}
    for b, folder in _batch_folders(spark, root).items():
        if b <= after or (before is not None and b >= before):
            continue
        attempt = _first_committed(spark, folder)
        if attempt:
            found[b] = attempt
    return found


def new_attempt(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}/attempt={uuid.uuid4().hex}"


def read_committed(spark: SparkSession, root: str, schema: str, before: int | None = None,
                   subfolder: str | None = None) -> DataFrame:
    """Union of the committed attempts under ``root`` (of batches < ``before`` if given).

    ``subfolder`` reads one partition folder of each attempt; attempts that
    wrote no rows to it are skipped.
    """
    paths = [p for b, p in sorted(committed_attempts(spark, root).items()) if before is None or b < before]
    if subfolder:
        paths = [f"{p}/{subfolder}" for p in paths if _fs(spark, f"{p}/{subfolder}")[0].exists(
            _fs(spark, f"{p}/{subfolder}")[1])]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def latest_attempt(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str] | None:
    """(batch id, path) of the committed attempt of the greatest batch id below
    ``before`` (any if None), or None.

    Batch folders are opened from the newest down, stopping at the first
    committed one.
    """
    folders = _batch_folders(spark, root)
    for b in sorted((b for b in folders if before is None or b < before), reverse=True):
        attempt = _first_committed(spark, folders[b])
        if attempt:
            return b, attempt
    return None


def latest_committed(spark: SparkSession, root: str, schema: str, before: int) -> DataFrame:
    """The committed attempt of the greatest batch id below ``before`` (empty if none)."""
    found = latest_attempt(spark, root, before)
    if found is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(found[1])


def bucket_paths(spark: SparkSession, attempt: str, buckets: list[int]) -> list[str]:
    """The ``bucket=<k>`` folders of one attempt, k in ``buckets``, that exist."""
    wanted = {f"bucket={b}" for b in buckets}
    fs, base = _fs(spark, attempt)
    return [st.getPath().toString() for st in fs.listStatus(base) if st.getPath().getName() in wanted]


def read_committed_buckets(spark: SparkSession, root: str, schema: str, before: int,
                           buckets: list[int], after: int = -1) -> DataFrame:
    """Rows of the ``bucket=<k>`` folders, k in ``buckets``, of committed batches
    after ``after`` and below ``before``.

    One directory listing per committed batch finds the folders; only the
    wanted buckets are read.
    """
    paths = []
    for _, attempt in sorted(committed_attempts(spark, root, after=after, before=before).items()):
        paths += bucket_paths(spark, attempt, buckets)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
