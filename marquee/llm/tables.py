"""Reading corpus tables and keeping intermediate tables of one run."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import slices

# Rows of a table of ids that every executor may hold at once (about 100 MB as a hash table).
BROADCAST_ROWS = 1_000_000


def corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder: a file or a folder named ``<name>.parquet``."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table into the run's folder and read it back.

    This cuts the lineage: what follows is computed from the shared copy, also
    after an executor is lost, and a table used twice is computed once.
    """
    path = f"{folder}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes the shuffle files of tables that are defined and stored in this block as soon as each is written.

    Otherwise they stay until the driver happens to collect its garbage.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_side(ids: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has few rows; otherwise leave the join to Spark."""
    return F.broadcast(ids) if ids.count() <= rows else ids


def rows_where(docs: DataFrame, verdict: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` for which ``verdict``, given a slice of them, is true; all columns stay as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(verdict(part)))

    return docs.mapInArrow(run, docs.schema)
