"""Document collections: scanning stored collections and materialising results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.tables import SCHEMAS


def read_documents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The film-document collection at ``path`` (Parquet or JSON lines), declared schema."""
    return spark.read.schema(SCHEMAS["movie_docs"]).format(fmt).load(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new collection at ``path`` and return it read back.

    Later steps then read the stored copy, not the plan that made it, and
    the path must be new: an existing collection is never overwritten.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
