"""Expose DataFrames to SQL under table names."""

from __future__ import annotations

from pyspark.sql import DataFrame


def register_views(tables: dict[str, DataFrame]) -> list[str]:
    """Register each DataFrame as a temporary view named by its key."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)
