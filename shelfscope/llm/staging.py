"""Intermediate tables on shared storage.

A table that several branches of a job read, or that ends a long lineage, is written once
as Parquet under the session's shared folder and read back. Lost executors then cost a
re-read, not a recomputation, and later branches read only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfscope.session import new_output_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the written table."""
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
