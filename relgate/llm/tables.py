"""Intermediate tables that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from relgate.session import scratch_path


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write df to a fresh folder in the shared checkpoint folder and read it back.

    Each row is computed once and stored compressed, and later steps survive lost executors.
    """
    folder = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
