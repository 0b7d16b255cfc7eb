"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table under the shared checkpoint folder and read back.

    It is computed once, its lineage ends there, and a lost executor costs
    nothing that was already written.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
