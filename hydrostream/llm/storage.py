"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hydrostream.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written as Parquet to shared storage and read back.

    Cuts lineage and keeps what several later steps read; unlike cached
    blocks it survives lost executors.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
