"""Intermediate tables, written to the cluster's shared folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from statement_marts.sources.tables import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as a Parquet table of its own and return the table.

    Later steps read the table instead of computing df again, and a lost
    executor costs no more than the tasks it was running.
    """
    path = f"{new_run_folder(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
