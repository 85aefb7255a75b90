"""Intermediate tables that the driver and all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kinship.operators.materialize import shared_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return a DataFrame that reads it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = shared_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
