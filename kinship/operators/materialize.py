"""Reuse of an intermediate table that several later stages read."""

from __future__ import annotations

from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest side of a join that is sent to every task, and what a row takes there besides the text of each column.
SMALL_BYTES, ROW_BYTES = 16 << 20, 32


def checkpoint_dir(df: DataFrame) -> str | None:
    """The session's shared checkpoint folder, if the cluster names one."""
    sc = df.sparkSession.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame that reads the stored result.

    With a checkpoint folder (``spark.checkpoint.dir``) the rows are written
    there and the lineage is cut, so a lost executor costs a re-read rather
    than a recomputation. Without one, the rows are persisted to memory and
    disk and lost blocks are recomputed from the lineage. The partitioning of
    ``df`` is kept either way.
    """
    if checkpoint_dir(df):
        return df.checkpoint(eager=True)
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored.count()
    return stored


def materialize_small(df: DataFrame, limit_bytes: int = SMALL_BYTES) -> DataFrame:
    """``materialize`` for the side of a join that is expected to be small.

    It is sent to every task if its text columns measure at most ``limit_bytes``, so that the other
    side isn't shuffled. A larger one is left to Spark's choice.
    """
    stored = materialize(df)
    size = sum((F.length(c) + ROW_BYTES for c in df.columns), F.lit(0))
    return F.broadcast(stored) if (stored.agg(F.sum(size)).first()[0] or 0) <= limit_bytes else stored


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under ``spark.checkpoint.dir`` (the warehouse where that is unset)."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_stored"
    return f"{root.rstrip('/')}/{label}-{uuid4().hex}"
