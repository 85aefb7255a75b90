"""Object-store exports: listings, path filters and the daily inventory.

Paths are bucket-relative object names such as
``main_net/transactions/2024-01-05/h03-0001.csv``. Two export layouts carry
data: transactions and action receipts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.functions.dates import window_bounds
from kinship.operators.materialize import materialize

#: Export layouts that hold data, as the second path piece names them.
LAYOUTS = ("transactions", "action_receipt_actions")
#: Top-level folder of the exports.
NETWORK = "main_net"


def window_days(last_day: str | dt.date, days: int) -> list[str]:
    """The window's days written yyyy-mm-dd, oldest first."""
    first, last = window_bounds(last_day, days)
    return [(first + dt.timedelta(days=k)).isoformat() for k in range((last - first).days + 1)]


def _piece(text: Column, sep: str, n: int) -> Column:
    """The n-th (1-based) piece of ``text`` split on the literal ``sep``; NULL if missing."""
    parts = F.split(text, _quote(sep), -1)
    return F.when(F.size(parts) >= n, F.element_at(parts, n))


def _quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def scan_by_path(objects: DataFrame, substring: str, path_col: str = "path") -> DataFrame:
    """Objects whose name contains ``substring`` literally (case-sensitive)."""
    return objects.where(F.col(path_col).contains(substring))


def dated_by_layout(path: Column, layout: str) -> Column:
    """The date text a layout's naming rule reads from a path (NULL when absent).

    transactions: 3rd '/'-piece of the 2nd '_'-piece; action receipts: 2nd
    '/'-piece of the 4th '_'-piece. The rule counts underscores anywhere in
    the name, so a root with an underscore shifts the pieces.
    """
    if layout == "transactions":
        return _piece(_piece(path, "_", 2), "/", 3)
    if layout == "action_receipt_actions":
        return _piece(_piece(path, "_", 4), "/", 2)
    raise ValueError(f"unknown export layout {layout!r}")


def scan_by_dates(objects: DataFrame, layout: str, last_day: str, days: int, path_col: str = "path") -> DataFrame:
    """Objects whose name, read with the layout's rule, carries a window day."""
    return objects.where(dated_by_layout(F.col(path_col), layout).isin(window_days(last_day, days)))


def daily_export_inventory(objects: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Per day and layout: data objects, their bytes, and other objects in that folder."""
    parts = F.split(F.col("path"), "/", -1)
    file_name = F.element_at(parts, 4)
    in_folder = objects.where(
        (F.size(parts) >= 4) & (F.element_at(parts, 1) == NETWORK) & F.element_at(parts, 2).isin(*LAYOUTS)
    ).select(
        F.element_at(parts, 2).alias("layout"),
        F.element_at(parts, 3).alias("day_text"),
        (
            (F.size(parts) == 4)
            & ~file_name.startswith(".")
            & ~file_name.startswith("_")
            & (F.col("size_bytes") > 0)
        ).alias("is_data"),
        "size_bytes",
    )
    counts = in_folder.groupBy("layout", "day_text").agg(
        F.count_if("is_data").alias("data_objects"),
        F.coalesce(F.sum(F.when(F.col("is_data"), F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("data_bytes"),
        F.count_if(~F.col("is_data")).alias("other_objects"),
    )
    spark = objects.sparkSession
    axis = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"),
    ).select("day", F.explode(F.array(*[F.lit(x) for x in LAYOUTS])).alias("layout"))
    axis = axis.withColumn("day_text", F.date_format("day", "yyyy-MM-dd"))
    return axis.join(counts, ["layout", "day_text"], "left").select(
        "day",
        "layout",
        F.coalesce("data_objects", F.lit(0)).alias("data_objects"),
        F.coalesce("data_bytes", F.lit(0)).cast("bigint").alias("data_bytes"),
        F.coalesce("other_objects", F.lit(0)).alias("other_objects"),
    )


def data_objects(objects: DataFrame, layout: str = "transactions") -> DataFrame:
    """Data objects of one layout: ``path, day, size_bytes``.

    A data object is named main_net/<layout>/<yyyy-mm-dd>/<file>, with
    exactly four pieces, a file name not starting with '.' or '_', and a
    positive size.
    """
    parts = F.split(F.col("path"), "/", -1)
    file_name = F.element_at(parts, 4)
    day_text = F.element_at(parts, 3)
    day = F.try_to_date(day_text, "yyyy-MM-dd")
    ok = (
        (F.size(parts) == 4)
        & (F.element_at(parts, 1) == NETWORK)
        & (F.element_at(parts, 2) == layout)
        & ~file_name.startswith(".")
        & ~file_name.startswith("_")
        & (F.col("size_bytes") > 0)
        & day.isNotNull()
        & (F.date_format(day, "yyyy-MM-dd") == day_text)
    )
    return objects.where(ok).select("path", day.alias("day"), "size_bytes")


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every object under ``root`` as a table of root-relative names.

    Spark's file sources skip names starting with '.' or '_' and some skip
    empty files, so objects are listed with Arrow's file systems (local,
    HDFS, S3, GCS, ...), which see every object. The tree is listed level by
    level: tasks share the folders of a level, and no names pass the driver.
    """

    def children(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(root)
        base = base.rstrip("/")
        for batch in batches:
            for folder in batch["path"]:
                below = store.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/")))
                names = [i.path[len(base) + 1 :] for i in below]
                yield pd.DataFrame({"path": names, "is_folder": [i.type == fs.FileType.Directory for i in below]})

    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while not folders.isEmpty():
        spread = folders.repartition(spark.sparkContext.defaultParallelism, "path")
        levels.append(materialize(spread.mapInPandas(children, "path string, is_folder boolean")))
        folders = levels[-1].where("is_folder").select("path")
    return reduce(DataFrame.unionByName, levels).where("NOT is_folder").select("path")
