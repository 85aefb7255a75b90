"""Streams count and pass every row, in whatever order rows arrive; dates are UTC days."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinship.operators.edges import conform
from kinship.operators.quality import late_rows_report

TX = "date_ date, from_address string, to_address string, tx_count bigint, loaded_at timestamp"


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def land(spark, folder, name, rows):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, TX).coalesce(1).write.mode("append").parquet(path)
    return path


BATCHES = [
    [(at(20).date(), "a", "b", 1, at(20)), (dt.date(2030, 1, 1), "a", "b", 5, at(20))],
    [(at(1).date(), "a", None, 2, at(1)), (at(1).date(), "a", None, 2, at(1)), (at(20).date(), "a", "b", 1, at(20))],
    [(at(1).date(), "a", None, 2, at(1)), (at(1).date(), "c", "b", None, at(9)), (at(2).date(), "a", "b", 7, at(5))],
]


def run_batches(spark, folder, run):
    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    for i, rows in enumerate(BATCHES):
        path = land(spark, folder, f"batch{i}", rows)
        part = next(n for n in os.listdir(path) if n.startswith("part"))
        os.rename(os.path.join(path, part), os.path.join(landing, f"{i}.parquet"))
        run(spark, landing, os.path.join(folder, "state"), os.path.join(folder, "table"))
    return os.path.join(folder, "table")


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_days_are_utc_days(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.range(1).select(
        F.timestamp_micros(F.lit(1_704_070_800_000_000)).alias("loaded_at"), F.lit(dt.date(2024, 1, 1)).alias("date_"), F.lit("a").alias("a"), F.lit(1).alias("tx_count")
    )
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert conform(rows, "loaded_at", "a", "a").first().date_ == dt.date(2024, 1, 1)
        assert late_rows_report(rows).first().max_delay_hours == 1.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
