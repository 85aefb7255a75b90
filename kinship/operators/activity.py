"""Volume and usage profiles of the transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinship.operators.edges import date_window
from kinship.schema import DATE, FROM, TO


def _tx_total():
    return F.coalesce(F.sum("tx_count"), F.lit(0)).cast("bigint").alias("tx_total")


def daily_activity(tx: DataFrame) -> DataFrame:
    """Per day: rows, active wallets, contracts reached and transactions."""
    return (
        tx.where(F.col(DATE).isNotNull())
        .groupBy(DATE)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(FROM).alias("wallets"),
            F.count_distinct(TO).alias("contracts"),
            _tx_total(),
        )
    )


def wallet_profile(tx: DataFrame) -> DataFrame:
    """Per wallet: rows, contracts, transactions, first and last day, active days.

    Contracts and days are counted apart: in one aggregation each task would hold the wallet's
    pairs with both at once.
    """
    tx = tx.where(F.col(FROM).isNotNull())
    contracts = tx.groupBy(FROM).agg(F.count_distinct(TO).alias("contracts"))
    days = tx.groupBy(FROM, DATE).agg(F.count(F.lit(1)).alias("rows"), F.sum("tx_count").alias("tx_count")).groupBy(FROM).agg(
        F.sum("rows").alias("rows"),
        _tx_total(),
        F.min(DATE).alias("first_day"),
        F.max(DATE).alias("last_day"),
        F.count(DATE).alias("active_days"),
    )
    return days.join(contracts, FROM).select(FROM, "rows", "contracts", "tx_total", "first_day", "last_day", "active_days")


def contract_profile(tx: DataFrame) -> DataFrame:
    """Per contract: rows, wallets, transactions, first and last day."""
    return (
        tx.where(F.col(TO).isNotNull())
        .groupBy(TO)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(FROM).alias("wallets"),
            _tx_total(),
            F.min(DATE).alias("first_day"),
            F.max(DATE).alias("last_day"),
        )
    )


def power_users(tx: DataFrame, last_day: str, days: int, k: int = 10) -> DataFrame:
    """Per contract: the ``k`` wallets that sent it most transactions in the window, ties broken by address."""
    rows = date_window(tx, last_day, days).where(F.col(FROM).isNotNull() & F.col(TO).isNotNull())
    totals = rows.groupBy(TO, FROM).agg(_tx_total())
    order = Window.partitionBy(TO).orderBy(F.desc("tx_total"), F.asc(FROM))
    ranked = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(TO, F.col("rank").cast("int").alias("rank"), FROM, "tx_total")
