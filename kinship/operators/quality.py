"""Checks and clean-up of landed transaction and receipt rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.schema import DATE, FROM, TO

TX_COLUMNS = [DATE, FROM, TO, "tx_count", "loaded_at"]

#: A well-formed address: '0x' and exactly 40 hexadecimal digits, nothing else.
ADDRESS_PATTERN = r"^0x[0-9a-fA-F]{40}$"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def well_formed(column: str) -> Column:
    """True for exactly '0x' + 40 hex digits (a trailing newline does not pass)."""
    c = F.col(column)
    return (F.length(c) == 42) & c.rlike(ADDRESS_PATTERN)


def ascii_lower(column: str | Column) -> Column:
    """Lower-case A-Z only; every other character is kept."""
    c = F.col(column) if isinstance(column, str) else column
    return F.translate(c, _UPPER, _LOWER)


def quarantine_reason(from_col: str = FROM, to_col: str = TO) -> Column:
    """The first failing address check, or NULL for a usable row."""
    return (
        F.when(F.col(from_col).isNull(), "null_from")
        .when(F.col(to_col).isNull(), "null_to")
        .when(~well_formed(from_col), "bad_from")
        .when(~well_formed(to_col), "bad_to")
    )


def split_by_address_check(tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows unchanged, quarantined rows with ``reason``); together they are the input."""
    tagged = tx.withColumn("reason", quarantine_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return clean, quarantined


def land_transactions(tx: DataFrame, clean_path: str, quarantine_path: str, fmt: str = "parquet") -> None:
    """Validate rows on landing: usable rows to one table, quarantined rows to another."""
    tagged = tx.withColumn("reason", quarantine_reason())
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").format(fmt).save(clean_path)
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").format(fmt).save(quarantine_path)


def address_case_conflicts(tx: DataFrame) -> DataFrame:
    """Addresses spelled in more than one letter case, over both address columns."""
    values = tx.select(F.explode(F.array(F.col(FROM), F.col(TO))).alias("address")).where(
        F.col("address").isNotNull()
    )
    return (
        values.groupBy(ascii_lower("address").alias("address_lower"))
        .agg(F.count_distinct("address").alias("spellings"), F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("spellings") >= 2)
    )


def duplicate_rows_report(tx: DataFrame, columns=TX_COLUMNS) -> DataFrame:
    """Rows identical in every column (NULL equal to NULL) that occur at least twice."""
    return tx.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def dedup_transactions(tx: DataFrame, columns=TX_COLUMNS) -> DataFrame:
    """One copy of each distinct row; rows differing in any column all stay."""
    return tx.select(*columns).distinct()


def late_rows_report(tx: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per activity day: rows, rows loaded at least ``late_hours`` after the day began, longest delay."""
    day_start = F.unix_date(DATE) * F.lit(86_400_000_000)
    delay_hours = (F.unix_micros("loaded_at") - day_start) / F.lit(3_600_000_000.0)
    return (
        tx.where(F.col(DATE).isNotNull())
        .select(DATE, delay_hours.alias("delay"))
        .groupBy(DATE)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay") >= late_hours).alias("late_rows"),
            F.max("delay").alias("max_delay_hours"),
        )
    )


def receipt_dedup(actions: DataFrame) -> DataFrame:
    """One row per (receipt_id, action_index); copies of one action are equal throughout."""
    return actions.dropDuplicates(["receipt_id", "action_index"])


def land_daily_batches(tx: DataFrame, batches_path: str, undated_path: str, fmt: str = "parquet") -> None:
    """Combine all deliveries of a day into one batch per ``date_``; rows without a date go to their own table unchanged.

    Exact re-deliveries count once, other deliveries of a pair add up. Both tables
    are replaced whole, so a rerun leaves the same batches. Large days are split over several files.
    """
    once = tx.where(F.col(DATE).isNotNull()).select(*TX_COLUMNS).distinct()
    count = F.coalesce(F.sum("tx_count"), F.lit(0)).cast("bigint").alias("tx_count")
    batches = once.groupBy(DATE, FROM, TO).agg(count).hint("rebalance", DATE)
    batches.write.mode("overwrite").partitionBy(DATE).format(fmt).save(batches_path)
    tx.where(F.col(DATE).isNull()).write.mode("overwrite").format(fmt).save(undated_path)
