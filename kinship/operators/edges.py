"""From transaction rows to weighted and binary user-item edges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from kinship.functions.dates import in_window
from kinship.schema import DATE, FROM, TO, TX_COUNT, WEIGHT


def _number(df: DataFrame, column: str) -> Column:
    """A measure column as it is where it holds fractions, else as bigint."""
    fractional = isinstance(df.select(column).schema[0].dataType, FractionalType)
    return F.col(column) if fractional else F.col(column).cast("bigint")


def _weight(tx: DataFrame, measure: str) -> Column:
    return F.coalesce(F.sum(_number(tx, measure)), F.lit(0)).alias(WEIGHT)


def interaction_rollup(
    tx: DataFrame,
    measure: str = TX_COUNT,
    from_col: str = FROM,
    to_col: str = TO,
) -> DataFrame:
    """One weighted edge per exact (from, to) pair: the sum of ``measure``.

    Rows with a null address are dropped; a pair whose measures are all null
    gets weight 0. Weights are bigint, or fractional if the measure is. Dates and load times play no part. Self-pairs are kept.
    Spark aggregates map-side first, so a hot contract or wallet is combined
    inside each task before the shuffle on the pair.
    """
    return (
        tx.where(F.col(from_col).isNotNull() & F.col(to_col).isNotNull())
        .groupBy(F.col(from_col).alias(FROM), F.col(to_col).alias(TO))
        .agg(_weight(tx, measure))
    )


def interaction_rollup_by(tx: DataFrame, by: str, measure: str = TX_COUNT) -> DataFrame:
    """``interaction_rollup`` inside each value of column ``by`` (e.g. a month)."""
    return (
        tx.where(F.col(FROM).isNotNull() & F.col(TO).isNotNull())
        .groupBy(by, FROM, TO)
        .agg(_weight(tx, measure))
    )


def binary_edges(edges: DataFrame) -> DataFrame:
    """Forget the weights: each (from, to) pair once."""
    return edges.select(FROM, TO).distinct()


def date_window(tx: DataFrame, last_day: str | dt.date, days: int, date_col: str = DATE) -> DataFrame:
    """Rows dated within the ``days`` days ending on ``last_day`` (``ddmmyyyy``)."""
    return tx.where(in_window(date_col, last_day, days))


def conform(
    df: DataFrame,
    date_: str | None = DATE,
    from_address: str = FROM,
    to_address: str = TO,
    tx_count: str | int | None = TX_COUNT,
) -> DataFrame:
    """Bind any table to the transaction schema from a column mapping.

    ``date_`` names a date or timestamp column (its UTC calendar day is
    kept), ``tx_count`` names the measure column or gives a constant.
    Conforming does not filter: every input row gives one output row.
    """
    date_expr = F.lit(None).cast("date") if date_ is None else F.to_date(F.col(date_))
    if date_ is not None and df.select(date_).dtypes[0][1] == "timestamp":
        date_expr = F.date_from_unix_date(F.floor(F.unix_micros(date_) / F.lit(86_400_000_000)).cast("int"))
    if tx_count is None:
        measure = F.lit(1).cast("bigint")
    elif isinstance(tx_count, int):
        measure = F.lit(tx_count).cast("bigint")
    else:
        measure = _number(df, tx_count)
    return df.select(
        date_expr.alias(DATE),
        F.col(from_address).cast("string").alias(FROM),
        F.col(to_address).cast("string").alias(TO),
        measure.alias(TX_COUNT),
    )
