"""Exact, linearly interpolated percentiles as one-row DataFrames.

With the n non-null values sorted ascending as x0..x(n-1), h = (n-1)*q with
q = p/100 and i = floor(h):

    cutoff = x_i + (h - i) * (x_(i+1) - x_i)

The values are first reduced to a histogram (one row per distinct value, a
partial + final hash aggregate), and only the histogram is ordered. For a
column of non-negative integers whose total is S, the histogram has at most
1 + sqrt(2 S) rows, because d distinct values sum to at least d(d-1)/2; the
single ordered pass over it therefore stays small at any input size. Fractions have no
such bound: their histogram is split into ranges, and only the ranges that hold a percentile are ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from kinship.operators.materialize import materialize


def check_percentile(p: float | None) -> float | None:
    """Validate a percentile in [0, 100]; ``None`` and 0 mean "filter off"."""
    if p is None:
        return None
    if isinstance(p, bool):
        raise ValueError(f"percentile must be a number, got {p!r}")
    try:
        value = float(p)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"percentile must be a number, got {p!r}") from exc
    if not 0.0 <= value <= 100.0:
        raise ValueError(f"percentile must lie in [0, 100], got {p!r}")
    return value


def is_on(p: float | None) -> bool:
    """A percentile filter is on unless it is absent or 0."""
    value = check_percentile(p)
    return bool(value)


def value_histogram(df: DataFrame, column: str, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per group and distinct non-null value of ``column`` with its number of rows."""
    return (
        df.select(*by, F.col(column).cast("double").alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy(*by, "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def percentiles_from_histogram(hist: DataFrame, ps: dict[str, float], by: tuple[str, ...] = ()) -> DataFrame:
    """One row (per group of ``by``) with one exact percentile column per ``alias -> p``.

    ``hist`` has columns ``value`` and ``rows`` (and the ``by`` columns).
    """
    running = Window.partitionBy(*by).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*by)
    ranked = hist.select(*by, "value", F.sum("rows").over(running).alias("upto"), F.sum("rows").over(whole).alias("n"))
    return _interpolated(ranked, ps, by)


def _rank(p: float) -> Column:
    """Where percentile ``p`` of ``n`` values lies between their places, counted from 0."""
    return (F.col("n") - 1).cast("double") * F.lit(check_percentile(p) / 100.0)


def _interpolated(ranked: DataFrame, ps: dict[str, float], by: tuple[str, ...]) -> DataFrame:
    """The percentiles from ``value, upto, n``: how many values are no larger, and how many there are.

    Only the values around each percentile are needed.
    """
    aggs = []
    for alias, p in ps.items():
        i = F.floor(_rank(p))
        aggs += [
            F.min(F.when(F.col("upto") > i, F.col("value"))).alias(f"{alias}__lo"),
            F.min(F.when(F.col("upto") > i + 1, F.col("value"))).alias(f"{alias}__hi"),
        ]
    picked = ranked.groupBy(*by).agg(F.max("n").alias("n"), *aggs)
    out = []
    for alias, p in ps.items():
        frac = _rank(p) - F.floor(_rank(p))
        lo = F.col(f"{alias}__lo")
        hi = F.coalesce(F.col(f"{alias}__hi"), lo)
        out.append((lo + frac * (hi - lo)).alias(alias))
    return picked.select(*by, *out)


def percentiles_from_ranges(hist: DataFrame, ps: dict[str, float], by: tuple[str, ...] = ()) -> DataFrame:
    """`percentiles_from_histogram` where the histogram itself may be large.

    The values are dealt out in ranges, one per task. The sizes of the ranges tell which of them hold the
    percentiles, and only those are put in order.
    """
    # Range boundaries come from a sample, so the sizes and the values must come from one stored partitioning.
    ranged = materialize(hist.repartitionByRange(*by, "value").withColumn("range", F.spark_partition_id()))
    sizes = ranged.groupBy(*by, "range").agg(F.sum("rows").alias("held"))
    below = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    spans = sizes.select(*by, "range", "held", F.coalesce(F.sum("held").over(below), F.lit(0)).alias("before"), F.sum("held").over(Window.partitionBy(*by)).alias("n"))
    wanted = F.array(*(F.floor(_rank(p)) + i for p in ps.values() for i in (0, 1)))
    spans = spans.where(F.exists(wanted, lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("held")))).drop("held")
    running = Window.partitionBy(*by, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = ranged.join(spans, [*by, "range"])
    return _interpolated(near.select(*by, "value", (F.col("before") + F.sum("rows").over(running)).alias("upto"), "n"), ps, by)


def percentiles(df: DataFrame, column: str, ps: dict[str, float], by: tuple[str, ...] = ()) -> DataFrame:
    """Exact percentiles of ``column``, per group of ``by``; whole numbers have few distinct values, fractions may have many."""
    found = percentiles_from_histogram if isinstance(df.schema[column].dataType, IntegralType) else percentiles_from_ranges
    return found(value_histogram(df, column, by), ps, by)


def percentile_cutoff(df: DataFrame, column: str, p: float, alias: str) -> DataFrame:
    """One-row, one-column DataFrame with the exact percentile ``p`` of ``column``.

    The row holds NULL when the column has no non-null value.
    """
    if check_percentile(p) is None:
        raise ValueError("percentile is required")
    return percentiles(df, column, {alias: p})


def cutoff_column(cutoff: DataFrame) -> Column:
    """The value of a one-row cutoff DataFrame as a scalar-subquery column."""
    return cutoff.scalar()
