"""Approximate counterparts of exact reports, for very large inputs.

Each keeps a bounded sketch per task and merges sketches, so the cost is one
pass and a shuffle of small partial results whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.schema import DATE, FROM, TO, WEIGHT

#: Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
#: Accuracy of the quantile sketch: rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
#: Items that the frequent-items sketch follows.
TRACKED = 10_000


def approx_daily_wallets(tx: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per day, an estimate of the distinct sending wallets (HyperLogLog++)."""
    return (
        tx.where(F.col(DATE).isNotNull() & F.col(FROM).isNotNull())
        .groupBy(DATE)
        .agg(F.approx_count_distinct(FROM, rsd).cast("double").alias("wallets_est"))
    )


def approx_edge_weight_percentile(edges: DataFrame, p: float, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row: an observed edge weight whose rank is within about n / accuracy of percentile p."""
    return edges.agg(
        F.percentile_approx(F.col(WEIGHT), F.lit(p / 100.0), accuracy).cast("double").alias("weight_cutoff")
    )


def approx_top_contracts(tx: DataFrame, share: float = 0.01, tracked: int = TRACKED) -> DataFrame:
    """Contracts receiving at least ``share`` of all rows, with estimated row counts.

    A frequent-items sketch keeps about ``tracked`` contracts per task, however many there are, and only
    sketches are shuffled. Its counts are off by at most 3.5 / ``tracked`` of all rows. Contracts from three quarters of
    ``share`` on are reported, so none that reaches it is missed.
    """
    most = int(2 / share)
    top = F.call_function("approx_top_k", F.col(TO), F.lit(most), F.lit(max(tracked, most)))
    found = tx.where(F.col(TO).isNotNull()).agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    counts = found.select("n", F.inline("top"))
    return counts.where(F.col("count") >= F.col("n") * share * 0.75).select(F.col("item").alias(TO), F.col("count").cast("double").alias("rows_est"))
