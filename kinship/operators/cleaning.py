"""Noise removal: heavy edges, too-popular contracts, denied contracts, self-loops.

Both cutoffs are always taken from the edges as given, before any filter
runs, and every filter works on that same input; the filters are then one
conjunction, which Catalyst fuses into a single pass.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.functions.percentile import check_percentile, percentile_cutoff, percentiles
from kinship.operators.materialize import materialize_small
from kinship.schema import FROM, TO, WEIGHT

DENY = "to_address"


def edge_weight_percentile(edges: DataFrame, p: float) -> DataFrame:
    """One row, ``weight_cutoff``: exact percentile ``p`` of the edge weights."""
    return percentile_cutoff(edges, WEIGHT, p, "weight_cutoff")


def contract_popularity(edges: DataFrame) -> DataFrame:
    """Edge rows per contract (after a rollup: its number of wallets)."""
    return edges.groupBy(TO).agg(F.count(F.lit(1)).alias("wallets_num"))


def contract_popularity_percentile(edges: DataFrame, p: float) -> DataFrame:
    """One row, ``popularity_cutoff``: percentile ``p`` of contract popularity."""
    return percentile_cutoff(contract_popularity(edges), "wallets_num", p, "popularity_cutoff")


def drop_heavy_edges(edges: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Edges whose weight is at most the one-row ``cutoff`` (inclusive)."""
    return edges.where(F.col(WEIGHT) <= cutoff.scalar())


def contract_keep_set(popularity: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Contracts whose popularity is at most the one-row ``cutoff``."""
    return popularity.where(F.col("wallets_num") <= cutoff.scalar()).select(TO)


def drop_popular_contracts(edges: DataFrame, keep: DataFrame) -> DataFrame:
    """Semi join: edges whose contract is in the keep set."""
    return edges.join(keep.select(TO), on=TO, how="left_semi").select(*edges.columns)


def deny_frame(spark: SparkSession, deny: Iterable[str] | DataFrame | str | None) -> DataFrame | None:
    """Normalise a deny list to a one-column DataFrame of distinct ``to_address``.

    A list is taken as given; a string is split on commas without trimming;
    a DataFrame must have one column. Empty lists mean "filter off" (None).
    """
    if deny is None:
        return None
    if isinstance(deny, DataFrame):
        if len(deny.columns) != 1:
            raise ValueError("a deny DataFrame must have exactly one column")
        return deny.select(F.col(deny.columns[0]).cast("string").alias(DENY)).distinct()
    if isinstance(deny, str):
        entries = deny.split(",")
    else:
        entries = list(deny)
    if not entries:
        return None
    return spark.createDataFrame([(e,) for e in dict.fromkeys(entries)], f"{DENY} string")


def drop_denied_contracts(edges: DataFrame, deny: DataFrame | None) -> DataFrame:
    """Anti join: edges whose contract equals no deny entry exactly.

    The deny list is configuration of a few dozen entries; Spark broadcasts
    it when its measured size is under the broadcast threshold and shuffles
    otherwise, so no size is assumed here.
    """
    if deny is None:
        return edges
    return edges.join(deny.select(DENY).distinct(), on=TO, how="left_anti").select(*edges.columns)


def keep_set_minus_denied(keep: DataFrame, deny: DataFrame | None) -> DataFrame:
    """Contracts of the keep set that are not denied."""
    if deny is None:
        return keep.select(TO)
    return keep.select(TO).join(deny.select(DENY).distinct(), on=TO, how="left_anti")


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Edges whose two addresses differ (exact comparison)."""
    return edges.where(F.col(FROM) != F.col(TO))


def clean_edges(
    edges: DataFrame,
    weight_percentile: float | None = None,
    popularity_percentile: float | None = None,
    deny: Iterable[str] | DataFrame | str | None = None,
) -> DataFrame:
    """Apply any subset of the three optional filters, then drop self-loops.

    A percentile of ``None`` or 0 switches its filter off, and so does an
    empty deny list. Cutoffs come from ``edges`` before any filter. Rows with
    a null address are dropped first, as the rollup would.
    """
    spark = edges.sparkSession
    wp = check_percentile(weight_percentile)
    pp = check_percentile(popularity_percentile)
    deny_df = deny_frame(spark, deny)
    edges = edges.where(F.col(FROM).isNotNull() & F.col(TO).isNotNull())
    out = edges
    if wp:
        out = drop_heavy_edges(out, edge_weight_percentile(edges, wp))
    if pp:
        popularity = contract_popularity(edges)
        cutoff = percentile_cutoff(popularity, "wallets_num", pp, "popularity_cutoff")
        # Anti join against the few contracts above the cutoff rather than a
        # semi join against the many below it: same result, smaller build side.
        popular = materialize_small(popularity.where(F.col("wallets_num") > cutoff.scalar()).select(TO))
        out = out.join(popular, on=TO, how="left_anti")
    out = drop_denied_contracts(out, deny_df)
    return drop_self_loops(out).select(FROM, TO, WEIGHT)


def clean_edges_by(
    edges: DataFrame,
    by: str,
    weight_percentile: float | None = None,
    popularity_percentile: float | None = None,
    deny: Iterable[str] | DataFrame | str | None = None,
) -> DataFrame:
    """``clean_edges`` applied separately inside each value of column ``by``.

    Cutoffs are computed per group from that group's edges only. The cutoff
    tables have one row per group.
    """
    spark = edges.sparkSession
    wp = check_percentile(weight_percentile)
    pp = check_percentile(popularity_percentile)
    deny_df = deny_frame(spark, deny)
    edges = edges.where(F.col(FROM).isNotNull() & F.col(TO).isNotNull() & F.col(by).isNotNull())
    out = edges
    if wp:
        wc = percentiles(edges, WEIGHT, {"weight_cutoff": wp}, (by,))
        out = out.join(wc, by).where(F.col(WEIGHT) <= F.col("weight_cutoff")).drop("weight_cutoff")
    if pp:
        popularity = edges.groupBy(by, TO).agg(F.count(F.lit(1)).alias("wallets_num"))
        pc = percentiles(popularity, "wallets_num", {"popularity_cutoff": pp}, (by,))
        popular = popularity.join(pc, by).where(F.col("wallets_num") > F.col("popularity_cutoff")).select(by, TO)
        popular = materialize_small(popular)
        out = out.join(popular, [by, TO], "left_anti")
    out = drop_denied_contracts(out, deny_df)
    return drop_self_loops(out).select(by, FROM, TO, WEIGHT)
