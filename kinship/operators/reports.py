"""One-row and small reports about a similarity run and its cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinship.functions.dates import in_window
from kinship.functions.percentile import percentiles_from_histogram, value_histogram
from kinship.operators import cleaning
from kinship.operators.edges import date_window
from kinship.operators.materialize import materialize
from kinship.schema import DATE, FROM, TO, WEIGHT


def top_contracts(popularity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular contracts, ties broken by address; ``rank`` from 1.

    Spark keeps a top-k per task before merging, so only k rows per task
    ever leave an executor.
    """
    top = popularity.orderBy(F.desc("wallets_num"), F.asc(TO)).limit(k)
    order = Window.orderBy(F.desc("wallets_num"), F.asc(TO))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), TO, "wallets_num")


def flagged_edges(edges: DataFrame, weight_percentile: float, popularity_percentile: float, deny) -> DataFrame:
    """Edges with one boolean column per cleaning filter that would remove them."""
    spark = edges.sparkSession
    edges = edges.where(F.col(FROM).isNotNull() & F.col(TO).isNotNull())
    popularity = cleaning.contract_popularity(edges)
    wc = cleaning.edge_weight_percentile(edges, weight_percentile).scalar()
    pc = cleaning.contract_popularity_percentile(edges, popularity_percentile).scalar()
    popular = popularity.where(F.col("wallets_num") > pc).select(TO, F.lit(True).alias("_popular"))
    out = edges.join(popular, TO, "left").withColumn("popular", F.coalesce("_popular", F.lit(False)))
    deny_df = cleaning.deny_frame(spark, deny)
    if deny_df is None:
        out = out.withColumn("denied", F.lit(False))
    else:
        marked = deny_df.select(TO, F.lit(True).alias("_denied"))
        out = out.join(marked, TO, "left").withColumn("denied", F.coalesce("_denied", F.lit(False)))
    return out.select(
        FROM,
        TO,
        WEIGHT,
        (F.col(WEIGHT) > wc).alias("heavy"),
        "popular",
        "denied",
        (F.col(FROM) == F.col(TO)).alias("self_loop"),
    )


def cleaning_report(edges: DataFrame, weight_percentile: float, popularity_percentile: float, deny) -> DataFrame:
    """Edges removed by each filter (overlaps counted in each) and what is left."""
    f = flagged_edges(edges, weight_percentile, popularity_percentile, deny)
    left = ~(F.col("heavy") | F.col("popular") | F.col("denied") | F.col("self_loop"))
    return f.agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_if("heavy").alias("heavy"),
        F.count_if("popular").alias("popular"),
        F.count_if("denied").alias("denied"),
        F.count_if("self_loop").alias("self_loops"),
        F.count_if(left).alias("edges_left"),
        F.count_distinct(F.when(left, F.col(FROM))).alias("wallets_left"),
    )


SWEEP = (50.0, 90.0, 95.0, 99.0, 99.9)


def cutoff_sweep(edges: DataFrame, percentiles=SWEEP) -> DataFrame:
    """Both cutoffs, edges kept and contracts kept at each percentile."""
    weights = value_histogram(edges, WEIGHT)
    pops = value_histogram(cleaning.contract_popularity(edges), "wallets_num")
    names = {p: f"p{i}" for i, p in enumerate(percentiles)}
    wcut = percentiles_from_histogram(weights, {names[p]: p for p in percentiles})
    pcut = percentiles_from_histogram(pops, {names[p]: p for p in percentiles})
    # One pass over each histogram counts what every cutoff keeps.
    kept_edges = weights.agg(
        *[F.sum(F.when(F.col("value") <= wcut.select(names[p]).scalar(), F.col("rows"))).alias(names[p]) for p in percentiles]
    )
    kept_contracts = pops.agg(
        *[F.sum(F.when(F.col("value") <= pcut.select(names[p]).scalar(), F.col("rows"))).alias(names[p]) for p in percentiles]
    )
    rows = []
    for p in percentiles:
        n = names[p]
        rows.append(
            F.struct(
                F.lit(float(p)).alias("p"),
                wcut.select(n).scalar().alias("weight_cutoff"),
                pcut.select(n).scalar().alias("popularity_cutoff"),
                F.coalesce(kept_edges.select(n).scalar(), F.lit(0)).cast("bigint").alias("edges_kept"),
                F.coalesce(kept_contracts.select(n).scalar(), F.lit(0)).cast("bigint").alias("contracts_kept"),
            )
        )
    spark = edges.sparkSession
    return spark.range(1).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def pair_load_by_contract(binary: DataFrame) -> DataFrame:
    """Per cleaned contract: its wallets and the ordered pair rows it alone emits."""
    return binary.groupBy(TO).agg(F.count(F.lit(1)).alias("wallets_num")).select(
        TO, "wallets_num", (F.col("wallets_num") * F.col("wallets_num")).alias("pair_rows")
    )


def window_edges(tx: DataFrame, last_day: str, lengths: Sequence[int]) -> dict[int, DataFrame]:
    """The rolled-up edges of each window length, from one scan of the transactions."""
    inside = {d: in_window(DATE, last_day, d) for d in lengths}
    sums = [F.sum(F.when(w, F.coalesce("tx_count", F.lit(0)))).alias(f"w{d}") for d, w in inside.items()]
    rows = date_window(tx, last_day, max(lengths)).where(F.col(FROM).isNotNull() & F.col(TO).isNotNull())
    edges = materialize(rows.groupBy(FROM, TO).agg(*sums))
    return {d: edges.where(F.col(f"w{d}").isNotNull()).select(FROM, TO, F.col(f"w{d}").alias(WEIGHT)) for d in lengths}


def window_sizing(edges: DataFrame, days: int, weight_percentile, popularity_percentile, deny) -> DataFrame:
    """Edges, cutoffs, what cleaning leaves and the pair load for the edges of one window."""
    wc = cleaning.edge_weight_percentile(edges, weight_percentile)
    pc = cleaning.contract_popularity_percentile(edges, popularity_percentile)
    clean = cleaning.clean_edges(edges, weight_percentile, popularity_percentile, deny)
    load = pair_load_by_contract(clean.select(FROM, TO).distinct())
    return edges.sparkSession.range(1).select(
        F.lit(days).cast("int").alias("days"),
        edges.select(F.count(F.lit(1))).scalar().alias("edges"),
        wc.scalar().alias("weight_cutoff"),
        pc.scalar().alias("popularity_cutoff"),
        clean.select(F.count(F.lit(1))).scalar().alias("edges_left"),
        clean.select(F.count_distinct(FROM)).scalar().alias("wallets_left"),
        load.select(F.coalesce(F.sum("pair_rows"), F.lit(0)).cast("bigint")).scalar().alias("pair_rows"),
    )


def heavy_wallet_report(edges: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Wallets with at least one edge above the weight cutoff, and how much they lose."""
    heavy = F.col(WEIGHT) > cutoff.scalar()
    return (
        edges.groupBy(FROM)
        .agg(
            F.count_if(heavy).alias("heavy_edges"),
            F.coalesce(F.sum(F.when(heavy, F.col(WEIGHT))), F.lit(0)).cast("bigint").alias("heavy_interactions"),
            F.count(F.lit(1)).alias("total_edges"),
        )
        .where(F.col("heavy_edges") > 0)
    )


def run_summary(edges: DataFrame, clean: DataFrame, scores: DataFrame, weight_percentile, popularity_percentile) -> DataFrame:
    """Both cutoffs, the cleaned wallets and contracts, and the number of scored pairs."""
    wc = cleaning.edge_weight_percentile(edges, weight_percentile) if weight_percentile else None
    pc = cleaning.contract_popularity_percentile(edges, popularity_percentile) if popularity_percentile else None
    none = F.lit(None).cast("double")
    return edges.sparkSession.range(1).select(
        (wc.scalar() if wc is not None else none).alias("weight_cutoff"),
        (pc.scalar() if pc is not None else none).alias("popularity_cutoff"),
        clean.select(F.count_distinct(FROM)).scalar().alias("wallets"),
        clean.select(F.count_distinct(TO)).scalar().alias("contracts"),
        scores.select(F.count(F.lit(1))).scalar().alias("pairs"),
    )
