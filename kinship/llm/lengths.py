"""Token totals, quantiles and truncated totals for every context limit from one exact histogram."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kinship.llm.bpe import PATTERN, tokenizer
from kinship.llm.storage import stored

#: Lengths are summed in groups of this many first, so no task orders them all.
_GROUP = 1024


def token_count(text: Column | str, ranks: str) -> Column:
    """Number of byte-level BPE tokens of each whole text; 0 for a null one."""

    @F.arrow_udf(returnType=LongType())
    def of(texts: pa.Array) -> pa.Array:
        encode = tokenizer(ranks, PATTERN).encode_ordinary
        return pa.array([len(encode(t)) if t else 0 for t in texts.to_pylist()], pa.int64())

    return of(text)


def length_table(lengths: DataFrame) -> DataFrame:
    """One row per distinct length in the column ``n_tokens``, with all that context limits ask for.

    ``documents`` have exactly this length; ``documents_up_to`` and ``tokens_up_to`` count those no
    longer, ``documents_over`` and ``tokens_over`` the longer ones (suffix sums). ``tokens_kept`` is
    the total when every document is cut at this length. Null lengths are left out.
    """
    counts = lengths.where(F.col("n_tokens").isNotNull()).groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
    counts = stored(counts, "length-histogram").withColumn("part", F.floor(F.col("n_tokens") / _GROUP)).withColumn("tokens", F.col("n_tokens") * F.col("documents"))
    after = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("part").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    parts = parts.select("part", *(F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{c}_{n}") for c in "dt" for n, w in (("after", after), ("before", before))))
    longer = Window.partitionBy("part").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    shorter = Window.partitionBy("part").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c, own, rest: F.coalesce(F.sum(c).over(own), F.lit(0)) + F.col(rest)
    table = counts.join(parts, "part").select(
        "n_tokens",
        "documents",
        total("documents", shorter, "d_before").alias("documents_up_to"),
        total("tokens", shorter, "t_before").alias("tokens_up_to"),
        total("documents", longer, "d_after").alias("documents_over"),
        total("tokens", longer, "t_after").alias("tokens_over"),
    )
    return table.withColumn("tokens_kept", F.col("tokens_up_to") + F.col("n_tokens") * F.col("documents_over"))


def at_limits(table: DataFrame, limits: list[int]) -> DataFrame:
    """``context_limit, documents_over, tokens_kept`` for any limits, from a `length_table`."""
    limit = F.explode(F.array(*(F.lit(n).cast("long") for n in limits))).alias("context_limit")
    over = F.col("n_tokens") > F.col("context_limit")
    asked = table.select("n_tokens", "documents", limit).groupBy("context_limit")
    return asked.agg(
        F.coalesce(F.sum(F.when(over, F.col("documents"))), F.lit(0)).alias("documents_over"),
        F.sum(F.least("n_tokens", "context_limit") * F.col("documents")).alias("tokens_kept"),
    )


def length_quantile(table: DataFrame, share: float) -> DataFrame:
    """``n_tokens``: the smallest length that at least ``share`` of all documents don't exceed."""
    enough = F.col("documents_up_to") >= share * (F.col("documents_up_to") + F.col("documents_over"))
    return table.where(enough).agg(F.min("n_tokens").alias("n_tokens"))
