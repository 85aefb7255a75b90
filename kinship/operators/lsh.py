"""Strongly similar wallet pairs without scoring every pair (MinHash banding).

Cosine >= c between two item sets implies Jaccard >= c^2 (the sets can
differ in size by at most a factor 1/c^2), so banded MinHash signatures
tuned to Jaccard c^2 find such pairs with high probability. Candidates are
then re-scored exactly from their shared items, and only pairs at or above
the threshold are returned: there are no false positives, only rare misses.

Signatures are plain aggregates: for hash function t the wallet's minimum
hash over its contracts, so no wallet's item set is ever gathered into one
row. Candidates are found and re-scored as numbers: hashes stand for signatures and their bands, and dense
ids for addresses. Two signatures with one hash only add candidates, which the exact scores sort out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.operators.encoding import dense_ids
from kinship.operators.materialize import materialize
from kinship.operators.similarity import cosine
from kinship.schema import FROM, TO


def minhash_signatures(edges: DataFrame, functions: int, seed: int = 17) -> DataFrame:
    """``a, n, signature``: the number of items of actor a, and the minimum of each hash function over them.

    ``edges`` has distinct pairs ``a, i``.
    """
    least = [F.min(F.xxhash64(F.col("i"), F.lit(seed + 7919 * t))) for t in range(functions)]
    return edges.groupBy("a").agg(F.count(F.lit(1)).alias("n"), F.array(*least).alias("signature"))


def band_hashes(bands: int, rows: int) -> list:
    """``s, keys``: hashes of a signature and of each of its bands."""
    keys = [F.xxhash64(F.lit(b), F.slice("signature", b * rows + 1, rows)) for b in range(bands)]
    return [F.xxhash64("signature").alias("s"), F.array(*keys).alias("keys")]


def candidate_pairs(hashed: DataFrame) -> DataFrame:
    """``x1, n1, x2, n2``: two actors agreeing on all hashes of at least one band, each two once.

    ``hashed`` has ``x, n, s, keys``. Only distinct signatures meet in the bands, so actors with the same items are
    paired once and not once per band.
    """
    banded = hashed.select("s", "keys").distinct().select("s", F.explode("keys").alias("key"))
    left, right = (banded.withColumnRenamed("s", s) for s in ("s1", "s2"))
    alike = left.join(right, "key").where("s1 <= s2").select("s1", "s2").distinct()
    first, second = (hashed.select(*[F.col(c).alias(f"{c}{k}") for c in ("x", "n", "s")]) for k in (1, 2))
    return alike.join(first, "s1").join(second, "s2").where("s1 < s2 OR x1 < x2").select("x1", "n1", "x2", "n2")


def approx_similar_pairs(binary: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 3) -> DataFrame:
    """``wallet_1 < wallet_2`` pairs with cosine >= threshold, scored exactly; a few may be missed."""
    wallets = dense_ids(binary.select(F.col(FROM).alias("a")).distinct(), ["a"], "x")
    contracts = dense_ids(binary.select(F.col(TO).alias("i")).distinct(), ["i"], "c")
    # Dealt by wallet, the edges are shuffled once for all that is done with each wallet.
    e = binary.select(F.col(FROM).alias("a"), F.col(TO).alias("i")).repartition("a").distinct()
    signatures = minhash_signatures(e, bands * rows).select("a", "n", *band_hashes(bands, rows))
    hashed = materialize(signatures.join(wallets, "a").select("x", "n", "s", "keys"))
    edges = materialize(e.join(wallets, "a").join(contracts, "i").select("x", "c"))
    # No two wallets share more items than the smaller one has.
    pairs = candidate_pairs(hashed).where(cosine(F.least("n1", "n2")) >= F.lit(threshold))
    shared = pairs.join(edges.select(F.col("x").alias("x1"), "c"), "x1").join(edges.select(F.col("x").alias("x2"), "c"), ["x2", "c"])
    scored = shared.groupBy("x1", "n1", "x2", "n2").agg(F.count(F.lit(1)).alias("common"))
    found = scored.select("x1", "x2", cosine().alias("similarity")).where(F.col("similarity") >= F.lit(threshold))
    for k in (1, 2):
        found = found.join(wallets.select(F.col("x").alias(f"x{k}"), F.col("a").alias(f"a{k}")), f"x{k}")
    return found.select(F.least("a1", "a2").alias("wallet_1"), F.greatest("a1", "a2").alias("wallet_2"), "similarity")
