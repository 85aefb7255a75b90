"""Dense integer ids for addresses, and encoding / decoding of edges and pairs.

Ids are ranks in a total order, assigned without a single-task window:
the keys are range-partitioned, sorted inside each partition, numbered
locally, and shifted by the sizes of the lower partitions. Only the table
of partition sizes (one row per partition) is ordered in one task.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinship.operators.materialize import materialize
from kinship.schema import FROM, TO

if TYPE_CHECKING:
    from kinship.operators.similarity import CountedPairs

_LOCAL_BITS = 33


def dense_ids(keys: DataFrame, order: list[str | Column], id_col: str = "id", partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = 0-based rank of each row of ``keys`` in ascending ``order``.

    ``keys`` must have distinct values of the order columns. The ranks are
    dense (0..n-1) and do not depend on the input's partitioning.
    """
    spark = keys.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = keys.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    # After the in-partition sort, monotonically_increasing_id() is
    # (partition index << 33) + position in the partition.
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    # Range boundaries come from a sample, so store the numbered rows once:
    # the partition sizes and the rows must come from the same partitioning.
    tagged = materialize(tagged)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    below = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(below), F.lit(0)).alias("_offset"))
    # One row per partition: a proven, tiny broadcast.
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(id_col, F.col("_offset") + F.col("_pos"))
    return out.drop("_mid", "_pid", "_pos", "_offset")


def address_dictionaries(binary: DataFrame) -> DataFrame:
    """``kind, address, id`` for the wallets and contracts of cleaned edges.

    Wallet ids follow ascending byte order of the address. Contract ids
    follow first appearance in edges sorted by (from, to): by the smallest
    wallet reaching the contract, then by the contract address.
    """
    wallets = dense_ids(binary.select(F.col(FROM).alias("address")).distinct(), ["address"]).select(
        F.lit("wallet").alias("kind"), "address", "id"
    )
    first_seen = binary.groupBy(F.col(TO).alias("address")).agg(F.min(FROM).alias("_first"))
    contracts = dense_ids(first_seen, ["_first", "address"]).select(F.lit("contract").alias("kind"), "address", "id")
    return wallets.unionByName(contracts)


def encode_edges(binary: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """``wallet_id, contract_id`` for every binary edge."""
    wallets = dictionaries.where(F.col("kind") == "wallet").select(
        F.col("address").alias(FROM), F.col("id").alias("wallet_id")
    )
    contracts = dictionaries.where(F.col("kind") == "contract").select(
        F.col("address").alias(TO), F.col("id").alias("contract_id")
    )
    return binary.select(FROM, TO).join(wallets, FROM).join(contracts, TO).select("wallet_id", "contract_id")


def id_pair_counts(encoded: DataFrame, **plan) -> CountedPairs:
    """Shared contract ids of every ordered pair of wallet ids (diagonal included).

    ``named()`` of the result gives them as a table; ``decode_pairs`` takes the result as it is.
    """
    from kinship.operators.similarity import count_pairs

    return count_pairs(encoded, actor="wallet_id", item="contract_id", **plan)


def decode_pairs(pairs: CountedPairs | DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Replace both wallet ids of each pair with the wallet address.

    The addresses are looked up once for each wallet and then brought to the pairs, which stay in the tasks that counted them.
    A stored table ``wallet_id_1, wallet_id_2, common_contracts`` is joined with the dictionary instead.
    """
    wallets = dictionaries.where(F.col("kind") == "wallet").select(F.col("id").alias("a"), "address")
    if isinstance(pairs, DataFrame):
        for k in (1, 2):
            pairs = pairs.join(wallets.select(F.col("a").alias(f"wallet_id_{k}"), F.col("address").alias(f"wallet_{k}")), f"wallet_id_{k}")
        return pairs.select("wallet_1", "wallet_2", "common_contracts")
    # A wallet missing from the dictionary keeps its place among the ids; its pairs are left out.
    named = pairs.actors.join(wallets, "a", "left").select(F.col("address").alias("a"), "n", "x")
    decoded = pairs._replace(actors=named).named().where("a1 IS NOT NULL AND a2 IS NOT NULL")
    return decoded.select(F.col("a1").alias("wallet_1"), F.col("a2").alias("wallet_2"), F.col("common").alias("common_contracts"))
