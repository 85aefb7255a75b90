"""Token transfers decoded from the arguments of contract calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.operators.quality import receipt_dedup

TRANSFER_METHODS = ("ft_transfer", "ft_transfer_call")


def transfer_calls(actions: DataFrame) -> DataFrame:
    """Every transfer call once, with ``receiver_id`` and ``amount``; both are null where it can't be decoded.

    A call is decodable if its arguments are a valid JSON object with a text
    ``receiver_id`` that isn't empty and an ``amount`` of 1 to 30 digits, quoted or not.
    """
    calls = receipt_dedup(actions).where(
        (F.upper("action_kind") == "FUNCTION_CALL") & F.col("method_name").isin(*TRANSFER_METHODS)
    )
    told = F.from_json("args_json", "receiver_id string, amount string")
    receiver = F.try_variant_get(F.try_parse_json("args_json"), "$.receiver_id", "variant")
    good = (
        (F.schema_of_variant(receiver) == "STRING")
        & (told["receiver_id"] != "")
        & told["amount"].rlike(r"\A[0-9]{1,30}\z")
    )
    return calls.select(
        "*",
        F.when(good, told["receiver_id"]).alias("receiver_id"),
        F.when(good, told["amount"]).cast("decimal(38,0)").alias("amount"),
    )


def land_transfers(actions: DataFrame, decoded_path: str, undecoded_path: str, fmt: str = "parquet") -> None:
    """Write decoded transfers to one table and the transfer calls that can't be decoded to another."""
    calls = transfer_calls(actions)
    decoded = calls.where(F.col("amount").isNotNull()).select(
        "receipt_id",
        "action_index",
        F.col("receiver_account").alias("token"),
        F.col("predecessor_account").alias("sender"),
        F.col("receiver_id").alias("receiver"),
        "amount",
    )
    decoded.write.mode("overwrite").format(fmt).save(decoded_path)
    undecoded = calls.where(F.col("amount").isNull()).select(*actions.columns)
    undecoded.write.mode("overwrite").format(fmt).save(undecoded_path)


def token_totals(transfers: DataFrame) -> DataFrame:
    """What each account sent and received of each token; a transfer to oneself counts in both."""
    none = F.lit(0).cast("decimal(38,0)")
    sides = F.array(
        F.struct(F.col("sender").alias("account"), F.col("amount").alias("sent"), none.alias("received")),
        F.struct(F.col("receiver").alias("account"), none.alias("sent"), F.col("amount").alias("received")),
    )
    total = lambda c: F.sum(c).cast("decimal(38,0)").alias(c)
    return transfers.select("token", F.inline(sides)).groupBy("token", "account").agg(total("sent"), total("received"))
