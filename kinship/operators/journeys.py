"""How wallets come to contracts, move between them and come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinship.operators.materialize import materialize
from kinship.operators.quality import receipt_dedup
from kinship.schema import DATE, FROM, TO


def contract_retention(tx: DataFrame) -> DataFrame:
    """Per contract and week of first use: how many of its new wallets came back in each later week.

    Weeks run from Monday to Sunday. ``joined`` counts the wallets that first used the contract in ``first_week``,
    ``wallets`` those of them that used it ``weeks_later`` weeks after; weeks without any are left out.
    """
    used = tx.where(F.col(DATE).isNotNull() & F.col(FROM).isNotNull() & F.col(TO).isNotNull())
    # A wallet uses a contract in few distinct weeks.
    weeks = used.groupBy(TO, FROM).agg(F.collect_set(F.to_date(F.date_trunc("week", DATE))).alias("weeks"))
    each = weeks.select(TO, F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
    later = F.round(F.datediff("week", "first_week") / 7).cast("int").alias("weeks_later")
    counts = each.groupBy(TO, "first_week", later).agg(F.count(F.lit(1)).alias("wallets"))
    joined = F.max(F.when(F.col("weeks_later") == 0, F.col("wallets"))).over(Window.partitionBy(TO, "first_week"))
    return counts.select(TO, "first_week", "weeks_later", joined.alias("joined"), "wallets")


def contract_journeys(actions: DataFrame) -> DataFrame:
    """``from_contract, to_contract, moves, accounts``: how often an account's call to one is followed by a call to the other.

    Each account's calls are put in order day by day, and the days are then linked by their first and
    last calls, so that a busy relay account is not one task.
    """
    calls = receipt_dedup(actions).where(F.upper("action_kind") == "FUNCTION_CALL")
    calls = calls.select(F.col("predecessor_account").alias("account"), F.to_date("block_time").alias("day"), F.struct("block_time", "receipt_id", "action_index").alias("at"), F.col("receiver_account").alias("called"))
    calls = materialize(calls)
    within = F.lag("called").over(Window.partitionBy("account", "day").orderBy("at"))
    days = calls.groupBy("account", "day").agg(F.min_by("called", "at").alias("called"), F.max_by("called", "at").alias("last"))
    across = F.lag("last").over(Window.partitionBy("account").orderBy("day"))
    steps = calls.select("account", within.alias("from_contract"), F.col("called").alias("to_contract"))
    steps = steps.unionByName(days.select("account", across.alias("from_contract"), F.col("called").alias("to_contract")))
    moved = steps.where(F.col("from_contract") != F.col("to_contract")).groupBy("from_contract", "to_contract", "account").agg(F.count(F.lit(1)).alias("moves"))
    return moved.groupBy("from_contract", "to_contract").agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("accounts"))


def _traced(links: DataFrame) -> DataFrame:
    """Where following ``wallet, funder`` leads: ``wallet, at, steps, ended, least``.

    Each round doubles the length of all paths. Rounds end when every path has, or when the paths left
    must have gone round a loop. ``least`` is the first address on the path in byte order.
    """
    at = F.coalesce("funder", "wallet")
    state = materialize(links.select("wallet", at.alias("at"), F.col("funder").isNotNull().cast("int").alias("steps"), F.col("funder").isNull().alias("ended"), F.least("wallet", at).alias("least")))
    # Chains of every length up to the longest exist, so a round that ends none leaves loops and what leads into them.
    before, left, rounds = None, state.where("NOT ended").count(), 0
    while left and (left != before or 2**rounds <= left):
        further = state.select(F.col("wallet").alias("at"), *(F.col(c).alias(f"next_{c}") for c in ("at", "steps", "ended", "least")))
        moved = state.where("NOT ended").join(further, "at").select(
            "wallet", F.col("next_at").alias("at"), (F.col("steps") + F.col("next_steps")).alias("steps"), F.col("next_ended").alias("ended"), F.least("least", "next_least").alias("least")
        )
        state, rounds = materialize(state.where("ended").unionByName(moved)), rounds + 1
        before, left = left, state.where("NOT ended").count()
    return state


def funding_origins(tx: DataFrame) -> DataFrame:
    """``wallet, funder, origin, hops`` of every sending wallet.

    The funder is who sent to the wallet first; of several on that day, the first in byte order. The origin is the first wallet
    on the way back that has none; of a loop, it is the loop's first address in byte order.
    """
    wallets = tx.where(F.col(FROM).isNotNull()).select(F.col(FROM).alias("wallet")).distinct()
    sent = tx.where(F.col(DATE).isNotNull() & (F.col(FROM) != F.col(TO)))
    first = sent.groupBy(F.col(TO).alias("wallet")).agg(F.min(F.struct(DATE, FROM))[FROM].alias("funder"))
    links = materialize(wallets.join(first, "wallet", "left"))
    found = _traced(links)
    open_ends = found.where("NOT ended")
    if not open_ends.isEmpty():
        # Every open path has gone round its loop, so its end is on the loop, and that wallet's own path has seen all of it.
        tops = open_ends.join(open_ends.select(F.col("at").alias("wallet")).distinct(), "wallet", "left_semi").select(F.col("least").alias("wallet")).distinct()
        cut = links.join(tops.withColumn("top", F.lit(True)), "wallet", "left")
        found = _traced(cut.select("wallet", F.when(F.col("top").isNull(), F.col("funder")).alias("funder")))
    return found.join(links, "wallet").select("wallet", "funder", F.col("at").alias("origin"), F.col("steps").alias("hops"))
