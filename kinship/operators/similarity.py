"""Shared-item counts and cosine scores for every pair of actors.

The pair stage is the dominant cost: it emits sum over items of k(item)^2
rows, k being the number of distinct actors of the item. Two physical plans
give identical results and are chosen from the measured size of the edges:

* ``broadcast``: the edges are hash-partitioned by actor and the whole edge
  table is broadcast. Each task joins its own actors against the broadcast
  copy and counts its pairs locally: the pair rows are never shuffled.
  Only used when the measured edge table is under ``broadcast_limit_bytes``.
* ``grid``: wallets are dealt into groups, and every two groups have a cell of
  their own. A cell gets, for each item, the lists of the item's actors in its two
  groups. It makes and counts the pairs, and puts the addresses back from the lists
  of its groups' addresses, so the pair rows are never shuffled here either. Two groups
  meet in one cell only: their pairs are counted in one direction and then given in both. Items
  with more than ``block`` actors are split into b x b blocks (b = ceil(k / block))
  by a hash of the actor, so no join key holds more than about block^2 pairs
  however hot an item is.

Actors are replaced by dense integer ids (ranks by address) before the pair
stage, so that the join and the count hash two longs rather than two
strings; the addresses are put back on the final, aggregated rows.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.operators.materialize import materialize
from kinship.schema import FROM, TO, WEIGHT

#: Largest measured edge table, in bytes, that the broadcast plan may ship.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
#: Actors per block when a hot item is split in the grid plan.
BLOCK = 2048
#: Pair rows one task of the broadcast plan should count.
PAIRS_PER_TASK = 4_000_000
#: Pair rows one cell of the grid plan should count, and the most actors in one of its groups.
PAIRS_PER_CELL, ACTORS_PER_GROUP = 6_000_000, 500_000
#: Per-row overhead used in the edge size estimate (row header, count, hash slot).
ROW_OVERHEAD_BYTES = 48


def actor_norms(binary: DataFrame, actor: str = FROM, item: str = TO) -> DataFrame:
    """Distinct items per actor and its square root."""
    return binary.groupBy(actor).agg(F.count(F.lit(1)).alias("contracts_num")).select(
        actor, "contracts_num", F.sqrt(F.col("contracts_num").cast("double")).alias("norm")
    )


def _actors(e: DataFrame) -> DataFrame:
    """``a, n, x``: each actor, its number of items and its dense id.

    Recomputed from the stored edges wherever it is used; the ids are ranks
    by address, so every recomputation gives the same ids.
    """
    from kinship.operators.encoding import dense_ids

    return dense_ids(e.groupBy("a").agg(F.count(F.lit(1)).alias("n")), ["a"], "x")


def _edge_stats(e: DataFrame) -> tuple[int, int]:
    """Estimated bytes and pair rows (sum of squared item popularity)."""
    per_item = e.groupBy("i").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum(F.length(F.col("i").cast("string")) + F.length(F.col("a").cast("string"))).alias("chars"),
    )
    row = per_item.agg(
        F.coalesce(F.sum("k"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum("chars"), F.lit(0)).alias("chars"),
        F.coalesce(F.sum(F.col("k") * F.col("k")), F.lit(0)).alias("pairs"),
    ).first()
    rows = int(row["rows"])
    return int(row["chars"]) + ROW_OVERHEAD_BYTES * rows, int(row["pairs"])


def _broadcast_pairs(first: DataFrame, en: DataFrame, partitions: int) -> DataFrame:
    # Hash-partition the (small) edge table by actor id; the pair rows built
    # from it then stay in their task, and the count needs no exchange.
    left = first.repartition(partitions, "x").select("i", F.col("x").alias("x1"), F.col("n").alias("n1"))
    right = en.select("i", F.col("x").alias("x2"), F.col("n").alias("n2"))
    joined = left.join(F.broadcast(right), "i")
    return joined.groupBy("x1", "n1", "x2", "n2").agg(F.count(F.lit(1)).alias("common"))


def _grid_side(actors: DataFrame, pairs: int) -> int:
    """Groups of actors in the grid plan; it has a cell for every two of them."""
    # Nearly half of the cells stay empty, as two groups need only one.
    cells = max(2 * actors.sparkSession.sparkContext.defaultParallelism, pairs / PAIRS_PER_CELL)
    return max(math.ceil(math.sqrt(cells)), math.ceil(actors.count() / ACTORS_PER_GROUP))


def _grid_pairs(first: DataFrame, en: DataFrame, block: int, side: int, once: bool) -> DataFrame:
    """``cell, x1, n1, x2, n2, common``, partitioned by cell.

    With ``once``, pairs of two groups are counted only in the direction from the lower to the higher group.
    """
    # The number of hot items grows with the edges, so Spark picks the join
    # with their block table; the block size is the same at every size.
    popularity = en.groupBy("i").agg(F.count(F.lit(1)).alias("k"))
    hot = popularity.where(F.col("k") > block).select(
        "i", F.ceil(F.col("k") / F.lit(block)).cast("int").alias("b")
    )
    slot = F.pmod(F.xxhash64("x"), F.col("b")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("b") - 1))
    # An actor's id and its number of items share one long, which takes half the room.
    packed = F.shiftleft("x", 32).bitwiseOR(F.col("n"))

    def lists(edges: DataFrame, own: str, other: str, group: str, members: str) -> DataFrame:
        edges = edges.join(hot, "i", "left").withColumn("b", F.coalesce(F.col("b"), F.lit(1)))
        edges = edges.select("i", slot.alias(own), every.alias(other), (F.col("x") % side).cast("int").alias(group), packed.alias("p"))
        return edges.groupBy("i", own, other, group).agg(F.collect_list("p").alias(members))

    met = lists(first, "bi", "bj", "g1", "m1").join(lists(en, "bj", "bi", "g2", "m2"), ["i", "bi", "bj"])
    if once:
        met = met.where("g1 <= g2")
    cells = met.select((F.col("g1") * side + F.col("g2")).alias("cell"), "m1", "m2").repartitionById(side * side, "cell")
    rows = cells.select("cell", "m2", F.explode("m1").alias("p1")).select("cell", "p1", F.explode("m2").alias("p2"))
    counted = rows.groupBy("cell", "p1", "p2").agg(F.count(F.lit(1)).alias("common"))
    ids = [F.shiftright(f"p{k}", 32).alias(f"x{k}") for k in (1, 2)]
    sizes = [F.col(f"p{k}").bitwiseAND(F.lit((1 << 32) - 1)).alias(f"n{k}") for k in (1, 2)]
    return counted.select("cell", ids[0], sizes[0], ids[1], sizes[1], "common")


def _both_ways(pairs: DataFrame, side: int, actor: str) -> DataFrame:
    """``<actor>1, n1, <actor>2, n2, common``: pairs that were counted once, in both directions."""
    # Only a cell of one group with itself (g * side + g) has both directions already.
    ways = F.when(F.col("cell") % (side + 1) == 0, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    turned = pairs.withColumn("turned", F.explode(ways))
    ends = [(f"{c}{k}", f"{c}{3 - k}") for k in (1, 2) for c in (actor, "n")]
    return turned.select(*[F.when(F.col("turned"), F.col(other)).otherwise(F.col(own)).alias(own) for own, other in ends], "common")


def _decode_grid(counted: DataFrame, actors: DataFrame, side: int, once: bool) -> DataFrame:
    """Put the addresses back in each cell, from the addresses of its two groups."""
    # Ids are dense, so an actor's place among those of its group is its id divided by their number.
    listed = F.sort_array(F.collect_list(F.struct("x", "a")))["a"].alias("names")
    groups = materialize(actors.groupBy((F.col("x") % side).cast("int").alias("g")).agg(listed))
    lowest, highest = F.lit(0), F.lit(side - 1)
    met = {1: F.sequence(F.col("g") if once else lowest, highest), 2: F.sequence(lowest, F.col("g") if once else highest)}
    for k, cell in ((1, F.col("g") * side + F.col("other")), (2, F.col("other") * side + F.col("g"))):
        names = groups.select("g", "names", F.explode(met[k]).alias("other")).select(cell.alias("cell"), "names").repartitionById(side * side, "cell")
        # Each name is taken from its list at once, as the lists are too long to be handed on with every pair.
        name = F.get("names", F.floor(F.col(f"x{k}") / side).cast("int")).alias(f"a{k}")
        counted = counted.join(names.hint("shuffle_hash"), "cell").select(*counted.columns, name)
    return _both_ways(counted, side, "a") if once else counted.select("a1", "n1", "a2", "n2", "common")


def _decode(pairs: DataFrame, actors: DataFrame, small: bool) -> DataFrame:
    first = actors.select(F.col("x").alias("x1"), F.col("a").alias("a1"))
    second = actors.select(F.col("x").alias("x2"), F.col("a").alias("a2"))
    if small:
        # The actor table is no larger than the edge table that was measured
        # to fit a broadcast.
        first, second = F.broadcast(first), F.broadcast(second)
    return pairs.join(first, "x1").join(second, "x2").select("a1", "n1", "a2", "n2", "common")


class CountedPairs(NamedTuple):
    """Counted pairs of dense actor ids, still in the tasks that counted them."""

    #: ``x1, n1, x2, n2, common``, and ``cell`` in the grid plan.
    counted: DataFrame
    #: ``a, n, x``: each actor, its number of items and its id.
    actors: DataFrame
    #: Whether the actor table is known to be small.
    small: bool
    #: Groups of actors in the grid plan; 0 in the broadcast plan.
    side: int
    #: Whether pairs of two groups were counted in one direction only.
    once: bool = False

    def by_id(self) -> DataFrame:
        """``x1, n1, x2, n2, common``: the pairs under their actors' ids."""
        return _both_ways(self.counted, self.side, "x") if self.once else self.counted.select("x1", "n1", "x2", "n2", "common")

    def named(self) -> DataFrame:
        """``a1, n1, a2, n2, common``: the pairs under their actors' names."""
        if self.side:
            return _decode_grid(self.counted, self.actors, self.side, self.once)
        return _decode(self.counted, self.actors, self.small)


def pair_counts(
    binary: DataFrame,
    actor: str = FROM,
    item: str = TO,
    group: str | None = None,
    strategy: str = "auto",
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
    block: int = BLOCK,
    only: DataFrame | None = None,
) -> DataFrame:
    """Every ordered pair of actors sharing an item, the diagonal included.

    Returns ``a1, n1, a2, n2, common``: both actors, their numbers of distinct
    items and the number they share. ``binary`` must hold distinct
    (actor, item) pairs. ``strategy`` is ``auto``, ``broadcast`` or ``grid``.
    With ``group``, pairs are formed only inside each value of that column
    and the actors come back as structs ``(g, v)``.
    """
    return count_pairs(binary, actor, item, group, strategy, broadcast_limit_bytes, block, only).named()


def pair_counts_by_id(
    binary: DataFrame,
    actor: str = FROM,
    item: str = TO,
    group: str | None = None,
    strategy: str = "auto",
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
    block: int = BLOCK,
    only: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, bool]:
    """``pair_counts`` before the addresses are put back.

    Returns ``(counted, actors, small)``: ``x1, n1, x2, n2, common`` with
    dense actor ids (ranks by address, so id order is address order), the
    actor table ``a, n, x``, and whether the actor table is known to be small.
    ``only`` (one column ``a`` of addresses) keeps the pairs whose first actor
    is listed; the others are left out before the join.
    In the broadcast plan ``counted`` stays hash-partitioned by ``x1``, so
    per-actor work on it (top-k, counts) needs no further shuffle.
    """
    found = count_pairs(binary, actor, item, group, strategy, broadcast_limit_bytes, block, only)
    return found.by_id(), found.actors, found.small


def count_pairs(
    binary: DataFrame,
    actor: str = FROM,
    item: str = TO,
    group: str | None = None,
    strategy: str = "auto",
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
    block: int = BLOCK,
    only: DataFrame | None = None,
) -> CountedPairs:
    """``pair_counts`` as it was counted, for callers that name the actors themselves."""
    if strategy not in ("auto", "broadcast", "grid"):
        raise ValueError(f"unknown pair strategy {strategy!r}")
    if group is None:
        a, i = F.col(actor), F.col(item)
    else:
        a = F.struct(F.col(group).alias("g"), F.col(actor).alias("v"))
        i = F.struct(F.col(group).alias("g"), F.col(item).alias("v"))
    e = materialize(binary.select(a.alias("a"), i.alias("i")))
    size, pairs = _edge_stats(e)
    small = size <= broadcast_limit_bytes
    actors = _actors(e)
    # The actor table has no more rows than the edge table just measured.
    en = e.join(F.broadcast(actors) if small else actors, "a")
    if strategy == "auto":
        strategy = "broadcast" if small else "grid"
    first = en if only is None else en.join(only.select("a"), "a", "left_semi")
    if strategy == "broadcast":
        base = int(en.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return CountedPairs(_broadcast_pairs(first, en, max(base, math.ceil(pairs / PAIRS_PER_TASK))), actors, small, 0)
    side = _grid_side(actors, pairs)
    once = only is None
    return CountedPairs(_grid_pairs(first, en, block, side, once), actors, small, side, once)


def common_contracts(binary: DataFrame, **plan) -> DataFrame:
    """``wallet_1, wallet_2, common_contracts`` for every pair sharing a contract."""
    return pair_counts(binary, **plan).select(
        F.col("a1").alias("wallet_1"), F.col("a2").alias("wallet_2"), F.col("common").alias("common_contracts")
    )


def cosine(common: str | Column = "common", n1: str = "n1", n2: str = "n2") -> Column:
    """Shared count over the product of the two square roots (not the root of the product)."""
    return (F.col(common) if isinstance(common, str) else common) / (F.sqrt(F.col(n1).cast("double")) * F.sqrt(F.col(n2).cast("double")))


def cosine_scores(binary: DataFrame, **plan) -> DataFrame:
    """``wallet_1, wallet_2, common_contracts, similarity``."""
    return pair_counts(binary, **plan).select(
        F.col("a1").alias("wallet_1"),
        F.col("a2").alias("wallet_2"),
        F.col("common").alias("common_contracts"),
        cosine().alias("similarity"),
    )


def scores_from_binary(
    binary: DataFrame, actor: str = FROM, item: str = TO, names: tuple[str, str] = ("wallet_1", "wallet_2"), **plan
) -> DataFrame:
    """Cosine similarity of every ordered pair of actors sharing an item."""
    return pair_counts(binary, actor=actor, item=item, **plan).select(
        F.col("a1").alias(names[0]), F.col("a2").alias(names[1]), cosine().alias("similarity")
    )


def wallet_similarity(
    edges: DataFrame,
    weight_percentile: float | None = None,
    popularity_percentile: float | None = None,
    deny=None,
    **plan,
) -> DataFrame:
    """Clean the edges and score every ordered pair of wallets sharing a contract.

    ``edges`` has ``from_address, to_address, interactions_num``; the result
    has ``wallet_1, wallet_2, similarity`` with both directions and the
    diagonal. Empty input gives an empty result.
    """
    from kinship.operators.cleaning import clean_edges
    from kinship.operators.edges import binary_edges

    # The edges feed both cutoffs and the filters: compute them once.
    stored = materialize(edges.select(FROM, TO, WEIGHT))
    cleaned = clean_edges(stored, weight_percentile, popularity_percentile, deny)
    return scores_from_binary(binary_edges(cleaned), **plan)


def wallet_similarity_ids(
    edges: DataFrame,
    weight_percentile: float | None = None,
    popularity_percentile: float | None = None,
    deny=None,
    **plan,
) -> tuple[DataFrame, DataFrame, bool]:
    """``wallet_similarity`` on dense wallet ids: ``(scores, actors, small)``.

    ``scores`` has ``wallet_1, wallet_2`` as ids (ranks by address) and
    ``similarity``; ``decode_wallets`` turns id columns back into addresses.
    Lookups that keep few rows per wallet run on ids and decode only what
    they keep.
    """
    from kinship.operators.cleaning import clean_edges
    from kinship.operators.edges import binary_edges

    stored = materialize(edges.select(FROM, TO, WEIGHT))
    cleaned = clean_edges(stored, weight_percentile, popularity_percentile, deny)
    counted, actors, small = pair_counts_by_id(binary_edges(cleaned), **plan)
    scores = counted.select(
        F.col("x1").alias("wallet_1"), F.col("x2").alias("wallet_2"), cosine().alias("similarity")
    )
    return scores, actors, small


def decode_wallets(df: DataFrame, actors: DataFrame, small: bool, columns: list[str]) -> DataFrame:
    """Replace each id column in ``columns`` with the wallet address."""
    out = df
    for c in columns:
        lookup = actors.select(F.col("x").alias(c), F.col("a").alias(f"_{c}"))
        out = out.join(F.broadcast(lookup) if small else lookup, c).withColumn(c, F.col(f"_{c}")).drop(f"_{c}")
    return out


def wallet_similarity_by(
    edges: DataFrame,
    by: str,
    weight_percentile: float | None = None,
    popularity_percentile: float | None = None,
    deny=None,
    **plan,
) -> DataFrame:
    """``wallet_similarity`` run separately for each value of column ``by``.

    Cutoffs are taken inside each group, and only wallets of the same group
    are paired. Returns ``<by>, wallet_1, wallet_2, similarity``.
    """
    from kinship.operators.cleaning import clean_edges_by

    stored = materialize(edges.select(by, FROM, TO, WEIGHT))
    cleaned = clean_edges_by(stored, by, weight_percentile, popularity_percentile, deny)
    binary = cleaned.select(by, FROM, TO).distinct()
    counted = pair_counts(binary, group=by, **plan)
    return counted.select(
        F.col("a1.g").alias(by),
        F.col("a1.v").alias("wallet_1"),
        F.col("a2.v").alias("wallet_2"),
        cosine().alias("similarity"),
    )


def contract_similarity(binary: DataFrame, **plan) -> DataFrame:
    """The cosine measure turned around: contracts scored by the wallets they share."""
    return scores_from_binary(binary, actor=TO, item=FROM, names=("contract_1", "contract_2"), **plan)
