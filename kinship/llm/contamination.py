"""Documents that hold passages of benchmark items.

A similar passage shares most shingles with its item, so every few words a shingle is looked up, and windows as long
as the item are tried wherever enough of them match, in whatever order. Such a window and its item are compared
by SimHash: fingerprints within the radius agree in at least one of more blocks than the radius has bits, so an equality
join on item and block finds them all. The exact similarity of the weighted shingles decides.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.llm.storage import stored

#: An index of benchmark shingles up to this many rows is broadcast; a larger one is joined by shuffling.
BROADCAST_ROWS = 2_000_000
#: Shingles are looked up at least every so many words; the more are, the fewer windows come into question.
MOST_STEPS = 2


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles(own: Column, size: int, step: int = 1) -> Column:
    """Hashes of every ``step``-th run of ``size`` words; none for fewer words."""
    last = F.size(own) - size
    at = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(F.array_join(F.slice(own, i + 1, size), " ")))


def _simhash(hashes: Column) -> Column:
    """64-bit fingerprint: a bit is set if it is set in over half of the hashes, repeats included.

    One sum counts two bits, 32 apart.
    """
    nothing = F.lit(0).cast("long")

    def pair(low: int) -> Column:
        ones = F.aggregate(hashes, nothing, lambda n, h: n + F.shiftrightunsigned(h, low).bitwiseAND(F.lit(0x1_0000_0001)))
        bit = lambda n, at: F.when(F.shiftrightunsigned(n, at).bitwiseAND(F.lit(0xFFFF_FFFF)) * 2 > F.size(hashes), F.lit(1).cast("long")).otherwise(nothing)
        return F.element_at(F.transform(F.array(ones), lambda n: F.shiftleft(bit(n, 0), low).bitwiseOR(F.shiftleft(bit(n, 32), low + 32))), 1)

    return reduce(Column.bitwiseOR, map(pair, range(32)))


def _similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity, each distinct shingle weighing as often as it occurs."""
    times = lambda rows, x: F.size(F.filter(rows, lambda y: y == x))
    weighted = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    once = F.size(F.array_distinct(a)) == F.size(a)
    shared = F.when(once, F.size(F.array_intersect(a, b))).otherwise(weighted)
    return shared / (F.size(a) + F.size(b) - shared)


def safe_step(fewest: int, similarity: float) -> int:
    """How far apart shingles may be looked up so that no similar window of ``fewest`` or more shingles is missed.

    A window as similar as that misses at most (1 - s) / (1 + s) of its shingles, so more lookups than that must fall into it.
    """
    missing = (1 - similarity) / (1 + similarity)
    sizes = range(max(1, ceil(similarity * fewest)), fewest + 1000)
    return next((k for k in range(8, 1, -1) if all(n // k > floor(missing * n + 1e-9) for n in sizes)), 1)


def _starts(places: Column, n: Column, step: int, similarity: float) -> Column:
    """Where windows of ``n`` shingles may begin that hold enough of the matches at ``places`` (ascending) to be similar.

    Of such a window's shingles all but a few match, and so do those of them that were looked up.
    """
    fewest = F.least(F.floor(n / step) - F.floor(n * (1 - similarity) / (1 + similarity) + 1e-9), F.floor(n * similarity / step)) - 1
    need = F.greatest(fewest, F.lit(1)).cast("int")

    def around(i: Column) -> Column:
        first, last = F.get(places, i), F.get(places, i + need - 1)
        return F.when(last - first < n, F.sequence(F.greatest(last - n + 1, F.lit(0)), first)).otherwise(F.array().cast("array<int>"))

    some = F.when(F.size(places) >= need, F.transform(F.sequence(F.lit(0), F.greatest(F.size(places) - need, F.lit(0))), around))
    return F.array_distinct(F.flatten(F.coalesce(some, F.array().cast("array<array<int>>"))))


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, size: int = 5, similarity: float = 0.8, radius: int = 24) -> DataFrame:
    """``doc_id, item_id, similarity, first_word`` of every item that a document holds a similar passage of.

    Items and documents with fewer than ``size`` words, null texts included, match nothing. Similar windows at
    several places count once, by the most similar and then the first. Documents that share a ``doc_id``, or have none, are
    told apart by their texts.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("own")).where(F.size("own") >= size)
    items = items.select(F.monotonically_increasing_id().alias("entry"), "item_id", shingles(F.col("own"), size).alias("item"))
    items = stored(items.withColumn("mark", _simhash(F.col("item"))), "benchmark-items")
    index = items.select("entry", F.size("item").alias("n"), F.explode(F.array_distinct("item")).alias("hash"))
    rows, fewest = items.agg(F.sum(F.size("item")), F.min(F.size("item"))).first()
    small = (lambda table: F.broadcast(table)) if (rows or 0) <= BROADCAST_ROWS else (lambda table: table)
    step = min(safe_step(fewest or 1, similarity), MOST_STEPS)
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), words(F.col("text")).alias("words"))
    looked = texts.select("row", F.posexplode(shingles(F.col("words"), size, step)).alias("place", "hash"))
    met = looked.join(small(index), "hash").groupBy("row", "entry", "n").agg(F.sort_array(F.collect_set(F.col("place") * step)).alias("places"))
    starts = met.select("row", "entry", "n", _starts(F.col("places"), F.col("n"), step, similarity).alias("starts")).where(F.size("starts") > 0)
    starts = stored(starts.groupBy("row").agg(F.collect_list(F.struct("entry", "n", "starts")).alias("met")), "window-starts")
    held = texts.join(starts, "row").select("row", "doc_id", shingles(F.col("words"), size).alias("own"), "met")
    inside = lambda m: F.array_distinct(F.transform(m["starts"], lambda a: F.least(a, F.greatest(F.size("own") - m["n"], F.lit(0)))))
    cut = lambda m: F.transform(inside(m), lambda a: F.struct(m["entry"].alias("entry"), a.alias("first"), F.slice("own", a + 1, m["n"]).alias("window")))
    windows = held.select("row", "doc_id", F.inline(F.flatten(F.transform("met", cut))))
    windows = stored(windows.withColumn("print", _simhash(F.col("window"))), "window-fingerprints")
    edges = [round(64 * i / (radius + 1)) for i in range(radius + 2)]
    parts = list(zip(edges, edges[1:], strict=False))
    bits = lambda mark: F.array(*(F.shiftrightunsigned(mark, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in parts))
    marks = items.select("entry", "mark", F.posexplode(bits(F.col("mark"))).alias("block", "bits"))
    differ = F.col("print").bitwiseXOR(F.col("mark"))
    once = F.array_position(bits(differ), F.lit(0).cast("long")) == F.col("block") + 1
    pairs = windows.select("*", F.posexplode(bits(F.col("print"))).alias("block", "bits")).join(small(marks), ["entry", "block", "bits"])
    pairs = pairs.where((F.bit_count(differ) <= radius) & once).select("row", "doc_id", "entry", "first", "window")
    scored = pairs.join(small(items.select("entry", "item_id", "item")), "entry").withColumn("similarity", _similarity(F.col("window"), F.col("item")))
    best = scored.where(F.col("similarity") >= similarity).groupBy("row", "doc_id", "item_id").agg(F.max(F.struct("similarity", -F.col("first"))).alias("best"))
    return best.select("doc_id", "item_id", F.col("best.similarity").alias("similarity"), (-F.col("best.col2")).alias("first_word"))
