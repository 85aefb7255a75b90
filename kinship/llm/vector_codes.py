"""Vectors as short codes: each part of a vector is replaced by the nearest entry of a small codebook.

The codebooks are learned in rounds of assigning all parts and averaging. The nearest entry is found with a tree over
the entries: a node has a few split points, every other entry goes with the nearest of them, and
the node stores the range of distances from each split point to each of these groups. The
distance of a part to a split point then rules out whole groups. All distances are compared as whole
numbers, so ties are exact and the result is that of comparing with every entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

#: Split points in a node of the tree.
SPLITS = 4
#: Whole components must stay below this, so that squared distances fit 64 bits.
LARGEST = 1 << 29


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances, exact."""
    return ((a - b) ** 2).sum(-1)


@dataclass(frozen=True)
class SplitTree:
    """Split points as places in the codebook, the nearest and farthest entry of each group from each of them, and the groups."""

    splits: np.ndarray
    near: np.ndarray
    far: np.ndarray
    groups: list[SplitTree | None]


def split_tree(entries: np.ndarray, places: np.ndarray | None = None) -> SplitTree:
    """The tree over ``entries`` (those at ``places``); split points are chosen far apart from each other."""
    places = np.arange(len(entries)) if places is None else places
    points, chosen = entries[places], [0]
    gap = _apart(points, points[0])
    gap[0] = -1
    while len(chosen) < min(SPLITS, len(places)):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _apart(points, points[chosen[-1]]))
        gap[chosen] = -1
    away = np.sqrt(_apart(points[chosen][:, None], points))
    group = away.argmin(0)
    group[chosen] = np.arange(len(chosen))
    near = np.stack([away[:, group == j].min(1) for j in range(len(chosen))], 1)
    far = np.stack([away[:, group == j].max(1) for j in range(len(chosen))], 1)
    others = [places[(group == j) & ~np.isin(np.arange(len(places)), chosen)] for j in range(len(chosen))]
    return SplitTree(places[chosen], near, far, [split_tree(entries, o) if len(o) else None for o in others])


def nearest_entries(tree: SplitTree, entries: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and squared distance of the entry nearest to each part; of equally near ones, the first.

    A group is ruled out only if it lies farther than the best entry so far by more than rounding can explain.
    """
    at, best = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)

    def visit(node: SplitTree, rows: np.ndarray) -> None:
        possible = np.ones((len(rows), len(node.splits)), bool)
        for i, entry in enumerate(node.splits):
            on = np.flatnonzero(possible[:, i])
            own = rows[on]
            gap = _apart(parts[own], entries[entry])
            closer = (gap < best[own]) | ((gap == best[own]) & (entry < at[own]))
            best[own[closer]], at[own[closer]] = gap[closer], entry
            away, reach = np.sqrt(gap)[:, None], np.sqrt(best[own])[:, None]
            reach = reach + 1e-9 * (1 + away + node.far[i])
            possible[on] &= (away - node.far[i] <= reach) & (node.near[i] - away <= reach)
        for i, group in enumerate(node.groups):
            if group is not None and possible[:, i].any():
                visit(group, rows[possible[:, i]])

    visit(tree, np.arange(len(parts)))
    return at, best


def whole_components(vectors: DataFrame, vector: str, factor: int) -> DataFrame:
    """``vectors`` with ``x``: each component times ``factor``, rounded down.

    Rows whose vector is null, or holds a null or non-finite component, are left out.
    """
    usable = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.where(F.col(vector).isNotNull() & usable).withColumn("x", F.transform(vector, lambda v: F.floor(v.cast("double") * factor)))


def _matrix(rows: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors cut into parts; shorter ones are padded with zeros."""
    sizes = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), parts * width), np.int64)
    out[np.arange(parts * width) < sizes[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
    if np.abs(out).max(initial=0) >= LARGEST:
        raise ValueError(f"vector components times the factor must stay below {LARGEST}")
    return out.reshape(len(rows), parts, width)


def learn_codebooks(vectors: DataFrame, key: str, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """The entries of each part (parts x entries x components) after ``rounds`` of assigning and averaging.

    They start as the parts of the vectors ``x`` with the smallest ``key``. An average is rounded down; an entry without parts
    stays as it is. Vectors of unequal length count as padded with zeros. Only sums by entry reach the driver.
    """
    first = [r.x for r in vectors.select(key, "x").orderBy(key, "x").limit(entries).collect()]
    width = -(-(vectors.agg(F.max(F.size("x"))).first()[0] or 1) // parts)
    books = _matrix(pa.array(first, pa.list_(pa.int64())), parts, width).transpose(1, 0, 2).copy()

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, sums = [split_tree(b) for b in books], np.zeros((parts, len(first), width + 1), np.int64)
        for batch in batches:
            x = _matrix(batch.column(0), parts, width)
            for part, (tree, book) in enumerate(zip(trees, books, strict=True)):
                at, _ = nearest_entries(tree, book, x[:, part])
                np.add.at(sums[part], at, np.concatenate([x[:, part], np.ones((len(x), 1), np.int64)], 1))
        slots = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(sums.ravel()[slots])], ["slot", "total"])

    for _ in range(rounds if first else 0):
        slot, total = (c.to_numpy() for c in vectors.select("x").mapInArrow(summed, "slot int, total long").groupBy("slot").agg(F.sum("total")).toArrow().columns)
        sums = np.zeros(books.shape[:2] + (width + 1,), np.int64)
        sums.ravel()[slot] = total
        count = sums[:, :, -1:]
        books = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)
    return books


def codes(x: Column | str, books: np.ndarray) -> Column:
    """Struct of ``codes``, the place of the nearest entry for each part of ``x``, and ``error``, the summed squared distances."""
    parts, _, width = books.shape

    @F.arrow_udf(returnType=StructType([StructField("codes", ArrayType(IntegerType())), StructField("error", LongType())]))
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = [split_tree(b) for b in books]
        for rows in batches:
            found = [nearest_entries(t, b, p) for t, b, p in zip(trees, books, _matrix(rows, parts, width).transpose(1, 0, 2), strict=True)]
            at = np.stack([a for a, _ in found], 1).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * parts), pa.array(at.ravel()))
            yield pa.StructArray.from_arrays([lists, pa.array(sum(e for _, e in found))], ["codes", "error"])

    return of(x)


def codebooks_sha256(books: np.ndarray) -> str:
    """Digest of all components in order, as decimal text joined by commas."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
