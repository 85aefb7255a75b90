"""Exact top-k inner products with distances to pivots as bounds.

A coordinate that lifts every vector to one common norm turns inner products
into distances: the largest product is the shortest distance. Distances of all vectors to
many pivots are computed once; by the triangle inequality their largest difference bounds
a distance from below. Each query takes its candidates in the order of that bound and
stops once no bound can beat its k-th best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinship.llm.storage import stored

_STEP = 512


def whole_vectors(vectors: DataFrame, key: str, vector: str, factor: int) -> DataFrame:
    """``id, x``: each vector's components times ``factor``, rounded down.

    Vectors that are null, or hold a null or non-finite component, are left out.
    """
    usable = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    whole = F.transform(vector, lambda v: F.floor(v.cast("double") * factor).cast("double"))
    return vectors.where(F.col(vector).isNotNull() & usable).select(F.col(key).alias("id"), whole.alias("x"))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for row, values in zip(out, rows, strict=True):
        row[: len(values)] = values
    return out


def _distances(x: np.ndarray, lift: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (x**2).sum(1)[:, None] + lift[:, None] ** 2 + (pivots**2).sum(1) - 2 * (x @ pivots[:, :-1].T + np.outer(lift, pivots[:, -1]))
    return np.sqrt(np.maximum(square, 0))


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 32, block_rows: int = 8192, query_rows: int = 1024) -> DataFrame:
    """``query_id, rank, id, score``: for each query the ``k`` vectors with the largest inner product.

    Both tables have ``id, x`` with whole-numbered components; shorter vectors count as
    padded with zeros. A query's own id is no candidate; ties go to the smaller id.
    Candidates and queries meet in blocks of bounded size, so no task holds either table.
    """
    size = vectors.agg(F.count(F.lit(1)), F.max(F.size("x")), F.max(F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v))).first()
    count, width, largest = size[0] or 0, max(size[1] or 1, 1), float(size[2] or 0)
    chosen = vectors.orderBy(F.xxhash64("id")).limit(pivots).collect()
    base = _matrix(pd.Series([r.x for r in chosen]), width) if chosen else np.zeros((1, width))
    base = np.hstack([base, np.sqrt(np.maximum(largest - (base**2).sum(1), 0))[:, None]])
    n_blocks, n_groups = -(-count // block_rows) or 1, None

    def measured(lifted: bool):
        def rows(parts):
            for part in parts:
                x = _matrix(part["x"], width)
                lift = np.sqrt(np.maximum(largest - (x**2).sum(1), 0)) if lifted else np.zeros(len(x))
                yield part.assign(far=list(_distances(x, lift, base)))

        return rows

    kind = "id long, x array<double>, far array<double>"
    table = stored(vectors.select("id", "x").mapInPandas(measured(True), kind), "pivot-distances")
    asked = stored(queries.select("id", "x").mapInPandas(measured(False), kind), "query-distances")
    n_groups = -(-asked.count() // query_rows) or 1
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    cells = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("*", spread(n_groups).cast("int").alias("g")).select("*", cells(n_blocks).alias("b"))
    right = table.select("*", spread(n_blocks).cast("int").alias("b")).select("*", cells(n_groups).alias("g"))

    def best(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        if own.empty or other.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
        other = other.sort_values("id")
        ids, x, far = other["id"].to_numpy(), _matrix(other["x"], width), np.stack(other["far"].to_numpy())
        out = []
        for query, q, near in zip(own["id"], _matrix(own["x"], width), own["far"], strict=True):
            bound = np.abs(far - near).max(1)
            reach = (q @ q + largest - np.maximum(bound - 1e-6 * (1 + bound), 0) ** 2) / 2 + 1e-6
            order = np.argsort(-reach, kind="stable")
            top_ids, top = np.array([], ids.dtype), np.array([])
            for start in range(0, len(order), _STEP):
                if len(top) == k and reach[order[start]] < top[-1]:
                    break
                take = order[start : start + _STEP]
                take = take[ids[take] != query]
                top_ids, top = np.concatenate([top_ids, ids[take]]), np.concatenate([top, x[take] @ q])
                first = np.lexsort((top_ids, -top))[:k]
                top_ids, top = top_ids[first], top[first]
            out.append(pd.DataFrame({"query_id": query, "id": top_ids, "score": np.rint(top).astype("int64")}))
        return pd.concat(out)

    met = left.groupBy("b", "g").cogroup(right.groupBy("b", "g")).applyInPandas(best, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
