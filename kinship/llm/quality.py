"""Document quality from a regularised quadratic discriminant over document statistics.

Each text becomes a short vector of transformed statistics (`text_statistics`).
`fit_discriminant` learns one Gaussian per class from sums that Spark aggregates
over every labelled row, shrinks both covariances, and keeps their Cholesky
factors; `Discriminant.score` turns the Mahalanobis log-density difference into
the probability of class 1.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import islice
from operator import add, eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

#: What each element of the statistics vector measures, before its transform.
STATISTICS = (
    "words",
    "distinct words",
    "mean word length",
    "upper-case share of letters",
    "share of symbols",
    "share of digits",
    "share of common punctuation",
    "share of words equal to the word before",
)
_COMMON = np.frombuffer(b".,;:'\"?-()", np.uint8)


def _statistics(texts: list[bytes | None]) -> np.ndarray:
    out = np.zeros((len(texts), len(STATISTICS)))
    for row, text in zip(out, texts, strict=True):
        text = text or b""
        words = text.split()
        n = len(words)
        byte = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        size = n and len(text) - int(byte[[9, 10, 11, 12, 13, 32]].sum())
        upper, lower, digits, common = int(byte[65:91].sum()), int(byte[97:123].sum()), int(byte[48:58].sum()), int(byte[_COMMON].sum())
        symbols = max(0, int(byte[33:127].sum()) - upper - lower - digits - common)
        repeats = sum(map(eq, words, islice(words, 1, None)))
        row[:] = n, len(set(words)), size / max(n, 1), upper / (upper + lower + 8), symbols / (size + 8), digits / (size + 8), common / (size + 8), repeats / (n + 4)
    out[:, :3] = np.log1p(out[:, :3])
    out[:, 3:] = np.sqrt(out[:, 3:])
    return out


@F.arrow_udf(returnType=ArrayType(DoubleType()))
def text_statistics(text: pa.Array) -> pa.Array:
    """The transformed statistics of each whole text; a null text counts as empty."""
    found = _statistics(text.cast(pa.binary()).to_pylist())
    offsets = np.arange(0, found.size + 1, len(STATISTICS), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))


@dataclass(frozen=True)
class Discriminant:
    """Class priors (as a log ratio), means, inverse Cholesky factors and log determinants."""

    log_prior: float
    means: tuple[np.ndarray, ...]
    whiteners: tuple[np.ndarray, ...]
    log_dets: tuple[float, ...]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        if not self.means:
            return np.full(len(x), self.log_prior)
        density = [-0.5 * (((x - m) @ w.T) ** 2).sum(1) - d for m, w, d in zip(self.means, self.whiteners, self.log_dets, strict=True)]
        return self.log_prior + density[1] - density[0]

    def score(self, statistics: Column) -> Column:
        """Probability of class 1, from 0 to 1, for a column of statistics vectors."""

        @F.arrow_udf(returnType=DoubleType())
        def probability(x: pa.Array) -> pa.Array:
            rows = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), len(STATISTICS))
            return pa.array(1 / (1 + np.exp(-np.clip(self.log_odds(rows), -500, 500))))

        return probability(statistics)


def fit_discriminant(labelled: DataFrame, pooling: float = 0.1, ridge: float = 0.01) -> Discriminant:
    """Learn from ``statistics, label`` (0 or 1; other labels are ignored).

    All rows count: Spark sums the vectors and their products per class, and only
    those two rows of sums reach the driver. Each covariance moves by ``pooling``
    towards the pooled one and by ``ridge`` towards a multiple of the identity.
    With a class missing, every score is the smoothed share of class 1.
    """
    d = len(STATISTICS)
    x = [F.col("statistics")[i] for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    sums = [F.count(F.lit(1)), *(F.sum(v) for v in x), *(F.sum(x[i] * x[j]) for i, j in pairs)]
    found = {r[0]: np.array(r[1:], float) for r in labelled.where(F.col("label").isin(0, 1)).groupBy("label").agg(*sums).collect()}
    count = [found[k][0] if k in found else 0.0 for k in (0, 1)]
    log_prior = float(np.log((count[1] + 1) / (count[0] + 1)))
    if min(count) < 2:
        return Discriminant(log_prior, (), (), ())
    means, spreads = [], []
    for k in (0, 1):
        mean = found[k][1 : d + 1] / count[k]
        products = np.zeros((d, d))
        for (i, j), v in zip(pairs, found[k][d + 1 :] / count[k], strict=True):
            products[i, j] = products[j, i] = v
        means.append(mean)
        spreads.append(products - np.outer(mean, mean))
    pooled = reduce(add, (c * s for c, s in zip(count, spreads, strict=True))) / sum(count)
    whiteners, log_dets = [], []
    for spread in spreads:
        mixed = (1 - pooling) * spread + pooling * pooled
        mixed = (1 - ridge) * mixed + (ridge * np.trace(mixed) / d + 1e-9) * np.eye(d)
        factor = np.linalg.cholesky(mixed)
        whiteners.append(np.linalg.inv(factor))
        log_dets.append(float(np.log(np.diag(factor)).sum()))
    return Discriminant(log_prior, tuple(means), tuple(whiteners), tuple(log_dets))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_rows(rows: DataFrame, labels: DataFrame, label: str, most: int | None = None) -> DataFrame:
    """``rows`` that have a label and aren't held out, with it as ``label``.

    A document labelled several times counts once, by its largest label. With ``most``, that many labels at most are
    used, chosen by a hash of ``doc_id``; they are then few enough to go to the rows, which stay where they are.
    """
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max(label).alias("label"))
    if most is not None:
        known = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return rows.join(known, "doc_id")


def quality_model(statistics: DataFrame, labels: DataFrame) -> Discriminant:
    """The discriminant of ``labels.quality``, learned from ``doc_id, statistics`` that aren't held out."""
    return fit_discriminant(labelled_rows(statistics, labels, "quality"))
