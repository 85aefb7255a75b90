"""Toxic passages as maximum-scoring segments of token log-odds.

`fit_toxicity` counts tokens in labelled documents and turns them into log-odds
with Dirichlet priors. `segments` finds, in one linear scan, every maximal
passage whose summed log-odds no extension or cut improves. The best passage
score of harmless documents follows an extreme-value law, which turns each
score into the chance of seeing it in a harmless text of that length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from kinship.llm.quality import labelled_rows
from kinship.llm.storage import stored

#: Tokens are counted in this many hashed slots, which bounds the model at any vocabulary.
SLOTS = 1 << 18
_STEM = 4
_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
_KEPT_WORDS = 1 << 19


def _slots(word: bytes) -> tuple[int, int]:
    """The slots of a word and of its stem (its first letters); those of stems follow those of words."""
    return crc32(word) % SLOTS, SLOTS + crc32(word[:_STEM], 1) % SLOTS


def _tokens(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split()


def segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, sum)`` of ``scores``, by start; ``end`` is exclusive.

    Each segment knows the nearest one before it with a smaller sum before its start. The search for a partner
    follows these links, and links that it has followed are never needed again, so the scan takes linear time.
    """
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum at the end, place of the partner
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, low, partner = i, before, len(found) - 1
        while True:
            while partner >= 0 and found[partner][2] >= low:
                partner = found[partner][4]
            if partner < 0 or found[partner][3] >= total:
                break
            start, _, low, _, before_it = found[partner]
            del found[partner:]
            partner = before_it
        found.append((start, i + 1, low, total, partner))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def _passages(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """`segments` of a whole text, with each run of tokens that lower the sum taken as one."""
    good = np.flatnonzero(weights > 0)
    if not len(good):
        return []
    sums = np.concatenate([[0.0], np.cumsum(weights)])
    runs: list[float] = []
    for a, b in zip(good.tolist(), [*good[1:].tolist(), None], strict=True):
        runs.append(float(weights[a]))
        if b is not None:
            runs.append(float(sums[b] - sums[a + 1]))
    return [(int(good[a // 2]), int(good[(b - 1) // 2]) + 1, s) for a, b, s in segments(runs)]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds by slot, the extreme-value law of harmless passages, and how passages add up to a score."""

    odds: np.ndarray
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def weights(self, tokens: list[bytes], known: dict[bytes, float]) -> np.ndarray:
        for word in set(tokens).difference(known):
            a, b = _slots(word)
            known[word] = float(self.odds[a] + self.odds[b])
        return np.fromiter(map(known.__getitem__, tokens), np.float64, len(tokens))

    def surprise(self, length: int, score: float) -> float:
        """Minus the log of the chance that a harmless text of this length holds a passage of this score."""
        expected = self.scale * length * np.exp(-self.decay * score)
        return float(-np.log(max(-np.expm1(-expected), 1e-300)))

    def evidence(self, tokens: list[bytes], known: dict[bytes, float], significance: float = 0.01) -> tuple[float, list[tuple[int, int, float]]]:
        """Summed surprise of all significant passages (of the best one, if none is), and those passages."""
        each = [(a, b, self.surprise(len(tokens), s)) for a, b, s in _passages(self.weights(tokens, known))]
        toxic = [x for x in each if x[2] >= -np.log(significance)]
        return (sum(x[2] for x in toxic) if toxic else max((x[2] for x in each), default=0.0)), toxic

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * np.log1p(evidence) + self.offset, -500, 500))))

    def score(self, text: Column | str) -> Column:
        """Struct of ``score`` (0 to 1) and ``passages`` (token ranges with their surprise) of each whole text."""
        passage = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("surprise", DoubleType())])
        kind = StructType([StructField("score", DoubleType()), StructField("passages", ArrayType(passage))])

        @F.arrow_udf(returnType=kind)
        def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known: dict[bytes, float] = {}
            for texts in batches:
                rows = []
                for text in texts.to_pylist():
                    evidence, toxic = self.evidence(_tokens(text), known)
                    rows.append({"score": self.probability(evidence), "passages": [{"start": a, "end": b, "surprise": s} for a, b, s in toxic]})
                    if len(known) > _KEPT_WORDS:
                        known.clear()
                yield pa.array(rows, pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("surprise", pa.float64())])))]))

        return of(text)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of one partition by class and slot; one more slot holds them all."""
    counts = np.zeros((2, 2 * SLOTS + 1), np.int64)
    known: dict[bytes, tuple[int, int]] = {}
    for batch in batches:
        for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            tokens = _tokens(text)
            known.update((w, _slots(w)) for w in set(tokens).difference(known))
            held = {2 * SLOTS, *chain.from_iterable(known[w] for w in set(tokens))}
            counts[label, np.fromiter(held, np.int64, len(held))] += 1
            if len(known) > _KEPT_WORDS:
                known.clear()
    for label in (0, 1):
        slot = np.flatnonzero(counts[label])
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(slot), label, np.int32)), pa.array(slot.astype(np.int32)), pa.array(counts[label][slot])], ["label", "slot", "n"])


def _log_odds(counts: np.ndarray, prior: float, doubt: float, drift: float) -> np.ndarray:
    """Log-odds of words and of stems between the classes, from the documents that hold them.

    The Dirichlet prior of ``prior`` documents is spread as in the whole corpus, so what
    neither class uses more has log-odds 0. Each is then shrunk by the share of its likelihood
    ratio that ``doubt`` explains, which silences what a few documents use by chance.
    Half of ``drift`` is taken off each: harmless text must lose score as it goes on.
    """
    counts, n = counts[:, :-1].astype(float), np.maximum(counts[:, -1:].astype(float), 1)
    total = counts.sum(0)
    share = total / n.sum()
    odds = np.diff(np.log((counts + prior * share + 1e-9) / (n + prior)), axis=0)[0]
    ratio = 2 * (counts * np.log(np.maximum(counts, 1e-9) / np.maximum(n * share, 1e-9))).sum(0)
    odds *= np.clip(1 - doubt / np.maximum(ratio, 1e-9), 0, 1)
    return (odds - drift) / 2


def fit_toxicity(labelled: DataFrame, prior: float = 1.0, doubt: float = 10.0, drift: float = 0.1) -> ToxicityModel:
    """Learn from ``doc_id, text, label`` (0 or 1).

    Three quarters of the documents give the token counts, summed by Spark into a
    fixed number of slots. The rest, whose tokens the log-odds have not seen, calibrate:
    harmless ones fix the extreme-value law, all of them the final logistic curve. Only
    counts by slot and histograms reach the driver. Without both classes, every text gets one low or high score.
    """
    labelled = stored(labelled.where(F.col("label").isin(0, 1)).select("doc_id", "text", F.col("label").cast("int").alias("label")), "labelled")
    aside = F.crc32(F.concat(F.lit("calibrate"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary")) % 4 == 0
    found = labelled.where(~aside).select("text", "label").mapInArrow(_counted, "label int, slot int, n long")
    label, slot, n = (c.to_numpy() for c in found.groupBy("label", "slot").agg(F.sum("n").alias("n")).toArrow().columns)
    counts = np.zeros((2, 2 * SLOTS + 1), np.int64)
    counts[label, slot] = n
    if not counts[:, -1].all():
        return ToxicityModel(np.zeros(2 * SLOTS), offset=3.0 if counts[1, -1] else -3.0)
    return _calibrated(ToxicityModel(_log_odds(counts, prior, doubt, drift)), labelled.where(aside))


def _calibrated(model: ToxicityModel, documents: DataFrame) -> ToxicityModel:
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for batch in batches:
            rows = []
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                tokens = _tokens(text)
                top = max((s for *_, s in _passages(model.weights(tokens, known))), default=0.0)
                rows.append((label, round(np.log2(len(tokens) + 1) * 4), round(top * 8)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int32())] * 3, ["label", "length", "top"])

    found = documents.select("text", "label").mapInArrow(best, "label int, length int, top int").groupBy("label", "length", "top").count()
    label, length, top, n = (c.to_numpy().astype(float) for c in found.toArrow().columns)
    length, top = np.exp2(length / 4), top / 8
    clean = (label == 0) & (length > 1.5)
    if not n[clean].sum() or not n[label == 1].sum():
        return ToxicityModel(model.odds, offset=-2.0)
    decay, scale = _extreme_value(length[clean], top[clean], n[clean])
    model = ToxicityModel(model.odds, decay, scale)
    x = np.log1p([model.surprise(a, s) for a, s in zip(length, top, strict=True)])
    slope, offset = _logistic(x, label, n)
    return ToxicityModel(model.odds, decay, scale, slope, offset)


def _extreme_value(length: np.ndarray, top: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Decay and scale of the law P(best < s) = exp(-scale * length * exp(-decay * s)), by maximum likelihood."""
    best = (-np.inf, 1.0, 1.0)
    for decay in np.geomspace(0.1, 10, 80):
        tail = length * np.exp(-decay * top)
        scale = n.sum() / max((n * tail).sum(), 1e-300)
        fit = (n * (np.log(decay * scale * length) - decay * top - scale * tail)).sum()
        best = max(best, (fit, decay, scale))
    return float(best[1]), float(best[2])


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one feature, lightly regularised, by Newton steps."""
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (n * (y - p)) - 0.1 * beta
        beta += np.clip(np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope), -5, 5)
    return float(beta[0]), float(beta[1])


def toxicity_model(documents: DataFrame, labels: DataFrame, most: int = 50_000) -> ToxicityModel:
    """The model of ``labels.toxic``, learned from at most ``most`` documents, none of them held out."""
    return fit_toxicity(labelled_rows(documents.select("doc_id", "text"), labels, "toxic", most))
