"""Languages of the words in code-switched text, by a linear-chain conditional random field.

Every word has weights per language from its affixes, its letter n-grams and its place in the lexicon of
the training words; learned transitions say how readily one language follows another. Forward-backward sums over all
labellings of a text give each word's probability of each language, and so the share
of the text that each language has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from kinship.llm.storage import stored

#: What text without a letter is labelled.
UNDETERMINED = "und"
#: Features are hashed into this many slots, which bounds the model at any vocabulary.
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Words in one stretch of a document that training takes, and stretches of one document.
STRETCH, STRETCHES = 20, 10
_LONGEST_STRETCH = 2000
_KEPT_WORDS = 1 << 19
_WORDS_AT_ONCE = 200_000
#: So many steps may pass before products are scaled.
_UNSCALED = 6

_words = regex.compile(r"\p{L}[\p{L}\p{M}]*+").findall


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all features of all words, and the place of the word that each belongs to.

    Features are the affixes of one to three letters, all runs of three letters (word ends included) and the word itself.
    """
    letters = np.frombuffer(f"<{'><'.join(words)}>".encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 2)
    first, every = ends - sizes - 2, np.arange(len(words))

    def runs(at: np.ndarray, size: int) -> np.ndarray:
        mixed = np.full(len(at), size, np.uint64)
        for i in range(size):
            mixed = (mixed ^ letters[at + i]) * _MIX
        return mixed

    owner = np.repeat(every, sizes)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    long = every[sizes >= 3]
    powers = np.cumprod(np.full(int(sizes.max(initial=0)), _MIX))
    whole = np.add.reduceat(letters[first[owner] + 1 + within] * powers[within], np.cumsum(sizes) - sizes)
    hashes = [runs(first[owner] + within, 3), runs(first, 2), runs(ends - 2, 2), runs(first[long], 4), runs(ends[long] - 4, 4), whole]
    slots = (np.concatenate(hashes) * _MIX) >> np.uint64(64 - SLOT_BITS)
    return slots.astype(np.int64), np.concatenate([owner, every, every, long, long, every])


def _sums(owner: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(owner, column, n) for column in rows.T], 1)


def _potentials(words: list[str], weights: np.ndarray) -> np.ndarray:
    slots, owner = _features(words)
    return _sums(owner, weights[slots], len(words))


def _scaled(rows: np.ndarray, axes: tuple[int, ...]) -> np.ndarray:
    return rows / rows.sum(axes, keepdims=True)


def forward_backward(words: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward weights of many texts laid end to end; ``starts`` marks the first word of each.

    ``words`` (per word and language) and ``moves`` (from and to a language) are positive factors. The row of words is
    cut into equal pieces that advance side by side: products of their factors carry the weights from one piece to
    the next, so the work is linear in the words however long a text is. Each row is scaled to the sum 1.
    """
    n, k = words.shape
    steps = max(1, int(np.sqrt(n) / 3))
    pieces = -(-n // steps)
    own = np.ones((pieces * steps, k))
    own[:n] = words
    new = np.ones(pieces * steps, bool)
    new[:n] = starts
    own, new = own.reshape(pieces, steps, k).swapaxes(0, 1).copy(), new.reshape(pieces, steps).T
    begun = [np.flatnonzero(row) for row in new]
    whole = np.broadcast_to(np.eye(k), (pieces, k, k))
    for t in range(steps):
        after = (whole.reshape(-1, k) @ moves).reshape(pieces, k, k)
        after[begun[t]] = whole[begun[t]].sum(2, keepdims=True)
        whole = after * own[t][:, None]
        if t % _UNSCALED == 0 or t == steps - 1:
            whole = _scaled(whole, (1, 2))
    before, after = np.full((pieces, k), 1 / k), np.full((pieces, k), 1 / k)
    for i in range(1, pieces):
        before[i] = before[i - 1] @ whole[i - 1]
        before[i] /= before[i].sum()
        after[-i - 1] = whole[-i] @ after[-i]
        after[-i - 1] /= after[-i - 1].sum()
    forward, backward = np.empty_like(own), np.empty_like(own)
    for t in range(steps):
        before = before @ moves
        before[begun[t]] = 1.0
        before *= own[t]
        before /= before.sum(1, keepdims=True)
        forward[t] = before
    for t in range(steps - 1, -1, -1):
        backward[t] = after
        held = own[t] * after
        after = held @ moves.T
        after[begun[t]] = held[begun[t]].sum(1, keepdims=True)
        after /= after.sum(1, keepdims=True)
    return tuple(x.swapaxes(0, 1).reshape(-1, k)[:n] for x in (forward, backward))


def _factors(potentials: np.ndarray, axis: int | None = 1) -> np.ndarray:
    """Potentials as factors, bounded so that no product of a few vanishes."""
    return np.exp(np.maximum(potentials - potentials.max(axis, keepdims=True), -30.0))


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the features and of the transitions, for the languages in this order."""

    languages: tuple[str, ...]
    weights: np.ndarray
    moves: np.ndarray

    def chances(self, potentials: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Each word's probability of each language, given all words of its text."""
        forward, backward = forward_backward(_factors(potentials), starts, _factors(self.moves, None))
        return _scaled(forward * backward, (1,))

    def label(self, text: Column | str) -> Column:
        """Struct of ``lang``, ``score`` and ``passages`` of each whole text.

        ``lang`` has the largest expected share of the words, which is ``score``; of equal ones it is the first
        by name. ``passages`` are the runs of words with one likeliest language. A text without letters,
        null or not, is ``und`` with score 0 and no passages, as is every text if no language was learned.
        """
        passage = StructType([StructField("first_word", IntegerType()), StructField("words", IntegerType()), StructField("lang", StringType())])
        kind = StructType([StructField("lang", StringType()), StructField("score", DoubleType()), StructField("passages", ArrayType(passage))])

        @F.arrow_udf(returnType=kind)
        def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known, table = {}, np.zeros((0, len(self.languages)))
            for texts in batches:
                if len(known) > _KEPT_WORDS:
                    known, table = {}, table[:0]
                parts, held, size = [], [], 0
                for text in texts:
                    words = _words((text.as_py() or "").lower()) if self.languages else []
                    held.append(words)
                    size += len(words)
                    if size >= _WORDS_AT_ONCE:
                        table = self._learn(held, known, table)
                        parts.append(self._labelled(held, known, table))
                        held, size = [], 0
                table = self._learn(held, known, table)
                parts.append(self._labelled(held, known, table))
                yield pa.concat_arrays(parts)

        return of(text)

    def _learn(self, texts: list[list[str]], known: dict[str, int], table: np.ndarray) -> np.ndarray:
        """``table`` with the potentials of words that were not ``known`` yet."""
        new = list(set(chain.from_iterable(texts)).difference(known))
        known.update(zip(new, range(len(table), len(table) + len(new)), strict=True))
        return np.concatenate([table, _potentials(new, self.weights)]) if new else table

    def _labelled(self, texts: list[list[str]], known: dict[str, int], table: np.ndarray) -> pa.Array:
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        n, ends = int(lengths.sum()), np.cumsum(lengths)
        firsts = ends - lengths
        some = lengths > 0
        lang, score = np.full(len(texts), len(self.languages)), np.zeros(len(texts))
        starts = np.zeros(n, bool)
        starts[firsts[some]] = True
        begins, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if n:
            chances = self.chances(table[np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64, n)], starts)
            shares = np.add.reduceat(chances, firsts[some], axis=0) / lengths[some, None]
            lang[some] = np.round(shares, 12).argmax(1)
            score[some] = np.minimum(shares.max(1), 1.0)
            best = chances.argmax(1)
            begins = np.flatnonzero(starts | np.concatenate([[True], best[1:] != best[:-1]]))
        names = pa.array([*self.languages, UNDETERMINED])
        offsets = np.searchsorted(begins, np.concatenate([[0], ends]))
        text = np.searchsorted(firsts[some], begins, "right") - 1
        passages = pa.StructArray.from_arrays(
            [pa.array((begins - firsts[some][text]).astype(np.int32)), pa.array(np.diff([*begins, n]).astype(np.int32)), names.take(pa.array(best[begins]))],
            ["first_word", "words", "lang"],
        )
        return pa.StructArray.from_arrays([names.take(pa.array(lang)), pa.array(score), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), passages)], ["lang", "score", "passages"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of words spread evenly over each whole text."""
    for batch in batches:
        rows = []
        for text, lang in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            words = _words((text or "").lower())
            for i in sorted(set(np.linspace(0, max(len(words) - STRETCH, 0), STRETCHES).astype(int) // STRETCH * STRETCH)):
                part = " ".join(words[i : i + STRETCH])
                if 0 < len(part) <= _LONGEST_STRETCH:
                    rows.append((lang, part))
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["lang", "words"])


def language_model(documents: DataFrame, most: int = 200, rounds: int = 30, seed: int = 7) -> LanguageModel:
    """Learn from ``text, lang``, rows with a null language aside.

    Of each language, about ``most`` documents chosen at random are used, each with up to `STRETCHES` stretches of
    words from all over its text, so the sample that reaches the driver is bounded at any size of the table. Stretches of
    all documents are laid end to end in random order: that is text that switches languages, and
    teaches how readily it does.
    """
    known = documents.where(F.col("lang").isNotNull())
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), np.zeros((SLOTS, 0)), np.zeros((0, 0)))
    shares = F.create_map(*chain.from_iterable((F.lit(k), F.lit(most / n)) for k, n in counts.items()))
    chosen = known.where(F.rand(seed) < F.element_at(shares, F.col("lang"))).select("text", "lang")
    rows = sorted((r.lang, r.words) for r in stored(chosen.mapInArrow(_stretches, "lang string, words string"), "language-samples").collect())
    order = np.random.default_rng(seed).permutation(len(rows))
    return fit_languages(languages, [(rows[i][1].split(" "), rows[i][0]) for i in order], rounds)


def fit_languages(languages: tuple[str, ...], stretches: list[tuple[list[str], str]], rounds: int = 30, rate: float = 0.3, decay: float = 1e-3) -> LanguageModel:
    """Raise the likelihood of the labels of one long text, given as stretches of words with their language.

    Each round computes the exact gradient by forward-backward and takes one step whose length adapts per weight.
    """
    k, codes = len(languages), {lang: i for i, lang in enumerate(languages)}
    words = list(chain.from_iterable(w for w, _ in stretches))
    truth = np.repeat([codes[lang] for _, lang in stretches], [len(w) for w, _ in stretches]).astype(int)
    model = LanguageModel(languages, np.zeros((SLOTS, k)), np.zeros((k, k)))
    if k == 1 or not words:
        return model
    distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
    at = np.fromiter(map(distinct.__getitem__, words), np.int64, len(words))
    hashed, owner = _features(list(distinct))
    slots, place = np.unique(hashed, return_inverse=True)
    first = np.zeros(len(words), bool)
    first[0] = True
    right = np.eye(k)[truth]
    seen = np.zeros((k, k))
    np.add.at(seen, (truth[:-1], truth[1:]), 1)
    weights, moves = np.zeros((len(slots), k)), np.zeros((k, k))
    mean, spread = [np.zeros_like(weights), np.zeros_like(moves)], [np.zeros_like(weights), np.zeros_like(moves)]
    for n in range(1, rounds + 1):
        own = _factors(_sums(owner, weights[place], len(distinct))[at])
        factor = _factors(moves, None)
        forward, backward = forward_backward(own, first, factor)
        missing = right - _scaled(forward * backward, (1,))
        pairs = _scaled(forward[:-1, :, None] * factor * (own * backward)[1:, None, :], (1, 2)).sum(0)
        by_slot = _sums(place, _sums(at, missing, len(distinct))[owner], len(slots))
        for i, (value, slope) in enumerate(((weights, by_slot), (moves, seen - pairs))):
            slope = slope / len(words) - decay / len(words) * value
            mean[i], spread[i] = 0.9 * mean[i] + 0.1 * slope, 0.99 * spread[i] + 0.01 * slope**2
            value += rate * mean[i] / (1 - 0.9**n) / (np.sqrt(spread[i] / (1 - 0.99**n)) + 1e-9)
    model.weights[slots] = weights
    return LanguageModel(languages, model.weights.astype(np.float32), moves)
