"""Token-id archives: documents as ids in grammar-compressed shards with random access.

Each shard of consecutive documents is compressed by Re-Pair: the most frequent pairs of
neighbouring ids are replaced by new symbols, again and again, until no pair pays for its rule.
A shard keeps the rules, how many ids each symbol expands to, the remaining symbols and where
each document starts, so one document can be read without expanding the others.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: A shard closes with the document that brings it to this many ids.
SHARD_IDS = 1 << 21
#: A pair must occur this often in a shard to become a rule, which takes room for two symbols and a length.
LEAST_PAIRS = 8
_SLOT_BITS = 20
#: A round that shortens the shard by less than this share is the last that counts by slots.
_COARSE = 0.002
_KEPT_WORDS = 600_000
_TEXTS_AT_ONCE = 256

SHARD = (
    "part int, shard int, start long, n_ids long, doc_ids array<{key}>, doc_starts array<int>, "
    "first_symbol int, rules binary, lengths binary, symbols binary"
)


def _slot(pairs: np.ndarray) -> np.ndarray:
    """Where a pair is counted: a multiplicative hash."""
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """First new symbol, rules (two symbols each), their expansion lengths, and the remaining symbols.

    Each round replaces all frequent pairs that are at least as frequent as the
    pairs they overlap with; in a row of equally frequent pairs, every second one.
    Pairs that share a slot are counted together while that shortens the shard much; then each by itself.
    """
    symbols = ids.astype(np.int32)
    first = top = int(symbols.max(initial=-1)) + 1
    rules, lengths = [], [np.ones(first, np.int32)]
    exact = False
    while len(symbols) >= 2 * LEAST_PAIRS:
        # One number for each pair: the first symbol in its upper half, the second in its lower.
        pairs = np.stack([symbols[1:], symbols[:-1]], 1).view("<u8")[:, 0]
        slots = _slot(pairs)
        often = np.bincount(slots, minlength=1 << _SLOT_BITS).astype(np.int32)[slots]
        if exact:
            maybe = np.flatnonzero(often >= LEAST_PAIRS)
            _, which, counts = np.unique(pairs[maybe], return_inverse=True, return_counts=True)
            often[maybe] = counts[which]
        best = often >= LEAST_PAIRS
        best[1:] &= often[1:] >= often[:-1]
        best[:-1] &= often[:-1] >= often[1:]
        at = np.flatnonzero(best)
        order = np.arange(len(at))
        at = at[(order - np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, order, 0))) % 2 == 0]
        ordered = np.sort(pairs[at])
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
        found = ordered[edges[:-1]][np.diff(edges) >= LEAST_PAIRS] if len(at) else ordered
        if not len(found):
            if exact:
                break
            exact = True
            continue
        # Of frequent pairs that share a slot, one is replaced now and the others in later rounds.
        holder = np.zeros(1 << _SLOT_BITS, np.int32)
        holder[_slot(found)] = np.arange(len(found))
        found = found[np.unique(holder[_slot(found)])]
        holder[_slot(found)] = np.arange(len(found))
        which = holder[slots[at]]
        real = found[which] == pairs[at]
        at, which = at[real], which[real]
        new = np.stack([found >> np.uint64(32), found & np.uint64(0xFFFFFFFF)], 1).astype(np.int32)
        size = np.concatenate(lengths)
        rules.append(new)
        lengths.append(size[new[:, 0]] + size[new[:, 1]])
        exact |= len(at) < _COARSE * len(symbols)
        symbols[at] = top + which
        rest = np.ones(len(symbols), bool)
        rest[at + 1] = False
        symbols = symbols[rest]
        top += len(new)
    return first, np.concatenate([np.zeros((0, 2), np.int32), *rules]), np.concatenate([np.zeros(0, np.int32), *lengths[1:]]), symbols


def expand(first: int, rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while len(at := np.flatnonzero(symbols >= first)):
        out = np.repeat(symbols, 1 + (symbols >= first))
        pair = rules[symbols[at] - first]
        at = at + np.arange(len(at))
        out[at], out[at + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def read_range(first: int, rules: np.ndarray, lengths: np.ndarray, symbols: np.ndarray, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a shard, expanding only the symbols that cover them."""
    size = np.ones(len(symbols), np.int64)
    made = symbols >= first
    size[made] = lengths[symbols[made] - first]
    ends = np.cumsum(size)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
    skipped = start - (int(ends[a - 1]) if a else 0)
    return expand(first, rules, symbols[a:b])[skipped : skipped + end - start]


#: Characters whose treatment depends on their neighbours, or that count as white space in one library only.
_ODD = ("\u03a3", "\x1c", "\x1d", "\x1e", "\x1f", "\x85", "<|")
#: Words of characters before this one, which have no combining marks, are cut into pieces here.
_LATIN_END = "\u0250"
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall


_MARK = regex.compile(r"\p{M}").search


def _latin(text: str) -> bool:
    """True if all characters are below U+0100, which a quick encoding tells."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class _Words(dict[str, bytes]):
    """The ids of words and of their pieces as bytes, each encoded when it is first asked for.

    Words are in lower case, but for those with combining marks.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.model, self.cut, self.normal = tokenizer.model.tokenize, tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.normalizer.normalize_str
        self.letters = {c: "".join(p for p, _ in self.cut(chr(c))) for c in range(ord(_LATIN_END))}

    def _encoded(self, piece: str) -> bytes:
        return array("I", [t.id for t in self.model(piece)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = self._encoded(word)
        elif word.isascii() or max(word) < _LATIN_END:
            pieces = _PIECES(word)
            ids = self._encoded(word.translate(self.letters)) if len(pieces) == 1 else b"".join(map(self.__getitem__, pieces))
        else:
            ids = b"".join(self._encoded(p) for p, _ in self.cut(self.normal(word)))
        self[word] = ids
        return ids


@lru_cache(maxsize=2)
def _words(path: str) -> _Words:
    """What this process has encoded so far with the tokenizer in the file ``path``."""
    return _Words(Tokenizer.from_file(path))


def text_ids(texts: list[str | None], path: str) -> list[np.ndarray]:
    """Ids of each whole text, as the tokenizer in the file ``path`` gives them without special tokens.

    This holds for tokenizers that lower-case and never join across white space: words are
    then encoded one by one, and each distinct one once. Texts with characters whose treatment
    depends on their neighbours go through the tokenizer whole.
    """
    known = _words(path)
    if len(known) > _KEPT_WORDS:
        known.clear()

    def ids(text: str) -> np.ndarray:
        if any(c in text for c in _ODD):
            return np.array(known.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        words = text.lower().split()
        if not _latin(text) and _MARK(text):
            # The tokenizer composes marks with capitals before it lower-cases them.
            words = [w if _MARK(w) else w.lower() for w in text.split()]
        return np.frombuffer(b"".join(map(known.__getitem__, words)), np.uint32)

    return [ids(t or "") for t in texts]


def write_token_archive(documents: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write the ids of every ``text``, each followed by ``end_id``, as compressed shards in ascending ``doc_id`` order.

    A null text is empty and has the end id only. The archive is a Parquet table with one
    row per shard; parts and the shards in them follow ``doc_id``, null ids first.
    """
    key = documents.schema["doc_id"].dataType.simpleString()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, start = TaskContext.get().partitionId(), 0, 0
        keys, held, size = [], [], 0

        def closed() -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, held)])
            first, rules, lengths, symbols = compress(np.concatenate(held))
            row = {
                "part": [part], "shard": [number], "start": [start], "n_ids": [size], "doc_ids": [keys], "doc_starts": [ends[:-1].tolist()],
                "first_symbol": [first], "rules": [rules.tobytes()], "lengths": [lengths.tobytes()], "symbols": [symbols.tobytes()],
            }
            return pa.RecordBatch.from_pydict(row, pa.schema(kinds))

        for batch in batches:
            kinds = [("part", pa.int32()), ("shard", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(batch.column(0).type))]
            kinds += [("doc_starts", pa.list_(pa.int32())), ("first_symbol", pa.int32()), *((n, pa.binary()) for n in ("rules", "lengths", "symbols"))]
            parts = (batch.slice(i, _TEXTS_AT_ONCE) for i in range(0, batch.num_rows, _TEXTS_AT_ONCE))
            for doc_id, ids in chain.from_iterable(zip(p.column(0).to_pylist(), text_ids(p.column(1).to_pylist(), tokenizer), strict=True) for p in parts):
                keys.append(doc_id)
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(held[-1])
                if size >= SHARD_IDS:
                    yield closed()
                    number, start, keys, held, size = number + 1, start + size, [], [], 0
        if held:
            yield closed()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD.format(key=key)).write.option("compression", "zstd").parquet(path)


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document of an archive; ``start`` counts the ids of all documents before it."""
    table = spark.read.parquet(path)
    key = table.schema["doc_ids"].dataType.elementType.simpleString()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                part, start, keys, starts, first = (batch.column(c)[i] for c in range(5))
                rules, symbols = (np.frombuffer(batch.column(c)[i].as_py(), np.int32) for c in (5, 6))
                ids = expand(first.as_py(), rules.reshape(-1, 2), symbols)
                begin = starts.values.to_numpy()
                rows = pa.ListArray.from_arrays(pa.array([*begin.tolist(), len(ids)], pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([pa.array([part.as_py()] * len(begin), pa.int32()), keys.values, pa.array(start.as_py() + begin.astype(np.int64)), rows], ["part", "doc_id", "start", "ids"])

    shards = table.select("part", "start", "doc_ids", "doc_starts", "first_symbol", "rules", "symbols")
    found = shards.mapInArrow(documents, f"part int, doc_id {key}, start long, ids array<int>")
    return found.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """The ids of one document, from its shard alone and without expanding its neighbours; null if there is none."""
    row = spark.read.parquet(path).where(F.array_contains("doc_ids", doc_id)).first()
    if row is None:
        return None
    i = row.doc_ids.index(doc_id)
    end = row.doc_starts[i + 1] if i + 1 < len(row.doc_starts) else row.n_ids
    rules, lengths, symbols = (np.frombuffer(row[n], np.int32) for n in ("rules", "lengths", "symbols"))
    return read_range(row.first_symbol, rules.reshape(-1, 2), lengths, symbols, row.doc_starts[i], end).tolist()
