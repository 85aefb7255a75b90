"""Byte-level BPE through one global table of distinct words.

`encode` never encodes a word twice. Tasks cut texts into pre-tokens and deal the
distinct ones of each block of texts out by a hash of the word. Whoever holds a hash
bucket encodes its distinct words once and sends the ids back to the blocks that asked,
where the positions of the pre-tokens turn them into the ids of each text. `decode` looks every id up in the table of token bytes.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType


#: How texts split into pre-tokens, each encoded on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text in one block, unless a single text is longer.
BLOCK_BYTES = 12_000_000
#: Texts in one batch of results.
TEXTS_AT_ONCE = 256
_TEXTS = -1


@lru_cache(maxsize=2)
def token_bytes(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are the ids, from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


@lru_cache(maxsize=2)
def tokenizer(path: str, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=token_bytes(path), special_tokens={})


def _packed(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.large_binary())


def _ipc(**columns: pa.Array) -> bytes:
    """Arrow columns as compressed bytes."""
    batch = pa.RecordBatch.from_pydict(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def _blocks(block: Callable[[int, pa.Array, dict[str, int], list[np.ndarray]], pa.RecordBatch]):
    """Cut each partition into blocks of texts and yield what ``block`` makes of their pre-tokens.

    It gets the distinct pre-tokens of the block with their places in the order they first
    occur, and each text as the places of its pre-tokens.
    """
    find = regex.compile(PATTERN).findall

    def numbered() -> defaultdict[str, int]:
        places: defaultdict[str, int] = defaultdict()
        places.default_factory = places.__len__
        return places

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, keys, places, texts, held = TaskContext.get().partitionId() << 32, [], numbered(), [], 0
        for batch in batches:
            start = 0
            for i, text in enumerate(batch.column(1).to_pylist(), 1):
                words = find(text or "")
                texts.append(np.fromiter(map(places.__getitem__, words), "<i4", len(words)))
                held += len(text or "")
                if held >= BLOCK_BYTES:
                    keys.append(batch.column(0).slice(start, i - start))
                    yield block(name, pa.concat_arrays(keys), places, texts)
                    name, keys, places, texts, held, start = name + 1, [], numbered(), [], 0, i
            keys.append(batch.column(0).slice(start))
        if texts:
            yield block(name, pa.concat_arrays(keys), places, texts)

    return blocks


def _asked(buckets: int):
    def block(name: int, keys: pa.Array, places: dict[str, int], texts: list[np.ndarray]) -> pa.RecordBatch:
        lists: list[tuple[list[bytes], list[int]]] = [([], []) for _ in range(buckets)]
        for word, place in places.items():
            data = word.encode()
            words, own = lists[crc32(data) % buckets]
            words.append(data)
            own.append(place)
        rows = [(b, _ipc(words=_packed(w), places=pa.array(p, pa.int32()))) for b, (w, p) in enumerate(lists) if w]
        return pa.RecordBatch.from_arrays([pa.array([name] * len(rows), pa.int64()), pa.array([b for b, _ in rows], pa.int32()), pa.array([d for _, d in rows], pa.binary())], ["block", "bucket", "data"])

    return _blocks(block)


def _positions(name: int, keys: pa.Array, places: dict[str, int], texts: list[np.ndarray]) -> pa.RecordBatch:
    """One row: the words of a block's texts as places in its word list, byte by byte as that packs best."""
    planes = np.ascontiguousarray(np.concatenate(texts).view(np.uint8).reshape(-1, 4).T)
    lengths = pa.array([[len(t) for t in texts]], pa.list_(pa.int32()))
    held = pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys)
    return pa.RecordBatch.from_arrays(
        [pa.array([name], pa.int64()), pa.array([_TEXTS], pa.int32()), pa.array([_ipc(codes=pa.array(planes.ravel()))], pa.binary()), held, lengths, pa.array([len(places)], pa.int32())],
        ["block", "bucket", "data", "keys", "lengths", "n_words"],
    )


def _encoded(path: str):
    """Word lists in, ids out; rows come sorted by bucket, so each distinct word is encoded once."""

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = tokenizer(path, r"(?s:.+)")
        current, known = None, {}
        for batch in batches:
            for name, bucket, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if bucket != current:
                    current, known = bucket, {}
                asked = _unpacked(data)
                words = asked.column("words").to_pylist()
                for word in set(words).difference(known):
                    known[word] = np.array(whole.encode_ordinary(word.decode()), np.uint32).tobytes()
                found = list(map(known.__getitem__, words))
                answer = _ipc(ids=_packed(found), places=asked.column("places"))
                yield pa.RecordBatch.from_arrays([pa.array([name], pa.int64()), pa.array([bucket], pa.int32()), pa.array([answer], pa.binary())], ["block", "bucket", "data"])

    return ids


def _reassembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by block and bucket: the positions of a block, then the ids of its words."""

    def texts(head: tuple, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        planes, keys, lengths, n_words = head
        codes = pa.array(np.ascontiguousarray(planes.to_numpy().reshape(4, -1).T).view("<i4").ravel())
        places = np.concatenate([np.array([], np.int32), *(p.column("places").to_numpy() for p in parts)])
        if len(places) != n_words:
            raise ValueError("the documents changed between two readings; store them first")
        order = np.empty(len(places), np.int64)
        order[places] = np.arange(len(places))
        words = pa.concat_arrays([_packed([]), *(p.column("ids") for p in parts)]).take(pa.array(order)).take(codes)
        _, offsets, values = words.buffers()
        ids = np.frombuffer(values, np.int32) if len(words) else np.array([], np.int32)
        byte = np.frombuffer(offsets, np.int64) if len(words) else np.zeros(1, np.int64)
        starts = byte[np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)] // 4
        return pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))], ["doc_id", "ids"])

    head, current, parts = None, None, []
    for batch in batches:
        for i in range(batch.num_rows):
            name, bucket = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
            data = _unpacked(batch.column(2)[i].as_py())
            if name != current and head:
                yield texts(head, parts)
            if bucket == _TEXTS:
                head, current, parts = (data.column("codes"), batch.column(3)[i].values, batch.column(4)[i].as_py(), batch.column(5)[i].as_py()), name, []
            else:
                parts.append(data)
    if head:
        yield texts(head, parts)


def _in_small_batches(then: Callable[[pa.RecordBatch], pa.RecordBatch] | None):
    """`_reassembled` in batches of few texts, each handed to ``then`` while it is in the task that made it."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _reassembled(batches):
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                yield part if then is None else then(part)

    return texts


def encode(documents: DataFrame, ranks: str, then: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None, columns: str = "ids array<int>") -> DataFrame:
    """``doc_id, ids`` of every document: its whole ``text`` under the ranks in the file ``ranks``.

    Each match of ``PATTERN`` is encoded on its own; special tokens have no meaning. A null
    text counts as empty and has no ids. Repeated rows and null ids stay as they are. The documents
    are read twice, which moves and stores less than keeping their pre-tokens; they must come the same both times, as those of a table do.

    ``then`` may turn Arrow batches of ``doc_id, ids`` into others of ``doc_id`` and ``columns``. That spares a second Python
    process per core, which would take the ids over.
    """
    buckets = max(32, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    key = documents.schema["doc_id"].dataType.simpleString()
    texts, list_rows = documents.select("doc_id", "text"), "block long, bucket int, data binary"
    asked = texts.mapInArrow(_asked(buckets), list_rows)
    ids = asked.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_encoded(ranks), list_rows)
    parts = texts.mapInArrow(_blocks(_positions), f"{list_rows}, keys array<{key}>, lengths array<int>, n_words int").unionByName(ids, allowMissingColumns=True)
    return parts.repartition("block").sortWithinPartitions("block", "bucket").mapInArrow(_in_small_batches(then), f"doc_id {key}, {columns}")


def decoded(rows: pa.Array, ranks: str) -> pa.Array:
    """The bytes that each list of ids stands for; ids without a token, and null ones, stand for none."""
    table = _by_id(ranks)
    found = rows.flatten().to_numpy(zero_copy_only=False)
    found = np.where((found >= 0) & (found < len(table) - 1), found, len(table) - 1).astype(np.int64)
    tokens = table.take(pa.array(found))
    byte = np.frombuffer(tokens.buffers()[1], np.int64) if len(tokens) else np.zeros(1, np.int64)
    sizes = np.array([0, *(len(r) if r.is_valid else 0 for r in rows)], np.int64)
    ends = byte[np.cumsum(sizes)]
    data = memoryview(tokens.buffers()[2]) if len(tokens) else b""
    return pa.array([bytes(data[a:b]) if r.is_valid else None for r, a, b in zip(rows, ends, ends[1:], strict=False)], pa.binary())


def decode(ids: Column | str, ranks: str) -> Column:
    """`decoded` as a column."""

    @F.arrow_udf(returnType=BinaryType())
    def of(rows: pa.Array) -> pa.Array:
        return decoded(rows, ranks)

    return of(ids)


@lru_cache(maxsize=2)
def _by_id(path: str) -> pa.Array:
    """Token bytes in the order of their ids; a last, empty one stands for unknown ids."""
    ranks = token_bytes(path)
    table = [b""] * (max(ranks.values(), default=-1) + 2)
    for token, rank in ranks.items():
        table[rank] = token
    return _packed(table)
