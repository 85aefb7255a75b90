"""Conversation prefix trie, built from vertical bitmaps.

Every distinct opening of conversations is a node: the turns said so far, in order. Conversations
are dealt out in shards of ascending ids. A shard keeps, for every turn at every position, a bitset
of the conversations that have it there; going down from the root, the bitset of a node
and that of a turn at the next position intersect in a child. Popcounts, smallest members
and lists of ended conversations come from the bitsets. Nodes that several shards hold are
then added up, which is exact because every figure of a subtree is a sum over its shards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.llm.storage import stored

#: A shard closes with the conversation that brings it to this many conversations or turns.
CONVERSATIONS, TURNS = 4096, 1 << 17
_NODE = "key binary, shard long, place int, parent int, size int, depth long, members long, least long, bytes long, ended array<long>"
_PART = "key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved long"


def _bits(members: int) -> Iterator[int]:
    while members:
        lowest = members & -members
        yield lowest.bit_length() - 1
        members ^= lowest


def _trie(ids: list[int], talks: list[list[tuple[bytes, int]]]) -> list[tuple]:
    """The nodes of one shard in preorder, so that a subtree is the ``size`` rows from its top on."""
    having: defaultdict[tuple[int, bytes], int] = defaultdict(int)
    ended: defaultdict[int, int] = defaultdict(int)
    for i, talk in enumerate(talks):
        ended[len(talk)] |= 1 << i
        for position, (said, _) in enumerate(talk):
            having[position, said] |= 1 << i
    nodes, sizes, parents = [], [], []
    todo = [((1 << len(ids)) - 1, 0, b"", -1, 0)]
    while todo:
        members, depth, key, parent, size = todo.pop()
        place, over, children = len(nodes), members & ended[depth], []
        rest = members ^ over
        while rest:
            first = (rest & -rest).bit_length() - 1
            said, length = talks[first][depth]
            inside = rest & having[depth, said]
            children.append((inside, depth + 1, blake2b(key + said, digest_size=16).digest(), place, length))
            rest ^= inside
        todo += reversed(children)
        nodes.append((key, place, parent, depth, members.bit_count(), ids[next(_bits(members))], size, [ids[i] for i in _bits(over)] or None))
        sizes.append(1)
        parents.append(parent)
    for place in range(len(nodes) - 1, 0, -1):
        sizes[parents[place]] += sizes[place]
    return [(key, ids[0], place, parent, size, *rest) for (key, place, parent, *rest), size in zip(nodes, sizes, strict=True)]


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by conversation and turn; a row without ``said`` only makes its conversation known."""
    kinds = [pa.binary(), pa.int64(), *[pa.int32()] * 3, *[pa.int64()] * 4, pa.list_(pa.int64())]
    names = [c.split()[0] for c in _NODE.split(", ")]

    def shard() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*_trie(ids, talks), strict=True), kinds, strict=True)], names)

    ids, talks, turns = [], [], 0
    for batch in batches:
        for conversation, said, length in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "said", "bytes")), strict=True):
            if not ids or conversation != ids[-1]:
                if len(ids) >= CONVERSATIONS or turns >= TURNS:
                    yield shard()
                    ids, talks, turns = [], [], 0
                ids.append(conversation)
                talks.append([])
            if said is not None:
                talks[-1].append((said, length))
                turns += 1
    if ids:
        yield shard()


def _below(nodes: pd.DataFrame) -> pd.DataFrame:
    """What one shard adds to the figures of its nodes.

    A node counts once in all: in the first shard that holds it.
    """
    nodes = nodes.sort_values("place")
    place, parent, size = (nodes[c].to_numpy() for c in ("place", "parent", "size"))
    new = (nodes["shard"] == nodes["first"]).to_numpy().astype(np.int64)

    def whole(each: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(each)])
        return upto[place + size] - upto[place]

    children = np.zeros(len(nodes), np.int64)
    np.add.at(children, parent[1:], new[1:])
    above = pd.Series(nodes["conv_id"].to_numpy()[parent], nodes.index, "Int64").mask(parent < 0)
    return nodes[["key", "depth", "conv_id", "n_convs"]].assign(
        parent_conv_id=above,
        n_children=children,
        n_leaves=whole(new * (nodes["n_ended"] == nodes["n_convs"]).to_numpy()),
        saved=whole((nodes["members"].to_numpy() - new) * nodes["bytes"].to_numpy()),
    )[[c.split()[0] for c in _PART.split(", ")]]


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's ended conversations, from lists sorted by node and shard; one list is held at a time."""
    current, digest, done = None, None, []

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in done], pa.binary()), pa.array([r[1] for r in done], pa.string())], ["key", "ends_sha256"])

    for batch in batches:
        yield rows()
        done = []
        for key, ended in zip(batch.column("key").to_pylist(), batch.column("ended"), strict=True):
            text = ",".join(map(str, ended.as_py()))
            if key == current:
                digest.update(b"," + text.encode())
                continue
            if current is not None:
                done.append((current, digest.hexdigest()))
            current, digest = key, sha256(text.encode())
    if current is not None:
        done.append((current, digest.hexdigest()))
    yield rows()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``conv_id, turn, role, text``, the empty one included.

    ``conv_id`` is the smallest conversation that starts so, ``depth`` the number of turns, ``parent_conv_id`` the
    ``conv_id`` of the opening without the last turn. ``n_convs`` counts the conversations that start so, ``n_children`` the
    openings one turn longer, and ``n_leaves`` those in the subtree that none continues. ``saved_bytes`` is the
    text that storing the subtree once saves: for each opening, its last text once for every conversation but the first.
    ``ends_sha256`` digests the ids of the conversations that end here, in ascending order and joined by commas.

    Turns are ordered by ``turn``, nulls first, and equal ones by role and a digest of the text; repeated rows are
    repeated turns. A null role or text is empty. ``conversations`` names (``conv_id``) conversations that may
    have no turns; they start and end at the root. Rows with a null ``conv_id`` belong to no conversation.
    Without conversations there is no row. The turns of one conversation, 24 bytes each, must fit a task.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.substring(F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role).cast("string"), F.concat(role, text)), 256)), 1, 16)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), said.alias("said"), F.octet_length(text).cast("long").alias("bytes"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id IS NOT NULL").repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "said")
    nodes = stored(ordered.select("conv_id", "said", "bytes").mapInArrow(_tries, _NODE), "shard-tries")
    totals = nodes.groupBy("key").agg(
        F.sum("members").alias("n_convs"), F.min("least").alias("conv_id"), F.min("shard").alias("first"), F.sum(F.coalesce(F.size("ended"), F.lit(0))).alias("n_ended")
    )
    known = nodes.select("key", "shard", "place", "parent", "size", "depth", "members", "bytes").join(totals, "key")
    figures = known.groupBy("shard").applyInPandas(_below, _PART).groupBy("key", "depth", "conv_id", "parent_conv_id", "n_convs")
    figures = figures.agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved")))
    lists = nodes.where(F.col("ended").isNotNull()).select("key", "shard", "ended")
    ends = lists.repartition("key").sortWithinPartitions("key", "shard").select("key", "ended").mapInArrow(_ends, "key binary, ends_sha256 string")
    found = figures.join(ends, "key", "left").withColumnRenamed("saved", "saved_bytes")
    nothing = F.lit(sha256().hexdigest())
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
