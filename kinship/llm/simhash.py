"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints that differ in at most ``max_distance`` bits are linked. Cut into
``max_distance // 2 + 1`` segments, two such fingerprints agree in one segment
but for one bit at most, so each fingerprint is indexed under every segment
value and under every segment value with one bit deleted; an equality join finds
the candidates and the bit distance decides. Only distinct fingerprints are
joined, so exact copies never meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kinship.llm.components import linked_nodes
from kinship.llm.storage import stored

BITS = 64
SEED = 42
_CHUNK = 1 << 15


def _fingerprint(text: bytes | None, size: int) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles: Iterator[bytes] = map(b" ".join, zip(*(islice(words, i, None) for i in range(size)), strict=False)) if len(words) >= size else iter([b" ".join(words)])
    total, ones = 0, np.zeros(BITS, np.int64)
    while len(hashes := np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, _CHUNK), repeat(SEED)), np.uint64)):
        total += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """The 64-bit SimHash of each whole text, as a signed long.

    Words are what ASCII white space separates, with A-Z lower-cased; a text with
    fewer words than a shingle is one shingle, and one without words (or null)
    has fingerprint 0. Bit i is set if it is set in over half of the XXH64
    hashes of all shingles, repeats included.
    """

    @F.arrow_udf(returnType=LongType())
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return of(text)


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    n = max_distance // 2 + 1
    ends = [round(BITS * i / n) for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(ends, ends[1:], strict=False)]


def _segment(fp: Column, start: int, width: int) -> Column:
    return F.shiftrightunsigned(fp, start).bitwiseAND(F.lit((1 << width) - 1))


def _variants(max_distance: int, bit: int) -> Column:
    """Index keys of ``fp``: whole segments, and segments without one bit where that bit is ``bit``."""
    fp, keys = F.col("fp"), []
    for k, (start, width) in enumerate(_segments(max_distance)):
        value = _segment(fp, start, width)
        keys.append(F.struct(F.lit(k * (BITS + 1)).alias("slot"), value.alias("rest")))
        for i in range(width):
            has = F.getbit(fp, F.lit(start + i)) == bit
            keys.append(F.when(has, F.struct(F.lit(k * (BITS + 1) + 1 + i).alias("slot"), value.bitwiseAND(F.lit(~(1 << i))).alias("rest"))))
    return F.inline(F.filter(F.array(*keys), lambda x: x.isNotNull()))


def _indexed_links(left: DataFrame, right: DataFrame, max_distance: int) -> DataFrame:
    """Links from ``left`` to ``right`` that agree in a segment, or differ there in one bit that only ``right`` has."""
    a = left.select(F.col("fp").alias("src"), _variants(max_distance, 0))
    b = right.select(F.col("fp").alias("dst"), _variants(max_distance, 1))
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance
    # Both sides are shuffled at any size: the index has dozens of rows per fingerprint.
    return a.join(b.hint("merge"), (a.slot == b.slot) & (a.rest == b.rest) & (F.col("src") != F.col("dst")) & near).select("src", "dst")


def _ball_links(fps: DataFrame, max_distance: int) -> DataFrame:
    """Links among ``fps`` that connect all within ``max_distance``, without listing pairs.

    Two fingerprints are that near only if some point lies within half the
    distance of both, rounded down for one of them and up for the other. Every fingerprint
    is listed under each such point; those at most the distance rounded down away are near all
    under that point, which link to the smallest of them. No point holds more fingerprints than a ball has points.
    """
    half = (max_distance + 1) // 2
    masks = np.array([sum(1 << b for b in bits) for n in range(half + 1) for bits in combinations(range(BITS), n)], np.uint64).view(np.int64)

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fp in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(masks ^ fp), pa.array(np.full(len(masks), fp))], ["point", "fp"])

    held = fps.select("fp").mapInArrow(points, "point long, fp long").groupBy("point").agg(F.collect_set("fp").alias("near")).where(F.size("near") > 1)
    inner = F.filter("near", lambda fp: F.bit_count(fp.bitwiseXOR(F.col("point"))) <= max_distance // 2)
    return held.select(F.array_min(inner).alias("src"), F.explode("near").alias("dst")).where("src != dst").distinct()


def near_links(fps: DataFrame, max_distance: int = 4, crowded: int = 4096) -> DataFrame:
    """``src, dst``: links that connect the distinct fingerprints ``fp`` exactly as all near pairs would.

    Fingerprints that share a segment value with more than ``crowded`` others are
    linked among themselves through the points between them, whose number
    grows with the fingerprints and not with their pairs; all others through the
    segment index.
    """
    fps = fps.select("fp")
    values = fps.select("fp", F.inline(F.array(*(F.struct(F.lit(k).alias("slot"), _segment(F.col("fp"), *s).alias("rest")) for k, s in enumerate(_segments(max_distance))))))
    hot = values.groupBy("slot", "rest").count().where(F.col("count") > crowded).select("slot", "rest")
    hot = stored(values.join(hot, ["slot", "rest"]).select("fp").distinct(), "crowded-fingerprints")
    if hot.isEmpty():
        return _indexed_links(fps, fps, max_distance)
    rest = fps.join(hot, "fp", "left_anti")
    links = _indexed_links(rest, rest, max_distance).unionByName(_indexed_links(hot, rest, max_distance)).unionByName(_indexed_links(rest, hot, max_distance))
    return links.unionByName(_ball_links(hot, max_distance))


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links reach from the document,
    itself included. ``fingerprint`` is a signed long. Rows with a null ``doc_id``
    keep their place; they give no component its name unless all of it are null.
    """
    prints = stored(documents.select("doc_id", fingerprint("text", shingle_words).alias("fp")), "fingerprints")
    fps = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    groups = linked_nodes(near_links(fps, max_distance))
    classes = fps.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    names = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(names, "component").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")
