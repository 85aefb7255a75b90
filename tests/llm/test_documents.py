"""Fingerprints, scores and passages of documents against brute-force versions."""

import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from kinship.llm import contamination, quality, simhash, toxicity
from tests.llm.rows import ODD, documents, prose


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(marks, distance):
    """Smallest key reachable from each key over all pairs within the distance."""
    name = {k: k for k in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if (marks[a] ^ marks[b]).bit_count() <= distance and name[b] < name[a]:
                    name[a], changed = name[b], True
    return name


def test_near_duplicates_match_all_pairs(spark):
    base = [prose(i, 60) for i in range(6)]
    texts = ODD + base + [t.upper() for t in base[:2]] + [t.replace(" ", "  ", 3) + f" extra{i}" for i, t in enumerate(base * 4)]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    marks = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {k: r.fingerprint % 2**64 for k, r in found.items()} == marks
    assert {k: r.component_id for k, r in found.items()} == groups(marks, 4)


@pytest.mark.parametrize("crowded", [4096, 3, 0])
@pytest.mark.parametrize("distance", [3, 4])
def test_links_connect_what_all_pairs_connect(spark, crowded, distance):
    pick = random.Random(distance)
    marks = {0, 2**64 - 1}
    for _ in range(8):
        center = pick.getrandbits(64)
        marks |= {center ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 6))) for _ in range(10)}
    signed = {m - 2**64 if m >= 2**63 else m for m in marks}
    links = simhash.near_links(spark.createDataFrame([(m,) for m in signed], "fp long"), distance, crowded).collect()
    name = {m: m for m in signed}
    for _ in signed:
        for a, b in links:
            assert 0 < ((a ^ b) % 2**64).bit_count() <= distance
            name[a] = name[b] = min(name[a], name[b])
    expected = groups({m: m % 2**64 for m in signed}, distance)
    assert name == expected


def test_links_of_an_odd_distance_survive_smaller_fingerprints_between(spark):
    a = 0xFFF << 50
    b = a ^ 7
    # Beside every point between a and b lies a smaller fingerprint that is near one of them only.
    between = [end ^ 1 << i ^ 3 << (50 + 2 * i + 6 * k) for k, end in enumerate((a, b)) for i in range(3)]
    links = simhash.near_links(spark.createDataFrame([(m,) for m in (a, b, *between)], "fp long"), 3, 0).collect()
    linked = {a}
    for _ in range(8):
        linked |= {m for link in links if linked & set(link) for m in link}
    assert linked == {a, b, *between}


def test_fingerprint_of_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, ["a"]).where("false")).collect() == []


def test_quality_separates_held_out_junk(spark):
    good = [prose(i, 30 + i) for i in range(150)]
    junk = [" ".join(w + "###" for w in prose(i, 40).split()) for i in range(60)] + [prose(i, 40).upper() + "!!" for i in range(60)]
    docs = documents(spark, good + junk + ODD)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(270)] + [(0, 1), (1, None)], "doc_id long, quality int")
    stats = docs.select("doc_id", quality.text_statistics("text").alias("statistics"))
    scored = stats.select("doc_id", quality.held_out(F.col("doc_id")).alias("out"), quality.quality_model(stats, labels).score(F.col("statistics")).alias("p")).collect()
    assert len(scored) == 270 + len(ODD) and all(0 <= r.p <= 1 for r in scored)
    out = [r for r in scored if r.out and r.doc_id < 270]
    assert sum((r.p >= 0.3) == (r.doc_id < 150) for r in out) >= 0.95 * len(out)


def test_quality_without_labels(spark):
    stats = documents(spark, ["a b", None]).select("doc_id", quality.text_statistics("text").alias("statistics"))
    model = quality.quality_model(stats, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.p for r in stats.select(model.score(F.col("statistics")).alias("p")).collect()] == [0.5, 0.5]


def test_segments_are_the_maximal_ones():
    pick = random.Random(1)

    def plain(scores, at=0):
        sums = [(sum(scores[i:j]), -(j - i), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        best = max(sums, default=(0,))
        if best[0] <= 0:
            return []
        _, _, i, j = best
        return [*plain(scores[:i], at), (at + i, at + j, best[0]), *plain(scores[j:], at + j)]

    for _ in range(300):
        scores = [pick.choice([-7, -5, -3, -1, 1, 2, 4, 6]) + pick.random() / 64 for _ in range(pick.randint(0, 12))]
        found, expected = toxicity.segments(scores), plain(scores)
        assert [s[:2] for s in found] == [s[:2] for s in expected]
        assert [s[2] for s in found] == pytest.approx([s[2] for s in expected])


def test_toxicity_finds_held_out_passages(spark):
    insults = ["grobnik", "vilespit", "mudwit"]  # made-up insults

    def toxic(i):
        words = prose(i, 60).split()
        return " ".join([*words[:30], insults[i % 3], words[30], insults[(i + 1) % 3], *words[31:]])

    texts = [toxic(i) if i % 4 == 0 else prose(i, 60) for i in range(600)]
    docs = documents(spark, texts + ODD)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    rows = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("out"), toxicity.toxicity_model(docs, labels).score("text").alias("t")).collect()
    assert len(rows) == len(texts) + len(ODD) and all(0 <= r.t.score <= 1 for r in rows)
    out = [r for r in rows if r.out and r.doc_id < 600]
    assert sum((r.t.score >= 0.5) == (r.doc_id % 4 == 0) for r in out) >= 0.97 * len(out)
    assert any(p.start <= 30 < p.end for r in out if r.t.score >= 0.5 for p in r.t.passages)
    assert all(r.t.score < 0.5 for r in rows if r.doc_id >= 600)


def test_toxicity_without_labels(spark):
    docs = documents(spark, ["a b", None])
    model = toxicity.toxicity_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.t.score < 0.5 for r in docs.select(model.score("text").alias("t")).collect())


def plain_similarity(a, b):
    a, b = Counter(a), Counter(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_passages_match_every_window(spark):
    items = [prose(1000 + i, 14 + 3 * i) for i in range(8)] + [None, "", "too short here", prose(1000, 14), prose(2000, 80), prose(2001, 120)]
    pick = random.Random(3)
    texts = list(ODD)
    for i in range(40):
        words = items[i % 8].split()
        if i % 4 == 1:
            words[0] = "changed"
        if i % 4 == 2:
            words[pick.randrange(len(words))] = "changed"
        if i % 4 == 3:
            words = words[: len(words) // 2]
        texts.append(" ".join([prose(i, pick.choice([0, 3, 40])), *words, prose(i + 500, pick.choice([0, 5, 30]))]))
    for words in items[12].split(), items[13].split():
        half, third = len(words) // 2, len(words) // 3
        changed = [words[half:] + words[:half], words[third:] + words[:third], words[: half - 3] + words[half + 2 :], [*words[:half], "put", "in", *words[half:]]]
        texts += [" ".join([prose(i, 33), *w, prose(i + 7, 21)]) for i, w in enumerate(changed)]
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in contamination.benchmark_passages(documents(spark, texts), bench).collect()}
    cut = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    grams = lambda w: [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    expected = {}
    for d, text in enumerate(texts):
        for k, item in enumerate(items):
            own, words = cut(text), cut(item)
            if len(words) < 5:
                continue
            best = max((plain_similarity(grams(own[i : i + len(words)]), grams(words)) for i in range(max(1, len(own) - len(words) + 1))), default=0)
            if best >= 0.8:
                expected[d, k] = best
    assert found == pytest.approx(expected)


def test_passages_of_empty_tables(spark):
    docs, bench = documents(spark, [prose(1, 50)]), spark.createDataFrame([(1, prose(1, 50))], "item_id long, text string")
    assert contamination.benchmark_passages(docs.where("false"), bench).collect() == []
    assert contamination.benchmark_passages(docs, bench.where("false")).collect() == []
