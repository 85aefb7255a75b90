"""The language field against a sum over all labellings, and held-out accuracy."""

from itertools import product

import numpy as np
import pytest

from kinship.llm import languages
from tests.llm.rows import ODD


def test_forward_backward_sums_over_all_labellings():
    pick, k = np.random.default_rng(2), 3
    lengths = [1, 4, 2, 5]
    words, moves = pick.random((sum(lengths), k)) + 0.01, pick.random((k, k)) + 0.01
    starts = np.zeros(len(words), bool)
    starts[np.cumsum([0, *lengths[:-1]])] = True
    forward, backward = languages.forward_backward(words, starts, moves)
    found = forward * backward
    found /= found.sum(1, keepdims=True)
    right, first = np.zeros_like(words), 0
    for n in lengths:
        for labels in product(range(k), repeat=n):
            weight = np.prod([words[first + i, c] for i, c in enumerate(labels)]) * np.prod([moves[a, b] for a, b in zip(labels, labels[1:], strict=False)])
            for i, c in enumerate(labels):
                right[first + i, c] += weight
        first += n
    assert found == pytest.approx(right / right.sum(1, keepdims=True), abs=1e-12)


def invented(lang: str, seed: int, n: int) -> str:
    """Words of an invented language: each has its own endings."""
    pick, ends = np.random.default_rng(seed), {"aa": ["ka", "kat", "kuu"], "bb": ["ström", "sen", "ssa"], "cc": ["ção", "dade", "inho"]}[lang]
    return " ".join("".join(pick.choice(list("abdeilmnoprstu"), 3)) + str(pick.choice(ends)) for _ in range(n))


def test_languages_of_mixed_text(spark):
    rows = [(invented(lang, i, 30), lang) for i in range(60) for lang in ("aa", "bb", "cc")] + [("xyz", None), (None, "aa"), ("123", "bb")]
    model = languages.language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ("aa", "bb", "cc")
    mixed = [invented("aa", 1000, 12) + ", " + invented("cc", 1001, 20), invented("bb", 1002, 3000), *ODD, "123 ... 456"]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(mixed)], "n int, text string, lang string")
    found = [r.f for r in frame.select("n", model.label("text").alias("f")).orderBy("n").collect()]
    assert [(p.first_word, p.words, p.lang) for p in found[0].passages] == [(0, 12, "aa"), (12, 20, "cc")]
    assert found[0].lang == "cc" and found[0].score == pytest.approx(20 / 32, abs=0.02)
    assert (found[1].lang, [p.words for p in found[1].passages]) == ("bb", [3000])
    for text, f in zip(mixed, found, strict=True):
        if any(c.isalpha() for c in text or ""):
            assert f.lang in model.languages and 0 < f.score <= 1
        else:
            assert (f.lang, f.score, f.passages) == ("und", 0.0, [])


def test_without_known_languages(spark):
    frame = spark.createDataFrame([("abc", None)], "text string, lang string")
    assert frame.select(languages.language_model(frame).label("text").lang).first()[0] == "und"
    one = languages.language_model(spark.createDataFrame([("abc def", "aa")], "text string, lang string"))
    assert frame.select(one.label("text").lang).first()[0] == "aa"
