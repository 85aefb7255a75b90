"""Small tables for the tests of the training-data operators. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = [a + b for a in ("ba", "ko", "mi", "ru", "te", "sol", "ven", "pra") for b in ("la", "no", "shi", "dor", "ek", "um", "est", "ing")]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if pick.random() < 0.1 else "") for _ in range(n))


def documents(spark: SparkSession, texts: list[str | None], first: int = 0) -> DataFrame:
    """Texts under ascending ids, with columns beside them whose names and nulls must not matter."""
    rows = [(first + i, t, None if i % 3 else "en", f"src{i % 2}", None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, label int")


#: Texts that trip up careless code.
ODD = [None, "", " \n\t ", "a", "Ünï çødé ΑΣ 日本語 \U0001f600 x", "don't I'M  it's", "\x1c\x85 ​ b", "<|endoftext|> a<|b|>", "x" * 30_000, "1 " * 5_000, "a  b\r\n\r\nWARC/1.1\r\nc", "same", "same"]
