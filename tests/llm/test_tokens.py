"""Token ids against the tokenizer libraries, and exact round trips."""

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kinship.llm import bpe, grammar, lengths
from tests.llm.rows import ODD, documents, prose

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [*ODD, *(prose(i, 20 * i) for i in range(12))]


def expected_ids():
    whole = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=bpe.token_bytes(RANKS), special_tokens={})
    return [whole.encode_ordinary(t or "") for t in TEXTS]


@pytest.mark.parametrize("block", [bpe.BLOCK_BYTES, 200])
def test_encode_and_decode(spark, monkeypatch, block):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", block)
    rows = bpe.encode(documents(spark, TEXTS), RANKS).withColumn("back", bpe.decode("ids", RANKS)).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == expected_ids()
    assert [bytes(r.back) for r in rows] == [(t or "").encode() for t in TEXTS]


def test_encode_keeps_repeated_and_null_keys(spark):
    docs = documents(spark, ["a b", "c"])
    rows = bpe.encode(docs.union(docs).withColumn("doc_id", F.when(F.col("doc_id") == 0, F.col("doc_id"))), RANKS).collect()
    assert sorted((r.doc_id is None, len(r.ids)) for r in rows) == [(False, 2), (False, 2), (True, 1), (True, 1)]
    assert bpe.encode(docs.where("false"), RANKS).collect() == []


def test_decode_of_unknown_ids(spark):
    rows = spark.createDataFrame([([64, 999_999, None, -1, 65],), ([],), (None,)], "ids array<int>")
    back = [r[0] for r in rows.select(bpe.decode("ids", RANKS)).collect()]
    table = {v: k for k, v in bpe.token_bytes(RANKS).items()}
    assert back[0] == table[64] + table[65] and back[1] == b"" and back[2] is None


def test_length_table(spark):
    docs = documents(spark, TEXTS)
    sizes = sorted(map(len, expected_ids()))
    table = lengths.length_table(docs.select(lengths.token_count("text", RANKS).alias("n_tokens"))).cache()
    rows = {r.n_tokens: r for r in table.collect()}
    assert set(rows) == set(sizes)
    for n, r in rows.items():
        assert (r.documents, r.documents_over, r.tokens_over) == (sizes.count(n), sum(s > n for s in sizes), sum(s for s in sizes if s > n))
        assert (r.documents_up_to, r.tokens_up_to, r.tokens_kept) == (sum(s <= n for s in sizes), sum(s for s in sizes if s <= n), sum(min(s, n) for s in sizes))
    asked = {r.context_limit: (r.documents_over, r.tokens_kept) for r in lengths.at_limits(table, [0, 7, 100, 10**6]).collect()}
    assert asked == {n: (sum(s > n for s in sizes), sum(min(s, n) for s in sizes)) for n in (0, 7, 100, 10**6)}
    assert lengths.length_quantile(table, 0.5).first()[0] == sizes[(len(sizes) + 1) // 2 - 1]
    assert lengths.length_table(table.where("false").select("n_tokens")).collect() == []


def test_grammar_round_trip():
    pick = random.Random(5)
    phrases = [[pick.randrange(50_000) for _ in range(pick.randint(2, 9))] for _ in range(40)]
    for ids in ([], [7], [1] * 1000, [1, 2] * 500, [i for _ in range(3000) for i in pick.choice(phrases)]):
        ids = np.array(ids, np.uint32)
        first, rules, sizes, symbols = grammar.compress(ids)
        assert (grammar.expand(first, rules, symbols) == ids).all()
        for _ in range(20 * (len(ids) > 1)):
            a, b = sorted(pick.sample(range(len(ids) + 1), 2))
            assert (grammar.read_range(first, rules, sizes, symbols, a, b) == ids[a:b]).all()
    assert len(symbols) < len(ids) / 3


@pytest.mark.parametrize("shard", [grammar.SHARD_IDS, 100])
def test_token_archive(spark, scratch_dir, monkeypatch, shard):
    monkeypatch.setattr(grammar, "SHARD_IDS", shard)
    path = f"{scratch_dir}/archive"
    grammar.write_token_archive(documents(spark, TEXTS, 5).orderBy(F.desc("doc_id")), path, WORDS)
    whole = Tokenizer.from_file(WORDS)
    expected = [[*whole.encode(t or "", add_special_tokens=False).ids, 1] for t in TEXTS]
    rows = grammar.read_token_archive(spark, path).orderBy("doc_id").collect()
    assert [r.ids for r in rows] == expected
    assert [r.start for r in rows] == np.cumsum([0, *map(len, expected[:-1])]).tolist()
    assert grammar.read_document(spark, path, 5 + 14) == expected[14]
    assert grammar.read_document(spark, path, 4) is None


def test_token_archive_of_nothing(spark, scratch_dir):
    grammar.write_token_archive(documents(spark, ["a"]).where("false"), f"{scratch_dir}/none", WORDS)
    assert grammar.read_token_archive(spark, f"{scratch_dir}/none").collect() == []


def test_rows_of_equal_or_alternating_ids_shrink():
    for ids in ([5] * 200_000, [5, 6] * 100_000, [5, 5, 6] * 70_000):
        first, rules, _, symbols = grammar.compress(np.array(ids, np.uint32))
        assert len(rules) + len(symbols) < 100 and (grammar.expand(first, rules, symbols) == ids).all()


def test_capitals_with_combining_marks():
    texts = ["T\u0308 H\u0331amd", "Y\u030a y\u030a E\u0301 e\u0301 O\u0308ST", "\u0130 I\u0307 plain", "\u0915\u094d\u0937 A\u0300"]
    pick = random.Random(3)
    texts += ["".join(pick.choices("ATHYWJatz \u0308\u0331\u030a\u0301\u0323", k=30)) for _ in range(500)]
    whole = Tokenizer.from_file(WORDS)
    assert [i.tolist() for i in grammar.text_ids(texts, WORDS)] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_are_encoded_as_whole_texts_are():
    pick = random.Random(5)
    letters = [*map(chr, range(0x260)), *"ab'sredlvtm0123.,  \n中́€\U0001f600" * 12]
    texts = ["".join(pick.choices(letters, k=pick.randint(0, 40))) for _ in range(2000)]
    whole = Tokenizer.from_file(WORDS)
    assert [i.tolist() for i in grammar.text_ids(texts, WORDS)] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_no_pair_is_left_that_pays_for_its_rule():
    rng = np.random.default_rng(3)
    # Made up for the test: ids as frequent as words in prose.
    ids = np.minimum(rng.zipf(1.3, 200_000), 40_000).astype(np.uint32)
    first, rules, _, symbols = grammar.compress(ids)
    assert (grammar.expand(first, rules, symbols) == ids).all()
    pairs = np.stack([symbols[:-1], symbols[1:]], 1)
    pairs, counts = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0, return_counts=True)
    assert (counts > grammar.LEAST_PAIRS).sum() == 0
