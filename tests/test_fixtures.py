"""Hand-made transactions: every combination of the three optional filters."""

import math

import pytest
from pyspark.sql import functions as F

from kinship.operators import cleaning
from kinship.operators.edges import interaction_rollup
from kinship.operators.similarity import wallet_similarity

# Made up for the test: six wallets, a hub contract, a denied contract, a self-transfer.
ROWS = [
    ("2024-01-01", "w1", "cA", 1),
    ("2024-01-02", "w1", "cA", 1),
    ("2024-01-01", "w1", "cB", 1),
    ("2024-01-01", "w1", "hub", 1),
    ("2024-01-01", "w2", "cA", 1),
    ("2024-01-02", "w2", "cB", 3),
    ("2024-01-02", "w2", "cC", 1),
    ("2024-01-03", "w2", "hub", 2),
    ("2024-01-02", "w3", "cB", 1),
    ("2024-01-02", "w3", "cC", 50),
    ("2024-01-03", "w3", "hub", 1),
    ("2024-01-01", "w4", "hub", 1),
    ("2024-01-03", "w4", "deny", 1),
    ("2024-01-03", "w5", "deny", 2),
    ("2024-01-03", "w5", "w5", 1),
    ("2024-01-02", "w5", "hub", 1),
    ("2024-01-03", "w6", "cD", 1),
]

# weight percentile, popularity percentile, deny list -> edges left, wallets, result rows, sum of scores
COMBINATIONS = [
    (None, None, None, 15, 6, 26, 17.477635),
    (None, None, ["deny"], 13, 6, 26, 19.416237),
    (None, 90, None, 10, 6, 14, 12.265986),
    (None, 90, ["deny"], 8, 4, 10, 8.265986),
    (95, None, None, 14, 6, 26, 17.826464),
    (95, None, ["deny"], 12, 6, 26, 19.917086),
    (95, 90, None, 9, 6, 14, 12.201907),
    (95, 90, ["deny"], 7, 4, 10, 8.201907),
]


@pytest.fixture(scope="module")
def edges(spark):
    tx = spark.createDataFrame(ROWS, "d string, from_address string, to_address string, tx_count bigint")
    return interaction_rollup(tx.withColumn("date_", F.to_date("d")))


def test_rollup_and_cutoffs(edges):
    assert edges.count() == 16
    assert edges.where("from_address = 'w1' AND to_address = 'cA'").first()["interactions_num"] == 2
    assert cleaning.edge_weight_percentile(edges, 95).first()[0] == pytest.approx(14.75)
    assert cleaning.contract_popularity_percentile(edges, 90).first()[0] == pytest.approx(3.8)
    assert cleaning.contract_popularity_percentile(edges, 40).first()[0] == 2.0


@pytest.mark.parametrize("strategy", ["broadcast", "grid"])
@pytest.mark.parametrize("wp,pp,deny,left,wallets,rows,total", COMBINATIONS)
def test_all_option_combinations(edges, strategy, wp, pp, deny, left, wallets, rows, total):
    clean = cleaning.clean_edges(edges, wp, pp, deny)
    assert clean.count() == left
    assert clean.select("from_address").distinct().count() == wallets
    scores = wallet_similarity(edges, wp, pp, deny, strategy=strategy, block=1)
    got = scores.collect()
    assert len(got) == rows
    assert sum(r.similarity for r in got) == pytest.approx(total, abs=1e-6)


def test_last_combination_in_full(edges):
    got = {(r.wallet_1, r.wallet_2): r.similarity for r in wallet_similarity(edges, 95, 90, ["deny"]).collect()}
    assert got[("w1", "w1")] == 2 / (math.sqrt(2) * math.sqrt(2))
    assert got[("w2", "w2")] == 3 / (math.sqrt(3) * math.sqrt(3))
    assert got[("w1", "w2")] == got[("w2", "w1")] == 2 / (math.sqrt(2) * math.sqrt(3))
    assert got[("w6", "w6")] == 1.0
    assert not any("w4" in k or "w5" in k for k in got)


def test_cutoffs_come_from_unfiltered_edges(edges):
    scores = wallet_similarity(edges, 95, 40, None).collect()
    assert cleaning.clean_edges(edges, 95, 40, None).count() == 6
    assert len(scores) == 9
    assert sum(r.similarity for r in scores) == pytest.approx(8.414214, abs=1e-6)


def test_switches_and_errors(spark, edges):
    base = cleaning.clean_edges(edges).count()
    assert cleaning.clean_edges(edges, 0, 0, []).count() == base
    assert cleaning.clean_edges(edges, 100, 100).count() == base
    for bad in (-1, 101, "abc"):
        with pytest.raises(ValueError):
            cleaning.clean_edges(edges, bad)


def test_nulls_case_and_duplicates(spark):
    # Made up for the test: a null address, all-null measures, two spellings of one address.
    tx = spark.createDataFrame(
        [("a", None, 1), ("a", "x", None), ("a", "x", None), ("0xAB", "x", 1), ("0xab", "x", 1), (None, "x", 5)],
        "from_address string, to_address string, tx_count bigint",
    )
    e = {(r.from_address, r.to_address): r.interactions_num for r in interaction_rollup(tx).collect()}
    assert e == {("a", "x"): 0, ("0xAB", "x"): 1, ("0xab", "x"): 1}


def test_empty_input(spark):
    empty = spark.createDataFrame([], "from_address string, to_address string, interactions_num bigint")
    assert wallet_similarity(empty, 99, 99, ["x"]).count() == 0


def test_same_edge_twice_counts_once_in_scores(spark):
    edges = spark.createDataFrame(
        [("u", "c", 1), ("u", "c", 1), ("v", "c", 1)], "from_address string, to_address string, interactions_num bigint"
    )
    got = {(r.wallet_1, r.wallet_2): r.similarity for r in wallet_similarity(edges).collect()}
    assert got == {("u", "u"): 1.0, ("u", "v"): 1.0, ("v", "u"): 1.0, ("v", "v"): 1.0}
