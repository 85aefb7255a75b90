"""Graph ranks and components, MinHash pair search and bot scores against exact versions."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinship.operators import approx
from kinship.operators.edges import interaction_rollup
from kinship.operators.learning import bot_classifier, embedding_recall, wallet_clusters
from kinship.operators.lsh import approx_similar_pairs
from kinship.plans.settings import Tables
from tests.helpers import data_root


def test_minhash_pairs_are_matched_without_their_signatures(spark):
    # Made up for the test: pairs of wallets, one of which has one contract more.
    edges = [(f"{side}{i}", f"c{i}-{k}") for i in range(40) for side, n in (("b", 8), ("a", 9)) for k in range(n)]
    found = approx_similar_pairs(spark.createDataFrame(edges, "from_address string, to_address string"), 0.9)
    assert "signature" not in found._jdf.queryExecution().optimizedPlan().toString()
    rows = found.collect()
    assert len(rows) >= 36 and all((r.wallet_1[0], r.wallet_2[0], r.wallet_1[1:]) == ("a", "b", r.wallet_2[1:]) for r in rows)
    assert {round(r.similarity, 9) for r in rows} == {round(8 / 72**0.5, 9)}


def test_bot_scores_rank_tagged_bots_first(spark):
    t = Tables(spark, data_root("sf0.1"))
    small = Tables(spark, data_root("sf0.01"))
    assert bot_classifier(small.transactions(), small("wallet_tags")).held_out_auc >= 0.85
    model = bot_classifier(t.transactions(), t("wallet_tags"))
    assert model.held_out_auc >= 0.85
    scores = model.scores
    assert scores.count() == t.transactions().where(F.col("from_address").isNotNull()).select("from_address").distinct().count()
    assert scores.where((F.col("bot_score") < 0) | (F.col("bot_score") > 1)).count() == 0


def test_vectors_rank_held_out_contracts_better_than_popularity(spark):
    # Made up for the test: wallets keep to the contracts of their own kind.
    pick = np.random.default_rng(1)
    edges = {(f"w{i}", f"c{i % 5}-{pick.integers(12)}") for i in range(300) for _ in range(9)}
    found = embedding_recall(spark.createDataFrame(sorted(edges), "from_address string, to_address string"), rank=8, iterations=5).first()
    assert found.held_out > 100 and found.recall > 0.6 > found.popular_recall + 0.2


def test_clusters_find_planted_segments(spark):
    pick = np.random.default_rng(2)
    centres = np.eye(6)
    rows = [("wallet", f"{i % 6}-{i}", (centres[i % 6] * 5 + pick.normal(0, 0.2, 6)).tolist()) for i in range(300)]
    found = wallet_clusters(spark.createDataFrame([*rows, ("contract", "c", [1.0] * 6)], "kind string, address string, vector array<double>"), (2, 6, 12))
    assert max(found.silhouettes, key=found.silhouettes.get) == 6
    segments = {(r.wallet[0], r.cluster) for r in found.wallets.collect()}
    assert found.wallets.count() == 300 and len(segments) == 6


def test_approximate_reports_stay_within_their_bounds(spark):
    tx = Tables(spark, data_root("sf0.01")).transactions()
    exact = {r[0]: r[1] for r in tx.where("date_ IS NOT NULL").groupBy("date_").agg(F.count_distinct("from_address")).collect()}
    found = {r.date_: r.wallets_est for r in approx.approx_daily_wallets(tx).collect()}
    assert set(found) == set(exact) and all(abs(found[d] - n) <= 0.05 * n for d, n in exact.items())
    edges = interaction_rollup(tx)
    weights = np.sort([r[0] for r in edges.select("interactions_num").collect()])
    cutoff = approx.approx_edge_weight_percentile(edges, 99).first()[0]
    first, last = np.searchsorted(weights, cutoff, "left"), np.searchsorted(weights, cutoff, "right") - 1
    assert first <= last and first - 0.01 * len(weights) <= 0.99 * (len(weights) - 1) <= last + 0.01 * len(weights)


@pytest.mark.parametrize("tracked", [10_000, 4_096])
def test_frequent_contracts_without_counting_all(spark, tracked):
    # Made up for the test: four large contracts among very many small ones.
    n, large = 200_000, {"a": 0.2, "b": 0.05, "c": 0.0101, "d": 0.0049}
    bounds = np.cumsum([0, *large.values()]) * n
    name = F.concat(F.lit("s"), F.pmod(F.xxhash64("id"), F.lit(90_000)).cast("string"))
    for c, a, b in zip(large, bounds, bounds[1:]):
        name = F.when((F.col("id") >= int(a)) & (F.col("id") < int(b)), F.lit(c)).otherwise(name)
    found = {r.to_address: r.rows_est for r in approx.approx_top_contracts(spark.range(n).select(name.alias("to_address")), tracked=tracked).collect()}
    assert set(found) == {"a", "b", "c"} and all(abs(found[c] - large[c] * n) <= 0.001 * n + 1 for c in found)


def test_rivals_of_held_out_contracts_are_ranked_by_number(spark):
    # Made up for the test: every wallet uses four of nine contracts.
    edges = [(f"w{i}", f"c{(i * k) % 9}") for i in range(1, 60) for k in (1, 2, 4, 5)]
    found = embedding_recall(spark.createDataFrame(edges, "from_address string, to_address string"), rank=2, iterations=1)
    assert not re.search(r"hashpartitioning\(from_address#\d+, sought", found._jdf.queryExecution().executedPlan().toString())
    assert found.first().held_out > 0
