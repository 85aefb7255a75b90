"""Pairs of wallets in tables too large to be sent to every task."""

from kinship.operators import encoding
from kinship.operators import similarity as sim
from kinship.operators.cleaning import clean_edges
from kinship.operators.materialize import materialize


def exchanges_of_pairs(df):
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    counted = next(k for k, line in enumerate(plan) if "partial_count" in line)
    return [line for line in plan[:counted] if "Exchange" in line]


def test_pairs_of_large_tables_stay_in_their_task(spark):
    edges = spark.range(4000).selectExpr("concat('u', id % 300) AS from_address", "concat('c', id * 7 % 11, '-', id % 17) AS to_address")
    binary = edges.distinct()
    found = sim.pair_counts(binary, strategy="grid", block=5)
    assert sorted(found.collect()) == sorted(sim.pair_counts(binary, strategy="broadcast").collect())
    assert not exchanges_of_pairs(found)


def test_pairs_get_their_addresses_where_they_were_counted(spark):
    edges = spark.range(600).selectExpr("concat('u', id % 30) AS from_address", "concat('c', id * 7 % 11, '-', id % 17) AS to_address")
    binary = materialize(edges.distinct())
    dictionaries = materialize(encoding.address_dictionaries(binary))
    encoded = materialize(encoding.encode_edges(binary, dictionaries))
    found = encoding.decode_pairs(encoding.id_pair_counts(encoded, strategy="grid", block=5), dictionaries)
    rows = sorted(found.collect())
    assert rows == sorted(sim.common_contracts(binary).collect())
    assert not exchanges_of_pairs(found)
    known = dictionaries.where("address != 'u7'")
    for strategy in ("grid", "broadcast"):
        fewer = encoding.decode_pairs(encoding.id_pair_counts(encoded, strategy=strategy), known)
        assert sorted(fewer.collect()) == [r for r in rows if "u7" not in r[:2]]
    ids = encoding.id_pair_counts(encoded).named().selectExpr("a1 AS wallet_id_1", "a2 AS wallet_id_2", "common AS common_contracts")
    assert sorted(encoding.decode_pairs(ids, dictionaries).collect()) == rows


def test_large_tables_count_pairs_of_two_groups_once(spark):
    edges = spark.range(4000).selectExpr("concat('u', id % 300) AS from_address", "concat('c', id * 7 % 11, '-', id % 17) AS to_address")
    binary = edges.distinct()
    found = sim.count_pairs(binary, strategy="grid")
    groups = [found.counted[f"x{k}"] % found.side for k in (1, 2)]
    assert found.counted.where(groups[0] > groups[1]).isEmpty()
    assert sorted(found.by_id().collect()) == sorted(sim.pair_counts_by_id(binary, strategy="broadcast")[0].collect())


def test_edges_stay_in_place_when_popular_contracts_are_dropped(spark):
    edges = spark.range(4096).selectExpr("concat('u', id) AS from_address", "concat('c', floor(sqrt(id))) AS to_address", "id AS interactions_num")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = clean_edges(materialize(edges), popularity_percentile=50)
        assert "Exchange hashpartitioning(to_address" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == sum(2 * k + 1 for k in range(32))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
