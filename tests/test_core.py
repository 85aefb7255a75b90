"""Core analyses compared with their reference SQL on the small tables."""

import pytest

from kinship.plans import oracle, runs
from tests.helpers import data_root, duck_rows, same_rows

CORE = [
    "interaction_rollup",
    "edge_weight_percentile",
    "contract_popularity",
    "contract_popularity_percentile",
    "drop_heavy_edges",
    "contract_keep_set",
    "drop_popular_contracts",
    "drop_denied_contracts",
    "keep_set_minus_denied",
    "drop_self_loops",
    "clean_edges",
    "binary_edges",
    "wallet_norms",
    "common_contracts",
    "cosine_scores",
    "wallet_similarity",
    "contract_similarity",
    "top_contracts",
    "cleaning_report",
    "cutoff_sweep",
    "pair_load_by_contract",
    "window_length_sizing",
    "heavy_wallet_report",
    "run_summary",
    "result_wallets",
    "similar_pairs_above",
    "top_similar_wallets",
    "wallet_neighbor_counts",
    "similarity_histogram",
    "bot_neighbors",
    "monthly_similarity",
    "similarity_drift",
    "address_quarantine",
    "address_case_conflicts",
    "duplicate_rows_report",
    "dedup_transactions",
    "late_rows_report",
    "receipt_dedup",
    "daily_activity",
    "wallet_profile",
    "contract_profile",
    "daily_export_inventory",
    "scan_by_path",
    "scan_transactions_by_dates",
    "scan_actions_by_dates",
    "custom_source",
    "date_window",
    "address_dictionaries",
    "encode_edges",
    "decode_pairs",
    "similarity_components",
    "contract_power_users",
    "contract_recommendations",
    "daily_batch_merge",
    "token_flow_job",
]


PAIR_HEAVY = {
    "contract_recommendations",
    "similarity_components",
    "common_contracts",
    "cosine_scores",
    "contract_similarity",
    "wallet_similarity",
    "run_summary",
    "similar_pairs_above",
    "top_similar_wallets",
    "wallet_neighbor_counts",
    "similarity_histogram",
    "bot_neighbors",
    "monthly_similarity",
    "similarity_drift",
    "decode_pairs",
}

# The odd tables hold nulls, repeated rows and repeated keys; the pair
# analyses produce about a million rows there, so one of them stands for all.
CASES = [(n, "sf0.001") for n in CORE] + [
    (n, "odd") for n in CORE if n not in PAIR_HEAVY
] + [("wallet_similarity", "odd")]


@pytest.mark.parametrize("name,scale", CASES)
def test_matches_reference_sql(spark, name, scale):
    root = data_root(scale)
    got = [tuple(r) for r in getattr(runs, name)(spark, root).collect()]
    want = duck_rows(getattr(oracle, name.upper()), root)
    ok, msg = same_rows(got, want)
    assert ok, msg
