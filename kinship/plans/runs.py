"""Named analyses over a folder of tables.

Each function takes a session and the folder holding the tables
(``<root>/<name>.parquet``) and returns a lazy DataFrame. Unless a function
says otherwise it uses the standard run: weight percentile 99, popularity
percentile 99 and every ``deny_contracts.entry`` as typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt
import logging

from kinship.functions import settings as settings_checks
from kinship.operators import activity, cleaning, encoding, journeys, neighbors, quality, reports, tokens
from kinship.operators import edges as edge_ops
from kinship.operators import similarity as sim
from kinship.operators.materialize import materialize, shared_folder
from kinship.plans.settings import POPULARITY_PERCENTILE, STRONG, WEIGHT_PERCENTILE, Tables
from kinship.sources import objects

log = logging.getLogger(__name__)

#: The activity period the inventory report covers.
FIRST_DAY = dt.date(2024, 1, 1)
LAST_DAY = dt.date(2024, 3, 31)


def _edges(t: Tables) -> DataFrame:
    return edge_ops.interaction_rollup(t.transactions())


def _stored_edges(t: Tables) -> DataFrame:
    # The edges feed both cutoffs and the filters; computing them once means
    # the transactions are scanned once rather than once per consumer.
    return materialize(_edges(t))


def _clean(t: Tables) -> DataFrame:
    return cleaning.clean_edges(_stored_edges(t), WEIGHT_PERCENTILE, POPULARITY_PERCENTILE, t.deny())


def _binary(t: Tables) -> DataFrame:
    return edge_ops.binary_edges(_clean(t))


def _similarity(t: Tables) -> DataFrame:
    return sim.wallet_similarity(_edges(t), WEIGHT_PERCENTILE, POPULARITY_PERCENTILE, t.deny())


def interaction_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One weighted edge per exact (wallet, contract) pair of the transactions."""
    return _edges(Tables(spark, root))


def edge_weight_percentile(spark: SparkSession, root: str) -> DataFrame:
    """The exact 99th percentile of the unfiltered edge weights."""
    return cleaning.edge_weight_percentile(_edges(Tables(spark, root)), WEIGHT_PERCENTILE)


def contract_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Edge rows per contract over the unfiltered edges."""
    return cleaning.contract_popularity(_edges(Tables(spark, root)))


def contract_popularity_percentile(spark: SparkSession, root: str) -> DataFrame:
    """The exact 99th percentile of contract popularity."""
    return cleaning.contract_popularity_percentile(_edges(Tables(spark, root)), POPULARITY_PERCENTILE)


def drop_heavy_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges at most as heavy as the 99th percentile of weights."""
    e = _stored_edges(Tables(spark, root))
    return cleaning.drop_heavy_edges(e, cleaning.edge_weight_percentile(e, WEIGHT_PERCENTILE))


def contract_keep_set(spark: SparkSession, root: str) -> DataFrame:
    """Contracts whose popularity is at most the 99th percentile."""
    e = _stored_edges(Tables(spark, root))
    return cleaning.contract_keep_set(
        cleaning.contract_popularity(e), cleaning.contract_popularity_percentile(e, POPULARITY_PERCENTILE)
    )


def drop_popular_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Edges whose contract is in the keep set."""
    e = _stored_edges(Tables(spark, root))
    keep = cleaning.contract_keep_set(
        cleaning.contract_popularity(e), cleaning.contract_popularity_percentile(e, POPULARITY_PERCENTILE)
    )
    return cleaning.drop_popular_contracts(e, keep)


def drop_denied_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Edges whose contract equals no deny entry."""
    t = Tables(spark, root)
    return cleaning.drop_denied_contracts(_edges(t), cleaning.deny_frame(spark, t.deny()))


def keep_set_minus_denied(spark: SparkSession, root: str) -> DataFrame:
    """The keep set without the denied contracts."""
    t = Tables(spark, root)
    e = _stored_edges(t)
    keep = cleaning.contract_keep_set(
        cleaning.contract_popularity(e), cleaning.contract_popularity_percentile(e, POPULARITY_PERCENTILE)
    )
    return cleaning.keep_set_minus_denied(keep, cleaning.deny_frame(spark, t.deny()))


def drop_self_loops(spark: SparkSession, root: str) -> DataFrame:
    """Edges whose sender and receiver differ."""
    return cleaning.drop_self_loops(_edges(Tables(spark, root)))


def clean_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges left by the standard cleaning."""
    return _clean(Tables(spark, root))


def binary_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (wallet, contract) pairs left by the standard cleaning."""
    return _binary(Tables(spark, root))


def wallet_norms(spark: SparkSession, root: str) -> DataFrame:
    """Distinct contracts per cleaned wallet and its square root."""
    return sim.actor_norms(_binary(Tables(spark, root)))


def common_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Shared cleaned contracts of every ordered wallet pair, diagonal included."""
    return sim.common_contracts(_binary(Tables(spark, root)))


def cosine_scores(spark: SparkSession, root: str) -> DataFrame:
    """Shared counts with their cosine scores."""
    return sim.cosine_scores(_binary(Tables(spark, root)))


def wallet_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Cosine similarity of every ordered wallet pair sharing a cleaned contract."""
    return _similarity(Tables(spark, root))


def contract_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Cosine similarity of every ordered contract pair sharing a cleaned wallet."""
    return sim.contract_similarity(_binary(Tables(spark, root)))


# ---------------------------------------------------------------- reports


def top_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The ten most popular contracts before any cleaning."""
    return reports.top_contracts(cleaning.contract_popularity(_edges(Tables(spark, root))), 10)


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """Edges each filter of the standard cleaning removes, and what is left."""
    t = Tables(spark, root)
    return reports.cleaning_report(_stored_edges(t), WEIGHT_PERCENTILE, POPULARITY_PERCENTILE, t.deny())


def cutoff_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Both cutoffs and what they keep at percentiles 50, 90, 95, 99 and 99.9."""
    return reports.cutoff_sweep(_stored_edges(Tables(spark, root)))


def pair_load_by_contract(spark: SparkSession, root: str) -> DataFrame:
    """Wallets and pair rows of each cleaned contract."""
    return reports.pair_load_by_contract(_binary(Tables(spark, root)))


def window_length_sizing(spark: SparkSession, root: str) -> DataFrame:
    """Cutoffs, cleaning and pair load for windows of 7, 14, 30 and 91 days ending 2024-03-31."""
    t = Tables(spark, root)
    windows = reports.window_edges(t.transactions(), "31032024", (7, 14, 30, 91))
    parts = [
        reports.window_sizing(edges, days, WEIGHT_PERCENTILE, POPULARITY_PERCENTILE, t.deny())
        for days, edges in windows.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def heavy_wallet_report(spark: SparkSession, root: str) -> DataFrame:
    """Wallets losing edges to the heavy-edge filter."""
    e = _stored_edges(Tables(spark, root))
    return reports.heavy_wallet_report(e, cleaning.edge_weight_percentile(e, WEIGHT_PERCENTILE))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cutoffs, cleaned wallets and contracts, and scored pairs of the standard run."""
    t = Tables(spark, root)
    edges = _stored_edges(t)
    clean = materialize(cleaning.clean_edges(edges, WEIGHT_PERCENTILE, POPULARITY_PERCENTILE, t.deny()))
    scores = sim.scores_from_binary(edge_ops.binary_edges(clean))
    return reports.run_summary(edges, clean, scores, WEIGHT_PERCENTILE, POPULARITY_PERCENTILE)


def result_wallets(spark: SparkSession, root: str) -> DataFrame:
    """Wallets present in the similarity result: exactly those with a cleaned edge."""
    return _clean(Tables(spark, root)).select(F.col("from_address").alias("wallet")).distinct()


# ---------------------------------------------------------------- pair lookups


def _similarity_ids(t: Tables, **plan):
    # Ids are ranks by address, so id order and comparisons equal address order.
    return sim.wallet_similarity_ids(_edges(t), WEIGHT_PERCENTILE, POPULARITY_PERCENTILE, t.deny(), **plan)


def similar_pairs_above(spark: SparkSession, root: str) -> DataFrame:
    """Unordered pairs of distinct wallets with similarity at least 0.5."""
    scores, actors, small = _similarity_ids(Tables(spark, root))
    kept = neighbors.similar_pairs_above(scores, STRONG)
    return sim.decode_wallets(kept, actors, small, ["wallet_1", "wallet_2"]).select("wallet_1", "wallet_2", "similarity")


def top_similar_wallets(spark: SparkSession, root: str) -> DataFrame:
    """Each wallet's ten most similar other wallets."""
    scores, actors, small = _similarity_ids(Tables(spark, root))
    top = neighbors.top_similar_wallets(scores, 10)
    return sim.decode_wallets(top, actors, small, ["wallet_1", "wallet_2"]).select(
        "wallet_1", "rank", "wallet_2", "similarity"
    )


def wallet_neighbor_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per wallet: neighbours sharing a contract, and strong neighbours."""
    scores, actors, small = _similarity_ids(Tables(spark, root))
    counts = neighbors.wallet_neighbor_counts(scores, STRONG)
    return sim.decode_wallets(counts, actors, small, ["wallet"]).select("wallet", "neighbors", "strong_neighbors")


def similarity_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Off-diagonal pair scores in ten equal bins."""
    return neighbors.similarity_histogram(_similarity_ids(Tables(spark, root))[0], 10)


def bot_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Wallets at least 0.5 similar to a wallet tagged as a bot."""
    t = Tables(spark, root)
    bots = neighbors.tagged_wallets(t("wallet_tags"))
    scores, actors, small = _similarity_ids(t, only=bots.select(F.col("wallet").alias("a")))
    found = neighbors.bot_neighbors(scores, STRONG)
    return sim.decode_wallets(found, actors, small, ["bot_wallet", "wallet"]).select("bot_wallet", "wallet", "similarity")


def contract_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Each wallet's ten most used contracts of similar wallets that it never called."""
    t = Tables(spark, root)
    edges = _stored_edges(t)
    clean = cleaning.clean_edges(edges, WEIGHT_PERCENTILE, POPULARITY_PERCENTILE, t.deny())
    return neighbors.contract_recommendations(edge_ops.binary_edges(clean), edges, 10)


#: Calls before this day are the history that recommendations are tested on.
BACKTEST_DAY = dt.date(2024, 3, 1)


def recommendation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Whether similar wallets foresee which applications a wallet tries next, beside plain popularity."""
    calls = Tables(spark, root)("app_daily").where("from_address IS NOT NULL AND to_address IS NOT NULL")
    history, outcome = calls.where(F.col("date_") < F.lit(BACKTEST_DAY)), calls.where(F.col("date_") >= F.lit(BACKTEST_DAY))
    edges = materialize(edge_ops.interaction_rollup(history))
    binary = materialize(edge_ops.binary_edges(cleaning.clean_edges(edges, WEIGHT_PERCENTILE, POPULARITY_PERCENTILE)))
    found = materialize(neighbors.recommendation_backtest(binary, edges, outcome))
    log.info("share of new contracts named: %s", neighbors.named_shares(found).first().asDict())
    return found


def contract_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many new wallets of each contract and week come back later."""
    return journeys.contract_retention(Tables(spark, root).transactions())


def contract_journeys(spark: SparkSession, root: str) -> DataFrame:
    """From which contract accounts move on to which."""
    return journeys.contract_journeys(Tables(spark, root)("receipt_actions"))


def funding_origins(spark: SparkSession, root: str) -> DataFrame:
    """Every wallet's first funder and the origin of its chain of funders."""
    return journeys.funding_origins(Tables(spark, root).transactions())


def _monthly(t: Tables, first: dt.date | None = None) -> DataFrame:
    tx = t.transactions().where(F.col("date_").isNotNull() if first is None else F.col("date_") >= F.lit(first))
    tx = tx.withColumn("month", F.date_format("date_", "yyyy-MM"))
    e = edge_ops.interaction_rollup_by(tx, "month")
    return sim.wallet_similarity_by(e, "month", WEIGHT_PERCENTILE, POPULARITY_PERCENTILE, t.deny())


def monthly_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Wallet similarity computed separately for each calendar month."""
    return _monthly(Tables(spark, root))


def similarity_drift(spark: SparkSession, root: str) -> DataFrame:
    """Ordered pairs whose score changed by at least 0.25 from February to March 2024."""
    m = materialize(_monthly(Tables(spark, root), dt.date(2024, 2, 1)))
    feb = m.where(F.col("month") == "2024-02").drop("month")
    mar = m.where(F.col("month") == "2024-03").drop("month")
    return neighbors.similarity_drift(feb, mar, 0.25)


# ---------------------------------------------------------------- feed quality


def address_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Land the transactions in two tables, and return the one of rows set aside, with the first failing check."""
    landed = shared_folder(spark, "landed-transactions")
    quality.land_transactions(Tables(spark, root).transactions(), f"{landed}/usable", f"{landed}/quarantined")
    return spark.read.parquet(f"{landed}/quarantined")


def address_case_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Addresses written in more than one letter case."""
    return quality.address_case_conflicts(Tables(spark, root).transactions())


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Transaction rows delivered more than once, with their number of copies."""
    return quality.duplicate_rows_report(Tables(spark, root).transactions())


def dedup_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Write the transaction table without exact re-deliveries, and return it as written."""
    path = shared_folder(spark, "deduplicated-transactions")
    quality.dedup_transactions(Tables(spark, root).transactions()).write.parquet(path)
    return spark.read.parquet(path)


def daily_batch_merge(spark: SparkSession, root: str) -> DataFrame:
    """Write one daily batch per activity day from the hourly deliveries, and return the batches as written."""
    landed = shared_folder(spark, "daily-batches")
    quality.land_daily_batches(Tables(spark, root).transactions(), f"{landed}/batches", f"{landed}/undated")
    batches = spark.read.schema("from_address string, to_address string, tx_count bigint, date_ date").parquet(f"{landed}/batches")
    return batches.select("date_", "from_address", "to_address", "tx_count")


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per activity day: rows, rows landed 48 hours or more late, and the longest delay."""
    return quality.late_rows_report(Tables(spark, root).transactions())


def receipt_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Action receipts without re-deliveries."""
    return quality.receipt_dedup(Tables(spark, root)("receipt_actions"))


# ---------------------------------------------------------------- activity


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows, wallets, contracts and transactions."""
    return activity.daily_activity(Tables(spark, root).transactions())


def wallet_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per wallet activity profile."""
    return activity.wallet_profile(Tables(spark, root).transactions())


def contract_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per contract usage profile."""
    return activity.contract_profile(Tables(spark, root).transactions())


def contract_power_users(spark: SparkSession, root: str) -> DataFrame:
    """Per contract, the ten wallets that sent it most transactions in the 30 days ending 31032024."""
    return activity.power_users(Tables(spark, root).transactions(), "31032024", 30, 10)


def token_flow_job(spark: SparkSession, root: str) -> DataFrame:
    """Write decoded and undecodable token transfers, and total what each account sent and received per token."""
    landed = shared_folder(spark, "token-transfers")
    tokens.land_transfers(Tables(spark, root)("receipt_actions"), f"{landed}/decoded", f"{landed}/undecoded")
    return tokens.token_totals(spark.read.parquet(f"{landed}/decoded"))


def daily_export_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Data objects, bytes and clutter per day of 2024-01-01..2024-03-31 and export layout."""
    return objects.daily_export_inventory(Tables(spark, root)("bucket_objects"), FIRST_DAY, LAST_DAY)


# ---------------------------------------------------------------- sources


def scan_by_path(spark: SparkSession, root: str) -> DataFrame:
    """Listed objects whose name contains 'transactions/2024-02-1'."""
    return objects.scan_by_path(Tables(spark, root)("bucket_objects"), "transactions/2024-02-1").select("path")


def scan_transactions_by_dates(spark: SparkSession, root: str) -> DataFrame:
    """Transaction export objects dated in the 30 days ending 31032024."""
    listed = Tables(spark, root)("bucket_objects").select("path")
    return objects.scan_by_dates(listed, "transactions", "31032024", 30)


def scan_actions_by_dates(spark: SparkSession, root: str) -> DataFrame:
    """Action-receipt export objects dated in the 30 days ending 31032024."""
    listed = Tables(spark, root)("bucket_objects").select("path")
    return objects.scan_by_dates(listed, "action_receipt_actions", "31032024", 30)


def custom_source(spark: SparkSession, root: str) -> DataFrame:
    """Action receipts conformed to the transaction schema (caller to receiver, measure 1)."""
    return edge_ops.conform(
        Tables(spark, root)("receipt_actions"),
        date_="block_time",
        from_address="predecessor_account",
        to_address="receiver_account",
        tx_count=1,
    )


def date_window(spark: SparkSession, root: str) -> DataFrame:
    """Transaction rows dated in the 30 days ending 31032024."""
    return edge_ops.date_window(Tables(spark, root).transactions(), "31032024", 30)


def settings_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every stored run's settings, validated and parsed."""
    return settings_checks.validate_settings(Tables(spark, root)("job_settings"))


def address_dictionaries(spark: SparkSession, root: str) -> DataFrame:
    """Dense ids of the cleaned wallets and contracts."""
    return encoding.address_dictionaries(_binary(Tables(spark, root)))


def encode_edges(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned binary edges as (wallet id, contract id)."""
    b = materialize(_binary(Tables(spark, root)))
    return encoding.encode_edges(b, materialize(encoding.address_dictionaries(b)))


def decode_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Shared counts computed on ids, turned back into wallet addresses."""
    b = materialize(_binary(Tables(spark, root)))
    dictionaries = materialize(encoding.address_dictionaries(b))
    pairs = encoding.id_pair_counts(encoding.encode_edges(b, dictionaries))
    return encoding.decode_pairs(pairs, dictionaries)


def similarity_documents(spark: SparkSession, root: str) -> DataFrame:
    """The standard run's scores as flat documents with three text fields."""
    from kinship.sinks.documents import similarity_documents as documents

    return documents(_similarity(Tables(spark, root)))


# ---------------------------------------------------------------- graphs


def similarity_components(spark: SparkSession, root: str) -> DataFrame:
    """Communities of wallets linked by similarity of at least 0.5."""
    from kinship.operators.graph import similarity_components as components

    scores, actors, small = _similarity_ids(Tables(spark, root))
    found = components(scores, STRONG)
    return sim.decode_wallets(found, actors, small, ["wallet", "component"]).select("wallet", "component")


def contract_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Random-walk rank of each contract in the cleaned wallet-contract graph."""
    from kinship.operators.graph import contract_pagerank as pagerank

    return pagerank(materialize(_binary(Tables(spark, root))))


# ---------------------------------------------------------------- approximate


def approx_daily_wallets(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sending wallets per day."""
    from kinship.operators import approx

    return approx.approx_daily_wallets(Tables(spark, root).transactions())


def approx_edge_weight_percentile(spark: SparkSession, root: str) -> DataFrame:
    """An approximate 99th percentile of edge weights with bounded rank error."""
    from kinship.operators import approx

    return approx.approx_edge_weight_percentile(_edges(Tables(spark, root)), WEIGHT_PERCENTILE)


def approx_top_contracts(spark: SparkSession, root: str) -> DataFrame:
    """Contracts receiving at least one percent of the transaction rows."""
    from kinship.operators import approx

    return approx.approx_top_contracts(Tables(spark, root).transactions(), 0.01)


# ---------------------------------------------------------------- models


def approx_similar_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct wallets with similarity at least 0.8, found by MinHash banding."""
    from kinship.operators.lsh import approx_similar_pairs as lsh_pairs

    return lsh_pairs(materialize(_binary(Tables(spark, root))), 0.8)


def bot_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Bot likelihood of every sending wallet, learned from the tags of other wallets.

    Logs the area under the ROC curve over the tagged wallets.
    """
    from kinship.operators.learning import bot_classifier as learn

    t = Tables(spark, root)
    model = learn(t.transactions(), t("wallet_tags"))
    log.info("held-out area under the curve of the bot scores: %.3f", model.held_out_auc)
    return model.scores


def wallet_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Dense wallet and contract vectors of the cleaned interaction matrix."""
    from kinship.operators.learning import implicit_embeddings

    return implicit_embeddings(materialize(_binary(Tables(spark, root))))


def wallet_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour segments of the cleaned wallets from their contract sets."""
    from kinship.operators.learning import implicit_embeddings, wallet_clusters as clusters

    found = clusters(materialize(implicit_embeddings(materialize(_binary(Tables(spark, root))))))
    log.info("silhouette by number of segments: %s", found.silhouettes)
    return found.wallets


def wallet_embedding_recall(spark: SparkSession, root: str) -> DataFrame:
    """How well the vectors foresee contracts held out from them, beside plain popularity."""
    from kinship.operators.learning import embedding_recall

    return embedding_recall(_binary(Tables(spark, root)))
