"""End-to-end similarity jobs: source to scores to a replaced collection.

Every job rolls its source up once, scores the cleaned edges and replaces the
output collection, through a staging folder or a connector. Each returns the scores DataFrame (read back from the collection
where that is what a caller should see) and a one-row run summary.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.functions.settings import validate_settings
from kinship.operators import cleaning, quality, reports
from kinship.operators.edges import binary_edges, conform, date_window, interaction_rollup
from kinship.operators.materialize import materialize
from kinship.operators.similarity import scores_from_binary
from kinship.schema import WEIGHT
from kinship.sinks.documents import read_documents, replace_collection, similarity_documents
from kinship.sources.files import csv_scan, csv_scan_fields, table_scan
from kinship.sources.objects import file_manifest, scan_by_dates


TRANSACTIONS = "date_ date, from_address string, to_address string, tx_count bigint"


@dataclass(frozen=True)
class JobResult:
    """What a job run leaves: the stored scores and a one-row summary."""

    scores: DataFrame
    summary: DataFrame
    run_id: str


@dataclass(frozen=True)
class Scored:
    """Scores that are yet to be computed, and the stored edges that they come from."""

    scores: DataFrame
    edges: DataFrame
    clean: DataFrame
    weight_percentile: float | None
    popularity_percentile: float | None

    def summary(self, scores: DataFrame) -> DataFrame:
        """The one-row run summary, counting the pairs of ``scores`` as they were stored."""
        return reports.run_summary(self.edges, self.clean, scores, self.weight_percentile, self.popularity_percentile)


def score_edges(edges: DataFrame, weight_percentile: float | None, popularity_percentile: float | None, deny=None) -> Scored:
    """Clean and score weighted edges."""
    edges = materialize(edges)
    clean = materialize(cleaning.clean_edges(edges, weight_percentile, popularity_percentile, deny))
    return Scored(scores_from_binary(binary_edges(clean)), edges, clean, weight_percentile, popularity_percentile)


def score_transactions(
    tx: DataFrame,
    weight_percentile: float | None,
    popularity_percentile: float | None,
    deny: Iterable[str] | DataFrame | str | None,
    last_day: str | dt.date | None = None,
    days: int | None = None,
) -> Scored:
    """Window (optional), roll up, clean and score transactions."""
    if (last_day is None) != (days is None):
        raise ValueError("give both last_day and days, or neither")
    if last_day is not None:
        tx = date_window(tx, last_day, days)
    return score_edges(interaction_rollup(tx), weight_percentile, popularity_percentile, deny)


def _store(spark: SparkSession, found: Scored, sink: str | None, fmt: str, options: dict[str, str] | None) -> JobResult:
    options = options or {}
    run = replace_collection(similarity_documents(found.scores), sink, fmt, **options)
    stored = read_documents(spark, sink, fmt, **options).select(
        "wallet_1", "wallet_2", F.col("similarity").cast("double").alias("similarity")
    )
    return JobResult(stored, found.summary(stored), run)


def similarity_job(
    spark: SparkSession,
    source: str | Sequence[str],
    sink: str | None,
    weight_percentile: float | None = None,
    popularity_percentile: float | None = None,
    deny=None,
    last_day: str | None = None,
    days: int | None = None,
    sink_format: str = "parquet",
    sink_options: dict[str, str] | None = None,
) -> JobResult:
    """Read CSV transaction objects, score wallet pairs, replace the collection at ``sink``."""
    tx = csv_scan(spark, source)
    found = score_transactions(tx, weight_percentile, popularity_percentile, deny, last_day, days)
    return _store(spark, found, sink, sink_format, sink_options)


def warehouse_similarity_job(
    spark: SparkSession,
    table: str | None,
    sink: str | None,
    weight_percentile: float | None = None,
    popularity_percentile: float | None = None,
    deny=None,
    dates: Sequence | None = None,
    sink_format: str = "parquet",
    sink_options: dict[str, str] | None = None,
    source_format: str | None = None,
    source_options: dict[str, str] | None = None,
) -> JobResult:
    """Same job fed from a whole table of the catalog or of a connector; requested dates are ignored."""
    tx = table_scan(spark, table, dates, source_format, **(source_options or {}))
    found = score_transactions(tx, weight_percentile, popularity_percentile, deny)
    return _store(spark, found, sink, sink_format, sink_options)


def dated_similarity_job(
    spark: SparkSession,
    bucket_root: str,
    sink: str | None,
    last_day: str,
    days: int,
    weight_percentile: float | None = None,
    popularity_percentile: float | None = None,
    deny=None,
    sink_format: str = "parquet",
    sink_options: dict[str, str] | None = None,
) -> JobResult:
    """List the bucket, keep transaction objects dated in the window, read only those."""
    listed = file_manifest(spark, bucket_root)
    chosen = scan_by_dates(listed, "transactions", last_day, days)
    # Object names are metadata: the file source needs them on the driver.
    paths = [f"{bucket_root.rstrip('/')}/{r.path}" for r in chosen.select("path").collect()]
    # A window without objects leaves an empty collection, not the one of an earlier window.
    tx = csv_scan(spark, paths) if paths else spark.createDataFrame([], TRANSACTIONS)
    found = score_transactions(tx, weight_percentile, popularity_percentile, deny)
    return _store(spark, found, sink, sink_format, sink_options)


def function_call_interactions(actions: DataFrame) -> DataFrame:
    """Caller-to-receiver interactions of action receipts: one per function call.

    Re-delivered actions are dropped; the kind is compared ignoring case.
    """
    calls = quality.receipt_dedup(actions).where(F.upper(F.col("action_kind")) == "FUNCTION_CALL")
    return conform(
        calls, date_="block_time", from_address="predecessor_account", to_address="receiver_account", tx_count=1
    )


def actions_similarity_job(
    spark: SparkSession,
    actions: DataFrame,
    sink: str | None,
    weight_percentile: float | None = 99.0,
    popularity_percentile: float | None = 99.0,
    deny=None,
    sink_format: str = "parquet",
    sink_options: dict[str, str] | None = None,
) -> JobResult:
    """Account similarity from action receipts, a user-supplied source."""
    found = score_transactions(
        function_call_interactions(actions), weight_percentile, popularity_percentile, deny
    )
    return _store(spark, found, sink, sink_format, sink_options)


PAYMENT_FIELDS = ["receipt_id", "action_index", "predecessor_account", "receiver_account", "deposit"]
#: Smallest units in one token.
TOKEN_UNITS = 1e24


def payment_edges(actions: DataFrame) -> DataFrame:
    """Payer-to-receiver edges weighted by the tokens paid: every deposit above 0, each action once."""
    paid = quality.receipt_dedup(actions).where(F.col("deposit").rlike(r"\A[0-9]+\z"))
    paid = paid.withColumn("deposit", F.col("deposit").try_cast("decimal(38,0)")).where("deposit > 0")
    paid = paid.where("predecessor_account != '' AND receiver_account != ''")
    edges = interaction_rollup(paid, "deposit", "predecessor_account", "receiver_account")
    return edges.withColumn(WEIGHT, F.col(WEIGHT).cast("double") / F.lit(TOKEN_UNITS))


def payment_similarity_job(
    spark: SparkSession,
    source: str,
    sink: str | None,
    weight_percentile: float | None = 99.0,
    popularity_percentile: float | None = 99.0,
    deny=None,
    source_format: str = "csv",
    source_options: dict[str, str] | None = None,
    sink_format: str = "parquet",
    sink_options: dict[str, str] | None = None,
) -> JobResult:
    """How alike accounts are from the receivers they pay, from an export of action receipts."""
    options = source_options or {}
    if source_format == "csv":
        actions = csv_scan_fields(spark, source, PAYMENT_FIELDS, **options)
    else:
        actions = table_scan(spark, source, fmt=source_format, **options).select(*PAYMENT_FIELDS)
    found = score_edges(payment_edges(actions), weight_percentile, popularity_percentile, deny)
    return _store(spark, found, sink, sink_format, sink_options)


class InvalidSettings(ValueError):
    """A stored run's settings do not allow the run to start."""


def configured_similarity_job(
    spark: SparkSession,
    settings: DataFrame,
    run_id: int,
    tx: DataFrame,
    sink_root: str,
    sink_format: str = "parquet",
    sink_options: dict[str, str] | None = None,
) -> JobResult:
    """Run the job with the settings of one stored run, after validating them.

    Raises ``InvalidSettings`` (writing nothing) when the run cannot start.
    The collection ``<sink_root>/<database>/<collection>`` is replaced.
    """
    raw = settings.where(F.col("run_id") == F.lit(run_id))
    checked = validate_settings(raw).join(
        raw.select("run_id", "remove_contracts", "mongo_database", "mongo_collection"), "run_id"
    )
    rows = checked.collect()
    if len(rows) != 1:
        raise InvalidSettings(f"run {run_id} is stored {len(rows)} times")
    row = rows[0]
    if not row["valid"]:
        raise InvalidSettings(f"run {run_id} has invalid settings")
    deny = row["remove_contracts"].split(",")
    found = score_transactions(
        tx, row["weight_percentile"], row["popularity_percentile"], deny, row["last_day"], row["days"]
    )
    sink = f"{sink_root.rstrip('/')}/{row['mongo_database']}/{row['mongo_collection']}"
    return _store(spark, found, sink, sink_format, sink_options)
