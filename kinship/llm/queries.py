"""The operators of this package as named analyses over a folder of tables, in production settings."""

from __future__ import annotations

import hashlib
import os
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from kinship.llm import bpe, contamination, grammar, languages, lengths, nearest, personal, vector_codes, warc
from kinship.llm.quality import held_out, quality_model, text_statistics
from kinship.llm.simhash import near_duplicates
from kinship.llm.storage import stored
from kinship.llm.toxicity import toxicity_model
from kinship.operators.materialize import shared_folder

QUALITY_KEPT = 0.3
TOXIC = 0.5
#: A table of error sums by label is broadcast up to this many rows.
LABELS_BROADCAST = 100_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and tell per page how its payload is held."""
    path = shared_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    captures = warc.assemble(stored(warc.read_archives(spark, path, payloads=False), "archive-records"))
    page = lambda text: F.regexp_extract(text, r"(?:page-id: |capture:)(-?\d+)", 1).try_cast("long")
    told = F.col("metadata")[0]["payload"].cast("string")
    return captures.select(
        page(told).alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        page(F.col("response.refers_to")).alias("refers_to"),
        F.col("response.target_uri").alias("url"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from those that aren't held out."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    found = stored(documents.select("doc_id", text_statistics("text").alias("statistics")), "document-statistics")
    score = quality_model(found, labels).score(F.col("statistics"))
    rows = found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= QUALITY_KEPT).cast("int"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    found = near_duplicates(_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _ids_crc32(ids: Column | str) -> Column:
    @F.arrow_udf(returnType=LongType())
    def of(rows: pa.Array) -> pa.Array:
        return pa.array([crc32(r.values.to_numpy().astype("<u4")) for r in rows], pa.int64())

    return of(ids)


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to a grammar-compressed archive and tell where the archive holds them."""
    path = shared_folder(spark, "token-archive")
    grammar.write_token_archive(_table(spark, folder, "documents"), path, _tokenizer_file("word_bpe_49k.json"))
    found = grammar.read_token_archive(spark, path)
    return found.select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), _ids_crc32("ids").alias("ids_crc32"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes they decode to, as digests."""
    ranks = _tokenizer_file("byte_bpe_50k.tiktoken")

    def digests(batch: pa.RecordBatch) -> pa.RecordBatch:
        doc_id, ids = batch.columns
        sizes = pa.array([len(r) for r in ids], pa.int64())
        own = pa.array([hashlib.sha256(r.values.to_numpy().astype("<u4")).hexdigest() for r in ids], pa.string())
        back = pa.array([hashlib.sha256(t.as_buffer()).hexdigest() for t in bpe.decoded(ids, ranks)], pa.string())
        return pa.RecordBatch.from_arrays([doc_id, sizes, own, back], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return bpe.encode(_table(spark, folder, "documents"), ranks, digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit keeps and cuts of all documents."""
    count = lengths.token_count("text", _tokenizer_file("byte_bpe_50k.tiktoken"))
    return lengths.length_table(_table(spark, folder, "documents").select(count.alias("n_tokens")))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return contamination.benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, and terms that would disclose it."""
    found = personal.personal_data(_table(spark, folder, "documents"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = F.concat("entities", "terms")
    return found.select("doc_id", *map(count, personal.PATTERNS), F.sha2(places(F.col("entities")), 256).alias("base_sha256"), places(spans).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = stored(nearest.whole_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", 256), "whole-vectors")
    found = nearest.top_products(vectors, vectors.where(F.col("id") % 50 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and toxic passages of every document, learned from those that aren't held out."""
    documents = _table(spark, folder, "documents")
    found = toxicity_model(documents, _table(spark, folder, "labels")).score("text")
    rows = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
    score = F.col("found.score")
    return rows.select("doc_id", "held_out", score.alias("score"), (score >= TOXIC).cast("int").alias("predicted"), F.col("found.passages").alias("passages"))


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as eight codes of four bits, and what they lose, per vector and per label."""
    table = _table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    vectors = stored(vector_codes.whole_components(table, "embedding", 4096).select("vec_id", "label", "x"), "whole-components")
    books = vector_codes.learn_codebooks(vectors, "vec_id")
    found = stored(vectors.select("vec_id", "label", vector_codes.codes("x", books).alias("found")).select("vec_id", "label", "found.*"), "vector-codes")
    errors = stored(found.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of"), "label-errors")
    errors = F.broadcast(errors) if errors.count() <= LABELS_BROADCAST else errors
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    digest = F.lit(vector_codes.codebooks_sha256(books)).alias("codebooks_sha256")
    return found.join(errors, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", code.alias("code"), "error", "label_error", digest)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document and the languages of its passages, learned from those that aren't held out."""
    documents = _table(spark, folder, "documents")
    aside = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = languages.language_model(documents.where(~F.coalesce(aside, F.lit(False))).select("text", "lang"))
    rows = documents.select("doc_id", aside.alias("held_out"), model.label("text").alias("found"))
    return rows.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.passages").alias("passages"))
