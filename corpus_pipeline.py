"""From raw documents to token ids: the stages that a training corpus passes, in order."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.llm import bpe, contamination, personal, simhash
from kinship.llm.quality import quality_model, text_statistics
from kinship.llm.storage import stored

LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality discriminant, learned from their labels, doesn't reject."""
    found = docs.select("doc_id", text_statistics("text").alias("statistics"))
    model = quality_model(found, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score(text_statistics("text")) >= LEAST_QUALITY)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: one with the smallest ``doc_id``, or with a null one if all are null.

    Rows count one by one, also where they share a ``doc_id`` or have none.
    """
    rows = stored(docs.withColumn("row key", F.monotonically_increasing_id()), "numbered-documents")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("row key").alias("row"))
    found = simhash.near_duplicates(rows.select(key.alias("doc_id"), "text"))
    copies = stored(found.where("doc_id.row != component_id.row").select(F.col("doc_id.row").alias("row key")), "copies")
    return rows.join(copies, "row key", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item. The text alone decides, whatever its ``doc_id``."""
    digest = F.md5(docs["text"].cast("binary"))
    found = contamination.benchmark_passages(docs.select(digest.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(stored(found.select(F.col("doc_id").alias("found digest")).distinct(), "contaminated"), digest == F.col("found digest"), "left_anti")


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and what discloses it replaced in their texts."""
    hidden = personal.without_personal_data(docs)
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def to_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, ids``: the byte-level BPE ids of every text."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


#: Each stage takes what the one before it kept.
STAGES = [
    ("quality classifier", keep_good),
    ("near copies", drop_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", hide_personal_data),
    ("token ids", to_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in the folder ``sf_dir``, each stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
