"""Cleaning of a training corpus, stage by stage.

Each stage takes the documents that the one before it kept and returns documents with the same
columns; the last adds their tokens.  ``run`` writes every stage's result as Parquet below
``spark.checkpoint.dir`` and reads it back, so that a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import byte_bpe, decontamination, jaccard_join, quality, secrets
from meterflow.llm.queries import RANK_FILE
from meterflow.llm.text import ids_are_unique, row_id
from meterflow.session import work_path
from meterflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality.good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates.

    Where ids are NULL or repeated, rows are told apart by a hash, and the least hash stays; of
    equal rows, one stays.
    """
    row = row_id(docs)
    groups = jaccard_join.near_duplicate_groups(docs.select(row.alias("doc_id"), "text"))
    copies = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("__row"))
    kept = docs.withColumn("__row", row).join(copies, "__row", "left_anti")
    return (kept if ids_are_unique(docs) else kept.dropDuplicates(["__row"])).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    items = read_table(spark, tables, "benchmark", ["item_id", "text"])
    row = row_id(docs)
    found = decontamination.contamination(docs.select(row.alias("doc_id"), "text"), items)
    leaks = found.where(F.size("hits") > 0).select(F.col("doc_id").alias("__row"))
    return docs.withColumn("__row", row).join(leaks, "__row", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and keep ``n_chars`` true."""
    masked = secrets.redacted(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add ``token_ids``, by the rank file in the folder that ``TOKENIZER_DIR`` names."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return docs.withColumn("token_ids", byte_bpe.encode(F.col("text"), ranks))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table in ``tables``."""
    docs = read_table(spark, tables, "documents")
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
