"""Preparing a corpus: quality rules, near duplicates, secrets, source mix, tokens.

Each stage is a function (spark, documents, folder) -> DataFrame over what the
stage before it kept. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm import byte_pairs, host_quality, mixing, near_duplicates, secret_scan
from grantscope.llm.tables import read_table
from grantscope.plans.jobs import fresh_target


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the rules, and all documents of junk sources."""
    return host_quality.passing_documents(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.first_of_each_group(docs)


def secret_masking(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask passwords, keys and random tokens; all documents stay."""
    return secret_scan.without_secrets(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    return mixing.mixed_documents(docs)


def token_encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, source, n_tokens, token_ids, restored): restored tells that decoding gives the text."""
    found = byte_pairs.encoded_rows(docs.select("doc_id", "source", "text"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return found.select(
        "doc_id",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == text).alias("restored"),
    )


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_removal),
    ("secrets", secret_masking),
    ("source mix", source_mixing),
    ("tokens", token_encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a table folder.

    Each stage is written as Parquet, in a fresh folder under the session's output
    root, and read back for the next one.
    """
    docs = read_table(spark, folder, "documents")
    target = fresh_target(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        written = f"{target}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
