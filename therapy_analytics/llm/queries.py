"""Queries over a folder of Parquet tables, one per text operator.

Each takes a session and the folder, and runs its operator over whole tables.
"""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from therapy_analytics.llm.decontamination import leaked_items
from therapy_analytics.llm.exact_duplicates import exact_duplicates
from therapy_analytics.llm.language_model import score_texts
from therapy_analytics.llm.languages import identify_languages, learn_languages
from therapy_analytics.llm.licences import recognised_licences
from therapy_analytics.llm.near_duplicates import near_duplicates
from therapy_analytics.llm.packing import packed
from therapy_analytics.llm.private_data import replace_private_data
from therapy_analytics.llm.quality_rules import apply_quality_rules
from therapy_analytics.llm.site_quality import site_quality
from therapy_analytics.llm.source_divergence import source_divergence

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(folds: int) -> Column:
    """Every document whose id falls in the first of so many folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def tokenizer_json(folder: str | None = None) -> str:
    """Content of the tokenizer file in a folder, by default that of TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER).read_text()


def surrogate_key() -> str:
    """Secret key of the surrogates: that of SURROGATE_KEY, or a new one for this run."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)


def quality_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict per document."""
    return apply_quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))


def packing_query(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 tokens, with a checksum of their ids."""
    pieces = packed(table(spark, folder, "documents"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def decontamination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items and the documents that contain them."""
    return leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def language_model_query(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability per document, learnt from nine tenths of them."""
    return score_texts(table(spark, folder, "documents"), held_out(10))


def languages_query(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language per document, learnt from four fifths of them."""
    docs = table(spark, folder, "documents")
    found = identify_languages(docs, learn_languages(docs.where(~held_out(5))))
    return found.select("doc_id", held_out(5).alias("held_out"), "lang_pred", "score")


def site_quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality per document; its source is the host, its language there the path."""
    return site_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), F.col("source"), F.col("lang"))


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies per document."""
    return near_duplicates(table(spark, folder, "documents"))


def private_data_query(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates for personal data."""
    return replace_private_data(table(spark, folder, "documents"), surrogate_key())


def licences_query(spark: SparkSession, folder: str) -> DataFrame:
    """Licences recognised in documents."""
    return recognised_licences(table(spark, folder, "documents"))


def source_divergence_query(spark: SparkSession, folder: str) -> DataFrame:
    """Differences in vocabulary between the sources of each language."""
    return source_divergence(table(spark, folder, "documents"))


def exact_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts per document."""
    return exact_duplicates(table(spark, folder, "documents"))
