"""From raw documents to training sequences.

Each stage takes (spark, docs, folder) and returns a table, which is written as
Parquet and read again as the next stage's docs. folder holds the other tables.
All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from therapy_analytics.llm import queries
from therapy_analytics.llm.decontamination import leaked_items
from therapy_analytics.llm.languages import UNKNOWN, identify_languages, learn_languages
from therapy_analytics.llm.near_duplicates import near_duplicates
from therapy_analytics.llm.packing import packed
from therapy_analytics.llm.private_data import replace_private_data
from therapy_analytics.llm.staging import staged


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """docs but for the rows whose doc_id is in ids."""
    return docs.join(staged(ids.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that can be told."""
    model = learn_languages(docs)
    if not model.languages:  # without labels, only texts without a letter have no language
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model)
    return without(docs, found.where(F.col("lang_pred") == UNKNOWN))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies, and repeated rows once."""
    found = staged(near_duplicates(docs), "near-duplicates")
    kept = without(docs, found.where(~F.col("kept")))
    repeated = staged(found.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated")
    return without(kept, repeated).union(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without(docs, leaked_items(docs, queries.table(spark, folder, "benchmark")))


def without_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by surrogates."""
    return replace_private_data(docs, queries.surrogate_key())


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packed(docs, queries.tokenizer_json())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("private data", without_private_data),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
