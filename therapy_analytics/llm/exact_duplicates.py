"""Exact duplicates, found by sorting the texts themselves.

Spark samples the texts without their white space for splitters and deals all
texts to tasks by range, so equal texts meet in one task. There an external sort
puts them next to each other, and neighbours are compared in full. Many texts can
start alike, so a hash decides the order of those that do.

A text that holds more than about a thousandth of all rows would crowd one task.
Such texts, of which there can be no more than a thousand, are dealt in parts by
document. Each part names its best row, and the parts' rows are joined at the end.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from therapy_analytics.llm.staging import staged

#: Characters that do not count when texts are compared.
WHITE_SPACE = " \t\n\x0b\f\r"
#: A text with more than this part of all rows is dealt in as many parts.
CROWDED = 1000
#: Characters at the start of a text by which it is dealt.
START = 16

#: The same result in DuckDB SQL over a view named documents.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
), g AS (
    SELECT doc_id, content, first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY content) AS group_size
    FROM d
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256 FROM g
"""


def _crowded_hashes(contents: DataFrame) -> list[int]:
    """Hashes of the contents that hold more than a thousandth of all rows."""
    top = F.expr(f"approx_top_k(hash, {CROWDED}, {20 * CROWDED})")
    rows, found = contents.agg(F.count("*"), top).first()
    return [item for item, count in found or [] if count * CROWDED > rows]


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group of equal texts for each row of docs (doc_id, text).

    Texts are equal if they are the same without white space. Returns doc_id,
    keep_id (the document with the most characters, then the smallest id),
    group_size, kept and text_sha256, the digest of the text without white space.

    A null text counts as empty. Of rows that also share their id, one is kept;
    a null id comes after all others. Other columns are ignored, and an empty
    table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    content = F.translate(text, WHITE_SPACE, "")
    rows = docs.select(F.col("doc_id").cast("long"), F.length(text).alias("chars"), content.alias("content"))
    crowded = _crowded_hashes(rows.select(F.xxhash64("content").alias("hash")))
    part = F.when(F.xxhash64("content").isin(crowded), F.pmod(F.hash("doc_id"), F.lit(CROWDED)))
    # The splitters see only the start of a text and a hash, so a sample of long texts stays small.
    place = ["start", "hash", *["part"] * bool(crowded)]
    rows = rows.withColumns({"start": F.substring("content", 1, START), "hash": F.xxhash64("content"), "part": part})
    equal = Window.partitionBy(*place, "content").orderBy(F.desc("chars"), F.asc_nulls_last("doc_id"))
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    best = F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    compared = rows.repartitionByRange(*place).select(
        "doc_id", "part", "content", F.first(best).over(whole).alias("best"), F.count("*").over(whole).alias("size"),
        (F.row_number().over(equal) == 1).alias("first"),
    )
    compared = compared.withColumn("text_sha256", F.sha2(F.col("content").cast("binary"), 256)).drop("content")
    if not crowded:
        return _result(compared)
    compared = staged(compared, "compared")
    parts = compared.where("first and part is not null").groupBy("text_sha256")
    joined = F.broadcast(parts.agg(F.min("best").alias("all_best"), F.sum("size").alias("all_size")))  # at most CROWDED rows
    compared = compared.join(joined, "text_sha256", "left")
    return _result(
        compared.withColumn("first", F.col("first") & (F.col("all_best").isNull() | (F.col("best") == F.col("all_best"))))
        .withColumn("best", F.coalesce("all_best", "best")).withColumn("size", F.coalesce("all_size", "size"))
    )


def _result(compared: DataFrame) -> DataFrame:
    return compared.select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("size").alias("group_size"), F.col("first").alias("kept"), "text_sha256"
    )
