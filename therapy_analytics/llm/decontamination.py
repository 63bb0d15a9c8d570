"""Benchmark items inside documents, found by MinHash containment.

An item counts as leaked into a document that holds a given share of its
distinct word windows. Items are partitioned by size. Each size class has its
own sketch length: as many of an item's smallest window hashes as make sure
that any document holding the wanted share holds one of them. So documents of
any length are searched with a few hashes per item, and none is missed. The
documents found are then compared with the item window by window.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from therapy_analytics.llm.staging import staged


#: After each word start, the five words from there on.
_WINDOW = r"(?:^| )(?=((?:[^ ]++ ){4}[^ ]++))"


def _windows(text: Column) -> Column:
    """All windows of five words, in lower case and with single spaces."""
    even = F.trim(F.regexp_replace(F.lower(text), r"[\x20\x09-\x0D]+", " "))
    return F.regexp_extract_all(even, F.lit(_WINDOW), F.lit(1))


def leaked_items(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """Items (item_id, text) that docs (doc_id, text) hold at least the given share of.

    Returns doc_id, item_id, n_shared, n_windows (the item's distinct five-word
    windows) and containment, one row per pair. Case and white space do not
    matter.

    An item of fewer than five words is too short to tell a leak from chance and
    matches nothing; so do null or empty texts and rows without an id. Repeated
    rows count once; rows that share an id but not a text are each compared, and
    the best match counts. Other columns are ignored.
    """
    items = items.select("item_id", F.array_distinct(_windows(F.col("text").cast("string"))).alias("item_windows"))
    items = items.where("item_id is not null and size(item_windows) > 0")
    n = F.size("item_windows")
    items = items.withColumn("size_class", F.pow(2, F.ceil(F.log2(n))).cast("int"))
    length = F.least(n, F.floor((1 - F.lit(share)) * F.col("size_class") + 1e-9).cast("int") + 1)
    hashes = F.array_sort(F.transform("item_windows", lambda w: F.xxhash64(w)))
    sketches = staged(items.select("item_id", F.explode(F.slice(hashes, F.lit(1), length)).alias("hash")).distinct(), "sketches")

    docs = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("doc_id is not null and text is not null")
    windows = docs.select("doc_id", F.explode(_windows(F.col("text"))).alias("window")).select("doc_id", F.xxhash64("window").alias("hash"))
    candidates = staged(windows.join(sketches, "hash").select("doc_id", "item_id").distinct(), "candidates")

    suspects = docs.join(candidates.select("doc_id").distinct(), "doc_id").select("doc_id", _windows(F.col("text")).alias("doc_windows"))
    pairs = suspects.join(candidates, "doc_id").join(items.select("item_id", "item_windows"), "item_id")
    shared = F.size(F.array_intersect("doc_windows", "item_windows"))
    pairs = pairs.select("doc_id", "item_id", shared.alias("n_shared"), n.alias("n_windows"))
    pairs = pairs.withColumn("containment", F.col("n_shared") / F.col("n_windows")).where(F.col("containment") >= share)
    best = F.max_by(F.struct("n_shared", "n_windows", "containment"), "containment")
    return pairs.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
