"""How far the sources of each language differ in their vocabulary.

Each source gets a smoothed share for every term that is common in its language.
Two sources differ by the sum of the absolute differences of these shares. Since
|p - q| = p + q - 2 min(p, q), only the smaller shares have to be summed for each
pair, and most terms are missing from most sources. So all terms are first
counted as if no two sources shared any, and shared terms are corrected for.

The corrections come from a frequent-pattern tree. Each term is a row of the
sources that have it with their shares, the largest source first. Equal rows are
merged and counted, and rows that begin alike share a path of the tree. Each node
is combined with each of its ancestors once, for all rows that pass through it.
Rows are dealt to tasks in sorted order, so each task walks a part of the tree
with only the current path in memory.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from therapy_analytics.llm.staging import staged
from therapy_analytics.llm.words import small_batches

#: A letter A-Z, lower-cased, or a byte of any character beyond ASCII belongs to a term.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Terms and bytes that a task counts before it hands them on.
HELD_TERMS, HELD_BYTES = 200_000, 32 << 20
#: Sums of pairs that a task holds before it hands them on.
HELD_PAIRS = 1_000_000

#: The same result in DuckDB SQL over a view named documents, with every source and term paired.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           unnest(regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term,
           row_id
    FROM (SELECT *, row_number() OVER () AS row_id FROM documents)
), kept AS (
    SELECT lang, term, count(*) AS all_count FROM d GROUP BY ALL HAVING count(DISTINCT row_id) >= 30
), g AS (
    SELECT DISTINCT coalesce(lang, '') AS lang, coalesce(source, '') AS source FROM documents
), c AS (
    SELECT lang, source, term, all_count, coalesce(n, 0) AS n
    FROM g JOIN kept USING (lang) LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM d GROUP BY ALL) USING (lang, source, term)
), s AS (
    SELECT *, 1 + 1000000000 * (n::HUGEINT + 5) // (sum(n) OVER w + 5 * count(*) OVER w) AS p,
           1 + 1000000000 * (all_count::HUGEINT + 5) // (sum(all_count) OVER w + 5 * count(*) OVER w) AS q
    FROM c WINDOW w AS (PARTITION BY lang, source)
), f AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           coalesce((SELECT sum(abs(x.p - y.p)) FROM s x JOIN s y USING (lang, term)
                     WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0)::BIGINT AS value
    FROM g a JOIN g b ON a.lang = b.lang AND a.source <> b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM s WHERE n > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM f QUALIFY part = 'pair' OR rank <= 50
"""

COUNTS = "lang string, source string, term string, count long, docs long"
CORRECTIONS = "lang string, a int, b int, shared long"
SCALE = 1_000_000_000
SMOOTHING = 5


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source."""
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    docs: dict[tuple[str, str], Counter] = defaultdict(Counter)
    held = 0

    def take() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            names = [pa.repeat(pa.scalar(value, pa.string()), len(found)) for value in (lang, source)]
            terms = pa.array(list(found), pa.binary()).cast(pa.string())
            numbers = [pa.array(list(found.values()), pa.int64()), pa.array([docs[lang, source][t] for t in found], pa.int64())]
            yield pa.RecordBatch.from_arrays([*names, terms, *numbers], names=["lang", "source", "term", "count", "docs"])
        counts.clear()
        docs.clear()

    for whole in batches:
        for batch in small_batches(whole):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
                terms = text.translate(_TERM_BYTES).split()
                counts[lang, source].update(terms)
                docs[lang, source].update(set(terms))
                held += len(text)
            if held > HELD_BYTES or sum(map(len, counts.values())) > HELD_TERMS:
                yield from take()
                held = 0
    yield from take()


class PathTree:
    """Walks a frequent-pattern tree whose rows arrive in sorted order.

    Only the path to the current node is held: sources, shares and the number of
    terms that passed through each node so far.
    """

    def __init__(self):
        self.path: list[tuple[int, int, int]] = []
        self.through: list[int] = []
        self.sums: dict[int, np.ndarray] = {}
        self.held = 0

    def add(self, row: list[tuple[int, int, int]], terms: int) -> None:
        """A row of (source, share, share of a missing term) that so many terms have."""
        same = 0
        while same < min(len(row), len(self.path)) and row[same] == self.path[same]:
            same += 1
        self.leave(same)
        self.path += row[same:]
        self.through += [0] * (len(row) - same)
        self.through[-1] += terms

    def leave(self, depth: int) -> None:
        """Close the nodes below a depth, adding each one's combinations with its ancestors."""
        if len(self.path) <= depth:
            return
        sources, shares, _ = np.array(self.path, np.int64).T
        # Terms of a node are all that end at it or below it.
        terms = list(accumulate(reversed(self.through[depth:])))[::-1]
        for at, n in zip(range(len(self.path) - 1, depth - 1, -1), reversed(terms), strict=True):
            source, share, missing = self.path[at]
            if at:
                sums = self.sums.get(source)
                if sums is None:
                    sums = self.sums[source] = np.zeros(source, np.int64)
                    self.held += source
                above = shares[:at]
                sums[sources[:at]] += n * (np.minimum(above, share) - np.minimum(above, missing))
        if depth:
            self.through[depth - 1] += terms[0]
        del self.path[depth:], self.through[depth:]


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of the smaller shares of shared terms by pair of sources, beyond what counts without sharing."""
    tree, lang = PathTree(), None

    def take() -> Iterator[pa.RecordBatch]:
        tree.leave(0)
        for b, sums in tree.sums.items():
            a = np.flatnonzero(sums)
            columns = [pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(np.full(len(a), b), pa.int32()), pa.array(sums[a])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "a", "b", "shared"])
        tree.sums.clear()
        tree.held = 0

    for batch in batches:
        for row_lang, path, terms in zip(*(batch.column(c).to_pylist() for c in ("lang", "path", "terms")), strict=True):
            if row_lang != lang or tree.held > HELD_PAIRS:
                yield from take()
                lang = row_lang
            tree.add(list(map(itemgetter("k", "p", "z"), path)), terms)
    yield from take()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, as an exact whole number of at least 1."""
    over = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", over, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Differences between the sources of each language of docs (text, lang, source).

    A term is a run of ASCII letters and characters beyond ASCII, with A-Z
    lower-cased. Each language keeps the terms in at least min_docs documents. A
    source's share of a term is 1 + floor(1e9 * (count + 5) / (N + 5 * V)), with N
    its occurrences of kept terms and V their number in the language.

    Returns lang, source, part, item, value and rank, the largest value first:

    - part ``pair``: every other source and the summed absolute differences of
      the shares;
    - part ``term``: the top_terms terms whose share in the source is furthest
      above that in the whole language, with the difference.

    Null texts, languages and sources count as empty strings. Sources without a
    kept term are paired too. Other columns are ignored; an empty table gives
    an empty result.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = docs.mapInArrow(_count_terms, COUNTS).groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    by_term = counted.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("all_count"), F.collect_list(F.struct("source", "count")).alias("found")
    )
    kept = staged(by_term.where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")

    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_count").alias("all_total"))
    totals = kept.select("lang", F.inline("found")).groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.na.fill(0, ["total", "terms", "all_total"])
    by_size = Window.partitionBy("lang").orderBy(F.desc("total"), "source")
    missing = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    # k numbers a language's sources from the largest on; the share z of a missing term never falls with k.
    sources = staged(sources.select("*", (F.row_number().over(by_size) - 1).alias("k"), missing.alias("z")), "sources")

    shares = kept.select("lang", "term", "all_count", F.inline("found")).join(sources, ["lang", "source"])
    shares = shares.withColumn("p", _share(F.col("count"), F.col("total"), F.col("terms")))
    shares = staged(shares.select("lang", "source", "term", "k", "p", "z", _share(F.col("all_count"), F.col("all_total"), F.col("terms")).alias("q")), "shares")
    ranked = _ranked(_pairs(sources, shares)).union(_ranked(_terms(shares)).where(F.col("rank") <= top_terms))
    return ranked


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank"))


def _terms(shares: DataFrame) -> DataFrame:
    above = shares.where("p > q")
    return above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))


def _pairs(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """Both directions of each pair of sources of a language, with their difference."""
    rows = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("k", "p", "z"))).alias("path"))
    rows = rows.where(F.size("path") > 1).groupBy("lang", "path").agg(F.count("*").alias("terms"))
    dealt = rows.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    shared = dealt.mapInArrow(_corrections, CORRECTIONS).groupBy("lang", "a", "b").agg(F.sum("shared").alias("shared"))

    # Sum over the terms of source a of min(p, x), for the share x that each smaller source b gives a missing term:
    # both are sorted together, with running sums over the shares.
    sums = shares.groupBy("lang", "k").agg(F.count("*").alias("n"), F.sum("p").alias("p_sum"))
    side = sources.join(sums, ["lang", "k"], "left").na.fill(0, ["n", "p_sum"])
    side = side.select("lang", "source", "k", "z", "terms", "n", (F.col("p_sum") + (F.col("terms") - F.col("n")) * F.col("z")).alias("whole"))
    a, b = (side.select("lang", *(F.col(c).alias(f"{c}_{s}") for c in ("source", "k", "z", "n", "whole")), *(["terms"] * (s == "a"))) for s in "ab")
    pairs = a.join(b, "lang").where("k_a < k_b")
    levels = shares.groupBy("lang", F.col("k").alias("k_a"), F.col("p").alias("z_b")).agg(F.count("*").alias("m"))
    both = pairs.unionByName(levels, allowMissingColumns=True)
    upto = Window.partitionBy("lang", "k_a").orderBy("z_b").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.withColumn("n_low", F.coalesce(F.sum("m").over(upto), F.lit(0)))
    both = both.withColumn("p_low", F.coalesce(F.sum(F.col("m") * F.col("z_b")).over(upto), F.lit(0))).where("m is null")
    found = both.join(shared.select("lang", F.col("a").alias("k_a"), F.col("b").alias("k_b"), "shared"), ["lang", "k_a", "k_b"], "left")
    smaller = F.expr("p_low + (n_a - n_low) * z_b + (terms - n_a) * z_a + coalesce(shared, 0)")
    value = F.col("whole_a") + F.col("whole_b") - 2 * smaller
    found = found.select("lang", "source_a", "source_b", value.alias("value"))
    ends = F.array(*(F.struct(F.col(f"source_{s}").alias("source"), F.col(f"source_{t}").alias("item")) for s, t in ("ab", "ba")))
    return found.select("lang", "value", F.inline(ends)).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
