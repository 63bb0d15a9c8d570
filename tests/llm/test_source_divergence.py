import random

import duckdb

from therapy_analytics.llm import source_divergence
from therapy_analytics.llm.source_divergence import SOURCE_DIVERGENCE_SQL, PathTree


def by_sql(docs):
    documents = docs.withColumnsRenamed({"n_words": "extra"}).toArrow()  # DuckDB reads it by name
    return sorted(duckdb.sql(SOURCE_DIVERGENCE_SQL).fetchall())


def made_up_corpus(spark):
    """Rows made up for the test: a few common terms, each source with its own taste, and odd values."""
    rng = random.Random(5)
    terms = ["Tree", "tree", "groß", "ab1c", "word-word", "пример", "x", "ÉCOLE", *(f"t{chr(97 + i)}" for i in range(20))]
    rows = []
    for i in range(600):
        source = f"s{i % 7}" if i % 3 else "s0"
        favourites = terms[int(source[1]) :: 3]
        text = " ".join(rng.choice(favourites if rng.random() < 0.5 else terms) for _ in range(rng.randint(0, 30)))
        rows.append((i, text, "en" if i % 4 else "de", source))
    rows += [(601, None, "en", "s1"), (602, "", None, None), (603, "...", "fr", "a"), (604, "tree", "fr", "b"), (604, "tree", "fr", "b")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_equals_plain_comparison(spark):
    docs = made_up_corpus(spark)
    got = sorted(map(tuple, source_divergence.source_divergence(docs).collect()))
    assert got == by_sql(docs) and {r[2] for r in got} == {"pair", "term"}
    # Without common terms, sources do not differ.
    assert ("fr", "a", "pair", "b", 0, 1) in got


def test_each_node_is_combined_with_each_ancestor_once():
    """Shared paths hold the sums of all their terms."""
    tree, rows = PathTree(), {((0, 9, 1), (1, 7, 2)): 3, ((0, 9, 1), (1, 7, 2), (2, 8, 4)): 2, ((0, 9, 1), (2, 5, 4)): 1, ((1, 7, 2), (2, 8, 4)): 1}
    for row, terms in sorted(rows.items()):
        tree.add(list(row), terms)
    tree.leave(0)
    expected = {}
    for row, terms in rows.items():
        for j, (b, p, missing) in enumerate(row):
            for a, q, _ in row[:j]:
                expected[a, b] = expected.get((a, b), 0) + terms * (min(p, q) - min(q, missing))
    assert {(a, b): int(v) for b, sums in tree.sums.items() for a, v in enumerate(sums) if v} == {k: v for k, v in expected.items() if v}


def test_odd_rows(spark, odd_docs, no_docs):
    got = source_divergence.source_divergence(odd_docs, min_docs=1)
    assert sorted(map(tuple, source_divergence.source_divergence(odd_docs).collect())) == by_sql(odd_docs.select("doc_id", "text", "lang", "source"))
    # A language with one source has nothing to compare.
    assert {r.lang for r in got.select("lang").collect()} == {"en", "de"}
    assert source_divergence.source_divergence(no_docs).count() == 0
