import duckdb
import pytest

from therapy_analytics.llm import exact_duplicates
from therapy_analytics.llm.exact_duplicates import EXACT_DUPLICATES_SQL


def by_sql(docs):
    documents = docs.select("doc_id", "text").toArrow()  # DuckDB reads it by name
    return sorted(duckdb.sql(EXACT_DUPLICATES_SQL).fetchall())


@pytest.fixture(scope="module")
def copies(spark):
    """Rows made up for the test: a third are copies of one text, some with other white space."""
    texts = ["the same text", "the  same\ttext", "thesametext\n"]
    rows = [(i, texts[i % 9] if i % 9 < 3 else f"text {i % 400}") for i in range(3000)]
    rows += [(3000, None), (3001, ""), (3002, " \n"), (3003, "Größe 😀"), (3004, "Grö ße😀"), (3005, "x\x1cy"), (3006, "xy")]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(7)


def test_equals_plain_grouping(copies):
    got = sorted(map(tuple, exact_duplicates.exact_duplicates(copies).collect()))
    assert got == by_sql(copies)


def test_crowded_texts_are_dealt_in_parts(copies):
    hashes = copies.selectExpr("xxhash64(translate(text, ' \t\n', '')) AS hash")
    assert 1 <= len(exact_duplicates._crowded_hashes(hashes)) < 1000


def test_uncrowded_texts_need_no_parts(copies, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "_crowded_hashes", lambda contents: [])
    got = sorted(map(tuple, exact_duplicates.exact_duplicates(copies).collect()))
    assert got == by_sql(copies)


def test_odd_rows(odd_docs, no_docs):
    rows = exact_duplicates.exact_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    kept = [r for r in rows if r.kept]
    assert len(kept) == len({r.text_sha256 for r in rows})
    twins = [r for r in rows if r.doc_id == 1]
    assert len(twins) == 2 and sum(r.kept for r in twins) == 1 and all(r.group_size == 2 for r in twins)
    empty = {r.doc_id: r for r in rows if r.doc_id in (3, 4, 5)}
    assert {r.keep_id for r in empty.values()} == {5} and empty[5].group_size == 3
    assert exact_duplicates.exact_duplicates(no_docs).count() == 0
