import datetime as dt

from therapy_analytics.functions import codes
from therapy_analytics.functions.arrays import drug_set
from therapy_analytics.functions.calendar import alt_quarter_label, quarter_label, reorder_quarter_label
from therapy_analytics.sources.sales import parse_money


def test_ndc_forms(spark):
    rows = [("1301000111",), ("71301-0001-11",), (" 71301000111 ",), ("123456789012",), (None,)]
    out = spark.createDataFrame(rows, "c string").select(codes.normalize_ndc("c").alias("n")).collect()
    assert [r.n for r in out] == ["01301000111", "71301000111", "71301000111", "123456789012", None]


def test_icd_and_hcpcs_forms(spark):
    rows = [("c50.911 ",), ("C50911",), ("G6103.0",), (None,)]
    out = spark.createDataFrame(rows, "c string").select(codes.normalize_icd("c").alias("n")).collect()
    assert [r.n for r in out] == ["C50911", "C50911", "G61030", None]


def test_drug_set_is_case_and_space_blind(spark):
    df = spark.createDataFrame([("Quorvexa", " AI", "ai", None, "")], "a string, b string, c string, d string, e string")
    assert df.select(drug_set("a", "b", "c", "d", "e").alias("s")).first().s == ["ai", "quorvexa"]


def test_quarter_labels(spark):
    df = spark.createDataFrame([(dt.date(2021, 3, 31),), (dt.date(2021, 10, 1),)], "d date")
    out = df.select(quarter_label("d").alias("q"), alt_quarter_label("d").alias("a")).collect()
    assert [(r.q, r.a) for r in out] == [("2021 Q1", "Q1 2021"), ("2021 Q4", "Q4 2021")]
    r = spark.createDataFrame([("Q3 2018",), ("2018 Q3",)], "s string").select(reorder_quarter_label("s").alias("s"))
    assert [x.s for x in r.collect()] == ["2018 Q3", "2018 Q3"]


def test_money_text(spark):
    # Money written as text the way sales extracts do (made up for the test).
    df = spark.createDataFrame([("$1,234.50",), ("-12",), ("(7.5)",), ("n/a",)], "s string")
    out = [r.m for r in df.select(parse_money("s").alias("m")).collect()]
    assert [None if v is None else float(v) for v in out] == [1234.5, -12.0, -7.5, None]
