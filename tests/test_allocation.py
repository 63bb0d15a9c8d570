from decimal import Decimal

import pytest

from therapy_analytics.operators import allocation as A
from therapy_analytics.operators import quality as Q

ALLOC = (
    "analog string, calendar_quarter string, tumor_group string, regimen string, line_tag string, "
    "size_class string, biomarker string, patient_segment string, analog_molecule_name string, days bigint"
)


def test_sales_split_by_days(spark):
    days = spark.createDataFrame(
        [("alpha", "2020 Q1", "breast", "alpha", "1L", "Mono", "HER2+", "Met", "alphamab", 29),
         ("alpha", "2020 Q1", "lung", "alpha-chemo", "2L+", "Doublet", "EGFR+", "Met", "alphamab", 69),
         ("beta", "2020 Q1", "lung", "beta", "1L", "Mono", "EGFR+", "Met", "betamab", 10)],
        ALLOC,
    )
    sales = spark.createDataFrame([("alpha", "2020 Q1", Decimal("1000.00"))], "product string, calendar_quarter string, sales decimal(38,2)")
    out = {r.tumor_group + r.analog: r for r in A.allocate_sales(days, sales).collect()}
    assert out["breastalpha"].sales == pytest.approx(295.918367, rel=1e-6)
    assert out["lungalpha"].sales == pytest.approx(704.081632, rel=1e-6)
    assert out["lungbeta"].sales == 0.0 and out["lungbeta"].proportion == 1.0


def routed(spark, rows):
    return spark.createDataFrame(
        rows, ALLOC + ", proportion double, sales double, route string"
    )


def test_split_multi_and_totals(spark):
    base = [
        ("alpha", "2020 Q1", "breast", "alpha", "1L", "Mono", "Multi", "Multi", "alphamab", 10, 1.0, 100.0, "Oral"),
        ("alpha", "2020 Q1", "breast", "alpha", "2L+", "Mono", "multi", "Multi", "alphamab", 10, 1.0, 100.0, "Oral"),
        ("alpha", "2020 Q1", "breast", "other", "1L", "Mono", "Multi", "Multi", "alphamab", 10, 1.0, 100.0, "Oral"),
        ("alpha", "2020 Q1", "breast", "alpha", "1L", "Mono", "HER2+", "Met", "alphamab", 10, 1.0, 50.0, "Oral"),
    ]
    splits = spark.createDataFrame(
        [("Breast", "alpha", "1L", "HER2+", "Met", 0.6, 0.1), ("Breast", "alpha", "1L", "TNBC", "Early", 0.4, 0.1),
         ("Breast", "alpha", "1L", "TNBC", "Early", 0.4, 0.1),
         ("Breast", "alpha", "2L+", "HER2+", "Met", 0.6, 0.1), ("Breast", "alpha", "2L+", "TNBC", "Met", 0.3, 0.1)],
        "tumor_group string, regimen string, line_of_therapy_approved string, biomarker string, "
        "patient_segment string, split double, patient_segment_epi_prevalence double",
    )
    before = routed(spark, base)
    after = A.split_multi(before, splits)
    got = sorted((r.line_tag, r.regimen, r.biomarker, round(r.sales, 6)) for r in after.collect())
    assert got == [
        ("1L", "alpha", "HER2+", 50.0), ("1L", "alpha", "HER2+", 60.0), ("1L", "alpha", "TNBC", 40.0),
        ("1L", "other", "Multi", 100.0), ("2L+", "alpha", "HER2+", 60.0), ("2L+", "alpha", "TNBC", 30.0),
    ]
    t = Q.reconcile_totals(before, after).first()
    assert (t.before, t.after) == (350.0, 340.0) and t.difference == pytest.approx(-10.0)


def test_market_share_masks_null_keys(spark):
    rows = [
        ("a", "2020 Q1", "breast", "a", "1L", "Mono", "HER2+", "Met", "am", 1, 1.0, 30.0, "Oral", None),
        ("b", "2020 Q1", "lung", "b", "1L", "Mono", "HER2+", "Early", "bm", 1, 1.0, 10.0, "Oral", None),
        ("c", "2020 Q1", "lung", "c", None, "Mono", "HER2+", "Early", "cm", 1, 1.0, 10.0, "Oral", None),
        ("a", "2020 Q2", "breast", "a", "1L", "Mono", "HER2+", "Met", "am", 1, 1.0, 0.0, "Oral", None),
    ]
    df = spark.createDataFrame(rows, ALLOC + ", proportion double, sales double, route string, class_of_moa string")
    out = {(r.analog, r.calendar_quarter): r for r in A.peak_share(A.market_share(df)).collect()}
    assert out[("a", "2020 Q1")].market_share == 0.75
    assert out[("b", "2020 Q1")].market_share == 0.25
    assert out[("c", "2020 Q1")].market_share is None and out[("c", "2020 Q1")].peak_share is None
    assert out[("a", "2020 Q2")].market_share is None
    assert out[("a", "2020 Q2")].peak_share == 0.75


def test_duplicate_keys_listing_and_failure(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), (None, "z"), (None, "w"), ("b", "v")], "k string, v string")
    rows = Q.duplicate_keys(df, ["k"], "route").collect()
    assert sorted((r.key, r.n) for r in rows) == [("", 2), ("a", 2)]
    with pytest.raises(Q.DuplicateKeyError):
        Q.require_unique(df, ["k"], "route")


def test_compat_brand_days_count_one_extra_day(spark):
    import datetime as dt

    mart = spark.createDataFrame(
        [("breast", "alpha", dt.date(2020, 1, 5), "2020 Q1", "1L", "Mono", "HER2+", "Met", "am", 29, ["alpha"]),
         ("breast", "alpha-chemo", dt.date(2020, 2, 5), "2020 Q1", "1L", "Doublet", "HER2+", "Met", "am", 69,
          ["alpha", "chemo"])],
        "tumor_group string, regimen string, regimen_start date, calendar_quarter string, line_tag string, "
        "size_class string, biomarker string, patient_segment string, analog_molecule_name string, "
        "regimen_days bigint, drugs array<string>",
    )
    catalog = spark.createDataFrame([("Breast", "Alpha")], "tumor_group string, analog_brand_name string")
    sales = spark.createDataFrame([("alpha", "2020 Q1", Decimal("1000.00"))], "product string, calendar_quarter string, sales decimal(38,2)")
    fixed = sorted(r.sales for r in A.allocate_sales(A.brand_days(mart, catalog), sales).collect())
    compat = sorted(r.sales for r in A.allocate_sales(A.brand_days(mart, catalog, compat=True), sales).collect())
    assert fixed == pytest.approx([295.918367, 704.081632])
    assert compat == pytest.approx([300.0, 700.0])
