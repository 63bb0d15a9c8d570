import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from therapy_analytics.operators import history as H

MARKET = ("breast", "her2+", "1l", "metastatic")
EV = (
    "analog_brand_name string, analog_molecule_name string, tumor_group string, indication string, "
    "line_of_therapy_approved string, patient_segment string, approval_date date, entry_share double, "
    "curve_id int, years_to_peak int"
)
W = (
    "analog_brand_name string, as_of_date date, analog_molecule_name string, tumor_group string, indication string, "
    "line_of_therapy_approved string, patient_segment string, weight double"
)


def catalog(spark, rows):
    cols = [
        "analog_brand_name", "analog_molecule_name", "drug1", "drug2", "drug3", "drug4", "drug5", "tumor_group",
        "indication", "patient_segment", "line_of_therapy_approved", "mono_doublet_triplet",
        "efficacy_vs_previous_entrant", "approval_date",
    ]
    schema = ", ".join(f"{c} {'date' if c == 'approval_date' else 'string'}" for c in cols)
    full = [(b, b + "mab", b, None, None, None, None, "Breast", "HER2+", "Metastatic", "1L", "Mono", e, d) for b, e, d in rows]
    return spark.createDataFrame(full, schema)


def test_launch_terms_by_efficacy(spark):
    cat = catalog(spark, [
        ("A", "Better", dt.date(2001, 1, 1)), ("A", None, dt.date(2003, 1, 1)),
        ("B", " better ", dt.date(2002, 1, 1)), ("C", "Lower", dt.date(2003, 1, 1)),
        ("D", "odd label", dt.date(2004, 1, 1)), ("E", "Better", dt.date(2016, 1, 1)),
    ])
    got = {r.analog_brand_name: (r.approval_date, r.entry_share, r.curve_id, r.years_to_peak) for r in H.launch_events(cat).collect()}
    assert got == {
        "a": (dt.date(2001, 1, 1), 1.0, 1, 1),
        "b": (dt.date(2002, 1, 1), 0.40, 7, 2),
        "c": (dt.date(2003, 1, 1), 0.10, 4, 4),
        "d": (dt.date(2004, 1, 1), 0.25, 5, 3),
    }


def ledger_for(spark, events):
    ev = spark.createDataFrame([(b, b + "m", *MARKET, d, s, c, y) for b, d, s, c, y in events], EV)
    w = spark.createDataFrame([(b, d, b + "m", *MARKET, 1.0) for b, d, *_ in events], W)
    return {(r.analog_brand_name, r.change_date): r.share for r in H.share_ledger(ev, w).collect()}


def test_entrants_dilute_incumbents(spark):
    d1, d2, d3 = dt.date(2001, 1, 1), dt.date(2002, 1, 1), dt.date(2003, 1, 1)
    got = ledger_for(spark, [("a", d1, 1.0, 1, 1), ("b", d2, 0.4, 7, 2), ("c", d3, 0.1, 4, 4)])
    assert got[("a", d1)] == 1.0
    assert got[("a", d2)] == pytest.approx(0.6) and got[("b", d2)] == pytest.approx(0.4)
    assert got[("a", d3)] == pytest.approx(0.54) and got[("b", d3)] == pytest.approx(0.36)
    assert got[("c", d3)] == pytest.approx(0.10)


def test_same_day_entrants_above_one_are_scaled(spark):
    d1, d2 = dt.date(2001, 1, 1), dt.date(2002, 1, 1)
    got = ledger_for(spark, [("a", d1, 1.0, 1, 1), ("b", d2, 0.4, 7, 2), ("c", d2, 0.4, 7, 2), ("d", d2, 0.4, 7, 2)])
    assert got[("a", d2)] == 0.0
    assert got[("b", d2)] == pytest.approx(1 / 3) and got[("d", d2)] == pytest.approx(1 / 3)


def test_resampled_curve_runs_zero_to_one(spark):
    curves = spark.createDataFrame([(1, [0.0, 0.5, 2.0]), (2, [3.0, 3.0]), (3, [1.0])], "curve_id int, points array<double>")
    rows = H.resample_curves(curves, spans=(4,)).collect()
    one = sorted((r.step, r.u) for r in rows if r.curve_id == 1)
    assert [u for _, u in one] == pytest.approx([0.0, 0.125, 0.25, 0.625, 1.0])
    assert all(r.u is None for r in rows if r.curve_id == 2)
    assert not [r for r in rows if r.curve_id == 3]


def test_monthly_recurrence(spark):
    key = ("a", "am", *MARKET)
    cols = (
        "analog_brand_name string, analog_molecule_name string, tumor_group string, indication string, "
        "line_of_therapy_approved string, patient_segment string, "
    )
    trans = spark.createDataFrame(
        [(*key, 0, 1.0, 1.0, 9, 0, 4, 1, 4), (*key, 4, 0.6, 1.0, 9, 4, 8, 5, 8)],
        cols + "month_index int, target double, weight double, curve_id int, start_month int, peak_month int, "
        "valid_from int, valid_to int",
    )
    u = [0.0, 0.25, 0.5, 0.75, 1.0]
    curve = spark.createDataFrame([(9, 4, i, v) for i, v in enumerate(u)], "curve_id int, span_months int, step int, u double")
    got = [r.share for r in sorted(H.monthly_shares(trans, curve).collect(), key=lambda r: r.month_index)]
    assert got == pytest.approx([0.0, 0.25, 0.625, 0.90625, 1.0, 0.9, 0.75, 0.6375, 0.6])
    literal = [r.share for r in sorted(H.monthly_shares(trans, curve, compat=True).collect(), key=lambda r: r.month_index)]
    assert literal == pytest.approx([0.0, 0.0, 0.5, 0.875, 1.0, 0.80625, 0.703125, 0.62578125, 0.6])
    with pytest.raises(Exception, match="uptake curve 9 is flat"):
        H.monthly_shares(trans, curve.withColumn("u", F.lit(None).cast("double"))).collect()


def test_quarterly_weights_sum_to_one_per_brand(spark, data_dir):
    from therapy_analytics.plans.chain import HistoryChain

    q = HistoryChain(spark, data_dir).quarterly
    sums = q.groupBy("analog_brand_name", "calendar_quarter").sum("weight").collect()
    assert sums and all(r[2] is None or r[2] == pytest.approx(1.0) for r in sums)


def test_conformed_history_uses_catalog_labels(spark, small_dir):
    from therapy_analytics.operators import allocation as A
    from therapy_analytics.plans.chain import HistoryChain

    h = HistoryChain(spark, small_dir)
    rows = A.conform_historical(h.historical, h.catalog).select("biomarker", "line_tag", "patient_segment").distinct()
    catalog = h.catalog.selectExpr("trim(indication) AS i", "trim(line_of_therapy_approved) AS l", "trim(patient_segment) AS s")
    assert rows.join(catalog, (rows.biomarker == catalog.i) & (rows.line_tag == catalog.l), "left_anti").count() == 0
    assert {r.line_tag for r in rows.collect()} <= {"1L", "1L+", "2L+"}


def test_monthly_shares_stay_in_range_and_start_at_zero(spark, data_dir):
    from therapy_analytics.plans.chain import HistoryChain

    monthly = HistoryChain(spark, data_dir).monthly
    assert monthly.filter((F.col("share") < -1e-9) | (F.col("share") > 1 + 1e-9)).count() == 0
    first = Window.partitionBy(*H.OFFERING).orderBy("month_index")
    starts = monthly.withColumn("n", F.row_number().over(first)).filter("n = 1")
    assert starts.filter(F.col("share") != 0).count() == 0
    per_offering = monthly.groupBy(*H.OFFERING).agg(F.count("*").alias("n"), F.countDistinct("month_index").alias("m"))
    assert per_offering.filter("n != m").count() == 0


def test_offering_launched_in_the_last_month_is_kept(spark):
    offering = ("a", "m", "t", "i", "1l", "s")
    rows = [(*offering, 10, 0.5, 1.0, 1, 10, 34, 11, 10)]
    names = [*H.OFFERING, "month_index", "target", "weight", "curve_id", "start_month", "peak_month", "valid_from", "valid_to"]
    curves = H.resample_curves(spark.createDataFrame([(1, [0.0, 1.0])], "curve_id int, points array<double>"))
    found = H.monthly_shares(spark.createDataFrame(rows, names), curves).collect()
    assert [(r.month_index, r.share) for r in found] == [(10, 0.0)]


LEDGER = "analog_brand_name string, analog_molecule_name string, tumor_group string, indication string, line_of_therapy_approved string, patient_segment string, change_date date, share double, weight double, curve_id int, years_to_peak int"


def test_timing_of_ledger_rows(spark):
    """Worked by hand: month 0 is January 2010 and the horizon June 2012, month 29."""
    a, b = ("a", "am", *MARKET), ("b", "bm", *MARKET)
    rows = [
        (*a, dt.date(2010, 1, 9), 1.0, 1.0, 1, 1),
        (*a, dt.date(2011, 3, 1), 0.6, 1.0, 1, 1),
        (*a, dt.date(2011, 3, 20), 0.5, 0.7, 1, 1),  # the last row of a month counts
        (*a, dt.date(2011, 8, 1), 0.5, 0.4, 1, 1),  # another weight but the same target: the move goes on
        (*b, dt.date(2012, 6, 2), 0.2, 1.0, 7, 2),  # launched in the last month: governs none
    ]
    got = H.share_transitions(spark.createDataFrame(rows, LEDGER), dt.date(2010, 1, 1), dt.date(2012, 6, 1)).collect()
    columns = ("analog_brand_name", "month_index", "target", "weight", "start_month", "peak_month", "valid_from", "valid_to")
    assert sorted(tuple(r[c] for c in columns) for r in got) == [
        ("a", 0, 1.0, 1.0, 0, 12, 1, 14),
        ("a", 14, 0.5, 0.7, 14, 26, 15, 19),
        ("a", 19, 0.5, 0.4, 14, 26, 20, 29),
        ("b", 29, 0.2, 1.0, 29, 53, None, None),
    ]


def test_history_from_months_to_sales(spark):
    """Weighted months, quarterly weights and sales of two offerings of one brand, worked by hand."""
    one, two = ("a", "am", *MARKET), ("a", "am", "lung", *MARKET[1:])
    months = [(*one, 11, 0.2, 0.5), (*one, 12, 0.4, 0.5), (*one, 13, 0.4, 0.5), (*two, 12, 0.6, None), (*two, 13, 0.5, 0.8)]
    monthly = spark.createDataFrame(months, [*H.OFFERING, "month_index", "share", "weight"])
    timeline = H.weighted_timeline(monthly, dt.date(2008, 12, 1))
    got = sorted((r.tumor_group, r.month, round(r.weighted_share, 9)) for r in timeline.collect())
    day = dt.date
    assert got == [
        ("breast", day(2009, 11, 1), 0.1), ("breast", day(2009, 12, 1), 0.2), ("breast", day(2010, 1, 1), 0.2),
        ("lung", day(2009, 12, 1), 0.0), ("lung", day(2010, 1, 1), 0.4),
    ]
    sales = spark.createDataFrame([("a", "2010 Q1", 900.0), ("b", "2009 Q4", 1.0)], "product string, calendar_quarter string, sales double")
    split = H.allocate_historical_sales(H.quarterly_weights(timeline), sales, catalog(spark, [("A", None, dt.date(2009, 1, 1))]))
    got = {(r.tumor_group, r.calendar_quarter): (r.weight, r.sales) for r in split.collect()}
    assert got[("breast", "2009 Q4")] == (pytest.approx(1.0), None) and got[("lung", "2009 Q4")] == (0.0, None)
    assert got[("breast", "2010 Q1")] == pytest.approx((1 / 3, 300.0)) and got[("lung", "2010 Q1")] == pytest.approx((2 / 3, 600.0))


def test_modelled_quarters_before_2012_have_sales(spark, small_dir):
    from therapy_analytics.plans.chain import HistoryChain

    early = HistoryChain(spark, small_dir).historical.filter("calendar_quarter < '2012' and weight > 0")
    assert early.filter("sales > 0").count() > 0.9 * early.count() > 0
