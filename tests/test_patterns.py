"""Scope tables, curated lists from CSV, and curve fits on small made-up rows."""

import csv
import datetime as dt
from decimal import Decimal

import pytest

from therapy_analytics.config import Scope, TumorRule, cluster_settings
from therapy_analytics.operators import history as H
from therapy_analytics.operators.analytics import therapy_persistence
from therapy_analytics.plans import jobs
from therapy_analytics.sources.reference import LIST_COLUMNS

SCOPE = "tumor_group string, min_regimen_days int, new_line_days int"


def test_scope_from_table(spark):
    rows = [(" Lung ", 21, 40), ("melanoma", None, None), (" ", 1, 1), (None, 1, 1)]
    scope = Scope.from_table(spark.createDataFrame(rows, SCOPE))
    assert scope.rules == (TumorRule("lung", 21, 40), TumorRule("melanoma", None, None))
    with pytest.raises(ValueError, match="lung"):
        Scope.from_table(spark.createDataFrame([*rows, ("LUNG", 15, 30)], SCOPE))


def test_shuffle_partitions_follow_the_shuffle():
    assert cluster_settings(10**9)["spark.sql.shuffle.partitions"] == "200"
    assert cluster_settings(10 * 2**40)["spark.sql.shuffle.partitions"] == "40960"


def test_whole_run_takes_its_tumors_from_the_scope(spark, small_dir, scratch):
    stages = (*jobs.CLAIM_STAGES, "sales", "allocation")
    wh = jobs.Warehouse(spark, scratch)
    jobs.run_all(spark, small_dir, wh, stages=stages)
    all_tumors = wh.read("regimen_mart").filter("tumor_group = 'lung'")
    want = sorted(map(str, all_tumors.collect()))
    jobs.run_all(spark, small_dir, wh, stages=stages, scope=Scope((TumorRule("lung", 15, 45), TumorRule("nowhere", 1, 1))))
    assert want and sorted(map(str, wh.read("regimen_mart").collect())) == want
    assert {r[0] for r in wh.read("allocation").select("tumor_group").distinct().collect()} == {"lung"}


def test_lists_from_csv_keep_every_character(spark, scratch):
    products = [
        ("NDC", "00123", ' a "b", c\\', "x\ny", "Chemo", ""),
        (" hcpcs ", "J1.0", "Ünï\\n", "", "", "tail "),
        ("NDC", "00123", ' a "b", c\\', "x\ny", "Chemo", ""),
        ("OTHER", "1", "left out", "", "", ""),
    ]
    diagnoses = [("C50.911", "Breast "), ("C34", "")]
    for name, rows in (("product_codes", products), ("icd_tumor_codes", diagnoses)):
        with open(f"{scratch}/{name}.csv", "w", newline="") as f:
            csv.writer(f, lineterminator="\n").writerows([LIST_COLUMNS[name], *rows])
    wh = jobs.Warehouse(spark, f"{scratch}/warehouse")
    args = spark, f"{scratch}/product_codes.csv", f"{scratch}/icd_tumor_codes.csv", wh
    jobs.reference_lists_build(*args)
    got = [tuple(r) for r in jobs.reference_lists_build(*args).collect()]
    text = lambda values: tuple(v or None for v in values)
    want = [("NDC", *text(products[0][1:]))] * 2 + [("HCPCS", *text(products[1][1:]))]
    want += [("ICD", *text(row), None, None, None) for row in diagnoses]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert wh.read("icd_list").count() == 2


def test_persistence_of_open_and_ended_therapies(spark):
    start, last = dt.date(2020, 1, 1), dt.date(2020, 1, 31)
    ends = [10, 10, 20, 31, 45]  # the last two reach the end of the data
    rows = [("lung", f"p{i}", "a", start, start + dt.timedelta(d - 1)) for i, d in enumerate(ends)]
    rows.append(("lung", "p0", "a", dt.date(2020, 1, 25), last))  # a later episode does not count
    episodes = spark.createDataFrame(rows, "tumor_group string, hvid string, product string, episode_start date, episode_end date")
    got = [tuple(r)[2:] for r in therapy_persistence(episodes, last).orderBy("day").collect()]
    assert got == [(10, 5, 2, pytest.approx(0.6)), (20, 3, 1, pytest.approx(0.4))]


def test_nearest_uptake_curve(spark):
    sales = {
        "fast": [("2010 Q4", 0), ("2011 Q1", 10), ("2011 Q2", 90), ("2011 Q3", 100), ("2011 Q4", 110), ("2012 Q1", 110)],
        "gap": [("2011 Q3", 5), ("2012 Q1", 10)],  # 2011 Q4 counts as 0
        "short": [("2011 Q1", 1), ("2011 Q2", 2)],
        "unlisted": [("2011 Q1", 1), ("2011 Q4", 2)],
    }
    rows = [(p, quarter, Decimal(v)) for p, values in sales.items() for quarter, v in values]
    history = spark.createDataFrame(rows, "product string, calendar_quarter string, sales decimal(38,2)")
    catalog = spark.createDataFrame([("lung", " Fast"), ("lung", "gap"), ("lung", "short")], "tumor_group string, analog_brand_name string")
    curves = spark.createDataFrame(
        [(1, [5.0, 5.0]), (2, [0.0, 1.0]), (4, [0.0, 0.8, 0.9, 1.0]), (3, [1.0, 2.6, 2.8, 3.0])], "curve_id int, points array<double>"
    )
    got = {r.analog: r for r in H.fit_uptake_curves(history, catalog, curves).collect()}
    assert set(got) == {"fast", "gap"}
    assert (got["fast"].curve_id, got["fast"].ramp_quarters) == (3, 3) and got["fast"].rmse == pytest.approx(0)
    assert (got["gap"].curve_id, got["gap"].ramp_quarters) == (2, 2)
    assert got["gap"].rmse == pytest.approx(((0.5**2 + 0.5**2) / 3) ** 0.5)
