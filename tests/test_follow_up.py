"""Following patients, brands and deliveries: worked examples and brute-force versions."""

import os
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from therapy_analytics.operators import allocation as A
from therapy_analytics.operators import journeys as J
from therapy_analytics.operators import monitoring as M
from therapy_analytics.plans import jobs, refresh
from therapy_analytics.plans.queries import regimen_mart_query


def rows(df, *columns):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=repr)


def test_refreshed_mart_equals_a_full_rebuild(spark, small_dir, scratch):
    wh = jobs.Warehouse(spark, scratch)
    changes = refresh.regimen_mart_refresh(spark, small_dir, wh)
    full = rows(regimen_mart_query(spark, small_dir), *jobs.MART_COLUMNS)
    assert rows(wh.read("regimen_mart"), *jobs.MART_COLUMNS) == full
    assert changes.filter("days_before = days_after").count() == 0 < changes.count()
    # The mart is already at the newest delivery, so a rerun starts from the older one again.
    assert rows(refresh.regimen_mart_refresh(spark, small_dir, wh)) == rows(changes)
    assert rows(wh.read("regimen_mart"), *jobs.MART_COLUMNS) == full


def test_only_patients_with_other_claims_are_redone(spark):
    schema = "hvid string, claim_id string, days int"
    old = spark.createDataFrame([("a", "1", 5), ("b", "2", 5), ("c", "3", 5), ("d", "4", None)], schema)
    new = spark.createDataFrame([("a", "1", 5), ("a", "1", 5), ("b", "2", 6), ("d", "4", None), ("e", "5", 1)], schema)
    assert rows(refresh.changed_patients(old, new)) == [("b",), ("c",), ("e",)]


def test_paths_skip_lines_and_repeat_regimens(spark, scratch):
    journeys = {"p": "abab", "q": "aab", "r": "b", "s": "ba"}
    lines = [("lung", p, [r], f"2020-0{i}-01", i) for p, path in journeys.items() for i, r in enumerate(path, 1)]
    lines += [("lung", "p", ["z"], "2020-01-05", 1), ("lung", "q", None, "2020-06-01", None)]
    df = spark.createDataFrame(lines, "tumor_group string, hvid string, matched_regimen array<string>, regimen_start string, line int")
    found = {"".join(r.path): r.patients for r in J.treatment_paths(df, os.path.join(scratch, "paths"), min_share=0.5).collect()}
    parts = {p: {"".join(c) for n in range(1, 5) for c in combinations(path, n)} for p, path in journeys.items()}
    counts = {path: sum(path in s for s in parts.values()) for path in set().union(*parts.values())}
    assert found == {path: n for path, n in counts.items() if n >= 2}


def every_cut(values, penalty):
    """All ways to cut a series, the best one first."""
    ways = []
    for n in range(len(values)):
        for cuts in combinations(range(1, len(values)), n):
            parts = np.split(np.array(values), cuts)
            ways.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * len(parts), 9), n, [0, *cuts]))
    return min(ways)[2]


def test_stretches_equal_trying_every_cut():
    rng = np.random.default_rng(2)
    for _ in range(60):
        values = np.repeat(rng.random(4), rng.integers(1, 4, 4)) + 0.05 * rng.random() * rng.normal(size=1)
        values = (values + 0.03 * rng.normal(size=len(values)))[:9].tolist()
        assert M.stretches(values, 0.01) == every_cut(values, 0.01)
    assert M.stretches([0.2] * 6, 0.01) == [0] and M.stretches([0.0, 0.1, 0.0], 0.01) == every_cut([0.0, 0.1, 0.0], 0.01)


def test_share_breaks(spark):
    shares = [("a", "x", "1L", f"{2019 + i // 4} Q{i % 4 + 1}", s) for i, s in enumerate([0.2, 0.2, 0.2, 0.7, 0.7])]
    shares += [("a", "x", "1L", "2019 Q1", 0.0), ("a", "x", "1L", "2021 Q1", None), ("b", None, "1L", "2019 Q1", 1.0)]
    df = spark.createDataFrame(shares, "analog string, biomarker string, line_tag string, calendar_quarter string, market_share double")
    got = sorted(M.share_breaks(df).collect())
    assert [tuple(r)[:6] for r in got] == [
        ("a", "x", "1L", "2019 Q1", "2019 Q3", 3), ("a", "x", "1L", "2019 Q4", "2020 Q1", 2), ("b", None, "1L", "2019 Q1", "2019 Q1", 1),
    ]
    assert [r.mean_share for r in got] == pytest.approx([0.2, 0.7, 1.0])
    assert got[0].change is None and got[1].change == pytest.approx(0.5) and got[2].change is None


ALLOCATION = "analog string, calendar_quarter string, tumor_group string, regimen string, line_tag string, size_class string, biomarker string, patient_segment string, analog_molecule_name string, days bigint, proportion double, sales double"


def allocation(spark, sales):
    """Rows made up for the test: (brand, quarter, biomarker, sales)."""
    return spark.createDataFrame([(a, q, "lung", a, "1L", "Mono", b, "met", a + "mab", 1, 1.0, s) for a, q, b, s in sales], ALLOCATION)


def test_launches_by_age(spark):
    sales = [
        ("a", "2019 Q4", "X", 0.0), ("a", "2020 Q1", "X", 30.0), ("a", "2020 Q1", "x", 10.0), ("a", "2020 Q3", "x", None),
        ("b", "2019 Q4", "x", 5.0), ("b", "2020 Q1", "x", 60.0), ("c", "2020 Q1", "x", None), ("a", "2020 Q1", None, 9.0),
    ]
    got = rows(M.launch_benchmarks(allocation(spark, sales)), "analog", "calendar_quarter", "quarters_since_launch", "sales", "market_share", "share_of_peak")
    assert got == [
        ("a", "2020 Q1", 0, 40.0, 0.4, 1.0), ("a", "2020 Q3", 2, 0.0, None, None),
        ("b", "2019 Q4", 0, 5.0, 1.0, 1.0), ("b", "2020 Q1", 1, 60.0, 0.6, 0.6),
    ]


def test_history_gives_way_to_observation_at_the_cutover(spark):
    observed = allocation(spark, [("a", "2015 Q4", "x", 1.0), ("a", "2016 Q1", "x", 2.0)])
    modelled = allocation(spark, [("a", "2015 Q4", "x", 3.0), ("a", "2016 Q1", "x", 4.0)]).withColumn("extra", F.lit(1))
    assert sorted(r.sales for r in A.combine_allocations(observed, modelled).collect()) == [1.0, 2.0, 3.0, 4.0]
    assert sorted(r.sales for r in A.combine_allocations(observed, modelled, "2016 Q1").collect()) == [2.0, 3.0]


def test_pivots_hold_means_by_quarter(spark):
    sales = [("a", "2020 Q1", "x", 10.0), ("a", "2020 Q1", "x", 30.0), ("a", "2020 Q2", "x", 7.0), ("b", "2020 Q2", "x", 1.0)]
    report = allocation(spark, sales).withColumns({"route": F.lit("oral"), "class_of_moa": F.lit(None).cast("string"), "market_share": F.col("sales") / 40})
    quarters = A.report_quarters(report)
    assert quarters == ["2020 Q1", "2020 Q2"]
    assert rows(A.pivot_sales(report, quarters), "analog", *(f"`{q}`" for q in quarters)) == [("a", 20.0, 7.0), ("b", None, 1.0)]
    assert rows(A.pivot_share(report, quarters), "analog", *(f"`{q}`" for q in quarters)) == [("a", 0.5, 0.175), ("b", None, 0.025)]
