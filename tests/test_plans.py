"""Physical-plan properties of the main stages."""

import contextlib
import io

import pytest

from therapy_analytics.config import Scope, TumorRule
from therapy_analytics.operators import allocation as A
from therapy_analytics.plans.chain import Chain, HistoryChain
from therapy_analytics.plans.refresh import changed_patients

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "stage", ["cohort", "claims", "products", "episodes", "regimens", "matched", "lines", "mart", "peaks", "report"]
)
def test_claim_stages_stay_in_the_jvm_without_cartesian_joins(spark, small_dir, stage):
    text = plan_text(getattr(Chain(spark, small_dir), stage))
    assert not [f for f in FORBIDDEN if f in text]


@pytest.mark.parametrize("stage", ["events", "weights", "ledger", "transitions", "monthly", "quarterly", "historical"])
def test_history_stages_stay_in_the_jvm_without_cartesian_joins(spark, small_dir, stage):
    text = plan_text(getattr(HistoryChain(spark, small_dir), stage))
    assert not [f for f in FORBIDDEN if f in text]


def test_claim_scans_read_only_the_newest_delivery(spark, small_dir):
    c = Chain(spark, small_dir)
    text = plan_text(c.products)
    assert f"EqualTo(pt_batch_id,{c.batch})" in text
    assert "IsNull(logical_delete_reason)" in text


def test_plan_shape_does_not_grow_with_the_scope(spark, small_dir):
    one = Scope((TumorRule("breast", 15, 30),))
    three = Scope((TumorRule("breast", 15, 30), TumorRule("lung", 15, 45), TumorRule("colon", 20, 60)))
    counts = [plan_text(Chain(spark, small_dir, s).episodes).count("Exchange") for s in (one, three)]
    assert counts[0] == counts[1]


def test_allocation_totals_are_aggregated_before_joining_back(spark):
    days = spark.createDataFrame(
        [("a", "2020 Q1", "breast", "a", "1L", "Mono", "HER2+", "Met", "am", 5)],
        "analog string, calendar_quarter string, tumor_group string, regimen string, line_tag string, "
        "size_class string, biomarker string, patient_segment string, analog_molecule_name string, days bigint",
    )
    sales = spark.createDataFrame([("a", "2020 Q1", 10.0)], "product string, calendar_quarter string, sales double")
    shares = A.peak_share(A.market_share(A.allocate_sales(days, sales).withColumn("route", days.tumor_group)))
    assert "Window" not in plan_text(shares)


def test_larger_claims_make_more_parts_not_larger_ones(spark, small_dir, monkeypatch):
    assert Chain(spark, small_dir).parts == 1
    monkeypatch.setattr("therapy_analytics.plans.chain.PART_BYTES", 10_000)
    chain = Chain(spark, small_dir)
    assert chain.parts > 8
    assert f", {chain.parts}), REPARTITION_BY_NUM" in plan_text(chain.products)


@pytest.mark.parametrize("stored", [False, True])
def test_claims_stay_in_their_parts_when_patients_are_joined(spark, small_dir, monkeypatch, stored):
    """Without a broadcast, Spark may deal one side anew, like the other."""
    monkeypatch.setattr("therapy_analytics.plans.chain.PART_BYTES", 10_000)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        chain = Chain(spark, small_dir)
        if stored:
            assert chain.claims.columns
        text = plan_text(chain.products)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert text.count(f", {chain.parts}), REPARTITION_BY_NUM") == text.count("REPARTITION_BY_NUM") == 2


def test_larger_claims_leave_no_more_patients_to_a_task_that_ranks(spark, small_dir, monkeypatch):
    monkeypatch.setattr("therapy_analytics.plans.chain.PART_BYTES", 10_000)
    chain = Chain(spark, small_dir)
    tree, _, details = plan_text(chain.index_patients).partition("\n\n")
    assert "SortAggregate" not in tree.partition("Exchange")[2].partition("Join")[0]
    assert f", {chain.parts}), REPARTITION_BY_NUM" in details


def test_larger_claims_leave_no_more_patients_to_a_task_that_numbers_lines(spark, small_dir, monkeypatch):
    monkeypatch.setattr("therapy_analytics.plans.chain.PART_BYTES", 10_000)
    chain = Chain(spark, small_dir)
    chain.matched = spark.createDataFrame(
        [("breast", "p", ["a"], None, 30, ["a"])],
        "tumor_group string, hvid string, regimen array<string>, regimen_start date, regimen_days int, matched_regimen array<string>",
    )
    tree, _, details = plan_text(chain.lines).partition("\n\n")
    assert tree.count("Exchange") == 1 and f", {chain.parts}), REPARTITION_BY_NUM" in details


def test_no_task_combines_all_claims_it_reads_to_find_changed_patients(spark):
    old = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), ("c", 4)], "hvid string, claim_id int")
    new = spark.createDataFrame([("a", 1), ("a", 1), ("b", 3), ("c", 4)], "hvid string, claim_id int")
    changed = changed_patients(old, new, 3)
    tree = plan_text(changed).partition("\n\n")[0]
    assert "Aggregate" not in tree.rpartition("Exchange")[2]
    assert [r.hvid for r in changed.collect()] == ["b"]
