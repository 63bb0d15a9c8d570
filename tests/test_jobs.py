"""Jobs on shared storage: versioned appends, overwrites, resumed runs,
streaming intake restarts and file round trips, each in a fresh folder."""

import os
import shutil
from decimal import Decimal

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from therapy_analytics.config import Scope, TumorRule
from therapy_analytics.plans import jobs, storage
from therapy_analytics.plans.queries import select_cohort_query
from therapy_analytics.streaming.intake import run_intake


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_cohort_versions_append(spark, small_dir, scratch):
    wh = jobs.Warehouse(spark, scratch)
    first = jobs.cohort_selection_run(spark, small_dir, wh)
    second = jobs.cohort_selection_run(spark, small_dir, wh)
    assert {r.version for r in first.collect()} == {1} and {r.version for r in second.collect()} == {2}
    table = jobs.read_cohort(wh)
    selected = _sorted(select_cohort_query(spark, small_dir))
    for v in (1, 2):
        assert _sorted(table.filter(F.col("version") == v).select("tumor_group", "hvid", "source")) == selected


def test_unfinished_append_is_invisible(spark, small_dir, scratch):
    wh = jobs.Warehouse(spark, scratch)
    jobs.cohort_selection_run(spark, small_dir, wh)
    os.makedirs(os.path.join(scratch, "cohort", "_staging", "left-by-a-stop"))
    assert wh.cohort().greatest_version() == 1
    jobs.cohort_selection_run(spark, small_dir, wh)
    assert wh.cohort().versions() == [1, 2]


def test_a_taken_version_is_never_written_into(spark, scratch):
    table = storage.VersionedTable(spark, os.path.join(scratch, "cohort"))
    rows = spark.range(5)
    # Both writers found no version yet; the other one was first.
    staged = os.path.join(scratch, "other")
    rows.write.parquet(staged)
    storage.rename(spark, staged, f"{table.path}/version=1")
    table.greatest_version = lambda: 0
    assert table.append(rows) == 2
    assert [spark.read.parquet(f"{table.path}/version={v}").count() for v in (1, 2)] == [5, 5]


def test_resumed_run_matches_clean_run(spark, small_dir, scratch):
    clean = jobs.Warehouse(spark, os.path.join(scratch, "clean"))
    jobs.run_all(spark, small_dir, clean, stages=jobs.CLAIM_STAGES)
    stopped = jobs.Warehouse(spark, os.path.join(scratch, "stopped"))
    jobs.run_all(spark, small_dir, stopped, stages=jobs.CLAIM_STAGES, stop_after="cohort_claims")
    jobs.run_all(spark, small_dir, stopped, stages=jobs.CLAIM_STAGES)
    assert stopped.cohort().versions() == [1]
    # The drugs are kept as a list, since a brand's own name may hold a hyphen.
    assert dict(clean.read("regimen_mart").dtypes)["drugs"] == "array<string>"
    assert _sorted(stopped.read("regimen_mart")) == _sorted(clean.read("regimen_mart"))
    assert _sorted(stopped.read("cohort_claims")) == _sorted(clean.read("cohort_claims"))


def test_new_delivery_adds_one_version(spark, small_dir, scratch):
    wh = jobs.Warehouse(spark, scratch)
    jobs.run_all(spark, small_dir, wh, stages=jobs.CLAIM_STAGES, batch="20231201")
    jobs.run_all(spark, small_dir, wh, stages=jobs.CLAIM_STAGES)
    jobs.run_all(spark, small_dir, wh, stages=jobs.CLAIM_STAGES)
    assert wh.cohort().versions() == [1, 2]
    clean = jobs.Warehouse(spark, os.path.join(scratch, "clean"))
    jobs.run_all(spark, small_dir, clean, stages=jobs.CLAIM_STAGES)
    assert _sorted(wh.read("regimen_mart")) == _sorted(clean.read("regimen_mart"))


def test_stopped_replace_keeps_previous_rows(spark, small_dir, scratch):
    wh = jobs.Warehouse(spark, scratch)
    first = _sorted(jobs.sales_table_build(spark, small_dir, wh))
    os.makedirs(os.path.join(scratch, "sales", "_staging", "left-by-a-stop"))
    os.makedirs(os.path.join(scratch, "sales", "snapshot=2"))
    assert _sorted(wh.read("sales")) == first


def test_replace_rerun_gives_same_rows(spark, small_dir, scratch):
    wh = jobs.Warehouse(spark, scratch)
    a = _sorted(jobs.sales_table_build(spark, small_dir, wh))
    b = _sorted(jobs.sales_table_build(spark, small_dir, wh))
    assert a == b and wh.table("sales").snapshots() == [1, 2]


def test_report_csv_round_trip(spark, small_dir, scratch):
    wh = jobs.Warehouse(spark, scratch)
    jobs.run_all(spark, small_dir, wh)
    folder = wh.table("reports").current_path() + "/allocation_report"
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(files) == 1
    back = spark.read.option("header", True).csv(folder)
    report = wh.read("report_allocation")
    assert back.columns[:3] == ["analog", "analog_molecule_name", "regimen"]
    assert back.count() == report.filter(F.col("biomarker").isNotNull()).filter(
        F.col("calendar_quarter") <= wh.read("sales").agg(F.max("calendar_quarter")).first()[0]
    ).count()


def _deliveries(src, dst, batch):
    """Copy each feed's rows of one delivery into its own file."""
    for feed in ("rx_claims", "mx_claims"):
        t = pq.read_table(os.path.join(src, f"{feed}.parquet"))
        mask = [b == batch for b in t.column("pt_batch_id").to_pylist()]
        pq.write_table(t.filter(mask), os.path.join(dst, f"{feed}_{batch}.parquet"))


def test_stream_intake_restart_and_late_delivery(spark, small_dir, scratch):
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    _deliveries(small_dir, src, "20240105")
    root = os.path.join(scratch, "intake")
    first = _sorted(run_intake(spark, src, root).live_claims())
    again = _sorted(run_intake(spark, src, root).live_claims())
    assert first == again and first
    _deliveries(small_dir, src, "20231201")
    late = _sorted(run_intake(spark, src, root).live_claims())
    assert late == first
    assert {r[-1] for r in late} == {"20240105"}
    quarantined = spark.read.parquet(os.path.join(root, "quarantine"))
    assert quarantined.filter(F.col("hvid").isNotNull() & F.col("date_service").isNotNull()).count() == 0


def test_stream_intake_reads_files_and_folders_alike(spark, small_dir, scratch):
    folders = os.path.join(scratch, "folders")
    for name in ("rx_claims", "mx_claims"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{folders}/{name}.parquet")
    # A stop during the very first epoch left an unfinished table.
    os.makedirs(os.path.join(scratch, "b", "deliveries", "_staging", "left-by-a-stop"))
    one = run_intake(spark, small_dir, os.path.join(scratch, "a")).live_claims()
    many = run_intake(spark, folders, os.path.join(scratch, "b"), files_per_batch=2).live_claims()
    assert _sorted(one) == _sorted(many) and one.count()


def test_new_sales_run_the_sales_stage_again(spark, small_dir, scratch):
    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    for name in ("rx_claims", "monthly_sales"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{tables}/{name}.parquet")
    wh = jobs.Warehouse(spark, os.path.join(scratch, "wh"))
    jobs.run_all(spark, tables, wh, stages=("sales",))
    jobs.run_all(spark, tables, wh, stages=("sales",))
    assert wh.table("sales").snapshots() == [1]
    pd.DataFrame({"country": ["US"], "product": ["X"], "sales_usd_mnf_03_2005": [1.5], "sales_usd_mnf_01_2024": [2.0]}).to_parquet(f"{tables}/monthly_sales.parquet")
    jobs.run_all(spark, tables, wh, stages=("sales",))
    assert _sorted(wh.read("sales")) == [("x", "2005 Q1", Decimal("1.50")), ("x", "2024 Q1", Decimal("2.00"))]


def test_sales_history_adds_up_all_extracts(spark, scratch):
    # Amounts made up for the test.
    pd.DataFrame({"country": ["US", "France"], "product": ["A ", "a"], "sales_usd_mnf_02_1999": [1.0, 9.0]}).to_parquet(f"{scratch}/monthly_sales_early.parquet")
    pd.DataFrame({"Country": ["us"], "Product": ["a"], "USD_MNF_Q2_2017": [2.0], "USD_MNF_Q3_2017": [50.0]}).to_parquet(f"{scratch}/quarterly_sales.parquet")
    pd.DataFrame({
        "Country": ["US"] * 4, "Product": ["A", "a", "a", "b"], "Calendar_Quarter": ["Q3 2017", "Q3 2017", "Q1 2024", "Q1 2024"],
        "USD_MNF": ["$1,234.50", " -$34.50", "7", "n/a"], "Units": [1.0] * 4,
    }).to_parquet(f"{scratch}/long_sales.parquet")
    rows = jobs.sales_history_build(spark, scratch, jobs.Warehouse(spark, os.path.join(scratch, "wh")))
    want = {"1999 Q1": "1.00", "2017 Q2": "2.00", "2017 Q3": "1200.00", "2024 Q1": "7.00"}
    assert _sorted(rows) == [("a", q, Decimal(v)) for q, v in want.items()]


def test_extracts_with_different_months_give_all_of_them(spark, scratch):
    # Amounts made up for the test. Each file covers other months.
    folder = os.path.join(scratch, "monthly_sales.parquet")
    os.makedirs(folder)
    for at, month in enumerate(("03_2005", "03_2006", "04_2006")):
        pd.DataFrame({"country": ["US"], "product": ["a"], f"sales_usd_mnf_{month}": [at + 1.0]}).to_parquet(f"{folder}/part-{at}.parquet")
    rows = jobs.sales_table_build(spark, scratch, jobs.Warehouse(spark, os.path.join(scratch, "wh")))
    assert _sorted(rows) == [("a", "2005 Q1", Decimal("1.00")), ("a", "2006 Q1", Decimal("2.00")), ("a", "2006 Q2", Decimal("3.00"))]


def test_going_back_to_earlier_tumors_gives_their_tables(spark, small_dir, scratch):
    wh = jobs.Warehouse(spark, scratch)
    lung, breast = (Scope((TumorRule(tumor, 15, 45),)) for tumor in ("lung", "breast"))

    def tumors(scope, **kwargs):
        jobs.run_all(spark, small_dir, wh, stages=("cohort", "cohort_claims"), scope=scope, **kwargs)
        return {r.tumor_group for r in wh.read("cohort_claims").select("tumor_group").distinct().collect()}

    assert [tumors(lung), tumors(breast), tumors(lung), tumors(lung)] == [{"lung"}, {"breast"}, {"lung"}, {"lung"}]
    assert wh.cohort().versions() == [1, 2, 3]
    # A run that stops after it replaced a table, but before it noted so, leaves no trust in the table.
    storage.RunLog(spark, wh.path("_runs/cohort_claims")).append("started")
    tumors(lung)
    assert wh.table("cohort_claims").snapshots() == [1, 2, 3, 4]


def test_two_writers_never_take_one_number(spark, scratch):
    assert storage.create_new(spark, f"{scratch}/_claimed/version=1")
    assert not storage.create_new(spark, f"{scratch}/_claimed/version=1")
    table = storage.VersionedTable(spark, scratch)
    assert table.append(spark.range(3)) == 2 and table.versions() == [2]
