"""Whole jobs: each reads inputs or stage tables and writes one stage table.

Stage tables live under a root folder on shared storage:

``cohort/``             versioned cohort, partitioned by ``version``
``cohort_claims/``      live claims of the newest cohort version
``regimen_mart/``       therapy days by tumor, regimen, start, line and labels
``sales/``              national sales by product and quarter
``sales_history/``      the same since 1998, for the launch model
``historical_sales/``   modelled sales by offering and quarter
``allocation/``         observed allocation with shares
``report_allocation/``  stacked, enriched allocation behind the reports
``reports/``            one-file CSV report and pivots

Jobs replace their table (reruns give the same rows) except the cohort, to
which a run appends one version. Both kinds of write land in a hidden staging
folder and are renamed into place once committed, so readers never see a
partial table and a stopped job leaves the previous rows readable. :func:`run_all` runs them in
order and records each finished stage, so a stopped run resumes where it
stopped and a new delivery starts a fresh run.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from therapy_analytics.config import DEFAULT_SCOPE, Scope
from therapy_analytics.operators import allocation as A
from therapy_analytics.operators import quality as Q
from therapy_analytics.functions.codes import normalize_icd
from therapy_analytics.operators.cohort import EXTRACT_COLUMNS, current_cohort
from therapy_analytics.plans.chain import Chain, HistoryChain
from therapy_analytics.plans import storage
from therapy_analytics.sources import reference
from therapy_analytics.sources import sales as S
from therapy_analytics.sources.claims import newest_batch
from therapy_analytics.sources.tables import Inputs, table_path

COHORT_SCHEMA = StructType(
    [
        StructField("tumor_group", StringType()),
        StructField("hvid", StringType()),
        StructField("source", StringType()),
        StructField("version", IntegerType()),
    ]
)

MART_COLUMNS = [
    "tumor_group", "regimen", "regimen_start", "yr_mnth", "line_tag", "biomarker", "patient_segment",
    "analog_molecule_name", "regimen_days",
]


@dataclass
class Warehouse:
    """Paths of the stage tables under one root."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def cohort(self) -> storage.VersionedTable:
        return storage.VersionedTable(self.spark, self.path("cohort"))

    def table(self, name: str) -> storage.SnapshotTable:
        return storage.SnapshotTable(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def has(self, name: str) -> bool:
        return self.table(name).exists()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        return self.table(name).replace(df)


# ------------------------------------------------------------------ cohort


def cohort_selection_run(
    spark: SparkSession, data_dir: str, wh: Warehouse, scope: Scope = DEFAULT_SCOPE, batch: str | None = None
) -> DataFrame:
    """Select the cohort of all tumors from the newest deliveries and append
    it as the next version; returns the appended rows."""
    chain = Chain(spark, data_dir, scope, stage_dir=storage.new_run_dir(spark, "cohort_stages"))
    if batch is not None:
        chain.batch = batch
    table = wh.cohort()
    v = table.append(chain.cohort)
    return spark.read.parquet(f"{table.path}/version={v}").select(
        "tumor_group", "hvid", "source", F.lit(v).cast("int").alias("version")
    )


def read_cohort(wh: Warehouse) -> DataFrame:
    return wh.cohort().read(COHORT_SCHEMA)


def cohort_claims_extraction(
    spark: SparkSession, data_dir: str, wh: Warehouse, batch: str | None = None
) -> DataFrame:
    """Replace the cohort-claims table with the live claims of the newest
    cohort version's patients."""
    chain = Chain(spark, data_dir)
    if batch is not None:
        chain.batch = batch
    chain.current_cohort = current_cohort(read_cohort(wh))
    return wh.replace("cohort_claims", chain.claims.select(*EXTRACT_COLUMNS))


# ------------------------------------------------------------------ regimens


def regimen_mart_build(
    spark: SparkSession, data_dir: str, wh: Warehouse, scope: Scope = DEFAULT_SCOPE, stage_dir: str | None = None
) -> DataFrame:
    """Replace the regimen mart, computed from the cohort-claims table for
    every tumor in one run. Stops if the diagnosis dictionary repeats a code
    or the supply defaults repeat a product."""
    chain = Chain(spark, data_dir, scope, stage_dir=stage_dir or storage.new_run_dir(spark, "regimen_stages"))
    Q.require_unique(
        reference.newest_rows(chain.inputs.icd_dictionary).select(normalize_icd("code").alias("code")),
        ["code"],
        "icd_dictionary",
    )
    Q.require_unique(chain.supply, ["product"], "supply_defaults")
    chain.claims = wh.read("cohort_claims")
    return wh.replace("regimen_mart", chain.mart.select(*MART_COLUMNS, "drugs"))


# ------------------------------------------------------------------ sales


def sales_table_build(spark: SparkSession, data_dir: str, wh: Warehouse) -> DataFrame:
    """Read every month of the extract, keep US rows, melt, sum by product and
    quarter, check uniqueness and replace the table."""
    sales = S.consolidate_sales(S.unpivot_month_sales(Inputs(spark, data_dir).monthly_sales))
    Q.require_unique(sales, ["product", "calendar_quarter"], "sales")
    return wh.replace("sales", sales)


def sales_history_build(spark: SparkSession, data_dir: str, wh: Warehouse) -> DataFrame:
    """Add up the early monthly, the quarterly and the long extract, check
    uniqueness and replace the sales history table."""
    inputs = Inputs(spark, data_dir)
    history = S.sales_history(inputs.monthly_sales_early, inputs.quarterly_sales, inputs.long_sales)
    Q.require_unique(history, ["product", "calendar_quarter"], "sales history")
    return wh.replace("sales_history", history)


def reference_table_build(spark: SparkSession, data_dir: str, wh: Warehouse) -> DataFrame:
    """Clean the brand catalog and replace the reference table."""
    return wh.replace("analog_catalog", reference.load_reference_table(Inputs(spark, data_dir).analog_catalog))


def reference_lists_build(spark: SparkSession, products_csv: str, diagnoses_csv: str, wh: Warehouse) -> DataFrame:
    """Load the curated drug, procedure and diagnosis lists from CSV and
    replace the reference tables ``ndc_list``, ``hcpcs_list`` and
    ``icd_list``. Returns all three, each row tagged with its ``list_name``."""
    products = reference.read_list(spark, products_csv, "product_codes")
    diagnoses = reference.read_list(spark, diagnoses_csv, "icd_tumor_codes")
    out = None
    for name, rows in reference.code_lists(products, diagnoses).items():
        table = wh.replace(f"{name.lower()}_list", rows).select(F.lit(name).alias("list_name"), "*")
        out = table if out is None else out.unionByName(table)
    return out


def historical_sales_split(spark: SparkSession, data_dir: str, wh: Warehouse) -> DataFrame:
    """Replace the modelled historical sales table, built on the sales history;
    markets with conflicting incidence are written beside it for review."""
    h = HistoryChain(spark, data_dir, stage_dir=storage.new_run_dir(spark, "history_stages"))
    if wh.has("sales_history"):
        h.sales = wh.read("sales_history")
    wh.replace("incidence_conflicts", h.conflicts)
    return wh.replace("historical_sales", h.historical)


# ------------------------------------------------------------------ allocation


def _checked_inputs(chain: Chain, sales: DataFrame) -> None:
    Q.require_none(
        Q.lookup_duplicates(
            reference.newest_rows(chain.inputs.icd_dictionary), chain.supply, sales, chain.catalog
        ),
        "lookup keys repeat",
    )


def observed_sales_allocation(
    spark: SparkSession, data_dir: str, wh: Warehouse, mart: DataFrame | None = None
) -> DataFrame:
    """Allocate national sales over the regimen mart and replace the
    allocation table; totals before and after the biomarker split are
    recorded beside it."""
    chain = Chain(spark, data_dir, stage_dir=storage.new_run_dir(spark, "allocation_stages"))
    chain.mart = wh.read("regimen_mart") if mart is None else mart
    sales = wh.read("sales") if wh.has("sales") else chain.sales
    Q.require_unique(sales, ["product", "calendar_quarter"], "sales")
    _checked_inputs(chain, sales)
    chain.sales = sales
    wh.replace("allocation_totals", Q.reconcile_totals(chain.routed, chain.split))
    return wh.replace("allocation", chain.peaks)


def sales_allocation_reports(spark: SparkSession, data_dir: str, wh: Warehouse, cutover: str | None = None) -> DataFrame:
    """Stack observed and historical allocations, enrich, split, share, and
    write the allocation table, the report CSV and the two pivot CSVs.
    Returns the report rows."""
    chain = Chain(spark, data_dir, stage_dir=storage.new_run_dir(spark, "report_stages"))
    sales = wh.read("sales")
    observed = A.allocate_sales(A.brand_days(A.classify_regimens(wh.read("regimen_mart")), chain.catalog), sales)
    historical = A.conform_historical(wh.read("historical_sales"), chain.catalog)
    chain.allocated = A.combine_allocations(observed, historical, cutover)
    chain.sales = sales
    peaks = wh.replace("report_allocation", chain.peaks)
    report = A.allocation_report(peaks, A.last_sales_quarter(sales))
    reports = wh.table("reports")
    staging = reports.staging_dir()
    write_reports(report, staging)
    reports.publish(staging)
    return report


def write_reports(report: DataFrame, folder: str) -> None:
    """The report and its two pivots, each as one CSV file with a header,
    in a new folder.

    The report is filtered and aggregated, so it is small enough for one
    writer task."""
    quarters = A.report_quarters(report)
    report.repartition(1).write.option("header", True).csv(f"{folder}/allocation_report")
    A.pivot_share(report, quarters).repartition(1).write.option("header", True).csv(f"{folder}/share_by_quarter")
    A.pivot_sales(report, quarters).repartition(1).write.option("header", True).csv(f"{folder}/sales_by_quarter")
    spark = report.sparkSession
    fs, p = storage.filesystem(spark, f"{folder}/_SUCCESS")
    fs.create(p, True).close()


# ------------------------------------------------------------------ runs


CLAIM_STAGES = ("cohort", "cohort_claims", "regimen_mart")
ALL_STAGES = CLAIM_STAGES + ("sales", "sales_history", "historical_sales", "allocation", "reports")


_CODE_LISTS = ("ndc_dictionary", "icd_dictionary", "hcpcs_dictionary", "product_codes", "icd_tumor_codes", "analog_catalog")
_HISTORY = ("monthly_sales_early", "quarterly_sales", "long_sales")
#: Tables besides the claims whose change makes a stage, and those after it, run again.
STAGE_INPUTS = {
    "cohort": _CODE_LISTS,
    "cohort_claims": _CODE_LISTS,
    "regimen_mart": _CODE_LISTS,
    "sales": ("monthly_sales",),
    "sales_history": _HISTORY,
    "historical_sales": (*_HISTORY, "analog_catalog", "incidence", "uptake_curves"),
    "allocation": (*_CODE_LISTS, "monthly_sales", "biomarker_splits"),
    "reports": (*_CODE_LISTS, "monthly_sales", *_HISTORY, "biomarker_splits", "incidence", "uptake_curves"),
}


def _run_state(wh: Warehouse, data_dir: str, run_id: str, stage: str, scope: Scope) -> str:
    """Digest of all that a stage's table depends on."""
    state = [run_id, scope, *(storage.fingerprint(wh.spark, table_path(data_dir, name)) for name in STAGE_INPUTS[stage])]
    return hashlib.sha256(repr(state).encode()).hexdigest()[:16]


def run_all(
    spark: SparkSession,
    data_dir: str,
    wh: Warehouse,
    stages: tuple[str, ...] = ALL_STAGES,
    stop_after: str | None = None,
    batch: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> str:
    """Run ``stages`` in order for the newest delivery, skipping stages whose
    current table already comes from this run. Returns the run id.

    A run is identified by its delivery, so rerunning after a stop resumes
    at the first unfinished stage (the cohort gains exactly one version),
    while a new delivery starts over. New sales, code lists or a new catalog
    run the stages that use them again, and so does another ``scope``, the
    tumors with their thresholds; going back to earlier ones does too, since
    their tables were replaced. ``stop_after`` ends the run early, as
    a stop would.
    """
    b = batch or newest_batch(Inputs(spark, data_dir).rx_claims)
    run_id = f"delivery={b}"
    jobs = {
        "cohort": lambda: cohort_selection_run(spark, data_dir, wh, scope, batch=b),
        "cohort_claims": lambda: cohort_claims_extraction(spark, data_dir, wh, batch=b),
        "regimen_mart": lambda: regimen_mart_build(spark, data_dir, wh, scope),
        "sales": lambda: sales_table_build(spark, data_dir, wh),
        "sales_history": lambda: sales_history_build(spark, data_dir, wh),
        "historical_sales": lambda: historical_sales_split(spark, data_dir, wh),
        "allocation": lambda: observed_sales_allocation(spark, data_dir, wh),
        "reports": lambda: sales_allocation_reports(spark, data_dir, wh),
    }
    for stage in stages:
        log, state = storage.RunLog(spark, wh.path(f"_runs/{stage}")), _run_state(wh, data_dir, run_id, stage, scope)
        if log.last() != state:
            log.append("started")  # a stop from here on leaves a table of unknown origin
            jobs[stage]()
            log.append(state)
        if stage == stop_after:
            break
    return run_id
