"""Named queries: one function of ``(spark, data_dir)`` per report or stage.

Each reads the input tables of ``data_dir`` and returns a DataFrame with a
fixed set of columns. Stage tables and files they write go to a fresh run
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from therapy_analytics.operators import allocation as A
from therapy_analytics.operators import analytics as X
from therapy_analytics.operators import history as H
from therapy_analytics.operators import journeys as J
from therapy_analytics.operators import monitoring as M
from therapy_analytics.operators import quality as Q
from therapy_analytics.operators.cohort import EXTRACT_COLUMNS, current_cohort
from therapy_analytics.config import Scope
from therapy_analytics.operators.matching import matched_controls, therapy_starts
from therapy_analytics.operators.names import NAME_COLUMNS, drug_name_links
from therapy_analytics.plans import jobs, storage
from therapy_analytics.plans.chain import Chain, HistoryChain
from therapy_analytics.plans.refresh import regimen_mart_refresh
from therapy_analytics.sources import reference
from therapy_analytics.sources import sales as S
from therapy_analytics.sources.claims import CLAIM_COLUMNS, claim_changes, latest_batch
from therapy_analytics.sources.tables import Inputs
from therapy_analytics.streaming.intake import run_intake


def _run_dir(spark: SparkSession, name: str) -> str:
    return storage.new_run_dir(spark, name)


def _chain(spark: SparkSession, data_dir: str, name: str) -> Chain:
    return Chain(spark, data_dir, stage_dir=_run_dir(spark, name))


def _history(spark: SparkSession, data_dir: str, name: str) -> HistoryChain:
    return HistoryChain(spark, data_dir, stage_dir=_run_dir(spark, name))


def _warehouse(spark: SparkSession, name: str) -> jobs.Warehouse:
    return jobs.Warehouse(spark, _run_dir(spark, name))


# ------------------------------------------------------------------ ingest

def latest_batch_query(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return latest_batch(i.rx_claims, i.mx_claims).select(*CLAIM_COLUMNS)


def claims_change_feed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims added, restored, withdrawn or dropped by the newest delivery."""
    i = Inputs(spark, data_dir)
    return claim_changes(i.rx_claims, i.mx_claims)


def normalize_codes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reference.normalize_codes(i.product_codes, i.icd_tumor_codes)


def load_reference_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalog, published as the reference table's newest
    snapshot (replacing the earlier copy for readers) and read back."""
    return jobs.reference_table_build(spark, data_dir, _warehouse(spark, "reference"))


def supply_defaults_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out = reference.supply_defaults(Inputs(spark, data_dir).ndc_dictionary)
    Q.require_unique(out, ["product"], "supply_defaults")
    return out


def unpivot_month_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.unpivot_month_sales(Inputs(spark, data_dir).monthly_sales)


def consolidate_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.consolidate_sales(S.unpivot_month_sales(Inputs(spark, data_dir).monthly_sales))


def convert_quarter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.convert_quarter(Inputs(spark, data_dir).monthly_sales)


def sales_table_build_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.sales_table_build(spark, data_dir, _warehouse(spark, "sales_table_build"))


# ------------------------------------------------------------------ cohort

def drug_code_set_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return Chain(spark, data_dir).drug_codes


def diagnosis_code_set_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return Chain(spark, data_dir).diagnosis_codes


def procedure_code_set_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return Chain(spark, data_dir).procedure_codes


def select_cohort_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "select_cohort").cohort


def version_cohort_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two selections appended to a new cohort table: versions 1 and 2."""
    wh = _warehouse(spark, "version_cohort")
    jobs.cohort_selection_run(spark, data_dir, wh)
    jobs.cohort_selection_run(spark, data_dir, wh)
    return jobs.read_cohort(wh).select("tumor_group", "hvid", "source", F.col("version").cast("int"))


def current_cohort_query(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "current_cohort")
    jobs.cohort_selection_run(spark, data_dir, wh)
    return current_cohort(jobs.read_cohort(wh))


def extract_claims_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "extract_claims").claims.select(*EXTRACT_COLUMNS)


def cohort_selection_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.cohort_selection_run(spark, data_dir, _warehouse(spark, "cohort_selection_run"))


def cohort_claims_extraction_query(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "cohort_claims_extraction")
    jobs.cohort_selection_run(spark, data_dir, wh)
    return jobs.cohort_claims_extraction(spark, data_dir, wh)


# ------------------------------------------------------------------ regimens

def annotate_diagnoses_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "annotate_diagnoses").annotated


def index_diagnosis_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "index_diagnosis").index


def restrict_to_indication_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "restrict_to_indication").restricted.select(*EXTRACT_COLUMNS)


def map_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "map_products").products


def coverage_intervals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "coverage_intervals").intervals


def build_episodes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "build_episodes").episodes.select(
        "tumor_group", "hvid", "product", "episode_start", "episode_end"
    )


def daily_exposure_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "daily_exposure").daily


def build_regimens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "build_regimens").regimens


def drop_short_regimens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "drop_short_regimens").kept_regimens


def match_with_fallback_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "match_with_fallback").matched


def assign_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "assign_lines").lines


def attribute_indication_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "attribute_indication").attributed.select(
        "tumor_group", "hvid", "matched_regimen", "regimen_start", "regimen_days", "line_tag", "biomarker",
        "patient_segment", "analog_molecule_name", "status",
    )


def regimen_mart_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "regimen_mart").mart.select(*jobs.MART_COLUMNS)


def regimen_mart_build_query(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "regimen_mart_build")
    jobs.run_all(spark, data_dir, wh, stages=jobs.CLAIM_STAGES)
    return wh.read("regimen_mart").select(*jobs.MART_COLUMNS)


# ------------------------------------------------------------------ allocation

def classify_regimens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "classify_regimens").classified.drop("drugs")


def brand_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "brand_days").brand_days


def allocate_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "allocate_sales").allocated


def attach_route_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "attach_route").routed


def split_multi_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "split_multi").split


def attach_mechanism_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "attach_mechanism").with_moa


def market_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "market_share").shares


def peak_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chain(spark, data_dir, "peak_share").peaks


def allocation_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report, also written as one CSV file with a header."""
    run = _run_dir(spark, "allocation_report")
    c = Chain(spark, data_dir, stage_dir=run)
    report = storage.write_stage(c.report, f"{run}/report_table")
    report.coalesce(1).write.option("header", True).csv(f"{run}/allocation_report_csv")
    return report


def duplicate_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys of the lookups; the query fails if there are any."""
    c = Chain(spark, data_dir)
    found = Q.lookup_duplicates(reference.newest_rows(c.inputs.icd_dictionary), c.supply, c.sales, c.catalog)
    Q.require_none(found, "lookup keys repeat")
    return found


def unmapped_keys_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unmapped_keys(_chain(spark, data_dir, "unmapped_keys").with_moa)


def reconcile_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir, "reconcile_totals")
    return Q.reconcile_totals(c.routed, c.split)


def observed_sales_allocation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "observed_sales_allocation")
    c = Chain(spark, data_dir, stage_dir=wh.path("_claim_stages"))
    jobs.sales_table_build(spark, data_dir, wh)
    return jobs.observed_sales_allocation(spark, data_dir, wh, mart=c.mart)


def conform_historical_query(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _history(spark, data_dir, "conform_historical")
    return A.conform_historical(h.historical, h.catalog)


def combine_allocations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _chain(spark, data_dir, "combine_allocations")
    h = HistoryChain(spark, data_dir, stage_dir=c.stage_dir + "/history")
    return A.combine_allocations(c.allocated, A.conform_historical(h.historical, h.catalog))


def sales_allocation_reports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, "sales_allocation_reports")
    jobs.run_all(spark, data_dir, wh)
    return A.allocation_report(wh.read("report_allocation"), A.last_sales_quarter(wh.read("sales")))


# ------------------------------------------------------------------ history

def attach_incidence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidence per offering; markets with two values are written beside it."""
    h = HistoryChain(spark, data_dir)
    storage.write_stage(h.conflicts, f"{_run_dir(spark, 'attach_incidence')}/incidence_conflicts")
    return h.with_incidence


def launch_events_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return HistoryChain(spark, data_dir).events.drop("size_class")


def incidence_weights_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return HistoryChain(spark, data_dir).weights


def share_ledger_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "share_ledger").ledger


def share_transitions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "share_transitions").transitions


def resample_curves_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.resample_curves(Inputs(spark, data_dir).uptake_curves)


def monthly_shares_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "monthly_shares").monthly


def weighted_timeline_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "weighted_timeline").timeline


def quarterly_weights_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "quarterly_weights").quarterly


def allocate_historical_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir, "allocate_historical_sales").historical


def historical_sales_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.historical_sales_split(spark, data_dir, _warehouse(spark, "historical_sales_split"))


# ------------------------------------------------------------------ analytics

def line_transition_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.line_transition_counts(_chain(spark, data_dir, "line_transition_counts").lines)


def patients_by_regimen_quarter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.patients_by_regimen_quarter(_chain(spark, data_dir, "patients_by_regimen_quarter").attributed)


def approx_patients_by_brand_quarter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return X.approx_patients_by_brand_quarter(i.rx_claims, i.mx_claims, i.product_codes, i.analog_catalog)


def therapy_persistence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of patients still on each drug by days since starting it."""
    c = _chain(spark, data_dir, "therapy_persistence")
    c.intervals = storage.write_stage(c.intervals, f"{c.stage_dir}/intervals")
    return X.therapy_persistence(c.episodes, c.intervals.agg(F.max("date_service")).first()[0])


def cohort_attrition_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients left in each tumor from qualifying codes to labelled regimens."""
    c = _chain(spark, data_dir, "cohort_attrition")
    c.intervals = storage.write_stage(c.intervals, f"{c.stage_dir}/intervals")
    steps = [
        c.cohort, c.index_patients, c.intervals, c.kept_regimens,
        c.matched.filter(F.col("matched_regimen").isNotNull()), c.attributed.filter(F.col("status") == "match"),
    ]
    return X.cohort_attrition(steps, c.scope.tumors)


def fit_uptake_curves_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reference uptake curve nearest to each brand's actual sales ramp."""
    i = Inputs(spark, data_dir)
    history = jobs.sales_history_build(spark, data_dir, _warehouse(spark, "fit_uptake_curves"))
    return H.fit_uptake_curves(history, i.analog_catalog, i.uptake_curves)


def unpivot_quarter_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.unpivot_quarter_sales(Inputs(spark, data_dir).quarterly_sales, product_col="Product", country_col="Country")


def clean_long_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.clean_long_sales(Inputs(spark, data_dir).long_sales, quarter_col="Calendar_Quarter", money_col="USD_MNF")


def sales_history_build_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """US sales by product and quarter from three extracts, as one table."""
    return jobs.sales_history_build(spark, data_dir, _warehouse(spark, "sales_history_build"))


# ------------------------------------------------------------------ runs

def claims_stream_intake_query(spark: SparkSession, data_dir: str) -> DataFrame:
    intake = run_intake(spark, data_dir, _run_dir(spark, "claims_stream_intake"))
    return intake.live_claims()


def claims_to_market_share_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped after the regimen mart, then resumed to the reports."""
    wh = _warehouse(spark, "claims_to_market_share_run")
    jobs.run_all(spark, data_dir, wh, stop_after="regimen_mart")
    jobs.run_all(spark, data_dir, wh)
    return A.allocation_report(wh.read("report_allocation"), A.last_sales_quarter(wh.read("sales")))


def tumor_scope_run_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run from claims to allocated sales for the tumors of a scope table."""
    wh = _warehouse(spark, "tumor_scope_run")
    scope = Scope.from_table(Inputs(spark, data_dir).tumor_scope)
    jobs.run_all(spark, data_dir, wh, stages=(*jobs.CLAIM_STAGES, "sales", "allocation"), scope=scope)
    return wh.read("allocation")


def new_delivery_rerun_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim stages run for the older delivery, then for the newer one; the
    stage tables end as one clean run's and the cohort has two versions."""
    wh = _warehouse(spark, "new_delivery_rerun")
    rx = Inputs(spark, data_dir).rx_claims
    batches = sorted(r[0] for r in rx.select("pt_batch_id").distinct().collect())
    for b in batches[-2:]:
        jobs.run_all(spark, data_dir, wh, stages=jobs.CLAIM_STAGES, batch=b)
    return wh.read("regimen_mart").select(*jobs.MART_COLUMNS)


def incidence_conflicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets whose incidence rows give two different values."""
    return HistoryChain(spark, data_dir).conflicts


def _report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    run = _run_dir(spark, name)
    return storage.write_stage(Chain(spark, data_dir, stage_dir=run).report, f"{run}/report_table")


def pivot_share_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean market share by the nine report dimensions, one column per quarter."""
    report = _report(spark, data_dir, "pivot_share")
    return A.pivot_share(report, A.report_quarters(report))


def pivot_sales_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean allocated sales by the nine report dimensions, one column per quarter."""
    report = _report(spark, data_dir, "pivot_sales")
    return A.pivot_sales(report, A.report_quarters(report))


# ------------------------------------------------------------------ follow-up

def regimen_mart_refresh_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart rows that changed from the delivery before to the newest one."""
    return regimen_mart_refresh(spark, data_dir, _warehouse(spark, "regimen_mart_refresh"))


def treatment_paths_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered sequences of regimens that many patients go through."""
    c = _chain(spark, data_dir, "treatment_paths")
    return J.treatment_paths(c.lines, f"{c.stage_dir}/treatment_paths")


def drug_adherence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of their first year on each pharmacy drug patients are supplied for."""
    c = _chain(spark, data_dir, "drug_adherence")
    return J.drug_adherence(storage.write_stage(c.products, f"{c.stage_dir}/products"), c.supply)


def catalog_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regimens that patients take but the catalog lacks, with the nearest one."""
    c = _chain(spark, data_dir, "catalog_gaps")
    return J.catalog_gaps(c.matched, c.catalog_regimens)


def launch_benchmarks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's sales and market share by quarters since its launch."""
    both = combine_allocations_query(spark, data_dir)
    return M.launch_benchmarks(A.split_multi(both, Inputs(spark, data_dir).biomarker_splits))


def share_breaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarters in which a brand's share of a market moved to a new level."""
    return M.share_breaks(_chain(spark, data_dir, "share_breaks").shares)


def drug_name_links_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names that match no catalog name, with the nearest one."""
    i = Inputs(spark, data_dir)
    return drug_name_links({name: getattr(i, name) for name in NAME_COLUMNS}, i.analog_catalog)
