"""The claims-to-market-share chain as lazily built, shared stages.

Each stage is a DataFrame built from the previous ones on first use, so a
query asks for the stage it needs and Spark plans everything up to it as one
job. Nothing is computed here until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from therapy_analytics.config import DEFAULT_SCOPE, Scope
from therapy_analytics.operators import allocation as A
from therapy_analytics.operators import cohort as C
from therapy_analytics.operators import regimens as R
from therapy_analytics.sources import reference, sales
from therapy_analytics.sources.claims import newest_batch
from therapy_analytics.plans.storage import size_of, write_stage
from therapy_analytics.sources.tables import Inputs, table_path

#: Bytes of the claim tables whose patients one task handles. Claims take about
#: fifty times as much in a task's memory as in their compressed files.
PART_BYTES = 12 << 20


class Chain:
    """All stages over one folder of input tables.

    With a ``stage_dir``, the stage tables (code lists, episodes, regimens, matched
    regimens, regimen mart, enriched allocation) are written there when first used and
    read back. That bounds each Spark plan to one stage, cuts lineage so a
    lost executor only recomputes the current stage, and lets later stages
    read a compact table instead of re-deriving it. Spark knows the size of a
    staged code list, so it broadcasts a small one and leaves the claims in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        scope: Scope = DEFAULT_SCOPE,
        stage_dir: str | None = None,
        compat: bool = False,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.scope = scope
        self.stage_dir = stage_dir.rstrip("/") if stage_dir else None
        self.compat = compat

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        if self.stage_dir is None:
            return df
        return write_stage(df, f"{self.stage_dir}/{name}")

    # inputs ---------------------------------------------------------------
    @cached_property
    def rx(self) -> DataFrame:
        return self.inputs.rx_claims

    @cached_property
    def mx(self) -> DataFrame:
        return self.inputs.mx_claims

    @cached_property
    def catalog(self) -> DataFrame:
        return self.inputs.analog_catalog

    @cached_property
    def batch(self) -> str | None:
        return newest_batch(self.rx)

    # cohort ---------------------------------------------------------------
    @cached_property
    def drug_codes(self) -> DataFrame:
        codes = C.drug_code_set(self.inputs.ndc_dictionary, self.inputs.product_codes, self.catalog, self.scope)
        return self._stage("drug_codes", codes)

    @cached_property
    def diagnosis_codes(self) -> DataFrame:
        codes = C.diagnosis_code_set(self.inputs.icd_tumor_codes, self.inputs.icd_dictionary, self.scope)
        return self._stage("diagnosis_codes", codes)

    @cached_property
    def procedure_codes(self) -> DataFrame:
        codes = C.procedure_code_set(self.inputs.hcpcs_dictionary, self.inputs.product_codes, self.catalog, self.scope)
        return self._stage("procedure_codes", codes)

    @cached_property
    def cohort(self) -> DataFrame:
        return C.select_cohort(
            self.rx, self.mx, self.drug_codes, self.diagnosis_codes, self.procedure_codes, self.batch
        )

    @cached_property
    def current_cohort(self) -> DataFrame:
        """Patients of this run's selection; equal to the newest version of
        the cohort table after the run is appended."""
        return self.cohort.select("tumor_group", "hvid").distinct()

    @cached_property
    def claims(self) -> DataFrame:
        """Cohort claims, one copy per cohort tumor of the patient."""
        return C.extract_claims(self.rx, self.mx, self.current_cohort, self.batch)

    # regimens -------------------------------------------------------------
    @cached_property
    def index_codes(self) -> DataFrame:
        """Tumors that each diagnosis code can index."""
        codes = R.diagnosis_candidates(self.inputs.icd_tumor_codes, self.inputs.icd_dictionary)
        return self._stage("index_codes", codes)

    @cached_property
    def annotated(self) -> DataFrame:
        return R.annotate_diagnoses(self.claims, self.inputs.icd_tumor_codes, self.inputs.icd_dictionary)

    @cached_property
    def index(self) -> DataFrame:
        return R.index_diagnosis(self.annotated, self.compat)

    @cached_property
    def patient_claims(self) -> DataFrame:
        """Live claims of cohort patients once each, not once per tumor."""
        live = C.live_claim_rows(self.rx, self.mx, self.batch)
        return R.patient_claims(live, self.current_cohort)

    @cached_property
    def live(self) -> DataFrame:
        return C.live_claim_rows(self.rx, self.mx, self.batch)

    @property
    def _fused(self) -> bool:
        """Selection and restriction run as one per-patient aggregate unless a
        cohort or cohort-claims table was given."""
        return "claims" not in self.__dict__ and "current_cohort" not in self.__dict__

    @cached_property
    def index_patients(self) -> DataFrame:
        return R.index_patients(
            self.live, self.drug_codes, self.diagnosis_codes, self.procedure_codes, self.index_codes, self.scope, self.compat,
            self.parts,
        )

    @cached_property
    def restricted(self) -> DataFrame:
        """Claims of each patient's index tumor."""
        if "claims" in self.__dict__:
            return R.restrict_to_indication(self.claims, self.index_codes, self.compat)
        if "current_cohort" in self.__dict__:
            return R.restrict_to_indication(self.patient_claims, self.index_codes, self.compat)
        return R.indexed_cohort_claims(self.live, self.index_patients)

    @cached_property
    def parts(self) -> int:
        """Parts into which patients are dealt. They grow in number, not in
        size, with the claims."""
        tables = (table_path(self.inputs.base_dir, name) for name in ("rx_claims", "mx_claims"))
        return 1 + sum(size_of(self.spark, path) for path in tables) // PART_BYTES

    @cached_property
    def products(self) -> DataFrame:
        """Drug rows of the restricted claims. Drugs are named before the
        patient join, so only drug rows, in few columns, meet the per-patient
        table. Both sides are dealt into the same parts: Spark would otherwise
        deal the claims like the patients, into a fixed number of parts."""
        if not self._fused:
            index = R.patient_index(self.claims, self.index_codes, self.compat)
            patients = index.select("hvid", F.col("index_tumor").alias("tumor_group")).repartition(self.parts, *R.PATIENT)
            named = R.map_products(self.claims, self.inputs.product_codes).repartition(self.parts, *R.PATIENT)
            return named.join(patients, R.PATIENT)
        named = R.map_products(self.live, self.inputs.product_codes).repartition(self.parts, "hvid")
        return named.join(self.index_patients, "hvid").select(
            "tumor_group", "hvid", "claim_id", "date_service", "days_supply", "source", "product"
        )

    @cached_property
    def supply(self) -> DataFrame:
        return reference.supply_defaults(self.inputs.ndc_dictionary)

    @cached_property
    def intervals(self) -> DataFrame:
        return R.coverage_intervals(self.products, self.supply)

    @cached_property
    def episodes(self) -> DataFrame:
        return self._stage("episodes", R.build_episodes(self.intervals))

    @cached_property
    def daily(self) -> DataFrame:
        return R.daily_exposure(self.episodes, 4 * self.parts)

    @cached_property
    def regimens(self) -> DataFrame:
        return self._stage("regimens", R.build_regimens(self.episodes, self.parts))

    @cached_property
    def kept_regimens(self) -> DataFrame:
        return R.drop_short_regimens(self.regimens, self.scope)

    @cached_property
    def catalog_regimens(self) -> DataFrame:
        return R.catalog_regimens(self.catalog)

    @cached_property
    def labels(self) -> DataFrame:
        return R.resolve_indications(self.catalog_regimens)

    @cached_property
    def matched(self) -> DataFrame:
        return self._stage("matched_regimens", R.match_with_fallback(self.kept_regimens, self.catalog_regimens))

    @cached_property
    def lines(self) -> DataFrame:
        return R.assign_lines(self.matched, self.scope, self.parts)

    @cached_property
    def attributed(self) -> DataFrame:
        return R.attribute_indication(self.lines, self.labels)

    @cached_property
    def mart(self) -> DataFrame:
        return self._stage("regimen_mart", R.regimen_mart(self.attributed))

    # sales ----------------------------------------------------------------
    @cached_property
    def monthly_sales(self) -> DataFrame:
        return sales.unpivot_month_sales(self.inputs.monthly_sales)

    @cached_property
    def sales(self) -> DataFrame:
        return sales.consolidate_sales(self.monthly_sales)

    # allocation -----------------------------------------------------------
    @cached_property
    def classified(self) -> DataFrame:
        return A.classify_regimens(self.mart)

    @cached_property
    def brand_days(self) -> DataFrame:
        return A.brand_days(self.classified, self.catalog, self.compat)

    @cached_property
    def allocated(self) -> DataFrame:
        return A.allocate_sales(self.brand_days, self.sales)

    @cached_property
    def routed(self) -> DataFrame:
        return A.attach_route(self.allocated, self.catalog)

    @cached_property
    def split(self) -> DataFrame:
        return A.split_multi(self.routed, self.inputs.biomarker_splits)

    @cached_property
    def with_moa(self) -> DataFrame:
        return self._stage("allocation_enriched", A.attach_mechanism(self.split, self.catalog))

    @cached_property
    def shares(self) -> DataFrame:
        return A.market_share(self.with_moa)

    @cached_property
    def peaks(self) -> DataFrame:
        return A.peak_share(self.shares)

    @cached_property
    def report(self) -> DataFrame:
        return A.allocation_report(self.peaks, A.last_sales_quarter(self.sales))


class HistoryChain:
    """The launch model's stages over one folder of input tables; the ledger
    and its transitions are staged like the claim stages."""

    def __init__(self, spark: SparkSession, data_dir: str, stage_dir: str | None = None, start=None, end=None):
        from therapy_analytics.operators import history as H

        self.H = H
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.stage_dir = stage_dir.rstrip("/") if stage_dir else None
        self.start = start or H.WINDOW_START
        self.end = end or H.WINDOW_END

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        if self.stage_dir is None:
            return df
        return write_stage(df, f"{self.stage_dir}/{name}")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.inputs.analog_catalog

    @cached_property
    def with_incidence(self) -> DataFrame:
        return self.H.attach_incidence(self.catalog, self.inputs.incidence)

    @cached_property
    def conflicts(self) -> DataFrame:
        return self.H.incidence_conflicts(self.inputs.incidence)

    @cached_property
    def events(self) -> DataFrame:
        return self.H.launch_events(self.catalog, self.start, self.end)

    @cached_property
    def weights(self) -> DataFrame:
        return self.H.incidence_weights(self.with_incidence, self.catalog)

    @cached_property
    def ledger(self) -> DataFrame:
        return self._stage("share_ledger", self.H.share_ledger(self.events, self.weights, self.start, self.end))

    @cached_property
    def base(self):
        return self.H.first_launch(self.ledger) or self.start

    @cached_property
    def transitions(self) -> DataFrame:
        return self._stage("share_transitions", self.H.share_transitions(self.ledger, self.base, self.end))

    @cached_property
    def curves(self) -> DataFrame:
        return self.H.resample_curves(self.inputs.uptake_curves)

    @cached_property
    def monthly(self) -> DataFrame:
        return self._stage("monthly_shares", self.H.monthly_shares(self.transitions, self.curves))

    @cached_property
    def timeline(self) -> DataFrame:
        return self.H.weighted_timeline(self.monthly, self.base)

    @cached_property
    def quarterly(self) -> DataFrame:
        return self.H.quarterly_weights(self.timeline)

    @cached_property
    def sales(self) -> DataFrame:
        """Sales since 1998, so that the whole modelled window has them."""
        i = self.inputs
        return self._stage("sales_history", sales.sales_history(i.monthly_sales_early, i.quarterly_sales, i.long_sales))

    @cached_property
    def historical(self) -> DataFrame:
        return self.H.allocate_historical_sales(self.quarterly, self.sales, self.catalog)
