"""Treatment-pattern summaries built on the regimen stage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from therapy_analytics.functions.arrays import join_drugs
from therapy_analytics.functions.calendar import quarter_label
from therapy_analytics.functions.codes import normalize_hcpcs, normalize_name, normalize_ndc
from therapy_analytics.operators import cohort as C
from therapy_analytics.operators import regimens as R
from therapy_analytics.sources.claims import live_feeds
from therapy_analytics.sources.reference import catalog_brands, normalize_product_code


def line_transition_counts(lines: DataFrame) -> DataFrame:
    """Patients moving from a regimen in line ``k`` to a regimen in ``k + 1``.

    A patient's regimen for a line is the matched set of the line's earliest
    regimen. The per-patient steps are one window over the patient's lines;
    only the final count shuffles, by transition.
    """
    per_line = (
        lines.filter(F.col("line").isNotNull())
        .groupBy("tumor_group", "hvid", "line")
        .agg(F.min_by("matched_regimen", "regimen_start").alias("drugs"))
    )
    w = Window.partitionBy("tumor_group", "hvid").orderBy("line")
    steps = per_line.select(
        "tumor_group", "hvid", F.col("line").alias("from_line"), join_drugs("drugs").alias("from_regimen"),
        F.lead("line").over(w).alias("to_line"), join_drugs(F.lead("drugs").over(w)).alias("to_regimen"),
    ).filter(F.col("to_line") == F.col("from_line") + 1)
    return steps.groupBy("tumor_group", "from_line", "from_regimen", "to_regimen").agg(
        F.count_distinct("hvid").alias("patients")
    )


def patients_by_regimen_quarter(attributed: DataFrame) -> DataFrame:
    """Distinct patients starting each regimen and line per tumor and quarter."""
    regimen = join_drugs(F.coalesce("matched_regimen", "regimen"))
    return attributed.groupBy(
        "tumor_group", regimen.alias("regimen"), "line_tag", quarter_label("regimen_start").alias("calendar_quarter")
    ).agg(F.count_distinct("hvid").alias("patients"), F.sum("regimen_days").cast("bigint").alias("regimen_days"))


def approx_patients_by_brand_quarter(
    rx: DataFrame, mx: DataFrame, product_codes: DataFrame, catalog: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Approximate distinct patients filling or receiving each catalog brand
    per quarter.

    HyperLogLog sketches are merged map-side, so a brand-quarter holding a
    large share of the claims costs no more than a small one; ``rsd`` is the
    relative standard deviation of the estimate.
    """
    brands = catalog_brands(catalog).select("brand").distinct()
    system = F.upper(F.trim("code_system"))
    brand_codes = (
        product_codes.filter(system.isin("NDC", "HCPCS"))
        .select(system.alias("system"), normalize_product_code().alias("code"), normalize_name("product_name").alias("brand"))
        .join(brands, "brand", "left_semi")
        .distinct()
    )
    live_rx, live_mx = live_feeds(rx, mx)
    cols = ["hvid", "date_service", "ndc_code", "procedure_code"]
    claims = (
        live_rx.select(*cols).unionByName(live_mx.select(*cols))
        .filter(F.col("hvid").isNotNull() & F.col("date_service").isNotNull())
    )
    # Each feed is scanned once; a row brings both of its codes.
    codes = F.array(
        F.struct(F.lit("NDC").alias("system"), normalize_ndc("ndc_code").alias("code")),
        F.struct(F.lit("HCPCS").alias("system"), normalize_hcpcs("procedure_code").alias("code")),
    )
    hits = claims.select("hvid", "date_service", F.explode(codes).alias("k")).select("hvid", "date_service", "k.*").join(
        brand_codes, ["system", "code"]
    )
    return hits.groupBy(F.col("brand").alias("analog"), quarter_label("date_service").alias("calendar_quarter")).agg(
        F.approx_count_distinct("hvid", rsd).alias("patients")
    )


def therapy_persistence(episodes: DataFrame, last_date: date) -> DataFrame:
    """Share of patients still on a drug by days since they started it.

    A patient counts once per tumor and drug, by the first episode. Episodes
    that reach ``last_date``, the last day of the data, have no known end:
    their patients leave the estimate on that day without having stopped
    (Kaplan-Meier). Returns a row for each day on which a patient stopped.

    Patients are counted per day before the windows, which so hold at most one
    row per day of the data.
    """
    key = ["tumor_group", "product"]
    first = episodes.groupBy(*key, "hvid").agg(
        F.min("episode_start").alias("start"), F.min_by("episode_end", "episode_start").alias("end")
    )
    ended = F.col("end") < F.lit(last_date)
    days = F.date_diff(F.when(ended, F.col("end")).otherwise(F.lit(last_date)), "start") + 1
    per_day = first.groupBy(*key, days.alias("day")).agg(F.count("*").alias("left"), F.count_if(ended).alias("stopped"))
    onwards = Window.partitionBy(*key).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    upto = Window.partitionBy(*key).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = per_day.withColumn("at_risk", F.sum("left").over(onwards))
    persistence = F.product(1 - F.col("stopped") / F.col("at_risk")).over(upto)
    return at_risk.select(*key, "day", "at_risk", "stopped", persistence.alias("persistence")).filter("stopped > 0")


ATTRITION_STEPS = ("qualified", "indicated", "treated", "on regimen", "matched", "labelled")


def cohort_attrition(steps: list[DataFrame], tumors: list[str]) -> DataFrame:
    """Patients left in each tumor after every step, and how many it lost.

    ``steps`` are tables with ``(tumor_group, hvid)``, one for each of
    ``ATTRITION_STEPS``. A step that leaves no patient gives a row with 0.
    """
    counts = None
    for i, table in enumerate(steps, 1):
        one = table.groupBy("tumor_group").agg(F.count_distinct("hvid").alias("patients")).withColumn("step", F.lit(i))
        counts = one if counts is None else counts.unionByName(one)
    grid = [(t, i, name) for t in tumors for i, name in enumerate(ATTRITION_STEPS, 1)]
    rows = counts.sparkSession.createDataFrame(grid, "tumor_group string, step int, step_name string")
    rows = rows.join(counts, ["tumor_group", "step"], "left").withColumn("patients", F.coalesce("patients", F.lit(0)))
    before = F.lag("patients").over(Window.partitionBy("tumor_group").orderBy("step"))
    return rows.select(
        "tumor_group", "step", "step_name", "patients", F.coalesce(before - F.col("patients"), F.lit(0)).alias("lost")
    )


# Independent statements in DuckDB SQL over the raw tables, used by the tests.
THERAPY_PERSISTENCE_SQL = f"""
WITH cutoff AS (SELECT max(date_service) AS day FROM ({R.COVERAGE_INTERVALS_SQL})),
firsts AS (
    SELECT tumor_group, product, hvid, min(episode_start) AS s, arg_min(episode_end, episode_start) AS e
    FROM ({R.EPISODES_SQL}) GROUP BY ALL
),
spells AS (
    SELECT tumor_group, product, e < c.day AS stopped,
           date_diff('day', s, CASE WHEN e < c.day THEN e ELSE c.day END) + 1 AS days
    FROM firsts, cutoff c
),
stops AS (SELECT tumor_group, product, days AS day, count(*) AS stopped FROM spells WHERE stopped GROUP BY ALL),
risk AS (
    SELECT t.tumor_group, t.product, t.day, count(*) AS at_risk, any_value(t.stopped) AS stopped
    FROM stops t JOIN spells s ON s.tumor_group = t.tumor_group AND s.product = t.product AND s.days >= t.day
    GROUP BY ALL
)
SELECT *, product(1 - stopped / at_risk) OVER (PARTITION BY tumor_group, product ORDER BY day) FROM risk
"""

_STEP_TABLES_SQL = [
    f"({C.CURRENT_COHORT_SQL})",
    f"({R.INDEX_DIAGNOSIS_SQL}) WHERE index_tumor = tumor_group",
    f"({R.COVERAGE_INTERVALS_SQL})",
    f"({R.KEPT_REGIMENS_SQL})",
    f"({R.FALLBACK_MATCHES_SQL}) WHERE matched_regimen IS NOT NULL",
    f"({R.ATTRIBUTED_REGIMENS_SQL}) WHERE status = 'match'",
]
_STEP_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT tumor_group, {i} AS step, '{name}' AS step_name, count(DISTINCT hvid) AS patients FROM {table} GROUP BY ALL"
    for i, (name, table) in enumerate(zip(ATTRITION_STEPS, _STEP_TABLES_SQL, strict=True), 1)
)
COHORT_ATTRITION_SQL = f"""
SELECT *, coalesce(lag(patients) OVER (PARTITION BY tumor_group ORDER BY step) - patients, 0) AS lost
FROM ({_STEP_COUNTS_SQL})
"""
