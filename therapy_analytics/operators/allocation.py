"""Splitting national brand sales over regimens, lines and biomarkers.

The mart's therapy days weight the split: every catalog brand in a regimen is
credited the regimen's days in the quarter the regimen started, and each
brand-quarter's national sales are divided in proportion. Totals are always
aggregated first and joined back, so a large brand-quarter or market never
lands in a single window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapy_analytics.functions.calendar import quarter_label, quarter_year
from therapy_analytics.functions.codes import normalize_name
from therapy_analytics.operators.quality import require_unique
from therapy_analytics.operators.regimens import REGIMEN_MART_SQL
from therapy_analytics.sources.reference import catalog_brands
from therapy_analytics.sources.sales import CONSOLIDATED_SALES_SQL

ALLOCATION_KEYS = [
    "analog", "calendar_quarter", "tumor_group", "regimen", "line_tag", "size_class", "biomarker",
    "patient_segment", "analog_molecule_name",
]
ALLOCATION_COLUMNS = ALLOCATION_KEYS + ["days", "proportion", "sales"]


def classify_regimens(mart: DataFrame) -> DataFrame:
    """Start quarter and ``Mono`` / ``Doublet`` / ``Triplet`` class of each
    mart row, by the number of drugs in the regimen."""
    drugs = F.col("drugs") if "drugs" in mart.columns else F.split("regimen", "-")
    n = F.size(drugs)
    size_class = F.when(n == 1, "Mono").when(n == 2, "Doublet").when(n >= 3, "Triplet")
    return mart.select(
        "tumor_group", "regimen", "regimen_start", quarter_label("regimen_start").alias("calendar_quarter"),
        "line_tag", size_class.alias("size_class"), "biomarker", "patient_segment", "analog_molecule_name",
        F.col("regimen_days").cast("bigint").alias("regimen_days"), drugs.alias("drugs"),
    )


def brand_days(classified: DataFrame, catalog: DataFrame, compat: bool = False) -> DataFrame:
    """Credit a regimen's days in full to every same-tumor catalog brand in it.

    Rows with no catalog brand are dropped; rows are then summed at the
    allocation grain, NULL labels forming their own groups. With ``compat``
    each mart row weighs one day more, as older reports counted it.
    """
    brands = catalog_brands(catalog).withColumnRenamed("brand", "analog")
    exploded = classified.select("*", F.explode(F.array_distinct("drugs")).alias("analog"))
    return (
        exploded.join(brands, ["tumor_group", "analog"], "left_semi")
        .groupBy(*ALLOCATION_KEYS)
        .agg(F.sum(F.col("regimen_days") + (1 if compat else 0)).cast("bigint").alias("days"))
    )


def allocate_sales(days: DataFrame, sales: DataFrame) -> DataFrame:
    """Split each brand-quarter's sales over its rows in proportion to days.

    The day total is over all tumors and labels of the brand and quarter; a
    brand-quarter without sales allocates 0.
    """
    totals = days.groupBy("analog", "calendar_quarter").agg(F.sum("days").alias("total_days"))
    national = sales.select(F.col("product").alias("analog"), "calendar_quarter", F.col("sales").alias("national"))
    return (
        days.join(totals, ["analog", "calendar_quarter"])
        .join(national, ["analog", "calendar_quarter"], "left")
        .withColumn("proportion", F.try_divide(F.col("days").cast("double"), F.col("total_days").cast("double")))
        .withColumn("sales", F.coalesce(F.col("national").cast("double"), F.lit(0.0)) * F.col("proportion"))
        .select(*ALLOCATION_COLUMNS)
    )


def routes(catalog: DataFrame) -> DataFrame:
    """Route of administration by lower-cased brand; fails on conflicts."""
    pairs = catalog.select(
        normalize_name("analog_brand_name").alias("analog"), F.trim("route_of_administration").alias("route")
    ).filter(F.col("route").isNotNull()).distinct()
    require_unique(pairs, ["analog"], "route")
    return pairs


def attach_route(allocated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each brand's route of administration, NULL if unknown."""
    return allocated.join(routes(catalog), "analog", "left")


def split_multi(allocated: DataFrame, splits: DataFrame) -> DataFrame:
    """Fan ``Multi`` rows out to specific biomarkers by the given ratios.

    A ``Multi`` row joins the distinct split rows of its tumor, regimen and
    line; each hit takes the hit's biomarker and segment and ``split * sales``.
    Rows without a hit, and all other rows, pass unchanged. Ratios are not
    normalised, so totals can fall.
    """
    s = splits.distinct().select(
        normalize_name("tumor_group").alias("s_tumor"),
        F.trim("regimen").alias("s_regimen"),
        F.trim("line_of_therapy_approved").alias("s_line"),
        F.col("biomarker").alias("s_biomarker"),
        F.col("patient_segment").alias("s_segment"),
        "split",
    )
    is_multi = F.lower(F.col("biomarker")) == "multi"
    cond = (
        is_multi
        & (F.col("tumor_group") == F.col("s_tumor"))
        & (F.col("regimen") == F.col("s_regimen"))
        & (F.col("line_tag") == F.col("s_line"))
    )
    joined = allocated.join(s, cond, "left")
    hit = F.col("split").isNotNull()
    cols = []
    for c in allocated.columns:
        if c == "biomarker":
            cols.append(F.when(hit, F.col("s_biomarker")).otherwise(F.col(c)).alias(c))
        elif c == "patient_segment":
            cols.append(F.when(hit, F.col("s_segment")).otherwise(F.col(c)).alias(c))
        elif c == "sales":
            cols.append(F.when(hit, F.col("split") * F.col(c)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


MOA_KEYS = ["tumor_group", "analog_molecule_name", "indication", "patient_segment", "line_of_therapy_approved"]


def mechanisms(catalog: DataFrame) -> DataFrame:
    """MoA class by tumor, molecule, indication, segment and line; fails when
    one key has two classes."""
    pairs = catalog.select(
        normalize_name("tumor_group").alias("m_tumor"),
        normalize_name("analog_molecule_name").alias("m_molecule"),
        F.trim("indication").alias("m_indication"),
        F.trim("patient_segment").alias("m_segment"),
        F.trim("line_of_therapy_approved").alias("m_line"),
        F.trim("class_of_moa").alias("class_of_moa"),
    ).filter(F.col("class_of_moa").isNotNull()).distinct()
    require_unique(pairs, ["m_tumor", "m_molecule", "m_indication", "m_segment", "m_line"], "moa")
    return pairs


def attach_mechanism(allocated: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the MoA class; NULL when unmatched or a key is NULL."""
    m = mechanisms(catalog)
    cond = (
        (normalize_name("tumor_group") == F.col("m_tumor"))
        & (normalize_name("analog_molecule_name") == F.col("m_molecule"))
        & (F.col("biomarker") == F.col("m_indication"))
        & (F.col("patient_segment") == F.col("m_segment"))
        & (F.col("line_tag") == F.col("m_line"))
    )
    return allocated.join(m, cond, "left").select(*allocated.columns, "class_of_moa")


MARKET = ["biomarker", "line_tag", "calendar_quarter"]
PEAK_KEYS = ["analog", "regimen", "biomarker", "line_tag"]


def _complete(keys: list[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def market_share(allocated: DataFrame) -> DataFrame:
    """Each row's share of its market's sales; the market is biomarker, line
    and quarter (tumor and segment excluded). NULL keys or a zero total give
    a NULL share."""
    totals = (
        allocated.filter(_complete(MARKET))
        .groupBy(*MARKET)
        .agg(F.sum("sales").alias("market_sales"))
    )
    share = F.when(_complete(MARKET), F.try_divide(F.col("sales"), F.nullif(F.col("market_sales"), F.lit(0.0))))
    return allocated.join(totals, MARKET, "left").select(*allocated.columns, share.alias("market_share"))


def peak_share(shares: DataFrame) -> DataFrame:
    """Greatest market share ever reached per brand, regimen, biomarker and
    line, across quarters and tumors."""
    peaks = shares.filter(_complete(PEAK_KEYS)).groupBy(*PEAK_KEYS).agg(F.max("market_share").alias("peak_share"))
    return shares.join(peaks, PEAK_KEYS, "left").select(
        *shares.columns, F.when(_complete(PEAK_KEYS), F.col("peak_share")).alias("peak_share")
    )


REPORT_COLUMNS = [
    "analog", "analog_molecule_name", "regimen", "tumor_group", "line_tag", "size_class", "calendar_quarter",
    "biomarker", "patient_segment", "sales", "year", "route", "class_of_moa", "market_share", "peak_share",
]


def last_sales_quarter(sales: DataFrame) -> str | None:
    return sales.agg(F.max("calendar_quarter")).first()[0]


def allocation_report(peaks: DataFrame, through_quarter: str | None) -> DataFrame:
    """Fifteen-column report of labelled rows up to the last quarter with
    sales; the size class is title-cased and the year added."""
    rows = peaks.filter(F.col("biomarker").isNotNull())
    rows = rows.filter(F.col("calendar_quarter") <= through_quarter) if through_quarter else rows.limit(0)
    return rows.select(
        "analog", "analog_molecule_name", "regimen", "tumor_group", "line_tag",
        F.initcap("size_class").alias("size_class"), "calendar_quarter", "biomarker", "patient_segment", "sales",
        quarter_year("calendar_quarter").alias("year"), "route", "class_of_moa", "market_share", "peak_share",
    )


PIVOT_KEYS = [
    "analog", "analog_molecule_name", "tumor_group", "line_tag", "size_class", "biomarker", "patient_segment",
    "route", "class_of_moa",
]


def _pivot(report: DataFrame, measure: str, quarters: list[str]) -> DataFrame:
    return report.groupBy(*PIVOT_KEYS).pivot("calendar_quarter", quarters).agg(F.avg(measure))


def pivot_share(report: DataFrame, quarters: list[str]) -> DataFrame:
    """Mean market share by the nine report dimensions, one column per quarter."""
    return _pivot(report, "market_share", quarters)


def pivot_sales(report: DataFrame, quarters: list[str]) -> DataFrame:
    """Mean sales by the nine report dimensions, one column per quarter."""
    return _pivot(report, "sales", quarters)


def report_quarters(report: DataFrame) -> list[str]:
    """Sorted quarters of a report; bounded by the calendar, not the data."""
    return sorted(r[0] for r in report.select("calendar_quarter").distinct().collect() if r[0] is not None)


def _display_labels(catalog: DataFrame, column: str) -> DataFrame:
    """The catalog's own spelling of each lower-cased label."""
    return (
        catalog.select(normalize_name(column).alias("key"), F.trim(column).alias("label"))
        .filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max("label").alias("label"))
    )


def conform_historical(historical: DataFrame, catalog: DataFrame) -> DataFrame:
    """Modelled historical sales in the observed allocation's columns.

    The molecule stands in for the regimen, the indication is the biomarker
    and the approved line the line tag; there are no therapy days. The model
    keys markets by lower-cased labels, so biomarker, segment and line get
    back the catalog's own spelling and stack with observed rows in the same
    markets.
    """
    def relabel(df: DataFrame, column: str, catalog_column: str) -> DataFrame:
        labels = _display_labels(catalog, catalog_column).withColumnRenamed("key", column)
        return df.join(labels, column, "left").withColumn(column, F.coalesce("label", column)).drop("label")

    h = historical
    h = relabel(h, "indication", "indication")
    h = relabel(h, "patient_segment", "patient_segment")
    h = relabel(h, "line_of_therapy_approved", "line_of_therapy_approved")
    return h.select(
        F.col("analog_brand_name").alias("analog"),
        "calendar_quarter",
        "tumor_group",
        F.col("analog_molecule_name").alias("regimen"),
        F.col("line_of_therapy_approved").alias("line_tag"),
        F.initcap(F.trim("size_class")).alias("size_class"),
        F.col("indication").alias("biomarker"),
        "patient_segment",
        "analog_molecule_name",
        F.lit(None).cast("bigint").alias("days"),
        F.col("weight").alias("proportion"),
        F.col("sales").cast("double").alias("sales"),
    )


def combine_allocations(observed: DataFrame, historical: DataFrame, cutover: str | None = None) -> DataFrame:
    """Stack observed and conformed historical allocations.

    With a ``cutover`` quarter, history is kept before it and observation
    from it on; without one the two are simply stacked.
    """
    obs = observed.select(*ALLOCATION_COLUMNS)
    hist = historical.select(*ALLOCATION_COLUMNS)
    if cutover is not None:
        obs = obs.filter(F.col("calendar_quarter") >= cutover)
        hist = hist.filter(F.col("calendar_quarter") < cutover)
    return obs.unionByName(hist)


# Independent statements in DuckDB SQL over the raw tables, used by the tests.
# Drug sets are re-split from the mart's text here; drug names in the data
# carry no hyphen.

_CLASSIFIED_STEPS_SQL = f"""
mart AS ({REGIMEN_MART_SQL}),
cls AS (
    SELECT *, string_split(regimen, '-') AS drugs,
           CAST(year(regimen_start) AS VARCHAR) || ' Q' || CAST(quarter(regimen_start) AS VARCHAR) AS calendar_quarter,
           CASE len(string_split(regimen, '-')) WHEN 1 THEN 'Mono' WHEN 2 THEN 'Doublet' ELSE 'Triplet' END AS size_class
    FROM mart
)
"""

CLASSIFIED_REGIMENS_SQL = f"""
WITH {_CLASSIFIED_STEPS_SQL}
SELECT tumor_group, regimen, regimen_start, calendar_quarter, line_tag, size_class, biomarker, patient_segment,
       analog_molecule_name, regimen_days
FROM cls
"""

BRAND_DAYS_SQL = f"""
WITH {_CLASSIFIED_STEPS_SQL},
brands AS (SELECT DISTINCT lower(trim(tumor_group)) AS tumor_group, lower(trim(analog_brand_name)) AS analog
           FROM analog_catalog)
SELECT b.analog, c.calendar_quarter, c.tumor_group, c.regimen, c.line_tag, c.size_class, c.biomarker,
       c.patient_segment, c.analog_molecule_name, CAST(sum(c.regimen_days) AS BIGINT) AS days
FROM cls c JOIN brands b ON b.tumor_group = c.tumor_group AND list_contains(c.drugs, b.analog)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
"""

ALLOCATED_SALES_SQL = f"""
WITH bd AS ({BRAND_DAYS_SQL}),
tot AS (SELECT analog, calendar_quarter, sum(days) AS total FROM bd GROUP BY 1, 2),
s AS ({CONSOLIDATED_SALES_SQL})
SELECT bd.*, CAST(bd.days AS DOUBLE) / tot.total AS proportion,
       coalesce(CAST(s.sales AS DOUBLE), 0.0) * (CAST(bd.days AS DOUBLE) / tot.total) AS sales
FROM bd JOIN tot USING (analog, calendar_quarter)
LEFT JOIN s ON s.product = bd.analog AND s.calendar_quarter = bd.calendar_quarter
"""

_ENRICHMENT_STEPS_SQL = f"""
a AS ({ALLOCATED_SALES_SQL}),
r AS (SELECT DISTINCT lower(trim(analog_brand_name)) AS analog, trim(route_of_administration) AS route
      FROM analog_catalog WHERE route_of_administration IS NOT NULL),
routed AS (SELECT a.*, r.route FROM a LEFT JOIN r USING (analog)),
sp AS (SELECT DISTINCT * FROM biomarker_splits),
hit AS (
    SELECT x.analog, x.calendar_quarter, x.tumor_group, x.regimen, x.line_tag, x.size_class, sp.biomarker,
           sp.patient_segment, x.analog_molecule_name, x.days, x.proportion, sp.split * x.sales AS sales, x.route
    FROM routed x JOIN sp ON lower(x.biomarker) = 'multi' AND lower(trim(sp.tumor_group)) = x.tumor_group
        AND trim(sp.regimen) = x.regimen AND trim(sp.line_of_therapy_approved) = x.line_tag
),
split AS (
    SELECT * FROM hit
    UNION ALL
    SELECT * FROM routed x WHERE NOT (coalesce(lower(x.biomarker) = 'multi', false) AND EXISTS (
        SELECT 1 FROM sp WHERE lower(trim(sp.tumor_group)) = x.tumor_group AND trim(sp.regimen) = x.regimen
                           AND trim(sp.line_of_therapy_approved) = x.line_tag))
),
moa AS (
    SELECT DISTINCT lower(trim(tumor_group)) AS t, lower(trim(analog_molecule_name)) AS m, trim(indication) AS i,
           trim(patient_segment) AS s, trim(line_of_therapy_approved) AS l, trim(class_of_moa) AS class_of_moa
    FROM analog_catalog WHERE class_of_moa IS NOT NULL
),
with_moa AS (
    SELECT x.*, moa.class_of_moa FROM split x LEFT JOIN moa
        ON moa.t = lower(trim(x.tumor_group)) AND moa.m = lower(trim(x.analog_molecule_name)) AND moa.i = x.biomarker
       AND moa.s = x.patient_segment AND moa.l = x.line_tag
),
shares AS (
    SELECT *, CASE WHEN biomarker IS NOT NULL AND line_tag IS NOT NULL AND calendar_quarter IS NOT NULL
                   THEN sales / nullif(sum(sales) OVER (PARTITION BY biomarker, line_tag, calendar_quarter), 0.0)
              END AS market_share
    FROM with_moa
)
"""

ROUTED_SQL = f"WITH {_ENRICHMENT_STEPS_SQL} SELECT * FROM routed"

SPLIT_MULTI_SQL = f"WITH {_ENRICHMENT_STEPS_SQL} SELECT * FROM split"

WITH_MECHANISM_SQL = f"WITH {_ENRICHMENT_STEPS_SQL} SELECT * FROM with_moa"

MARKET_SHARE_SQL = f"WITH {_ENRICHMENT_STEPS_SQL} SELECT * FROM shares"

RECONCILED_TOTALS_SQL = f"""
WITH {_ENRICHMENT_STEPS_SQL}
SELECT CAST(b.t AS DOUBLE) AS before, CAST(s.t AS DOUBLE) AS after, CAST(s.t - b.t AS DOUBLE) AS difference
FROM (SELECT sum(CAST(sales AS DECIMAL(38, 6))) AS t FROM routed) b,
     (SELECT sum(CAST(sales AS DECIMAL(38, 6))) AS t FROM split) s
"""

UNMAPPED_KEYS_SQL = f"""
WITH {_ENRICHMENT_STEPS_SQL}
SELECT DISTINCT tumor_group, analog_molecule_name, biomarker, patient_segment, line_tag FROM with_moa
WHERE class_of_moa IS NULL AND biomarker IS NOT NULL AND lower(biomarker) <> 'multi'
"""

PEAK_SHARE_SQL = f"""
WITH {_ENRICHMENT_STEPS_SQL}
SELECT *, CASE WHEN analog IS NOT NULL AND regimen IS NOT NULL AND biomarker IS NOT NULL AND line_tag IS NOT NULL
               THEN max(market_share) OVER (PARTITION BY analog, regimen, biomarker, line_tag) END AS peak_share
FROM shares
"""

ALLOCATION_REPORT_SQL = f"""
WITH p AS ({PEAK_SHARE_SQL}), s AS ({CONSOLIDATED_SALES_SQL})
SELECT analog, analog_molecule_name, regimen, tumor_group, line_tag,
       upper(substr(size_class, 1, 1)) || lower(substr(size_class, 2)) AS size_class, calendar_quarter, biomarker,
       patient_segment, sales, CAST(substr(calendar_quarter, 1, 4) AS INTEGER) AS year, route, class_of_moa,
       market_share, peak_share
FROM p WHERE biomarker IS NOT NULL AND calendar_quarter <= (SELECT max(calendar_quarter) FROM s)
"""
