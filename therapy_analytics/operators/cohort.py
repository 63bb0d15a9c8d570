"""Cohort selection and claim extraction.

A patient enters a tumor's cohort through any live claim that hits one of the
tumor's code sets: a pharmacy NDC of a catalog brand (``RX``), a diagnosis
code listed for the tumor (``MX``) or a procedure code of a catalog brand
given in clinic (``PX``). All tumors are handled in one pass: the tumor is a
column of the code sets, so the claims are scanned once however many tumors
are in scope.

Scale: the code sets are bounded by the curated lists, so Spark's size check
broadcasts them and the claim scans never shuffle for them. The only
shuffles are the distinct on ``(tumor, patient, source)`` (partially
aggregated map-side) and the patient join of :func:`extract_claims`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapy_analytics.config import DEFAULT_SCOPE, Scope
from therapy_analytics.functions.codes import (
    icd_sql,
    ndc_sql,
    normalize_hcpcs,
    normalize_icd,
    normalize_name,
    normalize_ndc,
)
from therapy_analytics.sources.claims import combine_feeds, live_feeds, undotted_diagnosis
from therapy_analytics.sources.reference import catalog_brands, newest_rows


def _in_scope(df: DataFrame, scope: Scope) -> DataFrame:
    return df.filter(F.col("tumor_group").isin(scope.tumors))


def _brand_codes(product_codes: DataFrame, system: str, normalize) -> DataFrame:
    return (
        product_codes.filter(F.upper(F.trim("code_system")) == system)
        .select(normalize("code").alias("code"), normalize_name("product_name").alias("brand"))
        .distinct()
    )


def drug_code_set(
    ndc_dictionary: DataFrame, product_codes: DataFrame, catalog: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """``(tumor_group, ndc_code)``: NDCs of the newest drug dictionary whose
    curated product is a catalog brand of the tumor."""
    dictionary = newest_rows(ndc_dictionary).select(normalize_ndc("ndc_code").alias("code")).distinct()
    brands = _in_scope(catalog_brands(catalog), scope)
    return (
        _brand_codes(product_codes, "NDC", normalize_ndc)
        .join(dictionary, "code", "left_semi")
        .join(brands, "brand")
        .select("tumor_group", F.col("code").alias("ndc_code"))
        .distinct()
    )


def diagnosis_code_set(icd_tumor_codes: DataFrame, icd_dictionary: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """``(tumor_group, code)``: listed diagnosis codes of each tumor that exist
    in any delivery of the diagnosis dictionary."""
    dictionary = icd_dictionary.select(normalize_icd("code").alias("code")).distinct()
    listed = icd_tumor_codes.select(
        normalize_name("tumor_group").alias("tumor_group"), normalize_icd("icd_code").alias("code")
    ).filter(F.col("tumor_group") != "")
    return _in_scope(listed, scope).join(dictionary, "code", "left_semi").select("tumor_group", "code").distinct()


def procedure_code_set(
    hcpcs_dictionary: DataFrame, product_codes: DataFrame, catalog: DataFrame, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """``(tumor_group, hcpcs_code)``: procedure codes of the newest dictionary
    that administer a catalog brand of the tumor."""
    dictionary = newest_rows(hcpcs_dictionary).select(normalize_hcpcs("hcpcs_code").alias("code")).distinct()
    brands = _in_scope(catalog_brands(catalog), scope)
    return (
        _brand_codes(product_codes, "HCPCS", normalize_hcpcs)
        .join(dictionary, "code", "left_semi")
        .join(brands, "brand")
        .select("tumor_group", F.col("code").alias("hcpcs_code"))
        .distinct()
    )


def select_cohort(
    rx: DataFrame,
    mx: DataFrame,
    drug_codes: DataFrame,
    diagnosis_codes: DataFrame,
    procedure_codes: DataFrame,
    batch: str | None = None,
) -> DataFrame:
    """Distinct ``(tumor_group, hvid, source)`` of patients with a live claim
    hitting a code set; the three criteria are ORed."""
    live_rx, live_mx = live_feeds(rx, mx, batch)

    def key(source, code):
        return F.struct(F.lit(source).alias("source"), code.alias("code"))

    # Each feed is scanned once; a medical row brings both of its codes.
    hits = live_rx.select("hvid", key("RX", normalize_ndc("ndc_code")).alias("k")).unionByName(
        live_mx.select(
            "hvid",
            F.explode(F.array(key("MX", normalize_icd("diagnosis_code")), key("PX", normalize_hcpcs("procedure_code")))).alias("k"),
        )
    )
    codes = (
        drug_codes.select("tumor_group", F.lit("RX").alias("source"), F.col("ndc_code").alias("code"))
        .unionByName(diagnosis_codes.select("tumor_group", F.lit("MX").alias("source"), "code"))
        .unionByName(procedure_codes.select("tumor_group", F.lit("PX").alias("source"), F.col("hcpcs_code").alias("code")))
    )
    return (
        hits.filter(F.col("hvid").isNotNull()).select("hvid", "k.*")
        .join(codes, ["source", "code"])
        .select("tumor_group", "hvid", "source")
        .distinct()
    )


def current_cohort(cohort: DataFrame, version: int | None = None) -> DataFrame:
    """Distinct non-null patients per tumor in one cohort version, the
    greatest by default."""
    v = cohort.agg(F.max("version")).first()[0] if version is None else version
    return (
        cohort.filter((F.col("version") == v) & F.col("hvid").isNotNull())
        .select("tumor_group", "hvid")
        .distinct()
    )


EXTRACT_COLUMNS = [
    "tumor_group", "claim_id", "hvid", "date_service", "diagnosis_code", "diagnosis_priority", "procedure_code",
    "ndc_code", "dispensed_quantity", "days_supply", "source",
]


def live_claim_rows(rx: DataFrame, mx: DataFrame, batch: str | None = None) -> DataFrame:
    """Live claims of both feeds with a patient, in the cohort-claims columns
    (less the tumor); diagnosis codes lose their dots."""
    live_rx, live_mx = live_feeds(rx, mx, batch)
    return combine_feeds(live_rx, live_mx).filter(F.col("hvid").isNotNull()).select(
        "claim_id", "hvid", "date_service", undotted_diagnosis().alias("diagnosis_code"), "diagnosis_priority",
        "procedure_code", "ndc_code", "dispensed_quantity", "days_supply", "source",
    )


def extract_claims(rx: DataFrame, mx: DataFrame, cohort: DataFrame, batch: str | None = None) -> DataFrame:
    """Every live claim of every cohort patient, once per tumor the patient is
    in; diagnosis codes lose their dots.

    The join on ``hvid`` hash-partitions the claims by patient. Everything
    downstream (index diagnosis, episodes, regimens, lines) groups by keys that
    contain ``hvid``, so that single exchange is reused to the end of the
    regimen stage.
    """
    claims = live_claim_rows(rx, mx, batch)
    return claims.join(cohort.select("tumor_group", "hvid"), "hvid").select(*EXTRACT_COLUMNS)


# Independent statements in DuckDB SQL over the raw tables, used by the tests.
# Default scope: breast, lung and colon.
_SCOPE_SQL = "('breast', 'lung', 'colon')"

_CATALOG_BRANDS_SQL = f"""
    SELECT DISTINCT lower(trim(tumor_group)) AS tumor_group, lower(trim(analog_brand_name)) AS brand
    FROM analog_catalog WHERE lower(trim(tumor_group)) IN {_SCOPE_SQL}
"""

DRUG_CODE_SET_SQL = f"""
WITH nd AS (
    SELECT DISTINCT {ndc_sql('ndc_code')} AS code FROM ndc_dictionary
    WHERE pt_batch_id = (SELECT max(pt_batch_id) FROM ndc_dictionary)
), pc AS (
    SELECT DISTINCT {ndc_sql('code')} AS code, lower(trim(product_name)) AS brand
    FROM product_codes WHERE upper(trim(code_system)) = 'NDC'
), cb AS ({_CATALOG_BRANDS_SQL})
SELECT DISTINCT cb.tumor_group, pc.code AS ndc_code FROM pc JOIN nd USING (code) JOIN cb USING (brand)
"""

PROCEDURE_CODE_SET_SQL = f"""
WITH hd AS (
    SELECT DISTINCT {icd_sql('hcpcs_code')} AS code FROM hcpcs_dictionary
    WHERE pt_batch_id = (SELECT max(pt_batch_id) FROM hcpcs_dictionary)
), pc AS (
    SELECT DISTINCT {icd_sql('code')} AS code, lower(trim(product_name)) AS brand
    FROM product_codes WHERE upper(trim(code_system)) = 'HCPCS'
), cb AS ({_CATALOG_BRANDS_SQL})
SELECT DISTINCT cb.tumor_group, pc.code AS hcpcs_code FROM pc JOIN hd USING (code) JOIN cb USING (brand)
"""

DIAGNOSIS_CODE_SET_SQL = f"""
SELECT DISTINCT lower(trim(tumor_group)) AS tumor_group, {icd_sql('icd_code')} AS code
FROM icd_tumor_codes
WHERE lower(trim(tumor_group)) IN {_SCOPE_SQL}
  AND {icd_sql('icd_code')} IN (SELECT {icd_sql('code')} FROM icd_dictionary)
"""

_LIVE_SQL = """
    SELECT * FROM {feed}
    WHERE pt_batch_id = (SELECT max(pt_batch_id) FROM rx_claims) AND logical_delete_reason IS NULL
"""

SELECTED_COHORT_SQL = f"""
WITH lrx AS ({_LIVE_SQL.format(feed='rx_claims')}), lmx AS ({_LIVE_SQL.format(feed='mx_claims')}),
dcs AS ({DRUG_CODE_SET_SQL}), xcs AS ({DIAGNOSIS_CODE_SET_SQL}), pcs AS ({PROCEDURE_CODE_SET_SQL})
SELECT DISTINCT dcs.tumor_group, lrx.hvid, 'RX' AS source
FROM lrx JOIN dcs ON {ndc_sql('lrx.ndc_code')} = dcs.ndc_code WHERE lrx.hvid IS NOT NULL
UNION
SELECT DISTINCT xcs.tumor_group, lmx.hvid, 'MX' FROM lmx JOIN xcs ON {icd_sql('lmx.diagnosis_code')} = xcs.code
WHERE lmx.hvid IS NOT NULL
UNION
SELECT DISTINCT pcs.tumor_group, lmx.hvid, 'PX' FROM lmx JOIN pcs ON {icd_sql('lmx.procedure_code')} = pcs.hcpcs_code
WHERE lmx.hvid IS NOT NULL
"""

CURRENT_COHORT_SQL = f"SELECT DISTINCT tumor_group, hvid FROM ({SELECTED_COHORT_SQL})"

COHORT_CLAIMS_SQL = f"""
WITH cc AS ({CURRENT_COHORT_SQL}),
lrx AS ({_LIVE_SQL.format(feed='rx_claims')}), lmx AS ({_LIVE_SQL.format(feed='mx_claims')}),
claims AS (
    SELECT 'RX' AS source, claim_id, hvid, date_service, diagnosis_code, CAST(NULL AS INTEGER) AS diagnosis_priority,
           procedure_code, ndc_code, dispensed_quantity, days_supply FROM lrx
    UNION ALL
    SELECT 'MX', claim_id, hvid, date_service, diagnosis_code, diagnosis_priority, procedure_code, ndc_code,
           CAST(NULL AS DOUBLE), CAST(NULL AS INTEGER) FROM lmx
)
SELECT cc.tumor_group, c.claim_id, c.hvid, c.date_service, replace(c.diagnosis_code, '.', '') AS diagnosis_code,
       c.diagnosis_priority, c.procedure_code, c.ndc_code, c.dispensed_quantity, c.days_supply, c.source
FROM claims c JOIN cc ON c.hvid = cc.hvid
"""

COHORT_RUN_SQL = f"SELECT tumor_group, hvid, source, 1 AS version FROM ({SELECTED_COHORT_SQL})"

VERSIONED_COHORT_SQL = f"""
SELECT tumor_group, hvid, source, v AS version
FROM ({SELECTED_COHORT_SQL}) JOIN (VALUES (1), (2)) t(v) ON TRUE
"""
