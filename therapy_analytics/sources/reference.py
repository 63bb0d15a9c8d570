"""Reference tables: brand catalog, vendor dictionaries and curated code lists.

All of them are small and fixed in size relative to the claims, which is why
the operators may broadcast them after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from therapy_analytics.config import DEFAULT_DAYS_SUPPLY, DEFAULT_GRACE_DAYS
from therapy_analytics.functions.codes import (
    blank_to_null,
    icd_sql,
    ndc_sql,
    normalize_hcpcs,
    normalize_icd,
    normalize_name,
    normalize_ndc,
)

CATALOG_COLUMNS = [
    "analog_brand_name", "analog_molecule_name", "drug1", "drug2", "drug3", "drug4", "drug5", "tumor_group",
    "indication", "patient_segment", "line_of_therapy_approved", "mono_doublet_triplet",
    "efficacy_vs_previous_entrant", "approval_date", "tumor_type", "company", "class_of_moa",
    "route_of_administration", "biomarker_test_required", "order_of_entry", "patient_segment_epi_prevalence",
]
_TYPED = ("approval_date", "order_of_entry", "patient_segment_epi_prevalence")
_LOWER_CASED = {"analog_brand_name", "analog_molecule_name", "drug1", "drug2", "drug3", "drug4", "drug5", "tumor_group"}


def load_reference_table(catalog: DataFrame) -> DataFrame:
    """Typed, trimmed, de-duplicated brand catalog.

    Every text column is trimmed and empty text becomes NULL; names and drugs
    and the tumor are also lower-cased. Conflicting rows for one brand and
    market are both kept.
    """
    types = dict(catalog.dtypes)
    cols = []
    for c in CATALOG_COLUMNS:
        if types[c] == "string":
            v = blank_to_null(c)
            cols.append((F.lower(v) if c in _LOWER_CASED else v).alias(c))
        else:
            cols.append(F.col(c))
    return catalog.select(*cols).distinct()


#: Columns of the curated lists as delivered, all text.
LIST_COLUMNS = {
    "product_codes": ["code_system", "code", "product_name", "molecule_name", "chemo_non_chemo", "aromatase_inhibitor"],
    "icd_tumor_codes": ["icd_code", "tumor_group"],
}
#: Quoted CSV in which a doubled quote stands for one and all other text is kept as it is.
CSV_FORMAT = {
    "header": True, "multiLine": True, "quote": '"', "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def read_list(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A curated list from CSV with a header. No types are guessed, so codes
    keep their leading zeros; empty text becomes NULL."""
    schema = ", ".join(f"{c} string" for c in LIST_COLUMNS[name])
    return spark.read.schema(schema).options(**CSV_FORMAT, nullValue="", enforceSchema=False).csv(path)


def code_lists(product_codes: DataFrame, icd_tumor_codes: DataFrame) -> dict[str, DataFrame]:
    """The NDC, HCPCS and ICD lists in one set of columns, one row per row of
    the delivered lists."""
    system = F.upper(F.trim("code_system"))
    details = ["molecule_name", "chemo_non_chemo", "aromatase_inhibitor"]
    products = {
        name: product_codes.filter(system == name).select("code", F.col("product_name").alias("name"), *details)
        for name in ("NDC", "HCPCS")
    }
    icd = icd_tumor_codes.select(
        F.col("icd_code").alias("code"), F.col("tumor_group").alias("name"), *[F.lit(None).cast("string").alias(c) for c in details]
    )
    return products | {"ICD": icd}


def newest_rows(df: DataFrame, batch_col: str = "pt_batch_id") -> DataFrame:
    """Rows of a small dictionary's own newest delivery.

    The newest id is joined as a one-row aggregate, so nothing is computed
    until the result is used."""
    newest = df.agg(F.max(batch_col).alias(batch_col))
    return df.join(newest, batch_col, "left_semi")


def supply_defaults(
    ndc_dictionary: DataFrame, days_supply: int = DEFAULT_DAYS_SUPPLY, grace_period: int = DEFAULT_GRACE_DAYS
) -> DataFrame:
    """Default supply and grace for every generic or brand name of the newest
    drug dictionary, one row per lower-cased name."""
    names = newest_rows(ndc_dictionary).select(
        F.explode(F.array(normalize_name("level3"), normalize_name("level4"))).alias("product")
    )
    return (
        names.filter(F.col("product").isNotNull() & (F.col("product") != ""))
        .distinct()
        .select("product", F.lit(days_supply).alias("days_supply"), F.lit(grace_period).alias("grace_period"))
    )


def normalize_product_code(system: str = "code_system", code: str = "code"):
    """A curated code in canonical form for its own code system."""
    sys = F.upper(F.trim(F.col(system)))
    return F.when(sys == "NDC", normalize_ndc(code)).otherwise(normalize_hcpcs(code))


def normalize_codes(product_codes: DataFrame, icd_tumor_codes: DataFrame) -> DataFrame:
    """Both curated code lists as distinct ``(code_system, code, name)`` rows."""
    products = product_codes.select(
        F.upper(F.trim("code_system")).alias("code_system"),
        normalize_product_code().alias("code"),
        normalize_name("product_name").alias("name"),
    )
    icd = icd_tumor_codes.select(
        F.lit("ICD").alias("code_system"),
        normalize_icd("icd_code").alias("code"),
        normalize_name("tumor_group").alias("name"),
    )
    return products.unionByName(icd).filter(F.col("name").isNotNull() & (F.col("name") != "")).distinct()


def catalog_brands(catalog: DataFrame) -> DataFrame:
    """Distinct ``(tumor_group, brand)`` pairs of the catalog, lower-cased."""
    return catalog.select(
        normalize_name("tumor_group").alias("tumor_group"),
        normalize_name("analog_brand_name").alias("brand"),
    ).distinct()


# Independent statements in DuckDB SQL over the raw tables, used by the tests.
NORMALIZED_CODES_SQL = f"""
SELECT DISTINCT code_system, code, name FROM (
    SELECT upper(trim(code_system)) AS code_system,
           CASE WHEN upper(trim(code_system)) = 'NDC' THEN {ndc_sql('code')} ELSE {icd_sql('code')} END AS code,
           lower(trim(product_name)) AS name
    FROM product_codes
    UNION ALL
    SELECT 'ICD', {icd_sql('icd_code')}, lower(trim(tumor_group)) FROM icd_tumor_codes
) WHERE name IS NOT NULL AND name <> ''
"""

SUPPLY_DEFAULTS_SQL = """
WITH n AS (SELECT * FROM ndc_dictionary WHERE pt_batch_id = (SELECT max(pt_batch_id) FROM ndc_dictionary)),
names AS (SELECT lower(trim(level3)) AS product FROM n UNION SELECT lower(trim(level4)) FROM n)
SELECT product, 30 AS days_supply, 30 AS grace_period FROM names WHERE product IS NOT NULL AND product <> ''
"""

_TEXT = "nullif(trim({c}), '')"
_LOWER_TEXT = "lower(nullif(trim({c}), ''))"

REFERENCE_CATALOG_SQL = "SELECT DISTINCT " + ", ".join(
    (_LOWER_TEXT if c in _LOWER_CASED else _TEXT).format(c=c) + f" AS {c}" if c not in _TYPED else c
    for c in CATALOG_COLUMNS
) + " FROM analog_catalog"
