"""Explicit schemas of the input tables.

Reading with a declared schema keeps types stable across deliveries and lets
Spark skip schema inference on large claim folders.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, D, I, F64 = StringType(), DateType(), IntegerType(), DoubleType()

RX_CLAIMS = _s(
    ("claim_id", S), ("hvid", S), ("date_service", D), ("diagnosis_code", S), ("procedure_code", S),
    ("ndc_code", S), ("dispensed_quantity", F64), ("days_supply", I), ("logical_delete_reason", S),
    ("part_mth_alt", S), ("pt_batch_id", S),
)

MX_CLAIMS = _s(
    ("claim_id", S), ("hvid", S), ("date_service", D), ("diagnosis_code", S), ("diagnosis_priority", I),
    ("procedure_code", S), ("ndc_code", S), ("logical_delete_reason", S), ("part_mth_alt", S),
    ("pt_batch_id", S),
)

NDC_DICTIONARY = _s(("ndc_code", S), ("level3", S), ("level4", S), ("pt_batch_id", S))
ICD_DICTIONARY = _s(("code", S), ("short_description", S), ("long_description", S), ("pt_batch_id", S))
HCPCS_DICTIONARY = _s(("hcpcs_code", S), ("short_description", S), ("long_description", S), ("pt_batch_id", S))

PRODUCT_CODES = _s(
    ("code_system", S), ("code", S), ("product_name", S), ("molecule_name", S), ("chemo_non_chemo", S),
    ("aromatase_inhibitor", S),
)

ICD_TUMOR_CODES = _s(("icd_code", S), ("tumor_group", S))

ANALOG_CATALOG = _s(
    ("analog_brand_name", S), ("analog_molecule_name", S), ("drug1", S), ("drug2", S), ("drug3", S),
    ("drug4", S), ("drug5", S), ("tumor_group", S), ("indication", S), ("patient_segment", S),
    ("line_of_therapy_approved", S), ("mono_doublet_triplet", S), ("efficacy_vs_previous_entrant", S),
    ("approval_date", D), ("tumor_type", S), ("company", S), ("class_of_moa", S),
    ("route_of_administration", S), ("biomarker_test_required", S), ("order_of_entry", I),
    ("patient_segment_epi_prevalence", F64),
)

INCIDENCE = _s(
    ("tumor_group", S), ("indication", S), ("line_of_therapy_approved", S), ("patient_segment", S),
    ("incidence", F64),
)

UPTAKE_CURVES = _s(("curve_id", I), ("points", ArrayType(F64)))

BIOMARKER_SPLITS = _s(
    ("tumor_group", S), ("regimen", S), ("line_of_therapy_approved", S), ("biomarker", S),
    ("patient_segment", S), ("split", F64), ("patient_segment_epi_prevalence", F64),
)

LONG_SALES = _s(("Country", S), ("Product", S), ("Calendar_Quarter", S), ("USD_MNF", S), ("Units", F64))

#: Text columns of the wide sales extracts; all others hold the amounts of a month or quarter.
EXTRACT_TEXT = ("country", "product")

TUMOR_SCOPE = _s(("tumor_group", S), ("min_regimen_days", I), ("new_line_days", I))


SCHEMAS: dict[str, StructType] = {
    "rx_claims": RX_CLAIMS,
    "mx_claims": MX_CLAIMS,
    "ndc_dictionary": NDC_DICTIONARY,
    "icd_dictionary": ICD_DICTIONARY,
    "hcpcs_dictionary": HCPCS_DICTIONARY,
    "product_codes": PRODUCT_CODES,
    "icd_tumor_codes": ICD_TUMOR_CODES,
    "analog_catalog": ANALOG_CATALOG,
    "incidence": INCIDENCE,
    "uptake_curves": UPTAKE_CURVES,
    "biomarker_splits": BIOMARKER_SPLITS,
    "tumor_scope": TUMOR_SCOPE,
    "long_sales": LONG_SALES,
}


def wide_extract(columns: list[str]) -> StructType:
    """Schema of a wide sales extract with these columns."""
    return _s(*((name, S if name.lower() in EXTRACT_TEXT else F64) for name in columns))
