"""Column expressions shared by the operators; all run inside the JVM."""

from therapy_analytics.functions.codes import (
    normalize_ndc,
    normalize_icd,
    normalize_hcpcs,
    normalize_name,
    blank_to_null,
)
from therapy_analytics.functions.calendar import quarter_label, alt_quarter_label, year_month
from therapy_analytics.functions.arrays import drug_set, join_drugs

__all__ = [
    "normalize_ndc",
    "normalize_icd",
    "normalize_hcpcs",
    "normalize_name",
    "blank_to_null",
    "quarter_label",
    "alt_quarter_label",
    "year_month",
    "drug_set",
    "join_drugs",
]
