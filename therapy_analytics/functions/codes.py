"""Canonical forms of drug, diagnosis and procedure codes and of names.

Claims and curated lists spell the same code differently (unpadded or
hyphenated NDCs, dotted or lower-case ICD codes), so both sides of every code
join go through the same expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NDC_LENGTH = 11


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_ndc(c: Column | str) -> Column:
    """Drop hyphens and surrounding spaces, then left-pad with zeros to 11.

    ``lpad`` truncates longer input, so codes already 11 or more characters
    long are kept whole.
    """
    s = F.trim(F.regexp_replace(_col(c), "-", ""))
    return F.when(F.length(s) >= NDC_LENGTH, s).otherwise(F.lpad(s, NDC_LENGTH, "0"))


def normalize_icd(c: Column | str) -> Column:
    """Trim, upper-case and remove dots: ``c50.911 `` becomes ``C50911``."""
    return F.replace(F.upper(F.trim(_col(c))), F.lit("."), F.lit(""))


normalize_hcpcs = normalize_icd


def normalize_name(c: Column | str) -> Column:
    """Trim and lower-case a tumor, brand or product name."""
    return F.lower(F.trim(_col(c)))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, with empty strings turned into NULL."""
    s = F.trim(_col(c))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def ndc_sql(expr: str) -> str:
    """The NDC canonical form as portable SQL text, for independent checks."""
    s = f"trim(replace({expr}, '-', ''))"
    return f"(CASE WHEN length({s}) >= {NDC_LENGTH} THEN {s} ELSE lpad({s}, {NDC_LENGTH}, '0') END)"


def icd_sql(expr: str) -> str:
    """The ICD / HCPCS canonical form as portable SQL text."""
    return f"replace(upper(trim({expr})), '.', '')"


def name_sql(expr: str) -> str:
    return f"lower(trim({expr}))"
