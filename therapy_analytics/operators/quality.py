"""Data-quality checks that guard the run.

Lookups must be unique on their keys, or joins would multiply sales; the
checks list offending keys and the jobs stop when any exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapy_analytics.functions.codes import normalize_name


class DuplicateKeyError(ValueError):
    """A lookup repeats a key it must hold once."""


def duplicate_keys(df: DataFrame, keys: list[str], check_name: str) -> DataFrame:
    """``(check_name, key, n)`` for each key value occurring more than once;
    the key is its values joined by ``|`` with NULL shown as empty."""
    key = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > 1)
        .select(F.lit(check_name).alias("check_name"), key.alias("key"), F.col("count").alias("n"))
    )


def require_unique(df: DataFrame, keys: list[str], check_name: str) -> None:
    """Raise :class:`DuplicateKeyError` when ``keys`` repeat in ``df``."""
    bad = duplicate_keys(df, keys, check_name).limit(5).collect()
    if bad:
        listed = ", ".join(f"{r['key']} ({r['n']})" for r in bad)
        raise DuplicateKeyError(f"{check_name}: repeated keys {listed}")


def require_none(report: DataFrame, what: str) -> None:
    """Raise when a check listing holds any row."""
    bad = report.limit(5).collect()
    if bad:
        raise DuplicateKeyError(f"{what}: " + "; ".join(str(r.asDict()) for r in bad))


def lookup_duplicates(
    icd_newest: DataFrame, supply: DataFrame, sales: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Every uniqueness check the run depends on, as one listing.

    Route and MoA lookups ignore NULL values, as the joins they guard do, so
    a catalog row without a route is not a second route."""
    n = normalize_name
    checks = [
        duplicate_keys(icd_newest.select(n("code").alias("code")), ["code"], "icd_dictionary"),
        duplicate_keys(supply.select(n("product").alias("product")), ["product"], "supply_defaults"),
        duplicate_keys(
            sales.select(n("product").alias("product"), n("calendar_quarter").alias("calendar_quarter")),
            ["product", "calendar_quarter"],
            "sales",
        ),
        duplicate_keys(
            catalog.select(n("analog_brand_name").alias("brand"), F.trim("route_of_administration").alias("route"))
            .filter(F.col("route").isNotNull())
            .distinct(),
            ["brand"],
            "route",
        ),
        duplicate_keys(
            catalog.select(
                n("tumor_group").alias("tumor_group"),
                n("analog_molecule_name").alias("analog_molecule_name"),
                n("indication").alias("indication"),
                n("patient_segment").alias("patient_segment"),
                n("line_of_therapy_approved").alias("line_of_therapy_approved"),
                F.trim("class_of_moa").alias("class_of_moa"),
            )
            .filter(F.col("class_of_moa").isNotNull())
            .distinct(),
            ["tumor_group", "analog_molecule_name", "indication", "patient_segment", "line_of_therapy_approved"],
            "moa",
        ),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def unmapped_keys(with_moa: DataFrame) -> DataFrame:
    """Distinct allocation keys that found no MoA class, ignoring rows whose
    biomarker is NULL or ``multi``."""
    return (
        with_moa.filter(
            F.col("class_of_moa").isNull()
            & F.col("biomarker").isNotNull()
            & (F.lower(F.col("biomarker")) != "multi")
        )
        .select("tumor_group", "analog_molecule_name", "biomarker", "patient_segment", "line_tag")
        .distinct()
    )


EXACT_MONEY = "decimal(38,6)"


def reconcile_totals(before: DataFrame, after: DataFrame, measure: str = "sales") -> DataFrame:
    """Total ``measure`` before and after a step, in one aggregate pass.

    Amounts are summed as exact decimals (to a millionth), so the totals do
    not depend on how rows are partitioned or ordered."""
    m = F.col(measure).cast(EXACT_MONEY)
    tagged = before.select(F.lit(0).alias("side"), m.alias("m")).unionByName(
        after.select(F.lit(1).alias("side"), m.alias("m"))
    )
    totals = tagged.agg(
        F.sum(F.when(F.col("side") == 0, F.col("m"))).alias("before"),
        F.sum(F.when(F.col("side") == 1, F.col("m"))).alias("after"),
    )
    return totals.select(
        F.col("before").cast("double").alias("before"),
        F.col("after").cast("double").alias("after"),
        (F.col("after") - F.col("before")).cast("double").alias("difference"),
    )


# Independent statement in DuckDB SQL over the raw tables, used by the tests.
DUPLICATE_KEYS_SQL = """
WITH icd AS (
    SELECT lower(trim(code)) AS k FROM icd_dictionary WHERE pt_batch_id = (SELECT max(pt_batch_id) FROM icd_dictionary)
), supply AS (
    SELECT DISTINCT lower(trim(level3)) AS k FROM ndc_dictionary
    WHERE pt_batch_id = (SELECT max(pt_batch_id) FROM ndc_dictionary) AND nullif(trim(level3), '') IS NOT NULL
    UNION
    SELECT DISTINCT lower(trim(level4)) FROM ndc_dictionary
    WHERE pt_batch_id = (SELECT max(pt_batch_id) FROM ndc_dictionary) AND nullif(trim(level4), '') IS NOT NULL
), route AS (
    SELECT DISTINCT lower(trim(analog_brand_name)) AS k, trim(route_of_administration) AS v FROM analog_catalog
    WHERE route_of_administration IS NOT NULL
), moa AS (
    SELECT DISTINCT coalesce(lower(trim(tumor_group)), '') || '|' || coalesce(lower(trim(analog_molecule_name)), '')
           || '|' || coalesce(lower(trim(indication)), '') || '|' || coalesce(lower(trim(patient_segment)), '')
           || '|' || coalesce(lower(trim(line_of_therapy_approved)), '') AS k,
           trim(class_of_moa) AS v
    FROM analog_catalog WHERE class_of_moa IS NOT NULL
)
SELECT 'icd_dictionary' AS check_name, coalesce(k, '') AS key, count(*) AS n FROM icd GROUP BY k HAVING count(*) > 1
UNION ALL SELECT 'supply_defaults', k, count(*) FROM supply GROUP BY k HAVING count(*) > 1
UNION ALL SELECT 'route', coalesce(k, ''), count(*) FROM route GROUP BY k HAVING count(*) > 1
UNION ALL SELECT 'moa', k, count(*) FROM moa GROUP BY k HAVING count(*) > 1
"""
