"""Claim feeds: newest delivery, live rows and one combined schema.

Each delivery is identified by ``pt_batch_id`` (``yyyymmdd`` text). Only the
newest pharmacy delivery is used, and the same id selects the medical rows.
The id is resolved once as a literal so the filter reaches the Parquet scan
and, on partitioned storage, prunes whole deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLAIM_COLUMNS = [
    "source", "claim_id", "hvid", "date_service", "diagnosis_code", "diagnosis_priority", "procedure_code",
    "ndc_code", "dispensed_quantity", "days_supply", "logical_delete_reason", "pt_batch_id",
]


def newest_batch(df: DataFrame, batch_col: str = "pt_batch_id") -> str | None:
    """Greatest delivery id, compared as text."""
    return df.agg(F.max(batch_col)).first()[0]


def combine_feeds(rx: DataFrame, mx: DataFrame) -> DataFrame:
    """Both feeds in one schema, tagged ``RX`` or ``MX``.

    Pharmacy rows have no diagnosis priority; medical rows no quantity or
    supply.
    """
    rx_rows = rx.select(
        F.lit("RX").alias("source"), "claim_id", "hvid", "date_service", "diagnosis_code",
        F.lit(None).cast("int").alias("diagnosis_priority"), "procedure_code", "ndc_code",
        "dispensed_quantity", "days_supply", "logical_delete_reason", "pt_batch_id",
    )
    mx_rows = mx.select(
        F.lit("MX").alias("source"), "claim_id", "hvid", "date_service", "diagnosis_code",
        "diagnosis_priority", "procedure_code", "ndc_code",
        F.lit(None).cast("double").alias("dispensed_quantity"), F.lit(None).cast("int").alias("days_supply"),
        "logical_delete_reason", "pt_batch_id",
    )
    return rx_rows.unionByName(mx_rows)


def latest_batch(rx: DataFrame, mx: DataFrame, batch: str | None = None) -> DataFrame:
    """Rows of both feeds from the newest pharmacy delivery, soft deletes kept."""
    b = newest_batch(rx) if batch is None else batch
    return combine_feeds(rx.filter(F.col("pt_batch_id") == b), mx.filter(F.col("pt_batch_id") == b))


def claim_changes(rx: DataFrame, mx: DataFrame) -> DataFrame:
    """Claims that the newest pharmacy delivery changes against the one before:
    ``(source, claim_id, change)``.

    In a delivery a claim is live if one of its rows is not soft-deleted.
    Claims become live as ``added`` (new) or ``restored`` (deleted before), and
    stop being live as ``withdrawn`` (deleted) or ``dropped`` (no longer sent).
    Without an earlier delivery all live claims are added. Only flags are
    shuffled, combined per claim before the exchange.
    """
    new = newest_batch(rx)
    old = newest_batch(rx.filter(F.col("pt_batch_id") < new))
    batch, live = F.col("pt_batch_id"), F.col("logical_delete_reason").isNull()
    is_new, is_old = batch == new, F.coalesce(batch == old, F.lit(False))
    rows = combine_feeds(rx, mx).filter(is_new | is_old)
    claims = rows.groupBy("source", "claim_id").agg(
        F.bool_or(is_new).alias("in_new"), F.bool_or(is_new & live).alias("live_new"),
        F.bool_or(is_old).alias("in_old"), F.bool_or(is_old & live).alias("live_old"),
    )
    change = F.when(F.col("live_new"), F.when(F.col("in_old"), "restored").otherwise("added")).otherwise(
        F.when(F.col("in_new"), "withdrawn").otherwise("dropped")
    )
    return claims.filter(F.col("live_new") != F.col("live_old")).select("source", "claim_id", change.alias("change"))


def live_claims(rx: DataFrame, mx: DataFrame, batch: str | None = None) -> DataFrame:
    """Newest-delivery rows that are not soft-deleted."""
    return latest_batch(rx, mx, batch).filter(F.col("logical_delete_reason").isNull())


def live_feeds(rx: DataFrame, mx: DataFrame, batch: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The two feeds separately, each limited to live newest-delivery rows."""
    b = newest_batch(rx) if batch is None else batch
    keep = (F.col("pt_batch_id") == b) & F.col("logical_delete_reason").isNull()
    return rx.filter(keep), mx.filter(keep)


def undotted_diagnosis(c: str = "diagnosis_code"):
    """Diagnosis code with its dots removed and nothing else changed."""
    return F.replace(F.col(c), F.lit("."), F.lit(""))


__all__ = [
    "CLAIM_COLUMNS", "newest_batch", "combine_feeds", "latest_batch", "live_claims", "live_feeds",
    "undotted_diagnosis",
]


# Independent statement in DuckDB SQL over the raw tables, used by the tests.
LATEST_BATCH_SQL = """
WITH b AS (SELECT max(pt_batch_id) AS b FROM rx_claims)
SELECT 'RX' AS source, claim_id, hvid, date_service, diagnosis_code, CAST(NULL AS INTEGER) AS diagnosis_priority,
       procedure_code, ndc_code, dispensed_quantity, days_supply, logical_delete_reason, pt_batch_id
FROM rx_claims WHERE pt_batch_id = (SELECT b FROM b)
UNION ALL
SELECT 'MX', claim_id, hvid, date_service, diagnosis_code, diagnosis_priority, procedure_code, ndc_code,
       CAST(NULL AS DOUBLE), CAST(NULL AS INTEGER), logical_delete_reason, pt_batch_id
FROM mx_claims WHERE pt_batch_id = (SELECT b FROM b)
"""

CLAIM_CHANGES_SQL = """
WITH n AS (SELECT max(pt_batch_id) AS id FROM rx_claims),
p AS (SELECT max(pt_batch_id) AS id FROM rx_claims WHERE pt_batch_id < (SELECT id FROM n)),
feeds AS (
    SELECT 'RX' AS source, claim_id, pt_batch_id, logical_delete_reason FROM rx_claims
    UNION ALL SELECT 'MX', claim_id, pt_batch_id, logical_delete_reason FROM mx_claims
),
states AS (
    SELECT source, claim_id, pt_batch_id AS id, count(*) > count(logical_delete_reason) AS live
    FROM feeds GROUP BY ALL
),
pairs AS (
    SELECT source, claim_id, a.live AS before, b.live AS after
    FROM (SELECT * FROM states WHERE id = (SELECT id FROM p)) a
    FULL JOIN (SELECT * FROM states WHERE id = (SELECT id FROM n)) b USING (source, claim_id)
)
SELECT source, claim_id, 'added' AS change FROM pairs WHERE before IS NULL AND after
UNION ALL SELECT source, claim_id, 'restored' FROM pairs WHERE NOT before AND after
UNION ALL SELECT source, claim_id, 'withdrawn' FROM pairs WHERE before AND NOT after
UNION ALL SELECT source, claim_id, 'dropped' FROM pairs WHERE before AND after IS NULL
"""
