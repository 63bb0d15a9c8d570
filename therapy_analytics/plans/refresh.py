"""Bringing the regimen mart to a new delivery without redoing every patient.

A patient's part of the mart depends on their own claims alone. So the patients
whose live claims differ between two deliveries are found first. Their old part is
taken off the mart and their new part added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from therapy_analytics.config import DEFAULT_SCOPE, Scope
from therapy_analytics.operators.cohort import live_claim_rows
from therapy_analytics.operators.regimens import MART_KEYS
from therapy_analytics.plans import storage
from therapy_analytics.plans.chain import Chain
from therapy_analytics.plans.jobs import Warehouse
from therapy_analytics.sources.tables import Inputs

KEYS = [*MART_KEYS, "yr_mnth", "drugs"]


def changed_patients(old: DataFrame, new: DataFrame, parts: int | None = None) -> DataFrame:
    """Patients with a live claim that only one delivery has; repeats count once.

    Claims rarely repeat within a task, so with ``parts`` they are dealt into that
    many before any are combined, and no task holds all the claims that it reads."""
    rows = None
    for side, claims in enumerate((old, new), 1):
        hashed = claims.select("hvid", F.xxhash64(*claims.columns).alias("claim"), F.lit(side).alias("side"))
        rows = hashed if rows is None else rows.unionByName(hashed)
    if parts:
        rows = rows.repartition(parts, "hvid", "claim")
    return rows.groupBy("hvid", "claim").agg(F.bit_or("side").alias("sides")).filter("sides <> 3").select("hvid").distinct()


def _mart(spark: SparkSession, data_dir: str, scope: Scope, batch: str, live: DataFrame | None = None) -> DataFrame:
    chain = Chain(spark, data_dir, scope, stage_dir=storage.new_run_dir(spark, "refresh_stages"))
    chain.batch = batch
    if live is not None:
        chain.live = live
    return chain.mart.select(*KEYS, "regimen_days")


def regimen_mart_refresh(
    spark: SparkSession, data_dir: str, wh: Warehouse, scope: Scope = DEFAULT_SCOPE, since: str | None = None, batch: str | None = None
) -> DataFrame:
    """Replace the regimen mart of delivery ``since`` by that of ``batch``, and
    return the rows that changed with their days before and after.

    By default these are the newest two deliveries. The mart carries its delivery,
    so a run after a stop starts from what is really there: an older mart of
    another delivery, or none, is built anew first. Without an earlier delivery,
    every row is new.
    """
    rx, mx = Inputs(spark, data_dir).rx_claims, Inputs(spark, data_dir).mx_claims
    new = batch or rx.agg(F.max("pt_batch_id")).first()[0]
    old = since or rx.filter(F.col("pt_batch_id") < new).agg(F.max("pt_batch_id")).first()[0]
    if old is None:
        after = _mart(spark, data_dir, scope, new)
        days = after.select(*KEYS, F.lit(0).cast("bigint").alias("days_before"), F.col("regimen_days").alias("days_after"))
    else:
        held = wh.read("regimen_mart") if wh.has("regimen_mart") else None
        if held is None or "delivery" not in held.columns or held.filter(~F.col("delivery").eqNullSafe(old)).take(1):
            held = wh.replace("regimen_mart", _mart(spark, data_dir, scope, old).withColumn("delivery", F.lit(old)))
        sides = [live_claim_rows(rx, mx, b) for b in (old, new)]
        changed = storage.write_stage(changed_patients(*sides, 2 * Chain(spark, data_dir, scope).parts), storage.new_run_dir(spark, "changed_patients"))
        before, after = (_mart(spark, data_dir, scope, b, side.join(changed, "hvid", "left_semi")) for b, side in zip((old, new), sides, strict=True))
        both = held.select(*KEYS, F.col("regimen_days").alias("days"), F.lit(0).alias("change"))
        for part, sign in ((before, -1), (after, 1)):
            both = both.unionByName(part.select(*KEYS, F.lit(0).alias("days"), (sign * F.col("regimen_days")).alias("change")))
        days = both.groupBy(*KEYS).agg(
            F.sum("days").cast("bigint").alias("days_before"), F.sum(F.col("days") + F.col("change")).cast("bigint").alias("days_after")
        )
    # The list of changes is kept before the mart moves on.
    days = storage.write_stage(days, storage.new_run_dir(spark, "refreshed_mart"))
    changes = days.groupBy(*MART_KEYS).agg(F.sum("days_before").alias("days_before"), F.sum("days_after").alias("days_after"))
    changes = wh.replace("regimen_mart_changes", changes.filter("days_before <> days_after"))
    fresh = days.filter("days_after > 0").select(*KEYS, F.col("days_after").alias("regimen_days"), F.lit(new).alias("delivery"))
    wh.replace("regimen_mart", fresh)
    return changes
