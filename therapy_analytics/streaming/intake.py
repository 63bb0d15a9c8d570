"""Claims intake as a Structured Streaming job.

Both feeds are read as file streams: each new Parquet file is a delivery (or
part of one). Every micro-batch is validated: rows without a patient or a
service date go to a quarantine table, the others to the intake table, and
the delivery ids seen are recorded. Each micro-batch writes its own
``epoch=N`` folder with overwrite, and the stream's checkpoint records which
files each epoch read. Each output of an epoch is written to a hidden
staging folder and renamed to ``epoch=N`` once committed; a replayed epoch
skips the outputs already in place. A restart therefore neither loses nor
repeats rows, and nothing is overwritten.

The live claims are read from the intake table: rows of the greatest
pharmacy delivery seen, not soft-deleted, exact repeats collapsed. Rows of a
delivery older than one already seen are not taken in at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from therapy_analytics.plans import storage
from therapy_analytics.sources.claims import combine_feeds
from therapy_analytics.sources.schemas import MX_CLAIMS, RX_CLAIMS

INTAKE_COLUMNS = [
    "source", "claim_id", "hvid", "date_service", "diagnosis_code", "diagnosis_priority", "procedure_code",
    "ndc_code", "dispensed_quantity", "days_supply", "pt_batch_id",
]


class ClaimsIntake:
    """Tables of one intake under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str) -> DataFrame | None:
        """Committed epochs only; what a stop left behind is not read."""
        epochs = [c for c in storage.list_children(self.spark, self.path(name)) if c.startswith("epoch=")]
        paths = [f"{self.path(name)}/{c}" for c in epochs if storage.is_committed(self.spark, f"{self.path(name)}/{c}")]
        return self.spark.read.option("basePath", self.path(name)).parquet(*paths) if paths else None

    def newest_seen(self) -> str | None:
        seen = self._read("deliveries")
        if seen is None:
            return None
        return seen.filter(F.col("source") == "RX").agg(F.max("pt_batch_id")).first()[0]

    def _publish_once(self, df: DataFrame, table: str, epoch_id: int) -> None:
        target = self.path(f"{table}/epoch={epoch_id}")
        if storage.is_committed(self.spark, target):
            return
        staging = self.path(f"{table}/_staging/{uuid.uuid4().hex}")
        df.write.mode("errorifexists").parquet(staging)
        storage.rename(self.spark, staging, target)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """Validate one micro-batch and publish its three outputs for this epoch."""
        batch = batch.persist()
        try:
            prior = self.newest_seen()
            here = batch.filter(F.col("source") == "RX").agg(F.max("pt_batch_id")).first()[0]
            newest = max([b for b in (prior, here) if b is not None], default=None)
            invalid = F.col("hvid").isNull() | F.col("date_service").isNull()
            self._publish_once(batch.filter(invalid), "quarantine", epoch_id)
            current = batch.filter(~invalid)
            if newest is not None:
                current = current.filter(F.col("pt_batch_id") >= newest)
            self._publish_once(current, "intake", epoch_id)
            self._publish_once(batch.select("source", "pt_batch_id").distinct(), "deliveries", epoch_id)
        finally:
            batch.unpersist()

    def live_claims(self) -> DataFrame:
        """Distinct valid, live rows of the newest pharmacy delivery."""
        intake = self._read("intake")
        newest = self.newest_seen()
        if intake is None or newest is None:
            return self.spark.createDataFrame([], combine_feeds(
                self.spark.createDataFrame([], RX_CLAIMS), self.spark.createDataFrame([], MX_CLAIMS)
            ).select(*INTAKE_COLUMNS).schema)
        return (
            intake.filter((F.col("pt_batch_id") == newest) & F.col("logical_delete_reason").isNull())
            .select(*INTAKE_COLUMNS)
            .distinct()
        )


def claim_streams(
    spark: SparkSession, source_dir: str, rx_glob: str = "rx_claims*", mx_glob: str = "mx_claims*", files_per_batch: int = 1000
) -> DataFrame:
    """Both feeds of ``source_dir`` as one stream in the combined schema.

    A feed's deliveries are single files or folders of part files that match
    its glob; each micro-batch takes up to ``files_per_batch`` files."""
    def stream(schema, glob):
        reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(f"{source_dir.rstrip('/')}/{glob}")

    return combine_feeds(stream(RX_CLAIMS, rx_glob), stream(MX_CLAIMS, mx_glob))


def run_intake(spark: SparkSession, source_dir: str, root: str, **options) -> ClaimsIntake:
    """Take in every delivery available now, then stop."""
    intake = ClaimsIntake(spark, root)
    query = (
        claim_streams(spark, source_dir, **options)
        .writeStream.foreachBatch(intake.process)
        .option("checkpointLocation", intake.path("_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return intake


# Independent statement in DuckDB SQL of the intake's final result when every
# delivery is taken in, used by the tests.
STREAM_INTAKE_SQL = """
WITH b AS (SELECT max(pt_batch_id) AS b FROM rx_claims)
SELECT DISTINCT * FROM (
    SELECT 'RX' AS source, claim_id, hvid, date_service, diagnosis_code, CAST(NULL AS INTEGER) AS diagnosis_priority,
           procedure_code, ndc_code, dispensed_quantity, days_supply, pt_batch_id
    FROM rx_claims WHERE logical_delete_reason IS NULL AND pt_batch_id = (SELECT b FROM b)
    UNION ALL
    SELECT 'MX', claim_id, hvid, date_service, diagnosis_code, diagnosis_priority, procedure_code, ndc_code,
           CAST(NULL AS DOUBLE), CAST(NULL AS INTEGER), pt_batch_id
    FROM mx_claims WHERE logical_delete_reason IS NULL AND pt_batch_id = (SELECT b FROM b)
) WHERE hvid IS NOT NULL AND date_service IS NOT NULL
"""
