"""Run parameters shared by the operators.

The tumor scope carries the two per-tumor thresholds of the regimen logic:
the minimum regimen length and the regimen length after which adding a drug
starts a new line of therapy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TumorRule:
    """Thresholds of one tumor. Without a minimum length it has no regimens;
    without new-line days only a wholly different regimen starts a line."""

    tumor_group: str
    min_regimen_days: int | None
    new_line_days: int | None


@dataclass(frozen=True)
class Scope:
    """Tumors handled in one run, with their regimen thresholds."""

    rules: tuple[TumorRule, ...] = field(default_factory=tuple)

    @classmethod
    def from_table(cls, table: DataFrame) -> Scope:
        """Scope of a table ``(tumor_group, min_regimen_days, new_line_days)``
        with one row per tumor. Names are trimmed and lower-cased, blank ones
        left out; a tumor listed twice is an error."""
        name = F.lower(F.trim("tumor_group"))
        rows = table.select(name, "min_regimen_days", "new_line_days").filter(name != "").orderBy(name).collect()
        rules = tuple(TumorRule(*row) for row in rows)
        names = [r.tumor_group for r in rules]
        if repeated := sorted({n for n in names if names.count(n) > 1}):
            raise ValueError(f"tumors listed twice in the scope: {', '.join(repeated)}")
        return cls(rules)

    @property
    def tumors(self) -> list[str]:
        return [r.tumor_group for r in self.rules]

    def _lookup(self, tumor: Column, attr: str) -> Column:
        # A scope has a handful of tumors, so a CASE expression is cheaper
        # than a join and keeps the data's partitioning intact.
        expr = None
        for r in self.rules:
            value = F.lit(getattr(r, attr)).cast("int")
            expr = F.when(tumor == r.tumor_group, value) if expr is None else expr.when(tumor == r.tumor_group, value)
        return F.lit(None).cast("int") if expr is None else expr

    def min_regimen_days(self, tumor: Column) -> Column:
        return self._lookup(tumor, "min_regimen_days")

    def new_line_days(self, tumor: Column) -> Column:
        return self._lookup(tumor, "new_line_days")

    def bit(self, tumor: Column) -> Column:
        """A distinct power of two per scope tumor (NULL outside the scope),
        so a patient's set of tumors fits in one integer."""
        expr = None
        for i, r in enumerate(self.rules):
            value = F.lit(1 << i).cast("bigint")
            expr = F.when(tumor == r.tumor_group, value) if expr is None else expr.when(tumor == r.tumor_group, value)
        return F.lit(None).cast("bigint") if expr is None else expr


# Default tumors with (minimum regimen days, days after which a new line can start).
DEFAULT_SCOPE = Scope(
    (
        TumorRule("breast", 15, 30),
        TumorRule("lung", 15, 45),
        TumorRule("colon", 20, 60),
    )
)

# Drugs given alongside most regimens; the catalog match retries without them.
BACKGROUND_DRUGS = ("dexamethasone", "chemo", "radiation therapy", "ai")

# Supply and grace days used when neither the claim nor the lookup has one.
DEFAULT_DAYS_SUPPLY = 30
DEFAULT_GRACE_DAYS = 30


def cluster_settings(shuffled_bytes: int, target_partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Session settings sized for a run whose largest shuffle carries ``shuffled_bytes``.

    That is far less than the claims read: drug rows in a few columns, and one
    small row per patient and task. The shuffle figures of a finished run tell it.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    before adaptive execution coalesces small ones; adaptive skew handling
    splits a partition several times larger than the median, so a patient,
    code or brand holding a large share of the rows is spread over tasks.
    """
    partitions = max(200, -(-shuffled_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024**2),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024**2),
    }
