"""Drug sets: canonical sorted arrays used as join and group keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def drug_set(*cols: Column | str) -> Column:
    """Sorted array of the distinct, trimmed, lower-cased, non-empty values.

    Lower-casing happens before de-duplication and sorting, so spelling never
    changes the key.
    """
    names = F.array(*[F.lower(F.trim(F.col(c) if isinstance(c, str) else c)) for c in cols])
    kept = F.filter(names, lambda x: x.isNotNull() & (x != ""))
    return F.array_sort(F.array_distinct(kept))


def join_drugs(arr: Column | str) -> Column:
    """Display form of a drug set: elements joined by ``-``."""
    return F.concat_ws("-", F.col(arr) if isinstance(arr, str) else arr)
