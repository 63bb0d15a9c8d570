"""Samples of a fixed size for models that are fitted in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASHES = 2**40


def sampled(rows: DataFrame, key: str, values: list[str], most: int) -> np.ndarray:
    """Values of up to most rows, chosen by a hash of key and values, in sorted order.

    Spark drops all other rows first, so what reaches the caller does not grow
    with the table. The share kept aims a little below most.
    """
    size = rows.count()
    chosen = rows.select(*values)
    if size > most:
        chosen = rows.where(F.pmod(F.xxhash64(key, *values), F.lit(_HASHES)) < int(0.97 * _HASHES * most / size)).select(*values).limit(most)
    found = chosen.toPandas().to_numpy()
    return found[np.lexsort(found.T)]
