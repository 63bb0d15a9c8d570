"""Quarter and month labels.

The project writes quarters two ways: ``YYYY Qn``, which sorts correctly and
is used throughout, and ``Qn YYYY``, found in some sales extracts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_label(d: Column | str) -> Column:
    """``2021 Q3`` for any date in July-September 2021."""
    d = _col(d)
    return F.concat(F.year(d).cast("string"), F.lit(" Q"), F.quarter(d).cast("string"))


def alt_quarter_label(d: Column | str) -> Column:
    """``Q3 2021`` for any date in July-September 2021."""
    d = _col(d)
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string"))


def reorder_quarter_label(label: Column | str) -> Column:
    """Turn ``Q3 2021`` into ``2021 Q3``; other text passes through trimmed."""
    s = F.trim(_col(label))
    return F.when(
        s.rlike(r"^Q[1-4] [0-9]{4}$"),
        F.regexp_replace(s, r"^Q([1-4]) ([0-9]{4})$", "$2 Q$1"),
    ).otherwise(s)


def quarter_year(label: Column | str) -> Column:
    """Integer year of a ``YYYY Qn`` label."""
    return F.substring(_col(label), 1, 4).cast("int")


def year_month(d: Column | str) -> Column:
    """``2021-07`` for any date in July 2021."""
    return F.date_format(_col(d), "yyyy-MM")
