"""Following brands over time: launches compared by age, and moves of a
brand's share to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MARKET = ["biomarker", "line_tag"]


def _quarter_number(label: str) -> Column:
    return F.substring(label, 1, 4).cast("int") * 4 + F.substring(label, 7, 1).cast("int")


def launch_benchmarks(allocated: DataFrame) -> DataFrame:
    """Each brand's sales and share of a market by quarters since its launch there.

    A market is a biomarker and line, and a brand's launch in it is the first
    quarter with sales. Shares are of all brands' sales in the market and quarter.
    Sales are summed per brand and quarter first, so the windows hold one row for
    each quarter of a brand.
    """
    key = ["analog", *MARKET]
    rows = allocated.withColumn("biomarker", F.lower("biomarker")).filter("biomarker is not null and line_tag is not null")
    sums = rows.groupBy(*key, "calendar_quarter").agg(F.sum(F.coalesce("sales", F.lit(0.0))).alias("sales"))
    totals = sums.groupBy(*MARKET, "calendar_quarter").agg(F.sum("sales").alias("total"))
    brand, number = Window.partitionBy(*key), _quarter_number("calendar_quarter")
    since = number - F.min(F.when(F.col("sales") > 0, number)).over(brand)
    launched = sums.withColumn("quarters_since_launch", since).filter("quarters_since_launch >= 0")
    shares = launched.join(totals, [*MARKET, "calendar_quarter"]).withColumn("market_share", F.try_divide("sales", F.nullif("total", F.lit(0.0))))
    highest = F.nullif(F.max("market_share").over(brand), F.lit(0.0))
    return shares.select(*key, "calendar_quarter", "quarters_since_launch", "sales", "market_share", F.try_divide("market_share", highest).alias("share_of_peak"))


def stretches(values: list[float], penalty: float) -> list[int]:
    """Starts of the neighbouring stretches that a series is best cut into.

    The sum of squared differences from each stretch's mean, plus a penalty per
    stretch, is the smallest possible. Of equal ways, the one with fewer
    stretches wins, then the one that breaks earlier.
    """
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (np.array(values), np.array(values) ** 2))
    best: list[tuple[float, list[int]]] = [(0.0, [])]
    for end in range(1, len(sums)):
        starts = np.arange(end)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = np.array([cost for cost, _ in best]) + np.maximum(spread, 0) + penalty
        near = np.flatnonzero(costs <= costs.min() + 1e-9)
        cuts = min((best[i][1] + [int(i)] for i in near), key=lambda c: (len(c), c))
        best.append((float(costs[cuts[-1]]), cuts))
    return best[-1][1]


def share_breaks(shares: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Stretches of quarters in which a brand's share of a market kept its level.

    Shares are summed per brand, market and quarter. A series has one value for
    each calendar quarter at most, so it is cut as a whole in one task, and the
    series are spread over all tasks. ``change`` is the step from the level before.
    """
    series = ["analog", *MARKET]
    sums = shares.filter(F.col("market_share").isNotNull()).groupBy(*series, "calendar_quarter").agg(F.sum("market_share").alias("share"))

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("calendar_quarter")
        starts = stretches(rows["share"].tolist(), penalty)
        out = rows.groupby(np.searchsorted(starts, np.arange(len(rows)), "right"), as_index=False).agg(
            first_quarter=("calendar_quarter", "first"), last_quarter=("calendar_quarter", "last"), quarters=("share", "size"), mean_share=("share", "mean")
        )
        return out.assign(change=out["mean_share"].diff(), **{c: rows[c].iloc[0] for c in series})

    schema = "analog string, biomarker string, line_tag string, first_quarter string, last_quarter string, quarters int, mean_share double, change double"
    found = sums.groupBy(*series).applyInPandas(lambda rows: cut(rows)[[c.split()[0] for c in schema.split(", ")]], schema)
    return found.withColumn("change", F.nanvl("change", F.lit(None).cast("double")))
