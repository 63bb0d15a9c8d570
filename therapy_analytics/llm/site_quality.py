"""Document quality from the text and from the site it comes from.

A logistic model gives each document's probability of being good from its rule
counts. Averages per host and per path then serve as priors. A host with few
documents is drawn toward the average of all, a path toward its host, the more
the less hosts and paths differ in general. The document's own evidence and the
prior of its path are combined as odds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from therapy_analytics.llm.quality_rules import COUNTS, features, rule_counts
from therapy_analytics.llm.sampling import sampled
from therapy_analytics.llm.staging import staged

_STEPS = 30


def fit_logistic(points: np.ndarray, good: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([points, np.ones(len(points))])
    weights = np.zeros(x.shape[1])
    for _ in range(_STEPS):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (good - p) - penalty * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, slope)
    return weights


def _logit(p: Column) -> Column:
    inside = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(inside / (1 - inside))


def _expanded(x: np.ndarray) -> np.ndarray:
    """The ratios, with the squares that let both extremes count against a text."""
    return np.column_stack([x, x**2])


def _score(batches: Iterator[pa.RecordBatch], model: tuple[np.ndarray, np.ndarray, np.ndarray] | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        p = np.full(batch.num_rows, 0.5)
        if model:
            mean, spread, weights = model
            x = (_expanded(features(np.column_stack([batch.column(c).to_numpy() for c in COUNTS]))) - mean) / spread
            p = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
        keep = ["doc_id", "host", "path"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, keep), pa.array(p)], names=[*keep, "text_score"])


def _strength(groups: DataFrame, mean: Column) -> float:
    """Documents that a prior weighs as much as: the mean within-group over the between-group variance."""
    gap = F.pow(F.col("good") / F.col("n") - mean, 2)
    within = F.sum("spread") / F.sum("n")
    row = groups.agg(F.sum(F.col("n") * gap).alias("gap"), within.alias("within"), F.sum("n").alias("n"), F.count("*").alias("groups")).first()
    if not row.n:
        return 1.0
    between = max(row.gap / row.n - row.within * row.groups / row.n, 1e-6)
    return float(np.clip(row.within / between, 1.0, 1e4))


def site_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, max_rows: int = 50_000) -> DataFrame:
    """Probability that each row of docs (doc_id, text) is good: kept from 0.5 on.

    host and path are expressions over docs; null is a site of its own. The text
    model is fitted on at most max_rows rows of labels (doc_id, quality 0 or 1),
    chosen by a hash. A document's priors leave out its own part. Returns doc_id, text_score, host_score,
    path_score, quality_score and kept.

    Without labels of both kinds every text scores 0.5 and is kept. Null and
    empty texts are scored by their zero counts. Rows that share an id are
    scored one by one; other columns are ignored.
    """
    site = [F.coalesce(c.cast("string"), F.lit("")).alias(name) for name, c in (("host", host), ("path", path))]
    counts = staged(rule_counts(docs.select("doc_id", *site, "text"), "host", "path"), "counts")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    sample = sampled(staged(counts.join(known, "doc_id"), "labelled"), "doc_id", [*COUNTS, "quality"], max_rows)
    model = None
    if len(sample) and len(np.unique(sample[:, -1])) == 2:
        points = _expanded(features(sample[:, :-1]))
        mean, spread = points.mean(axis=0), points.std(axis=0) + 1e-9
        model = mean, spread, fit_logistic((points - mean) / spread, sample[:, -1])
    scored = staged(counts.mapInArrow(partial(_score, model=model), "doc_id long, host string, path string, text_score double"), "scores")

    p = F.col("text_score")
    totals = [F.sum(p).alias("good"), F.count("*").alias("n"), F.sum(p * (1 - p)).alias("spread")]
    paths = staged(scored.groupBy("host", "path").agg(*totals), "paths")
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("good", "n", "spread")])
    base = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    base = 0.5 if base is None else base
    by_host = _strength(hosts, F.lit(base))
    hosts = hosts.select("host", F.col("good").alias("host_good"), F.col("n").alias("host_n"))
    paths = paths.join(hosts, "host")
    by_path = _strength(paths, (F.col("host_good") + by_host * base) / (F.col("host_n") + by_host))
    out = scored.join(paths.drop("spread"), ["host", "path"])
    out = out.withColumn("host_score", (F.col("host_good") - p + by_host * base) / (F.col("host_n") - 1 + by_host))
    out = out.withColumn("path_score", (F.col("good") - p + by_path * F.col("host_score")) / (F.col("n") - 1 + by_path))
    odds = _logit(p) + _logit(F.col("path_score")) - _logit(F.lit(base))
    out = out.withColumn("quality_score", 1 / (1 + F.exp(-odds)))
    return out.select("doc_id", "text_score", "host_score", "path_score", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))
