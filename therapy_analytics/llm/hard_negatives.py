"""Hard negatives for contrastive training: near rows of another label.

For each anchor row, the nearest rows of its label are its positives. For each
positive, the hard negatives are rows of other labels that score almost as high.

Anchors are searched in blocks of a fixed size against all rows. A block's anchors
form a minimum spanning tree. Once a row's score at a parent anchor is known, its
score at a child can differ by no more than the length of the edge times the row's
norm. Only rows whose bounds overlap the scores that are looked for are scored
exactly, so close anchors share most of their work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from therapy_analytics.llm.staging import staged

#: Anchors searched together, and rows compared with them at a time.
ANCHORS, ROWS = 2048, 2048
#: Above this part of all rows, it is faster to score all of them than to pick some.
DENSE = 1 / 8
HITS = "anchor_id long, slot int, vec_id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimum spanning tree from point 0 on: each point's parent, distance to it, and depth."""
    n = len(points)
    parent, depth = np.zeros(n, np.int64), np.zeros(n, np.int64)
    squares, near = (points**2).sum(1), np.full(n, np.inf)
    free, at = np.ones(n, bool), 0
    for _ in range(n - 1):
        free[at] = False
        to_new = squares + squares[at] - 2 * (points @ points[at])
        closer = free & (to_new < near)
        near[closer], parent[closer] = to_new[closer], at
        at = int(np.where(free, near, np.inf).argmin())
        depth[at] = depth[parent[at]] + 1
    return parent, np.sqrt(((points - points[parent]) ** 2).sum(1)), depth


def _matrix(vectors: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """Whole-numbered components, floor(scale * x), one row per vector; missing ones are 0."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row[place < width], place[place < width]] = values[place < width]
    return out


@dataclass
class AnchorSearch:
    """The best rows for each anchor and each of its slots, a range of scores.

    low and high have a row per anchor and a column per slot; an empty slot has
    low above high. Rows compete within a slot by score, then by smaller id.
    """

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    keep: int
    scale: int

    def __post_init__(self) -> None:
        self.parent, self.edge, self.depth = spanning_tree(self.points)
        self.levels = [np.flatnonzero(self.depth == d) for d in range(self.depth.max() + 1)]

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        self.low = self.low.copy()
        best = np.zeros((0, 3), np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                rows = _matrix(batch.column("vector"), self.points.shape[1], self.scale)
                found = self.scored(rows, batch.column("vec_id").to_numpy(), batch.column("label").to_numpy())
                best = self.best(np.concatenate([best, found]))
        slots = self.low.shape[1]
        columns = [self.ids[best[:, 0] // slots], (best[:, 0] % slots).astype(np.int32), best[:, 2], -best[:, 1]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["anchor_id", "slot", "vec_id", "score"])

    def scored(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Rows within a slot's range: slot number, negative score, id."""
        norms = np.sqrt((rows**2).sum(1))
        lowest, highest = self.low.min(1), np.where(self.low <= self.high, self.high, -np.inf).max(1)
        out, before = [], None
        for level in self.levels:
            if before is None:
                lower, upper = np.full((1, len(rows)), -np.inf), np.full((1, len(rows)), np.inf)
            else:
                # Places of the parents in the level above; the added 1 covers rounding.
                above = np.searchsorted(before[0], self.parent[level])
                reach = self.edge[level, None] * norms * (1 + 1e-9) + 1
                lower, upper = before[1][above] - reach, before[2][above] + reach
            wanted = (self.labels[level, None] == labels) == self.same_label
            wanted &= (self.ids[level, None] != ids) & (upper >= lowest[level, None]) & (lower <= highest[level, None])
            counts = wanted.sum(1)
            many = np.flatnonzero(counts > DENSE * len(rows))
            lower[many] = upper[many] = self.points[level[many]] @ rows.T
            for i in np.flatnonzero((counts > 0) & (counts <= DENSE * len(rows))):
                picked = np.flatnonzero(wanted[i])
                lower[i, picked] = upper[i, picked] = rows[picked] @ self.points[level[i]]
            for slot in range(self.low.shape[1]):
                a, r = np.nonzero(wanted & (lower >= self.low[level, slot, None]) & (lower <= self.high[level, slot, None]))
                out.append(np.stack([level[a] * self.low.shape[1] + slot, -lower[a, r].astype(np.int64), ids[r]], axis=1))
            before = level, lower, upper
        return np.concatenate(out)

    def best(self, found: np.ndarray) -> np.ndarray:
        """The first rows of each slot; a full slot then needs no lower scores."""
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        place = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
        full = found[place == self.keep - 1]
        self.low.reshape(-1)[full[:, 0]] = -full[:, 1]
        return found[place < self.keep]


def _first(hits: DataFrame, keep: int) -> DataFrame:
    """The first rows of each anchor's slots over all tasks, ranked from 1."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """Hard negatives of the rows of vectors (vec_id, embedding, label) that anchor selects.

    Scores are inner products of whole-numbered vectors, floor(scale * x), exact up
    to 2**53. A higher score comes first, then a smaller vec_id. Each anchor has its
    first rows of the same label as positives. For each positive, its first rows of
    other labels are returned whose score lies between least_percent of the
    positive's score and that score: anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows with a null id, label, vector or component, or with a component that is
    not finite, take no part. A shorter vector counts as filled up with zeros. Of
    anchors that share an id, the one with the smallest label and vector counts;
    a row with the anchor's own id is never chosen for it. Other columns are
    ignored, and an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(~unusable)
    row = [F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector")]
    anchors = staged(usable.where(anchor).select(*row).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")), "anchors")
    rows = usable.select(*row)
    blocks = -(-anchors.count() // ANCHORS)
    out = spark.createDataFrame([], RESULT)
    for block in range(blocks):
        held = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "row.*").toArrow()
        if held.num_rows:
            out = out.union(_block(rows, held, positives, negatives, least_percent, scale))
    return out


def _block(rows: DataFrame, held: pa.Table, positives: int, negatives: int, least_percent: int, scale: int) -> DataFrame:
    held = held.sort_by("vec_id").combine_chunks()
    ids, vectors = held.column("vec_id").to_numpy(), held.column("vector").combine_chunks()
    points = _matrix(vectors, int(np.diff(vectors.offsets.to_numpy()).max(initial=0)), scale)
    any_score = np.full((len(ids), 1), np.inf)
    search = AnchorSearch(ids, held.column("label").to_numpy(), points, -any_score, any_score, True, positives, scale)
    near = staged(_first(rows.mapInArrow(search, HITS), positives), "positives")

    # One slot for each positive; at most ANCHORS * positives rows.
    high = np.full((len(ids), positives), -np.inf)
    found = near.select("anchor_id", "rank", "score").toArrow()
    high[np.searchsorted(ids, found.column("anchor_id").to_numpy()), found.column("rank").to_numpy() - 1] = found.column("score").to_numpy()
    low = np.where(np.isfinite(high), np.ceil(high * least_percent / 100), np.inf)
    search = AnchorSearch(ids, search.labels, points, low, high, False, negatives, scale)
    hard = staged(_first(rows.mapInArrow(search, HITS), negatives), "negatives")
    pairs = near.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(pairs, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
