"""Quality rules judged together by an isolation forest.

Counts of symbols, repeated lines and repeated passages are taken from every
whole text. Fixed limits catch texts that are too short or repeat themselves.
For the rest, an isolation forest over the counts' ratios tells how few random
splits set a text apart. Labelled texts decide from which score on it is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapy_analytics.llm.sampling import sampled
from therapy_analytics.llm.staging import staged
from therapy_analytics.llm.words import find_words, mixed, small_batches, text_bytes, window_hashes, word_hashes

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SAMPLE = 256
LEVELS = 8

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _repeated_words(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Words of each text in windows that it holds twice or more."""
    windows, at = window_hashes(hashes, starts, WINDOW)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    place = starts[text] + np.arange(len(windows)) - at[text]
    whole = (np.diff(starts) >= WINDOW)[text]
    windows, text, place = windows[whole], text[whole], place[whole]
    _, which, times = np.unique(windows + mixed(text.astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    repeated = place[times[which] > 1]
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[repeated] += 1
    edges[repeated + WINDOW] -= 1
    covered = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
    return np.diff(covered[starts])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in small_batches(whole):
            text = batch.column("text")
            data, offsets = text_bytes(text)
            words = find_words(text)
            inside = np.zeros(len(data) + 1, np.int64)
            inside[words.begin] += 1
            inside[words.end] -= 1
            chars = (np.cumsum(inside[:-1]) > 0) & ((data & 0xC0) != 0x80)
            summed = lambda flags, offsets=offsets: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
            repeats = []
            for value in text.cast(pa.binary()).to_pylist():
                lines = [line for line in (value or b"").split(b"\n") if line.strip()]
                repeats.append(len(lines) - len(set(lines)))
            counts = [np.diff(words.starts), summed(chars), summed(_SYMBOLS[data]), np.array(repeats), _repeated_words(word_hashes(words, fold_case=False), words.starts)]
            keep = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), *(pa.array(c, pa.int64()) for c in counts)], names=[*keep, *COUNTS])


def rule_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts over the whole text of each row of docs (doc_id, text).

    String columns named in keep are carried along.

    Words lie between ASCII white space. word_chars are their characters,
    n_symbols the characters #*$%&|<>, n_dup_lines the lines with a word that
    equal an earlier line, and n_repeat_words the words in eight-word windows
    that the text holds twice or more. A null or empty text has zeros.
    """
    rows = docs.select(F.col("doc_id").cast("long"), *keep, F.col("text").cast("string"))
    return rows.mapInArrow(_count, ", ".join(["doc_id long", *(f"{c} string" for c in keep), *(f"{c} long" for c in COUNTS)]))


def features(counts: np.ndarray) -> np.ndarray:
    """Ratios that the length of a text does not move, and the log of its length."""
    words, chars, symbols, lines, repeats = counts.T.astype(float)
    per = np.maximum(words, 1)
    return np.column_stack([np.log1p(words), chars / per, np.log1p(symbols) - np.log1p(per), lines / per, repeats / per])


class Forest(NamedTuple):
    """Trees as arrays (tree, node); node i has children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    split: np.ndarray
    length: np.ndarray


def _expected_length(n: int) -> float:
    """Mean path length of an unsuccessful search among n points."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_forest(points: np.ndarray, trees: int = 100, seed: int = 1) -> Forest:
    """Split samples of the points at random features and places until each is alone."""
    rng = np.random.default_rng(seed)
    nodes = 2 ** (LEVELS + 1) - 1
    forest = Forest(np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf), np.zeros((trees, nodes)))
    for tree in range(trees):
        held = {0: points[rng.choice(len(points), min(SAMPLE, len(points)), replace=False)]}
        for node in range(nodes):
            own = held.pop(node, points[:0])
            level = (node + 1).bit_length() - 1
            forest.length[tree, node] = level + _expected_length(len(own))
            wide = np.flatnonzero(np.ptp(own, axis=0) > 0) if len(own) > 1 and level < LEVELS else []
            if len(wide):
                f = rng.choice(wide)
                at = rng.uniform(own[:, f].min(), own[:, f].max())
                forest.feature[tree, node], forest.split[tree, node] = f, at
                held[2 * node + 1], held[2 * node + 2] = own[own[:, f] <= at], own[own[:, f] > at]
    return forest


def anomaly(forest: Forest, points: np.ndarray) -> np.ndarray:
    """Score from 0 to 1 of each point; the fewer splits it takes, the higher."""
    total = np.zeros(len(points))
    rows = np.arange(len(points))
    for feature, split, length in zip(*forest, strict=True):
        node = np.zeros(len(points), np.int64)
        for _ in range(LEVELS):
            inner = np.isfinite(split[node])
            right = points[rows, feature[node]] > split[node]
            node = np.where(inner, 2 * node + 1 + right, node)
        total += length[node]
    return 2.0 ** (-total / len(forest.feature) / _expected_length(SAMPLE))


def _judge(batches: Iterator[pa.RecordBatch], forest: Forest) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.column_stack([batch.column(c).to_numpy() for c in COUNTS])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(anomaly(forest, features(counts)))], names=[*batch.schema.names, "anomaly"])


def apply_quality_rules(docs: DataFrame, labels: DataFrame, max_loss: float = 0.01, max_rows: int = 25_600) -> DataFrame:
    """Counts and verdict for each row of docs (doc_id, text).

    The forest grows on up to max_rows rows, chosen by a hash. A text is dropped from the score on that costs at most the share
    max_loss of the texts that labels (doc_id, quality) call good (1); without
    such texts only the fixed limits apply. Returns doc_id, the counts,
    base_failed (under 20 words, or over 30% of words repeated), kept and anomaly.

    A null or empty text fails for its length. Rows that share an id are judged
    one by one. An empty table gives an empty one; other columns are ignored.
    """
    counts = staged(rule_counts(docs), "counts")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    usual = counts.where(~failed)
    sample = sampled(usual, "doc_id", COUNTS, max_rows)
    if len(sample) < 2:
        return counts.select("*", failed.alias("base_failed"), (~failed).alias("kept"), F.lit(None).cast("double").alias("anomaly"))
    judged = counts.mapInArrow(partial(_judge, forest=grow_forest(features(sample))), "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", anomaly double")
    good = labels.where("quality = 1").select("doc_id").distinct()
    scores = judged.where(~failed).join(good, "doc_id").groupBy(F.ceil(F.col("anomaly") * 1000).alias("score")).count().orderBy(F.desc("score")).collect()
    left, limit = max_loss * sum(row["count"] for row in scores), float("inf")
    for row in scores:
        left -= row["count"]
        limit = row.score / 1000
        if left < 0:
            break
    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & (F.col("anomaly") <= limit)).alias("kept"), "anomaly")
