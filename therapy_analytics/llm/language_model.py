"""Log-bilinear language model: log probabilities of whole texts.

The model predicts each token's class from the three tokens before it. The most
frequent words are classes of their own; all others are grouped by their last
letters, and share their class's probability by how often each occurs. One event
per class stands for all its unseen words, so that all probabilities sum to 1.

Word counts cover all training texts. The network is trained on all of them too,
by noise-contrastive estimation: every partition trains a copy of the same start,
and the copies are averaged. Scoring normalises over all classes with matrix
products. Counts of frequent words go to every task. Their number has a fixed
bound; the counts of rare words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from therapy_analytics.llm.staging import staged
from therapy_analytics.llm.words import Words, find_words, small_batches, word_hashes

#: Words that are classes of their own, and classes for the rest by their endings.
HEAD = 160
KINDS = 128
#: A word counts as frequent from this share of all tokens on, so there are at most 2**20.
FREQUENT = 2.0**-20
CONTEXT = 3
SIZE = 24
NOISE = 64
BATCH = 2048
RATE = 0.1
#: Stands for the end of a text among the word hashes.
END = np.uint64(1)
#: Copies of the network that are averaged on the driver at the end.
COPIES = 64


def _endings(words: Words) -> np.ndarray:
    """Class of each word by its last three bytes."""
    lower = np.arange(256)
    lower[ord("A") : ord("Z") + 1] += 32
    kinds = np.zeros(len(words.begin), np.int64)
    for back in (3, 2, 1):
        at = words.end - back
        kinds = kinds * 31 + np.where(at >= words.begin, lower[words.data[np.maximum(at, 0)]], 0)
    return kinds % KINDS


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and kind of each token, with an end after each text, and each text's offset."""
    words = find_words(batch.column("text"))
    ends = words.starts[1:]
    hashes = np.insert(word_hashes(words, fold_case=True), ends, END)
    kinds = np.insert(_endings(words), ends, 0)
    return hashes, kinds, words.starts + np.arange(len(words.starts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_tokens(part)[:2] for part in small_batches(batch)]
        if parts:
            hashes, kinds = (np.concatenate(x) for x in zip(*parts, strict=True))
            found, first, times = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(kinds[first]), pa.array(times)], names=["hash", "kind", "n"])


class Vocabulary(NamedTuple):
    """Counts that every task needs; all have a fixed bound."""

    head: np.ndarray  #: sorted hashes of the head words and the end
    frequent: np.ndarray  #: sorted hashes of frequent words
    counts: np.ndarray  #: their counts
    kind_total: np.ndarray  #: tokens of each kind outside the head
    kind_unseen: np.ndarray  #: weight of each kind's unseen words, in tokens
    class_share: np.ndarray  #: share of all tokens by class
    discount: float
    total: int
    types: int

    def classes(self, hashes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.head, hashes), len(self.head) - 1)
        return np.where(self.head[at] == hashes, at, HEAD + 1 + kinds)


class Network(NamedTuple):
    """Embeddings of context tokens and of targets, weights of the context's places, and biases."""

    seen: np.ndarray
    place: np.ndarray
    target: np.ndarray
    bias: np.ndarray


def start_network(share: np.ndarray, seed: int = 3) -> Network:
    """Small random embeddings; alone, the biases give each class its share."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
    return Network(draw(len(share) + 1, SIZE), 1 + draw(CONTEXT, SIZE), draw(len(share), SIZE), np.log(share).astype(np.float32))


def contexts(classes: np.ndarray, starts: np.ndarray, outside: int) -> np.ndarray:
    """Classes of the tokens before each token; outside before a text's first."""
    place = np.arange(len(classes)) - np.repeat(starts[:-1], np.diff(starts))
    out = np.full((len(classes), CONTEXT), outside, np.int16)
    for back in range(1, CONTEXT + 1):
        out[back:, back - 1] = np.where(place[back:] >= back, classes[:-back], outside)
    return out


def _sum_rows(index: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    out = np.zeros((rows, values.shape[1]), np.float32)
    order = np.argsort(index, kind="stable")
    index = index[order]
    first = np.flatnonzero(np.concatenate([[True], index[1:] != index[:-1]]))
    out[index[first]] = np.add.reduceat(values[order], first, axis=0)
    return out


class Trainer:
    """Noise-contrastive training: tell each true token from tokens drawn by their share."""

    def __init__(self, network: Network, share: np.ndarray, seed: int):
        self.weights = [w.copy() for w in network]
        self.steps = [np.full_like(w, 1e-3) for w in network]
        self.share = share
        self.noise_log = np.log(NOISE * share).astype(np.float32)
        self.rng = np.random.default_rng(seed)

    def step(self, context: np.ndarray, target: np.ndarray) -> None:
        seen, place, out, bias = self.weights
        parts = [seen[context[:, i]] for i in range(CONTEXT)]
        guess = sum(part * place[i] for i, part in enumerate(parts))
        noise = self.rng.choice(len(self.share), NOISE, p=self.share).astype(np.int16)
        wanted = out[target]
        true = 1 / (1 + np.exp(np.einsum("ij,ij->i", guess, wanted) + bias[target] - self.noise_log[target]))
        false = -1 / (1 + np.exp(-(guess @ out[noise].T + bias[noise] - self.noise_log[noise])))
        back = true[:, None] * wanted + false @ out[noise]
        at = np.concatenate([target, noise])
        slope_out = np.concatenate([true[:, None] * guess, false.T @ guess])
        slope_bias = np.concatenate([true, false.sum(axis=0)])[:, None]
        slope_target = _sum_rows(at, np.hstack([slope_out, slope_bias]), len(out))
        slope_seen = sum(_sum_rows(context[:, i], back * place[i], len(seen)) for i in range(CONTEXT))
        slope_place = np.array([(back * part).sum(axis=0) for part in parts])
        slopes = [slope_seen, slope_place, slope_target[:, :-1], slope_target[:, -1]]
        for weight, past, slope in zip(self.weights, self.steps, slopes, strict=True):
            slope = slope / len(target)
            past += slope**2
            weight += RATE * slope / np.sqrt(past)


def log_probabilities(network: Network, context: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Natural log of each target class's probability after its context, over all classes."""
    out = np.empty(len(target))
    weights = np.vstack([network.target.T, network.bias])  # the bias meets a constant 1
    ones = np.ones(weights.shape[1], np.float32)
    seen = [network.seen * place for place in network.place]
    for at in range(0, len(target), BATCH // 2):
        own, wanted = context[at : at + BATCH // 2], target[at : at + BATCH // 2]
        guess = np.ones((len(own), SIZE + 1), np.float32)
        guess[:, :-1] = sum(part[own[:, i]] for i, part in enumerate(seen))
        logits = guess @ weights
        if logits.max() > 60 or logits.min() < -60:  # else no sum can overflow or vanish
            logits -= logits.max(axis=1, keepdims=True)
        chosen = logits[np.arange(len(wanted)), wanted]
        out[at : at + len(wanted)] = chosen - np.log(np.exp(logits, out=logits) @ ones)
    return out


def _train(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, network: Network) -> Iterator[pa.RecordBatch]:
    trainer, tokens = Trainer(network, vocabulary.class_share, TaskContext.get().partitionId()), 0
    for whole in batches:
        for batch in small_batches(whole):
            hashes, kinds, starts = _tokens(batch)
            classes = vocabulary.classes(hashes, kinds).astype(np.int16)
            context = contexts(classes, starts, len(vocabulary.class_share))
            order = trainer.rng.permutation(len(classes))
            for at in range(0, len(order), BATCH):
                part = order[at : at + BATCH]
                trainer.step(context[part], classes[part])
            tokens += len(classes)
    if tokens:
        flat = np.concatenate([w.ravel() for w in trainer.weights]).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([flat.tobytes()], pa.binary())], names=["tokens", "weights"])


def _mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, mean = 0, 0.0
    for batch in batches:
        for tokens, weights in zip(batch.column("tokens").to_pylist(), batch.column("weights").to_pylist(), strict=True):
            total += tokens
            mean = mean + (np.frombuffer(weights, np.float32) - mean) * (tokens / total)
    if total:
        yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([np.asarray(mean, np.float32).tobytes()], pa.binary())], names=["tokens", "weights"])


def _averaged(copies: DataFrame, like: Network) -> Network:
    """Mean of all copies, weighted by their tokens."""
    rows = copies.repartition(COPIES).mapInArrow(_mean, "tokens long, weights binary").collect()
    if not rows:
        return like
    flat = np.average([np.frombuffer(r.weights, np.float32) for r in rows], axis=0, weights=[r.tokens for r in rows]).astype(np.float32)
    cuts = np.cumsum([w.size for w in like])[:-1]
    return Network(*[part.reshape(w.shape) for part, w in zip(np.split(flat, cuts), like, strict=True)])


def _vocabulary(counts: DataFrame) -> Vocabulary:
    total, types, once, twice = counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    total = total or 0
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    frequent = counts.where(F.col("n") >= total * FREQUENT).select("hash", "n").toPandas()
    hashes, n = frequent["hash"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64)
    order = np.lexsort([hashes, -n, hashes != END])[: HEAD + 1]
    head = np.sort(np.concatenate([hashes[order], np.full(max(0, HEAD + 1 - len(order)), 2**64 - 1, np.uint64)]))
    ending = counts.where(~F.col("hash").isin([int(h) for h in head.view(np.int64)])).groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("types"))
    kind_total, kind_types = np.zeros(KINDS), np.zeros(KINDS)
    for row in ending.collect():
        kind_total[row.kind], kind_types[row.kind] = row.n, row.types
    by_hash = np.argsort(hashes)
    hashes, n = hashes[by_hash], n[by_hash]
    at = np.minimum(np.searchsorted(hashes, head), max(len(hashes) - 1, 0))
    head_n = np.where(hashes[at] == head, n[at], 0) if len(hashes) else np.zeros(len(head))
    share = np.concatenate([head_n, kind_total]) + 0.1
    unseen = np.where(kind_total > 0, discount * kind_types, 1.0)
    return Vocabulary(head, hashes, n, np.maximum(kind_total, 1.0), unseen, share / share.sum(), discount, int(total), int(types))


def _score(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, network: Network) -> Iterator[pa.RecordBatch]:
    v, row = vocabulary, TaskContext.get().partitionId() << 40
    scale = np.log10(v.total + 0.1 * (v.types + 1))
    for whole in batches:
        for batch in small_batches(whole):
            hashes, kinds, starts = _tokens(batch)
            classes = v.classes(hashes, kinds)
            score = log_probabilities(network, contexts(classes, starts, len(v.class_share)), classes) / np.log(10)
            at = np.minimum(np.searchsorted(v.frequent, hashes), max(len(v.frequent) - 1, 0))
            known = v.frequent[at] == hashes if len(v.frequent) else np.zeros(len(hashes), bool)
            n = np.where(known, v.counts[at] if len(v.counts) else 0, 0)
            tail = classes > HEAD
            score -= np.where(tail, np.log10(v.kind_total[kinds]), 0)
            score += np.where(tail & known, np.log10(np.maximum(n - v.discount, 0.1)), 0)
            base = np.where(known, np.log10(n + 0.1), 0) - scale
            summed = lambda x, starts=starts: np.diff(np.concatenate([[0], np.cumsum(x)])[starts])
            rare = np.flatnonzero(~known)
            offsets = pa.array(np.searchsorted(rare, starts), pa.int32())
            columns = {
                "row": pa.array(row + np.arange(batch.num_rows)),
                "doc_id": batch.column("doc_id"),
                "held_out": batch.column("held_out"),
                "n_tokens": pa.array(np.diff(starts)),
                "n_known": pa.array(summed(known)),
                "base_score": pa.array(summed(base)),
                "score": pa.array(summed(score)),
                "rare": pa.ListArray.from_arrays(offsets, pa.array(hashes[rare].view(np.int64))),
                "unseen": pa.ListArray.from_arrays(offsets, pa.array(np.log10(v.kind_unseen[kinds[rare]]))),
            }
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of each row of docs (doc_id, text), learnt from those not held_out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens that
    occur in the training texts), train_tokens, base_score (by word frequency
    alone) and score (by the model).

    A null or empty text is an end alone. Without training texts every token is
    unseen. Rows that share an id are scored one by one; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string"))
    training = docs.where(~F.col("held_out"))
    counted = training.mapInArrow(_count, "hash long, kind long, n long")
    counts = staged(counted.groupBy("hash").agg(F.min("kind").alias("kind"), F.sum("n").alias("n")), "word-counts")
    vocabulary = _vocabulary(counts)
    network = start_network(vocabulary.class_share)
    trained = training.mapInArrow(partial(_train, vocabulary=vocabulary, network=network), "tokens long, weights binary")
    network = _averaged(trained, network)

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rare array<long>, unseen array<double>"
    scored = staged(docs.mapInArrow(partial(_score, vocabulary=vocabulary, network=network), schema), "scores")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "unseen")).alias("word")).select("row", F.col("word.rare").alias("hash"), "word.unseen")
    looked_up = rare.join(counts.where(F.col("n") < vocabulary.total * FREQUENT).select("hash", "n"), "hash", "left")
    sums = looked_up.groupBy("row").agg(
        F.count("n").alias("more_known"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more_base"),
        F.sum(F.coalesce(F.log10(F.col("n") - vocabulary.discount), "unseen")).alias("more_score"),
    )
    add = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.join(sums, "row", "left").select(
        "doc_id", "held_out", "n_tokens", add("n_known", "more_known"), F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        add("base_score", "more_base"), add("score", "more_score"),
    )
