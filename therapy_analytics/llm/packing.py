"""Packing of documents into training sequences of a fixed length.

Documents arrive one at a time. Full sequences are cut off a long document; the
rest is placed by the sum-of-squares rule: among the fill levels at which a
window is open, it goes where the sum of squared counts of open windows per
level becomes smallest. That keeps the levels spread out, so that later
documents find a window they complete. What is still open at the end is joined
and cut again, and the last tokens become sequences of power-of-two lengths, so
no padding is left. Each partition is packed by itself, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from therapy_analytics.llm.tokens import word_tokens
from therapy_analytics.llm.words import small_batches

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
ID_BYTES = 4

#: doc_id, start, ids, doc_tokens
Piece = tuple[int | None, int, bytes, int]


class Packer:
    """Open windows of one partition, counted in an array by fill level."""

    def __init__(self, capacity: int = 4096, max_open: int = 1024):
        self.capacity = capacity
        self.max_open = max_open
        self.counts = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = defaultdict(list)

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[Piece]]:
        """Place a document; yields the sequences that it completes."""
        total, size = len(ids) // ID_BYTES, self.capacity * ID_BYTES
        whole = len(ids) - len(ids) % size
        for at in range(0, whole, size):
            yield [(doc_id, at // ID_BYTES, ids[at : at + size], total)]
        if whole == len(ids):
            return
        piece = (doc_id, whole // ID_BYTES, ids[whole:], total)
        need = total - piece[1]
        level = self.best_level(need)
        window = []
        if level:
            window = self.open[level].pop()
            self.counts[level] -= 1
        window.append(piece)
        if level + need == self.capacity:
            yield window
            return
        self.open[level + need].append(window)
        self.counts[level + need] += 1
        if self.counts.sum() > self.max_open:
            yield from self.drain(last=False)

    def best_level(self, need: int) -> int:
        """Fill level (0: a new window) that minimises the sum of squared counts after placing."""
        levels = np.flatnonzero(self.counts[: self.capacity - need + 1])
        after = np.where(levels + need < self.capacity, 2 * self.counts[levels + need] + 1, 0)
        change = after - 2 * self.counts[levels] + 1
        fresh = 2 * self.counts[need] + 1
        if len(levels) == 0 or change.min() > fresh:
            return 0
        return int(levels[np.flatnonzero(change == change.min())[-1]])

    def drain(self, last: bool = True) -> Iterator[list[Piece]]:
        """Join what is open and cut it into full sequences; a rest stays open unless it is the last."""
        pieces = [p for level in sorted(self.open, reverse=True) for window in self.open[level] for p in window]
        self.open.clear()
        self.counts[:] = 0
        left = sum(len(p[2]) for p in pieces) // ID_BYTES
        pieces.reverse()
        while left:
            room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            if left < self.capacity and not last:
                self.open[left].append(pieces[::-1])
                self.counts[left] += 1
                return
            left -= room
            window = []
            while room:
                doc_id, start, ids, total = pieces.pop()
                cut = min(room, len(ids) // ID_BYTES)
                window.append((doc_id, start, ids[: cut * ID_BYTES], total))
                if cut * ID_BYTES < len(ids):
                    pieces.append((doc_id, start + cut, ids[cut * ID_BYTES :], total))
                room -= cut
            yield window


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _pack(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    tokens, packer = word_tokens(tokenizer_json), Packer(capacity)
    end = end_id.to_bytes(ID_BYTES, "little")
    sequence = TaskContext.get().partitionId() << 40
    rows: list[tuple] = []

    def take(windows: Iterator[list[Piece]]) -> None:
        nonlocal sequence
        for window in windows:
            offset = 0
            for doc_id, start, ids, total in window:
                rows.append((doc_id, start, len(ids) // ID_BYTES, ids, total, sequence, offset))
                offset += len(ids) // ID_BYTES
            sequence += 1

    for whole in batches:
        for batch in small_batches(whole):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokens.of_texts(batch.column("text")), strict=True):
                take(packer.add(doc_id, ids + end))
            if rows:
                yield _batch(rows)
                rows.clear()
        # Workers live on between tasks, so what Arrow keeps for later would add up.
        pa.default_memory_pool().release_unused()
    take(packer.drain())
    yield _batch(rows)


def packed(docs: DataFrame, tokenizer_json: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Pieces of docs (doc_id, text) in sequences of capacity tokens, a power of two.

    A document is its text's ids, then end_id. Returns one row per piece:
    doc_id, start (the document's tokens before it), length, ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id and offset in the sequence. Every
    token is in exactly one piece. A sequence has capacity tokens or, at the end
    of a partition, a smaller power of two.

    tokenizer_json is the tokenizer's file content; it must drop white space. A
    null or empty text has end_id alone. Rows with equal or null ids are packed
    as separate documents. Other columns are ignored; an empty table gives none.
    """
    pack = partial(_pack, tokenizer_json=tokenizer_json, end_id=end_id, capacity=capacity)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)
