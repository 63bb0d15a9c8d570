"""Words and word windows of Arrow text columns, found and hashed with numpy.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). All words of a batch are found and
hashed in a few array operations, with no loop over words. Hashes have 64 bits
and depend only on the bytes, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time; one longer text is handled alone.
BATCH_BYTES = 1 << 20

_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_PLACES = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of a batch: text i has words starts[i] to starts[i + 1]."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    starts: np.ndarray


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each text's offset; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def small_batches(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about BATCH_BYTES of text each, every row in one."""
    _, offsets = text_bytes(batch.column(text))
    at = 0
    while at < batch.num_rows:
        upto = int(np.searchsorted(offsets, offsets[at] + BATCH_BYTES, "right")) - 1
        upto = min(max(upto, at + 1), batch.num_rows)
        yield batch.slice(at, upto - at)
        at = upto


def find_words(column: pa.Array) -> Words:
    """Positions of all words of a text column."""
    data, offsets = text_bytes(column)
    solid = ~_SPACES[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = solid[edges]
    last[edges - 1] = solid[edges - 1]
    begin = np.flatnonzero(first)
    return Words(data, begin, np.flatnonzero(last) + 1, np.searchsorted(begin, offsets))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        factor = _BASE if kind == "base" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, BATCH_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind][:n]


def word_hashes(words: Words, fold_case: bool) -> np.ndarray:
    """One hash per word; fold_case treats A-Z as a-z."""
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    out = np.empty(len(words.begin), np.uint64)
    at = 0
    while at < len(out):
        low = words.begin[at]
        upto = max(at + 1, int(np.searchsorted(words.end, low + BATCH_BYTES, "right")))
        begin, end = words.begin[at:upto] - low, words.end[at:upto] - low
        size = int(end[-1])
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[words.data[low : low + size]] * _power("base", size), out=sums[1:])
        out[at:upto] = (sums[end] - sums[begin]) * _power("inverse", size)[begin]
        at = upto
    return mixed(out)


def window_hashes(hashes: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of width words, and each text's offset among them.

    A text with fewer words, but at least one, has one window: all its words.
    """
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    sums = np.zeros(len(hashes), np.uint64)
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(hashes))
    for k in range(width):
        sums += np.where(left > k, padded[k : k + len(hashes)] * _PLACES[k], np.uint64(0))
    at_start = np.zeros(len(hashes), bool)
    at_start[starts[:-1][np.diff(starts) > 0]] = True
    whole = (left >= width) | at_start
    counts = np.concatenate([[0], np.cumsum(whole)])
    return mixed(sums[whole]), counts[starts]
