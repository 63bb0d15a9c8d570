"""Token ids of whole texts, with one tokenizer run per distinct word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from therapy_analytics.llm.words import BATCH_BYTES, find_words, word_hashes

#: Stands between words that are tokenized in one call.
_BETWEEN = "\0"
#: Words in one call: the tokenizer holds far more than the ids of a call until it ends.
_CALL_WORDS = 4_000
_SPACE = re.compile(rb"\s")


def _parts(text: bytes) -> Iterator[bytes]:
    """A text cut at white space into parts of about BATCH_BYTES."""
    at = 0
    while len(text) - at > BATCH_BYTES:
        cut = _SPACE.search(text, at + BATCH_BYTES)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.end()
    yield text[at:]


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of all elements of the spans, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class WordTokens:
    """Remembers the ids of words by their 64-bit hash, within a bound of bytes.

    Serves tokenizers that drop white space, so that a text's ids are those of
    its words in order. When the bound is reached, words that have not come back
    are forgotten.
    """

    def __init__(self, tokenizer_json: str, max_bytes: int = 64 << 20):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.max_bytes = max_bytes
        self.between = self._encoded(_BETWEEN)
        self.forget(np.zeros(0, bool))

    def _encoded(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _tokenized(self, words: list[bytes]) -> list[np.ndarray]:
        """Ids of each word, many words but odd ones in one call."""
        plain = [w for w in words if b"\0" not in w] if len(self.between) == 1 else []
        out: dict[bytes, np.ndarray] = {}
        for some in (plain[at : at + _CALL_WORDS] for at in range(0, len(plain), _CALL_WORDS)):
            ids = self._encoded(f" {_BETWEEN} ".join(w.decode() for w in some))
            cuts = [-1, *np.flatnonzero(ids == self.between[0]).tolist(), len(ids)]
            out |= {w: ids[a + 1 : b] for w, (a, b) in zip(some, pairwise(cuts), strict=True)}
        return [out[w] if w in out else self._encoded(w.decode()) for w in words]

    def forget(self, keep: np.ndarray) -> None:
        """Drop all words but those to keep."""
        if not keep.any():
            self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
            self.starts, self.sizes, self.back = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
            return
        self.ids = self.ids[_spans(self.starts[keep], self.sizes[keep])]
        self.hashes, self.sizes = self.hashes[keep], self.sizes[keep]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.back = np.zeros(len(self.hashes), bool)

    def learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Tokenize new words and keep their ids; hashes are sorted."""
        if sum(a.nbytes for a in (self.hashes, self.starts, self.sizes, self.back, self.ids)) > self.max_bytes:
            self.forget(self.back if self.back.mean() < 0.5 else np.zeros(0, bool))
        ids = self._tokenized(words)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        starts = np.cumsum(sizes) - sizes + len(self.ids)
        at = np.searchsorted(self.hashes, hashes)
        self.ids = np.concatenate([self.ids, *ids])
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts, self.sizes = np.insert(self.starts, at, starts), np.insert(self.sizes, at, sizes)
        self.back = np.insert(self.back, at, False)

    def _found(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        return at, known

    def of_texts(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text of a column, as little-endian 32-bit bytes; null counts as empty."""
        if len(texts) == 1 and len(text := texts.cast(pa.binary())[0].as_py() or b"") > BATCH_BYTES:
            parts = (pa.array([part], pa.binary()).cast(pa.string()) for part in _parts(text))
            return [b"".join(self._of_texts(part)[0] for part in parts)]
        return self._of_texts(texts)

    def _of_texts(self, texts: pa.Array) -> list[bytes]:
        words = find_words(texts)
        hashes, first, which = np.unique(word_hashes(words, fold_case=False), return_index=True, return_inverse=True)
        at, known = self._found(hashes)
        self.back[at[known]] = True
        if not known.all():
            new = first[~known]
            body = words.data.tobytes()
            spans = zip(words.begin[new].tolist(), words.end[new].tolist(), strict=True)
            self.learn(hashes[~known], [body[a:b] for a, b in spans])
            at, known = self._found(hashes)
            if not known.all():  # some were forgotten to make room
                return self._of_texts(texts)
        sizes = self.sizes[at][which]
        ids = self.ids[_spans(self.starts[at][which], sizes)].astype("<u4").tobytes()
        ends = 4 * np.concatenate([[0], np.cumsum(sizes)])[words.starts]
        return [ids[a:b] for a, b in pairwise(ends.tolist())]


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """The words known to this process, kept from one task to the next."""
    return WordTokens(tokenizer_json)
