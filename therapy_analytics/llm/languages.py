"""Language identification by known words, then shorter and shorter character n-grams.

The model holds, for the most frequent words of labelled documents and for
the character n-grams that end them, how often each language uses them. A known
word adds its log frequency per language. An unknown word is scored by its last
characters: the longest ending that is known.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
#: Characters of the longest ending, with the word's edge as a space.
_LONGEST = 6


class LanguageModel(NamedTuple):
    """Languages, and the row of scores of each known word and word ending.

    A row has the log frequency in each language; row 0 is for what is unknown.
    """

    languages: list[str]
    words: dict[str, int]
    endings: dict[str, int]
    scores: np.ndarray


def _endings(word: str) -> list[str]:
    """Endings of a word from long to short; a short word's first has its edge."""
    edged = f" {word}"
    return [edged[-size:] for size in range(min(_LONGEST, len(edged)), 0, -1)]


def _log_frequency(counts: dict[str, np.ndarray], totals: np.ndarray) -> np.ndarray:
    return np.log((np.array(list(counts.values())) + 0.5) / (totals + 0.5 * (len(counts) + 1)))


def learn_languages(docs: DataFrame, max_docs: int = 20_000, max_words: int = 50_000) -> LanguageModel:
    """Fit the model on labelled docs (text, lang).

    It is fitted on about max_docs rows, chosen by a hash of their text, and keeps
    max_words words. Both are spread over the languages, so that a rare one is
    learnt from all it has. Rows without text or lang are left out.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    sizes = sorted((row["count"], row.lang) for row in labelled.groupBy("lang").count().collect())
    if not sizes:
        return LanguageModel([], {}, {}, np.zeros((1, 0)))
    limits, left = [], max_docs
    for at, (size, lang) in enumerate(sizes):
        wanted = min(size, -(-left // (len(sizes) - at)))
        limits += [F.lit(lang), F.lit(int(2**40 * wanted / size))]
        left -= wanted
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(2**40)) < F.element_at(F.create_map(*limits), F.col("lang")))
    words = chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]+"), F.lit(0))).alias("word"))
    counted = words.groupBy("word", "lang").agg(F.count("*").alias("n"))
    ranked = counted.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word")))
    per_word = ranked.groupBy("word").agg(F.min("rank").alias("rank"), F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"))
    rows = per_word.orderBy("rank", F.desc("n"), "word").limit(max_words).collect()
    languages = sorted({lang for row in rows for lang in row.by})
    known = {row.word: np.array([row.by.get(lang, 0) for lang in languages], float) for row in rows}
    endings: dict[int, dict[str, np.ndarray]] = {size: defaultdict(lambda: np.zeros(len(languages))) for size in range(1, _LONGEST + 1)}
    for word, n in known.items():
        for ending in _endings(word):
            endings[len(ending)][ending] += n
    totals = sum(known.values(), np.zeros(len(languages)))
    kinds = [counts for counts in (known, *endings.values()) if counts]
    scores = np.concatenate([np.zeros((1, len(languages))), *(_log_frequency(counts, totals) for counts in kinds)])
    rows_of_endings = {ending: at for at, ending in enumerate(chain(*endings.values()), len(known) + 1)}
    return LanguageModel(languages, {word: at for at, word in enumerate(known, 1)}, rows_of_endings, scores)


class WordScores(dict):
    """Row of scores of any word, remembered up to max_words."""

    def __init__(self, model: LanguageModel, max_words: int = 150_000):
        super().__init__()
        self.model, self.max_words = model, max_words

    def __missing__(self, word: str) -> int:
        at = self.model.words.get(word)
        if at is None:
            at = next((self.model.endings[e] for e in _endings(word) if e in self.model.endings), 0)
        self[word] = at
        return at

    def total(self, words: list[str]) -> np.ndarray:
        """Sum over the words of a text, a part at a time."""
        out = np.zeros(len(self.model.languages))
        for at in range(0, len(words), 50_000):
            if len(self) + 50_000 > self.max_words:
                self.clear()
            out += self.model.scores[list(map(self.__getitem__, words[at : at + 50_000]))].sum(axis=0)
        return out


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    scores = WordScores(model)
    for batch in batches:
        names, sure = [], []
        for value in batch.column("text"):
            words = _LETTERS.findall((value.as_py() or "").lower())
            # The pattern lets numbers such as ½ pass, which are no letters.
            if not model.languages or not any(map(str.isalpha, chain.from_iterable(words))):
                names.append(UNKNOWN)
                sure.append(0.0)
                continue
            total = scores.total(words)
            best = int(total.argmax())
            names.append(model.languages[best])
            sure.append(float(1 / np.exp(total - total[best]).sum()))
        keep = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*keep, pa.array(names, pa.string()), pa.array(sure, pa.float64())],
            names=[*(n for n in batch.schema.names if n != "text"), "lang_pred", "score"],
        )
        # Workers live on between tasks, so what Arrow keeps for later would add up.
        pa.default_memory_pool().release_unused()


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Most likely language of each row of docs (doc_id, text), from its whole text.

    Returns doc_id, lang_pred (a learnt language) and score, its probability
    from 0 to 1. A null text, or one without a letter, gives 'und' and 0, as does
    every text if nothing was learnt. Equally likely languages are decided by
    name. Rows are handled one by one, whatever their doc_id; other columns are
    ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(partial(_predict, model=model), "doc_id long, lang_pred string, score double")
