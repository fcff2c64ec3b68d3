"""Quality rules for documents, applied as a short-circuit cascade.

A rule rejects documents by one measure of their text. The cascade runs the rules one after another, and
each rule sees only what the rules before it passed. Their order is chosen from a sample: every rule is
timed there and its rejections counted, and rules go by rejections per second of cost, best first. The
order decides how fast the cascade runs, never which documents it keeps.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.arrays import SEPARATORS, Hasher, find_words, row_numbers, sums_between, text_slices, windows
from branchwise.llm.documents import read_documents

#: Rows read to choose the order of the rules.
SAMPLE_ROWS = 512
REPEAT_WINDOW = 8

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_CONTINUES = (np.arange(256) & 0xC0) == 0x80
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = _UPPER | np.roll(_UPPER, 32)
_STOPS = np.zeros(256, bool)
_STOPS[list(b"!?")] = True


class Texts:
    """Texts of one slice, with words and hashes computed when a rule first asks for them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        self._words = self._hasher = None

    def select(self, rows: np.ndarray) -> Texts:
        """The texts of some rows alone."""
        if rows.all():
            return self
        lengths = np.diff(self.offsets)
        return Texts(self.data[np.repeat(rows, lengths)], np.concatenate(([0], np.cumsum(lengths[rows]))))

    @property
    def words(self):
        if self._words is None:
            self._words = find_words(self.data, self.offsets)
        return self._words

    @property
    def hasher(self) -> Hasher:
        if self._hasher is None:
            self._hasher = Hasher(self.data)
        return self._hasher

    def count(self, table: np.ndarray) -> np.ndarray:
        """Bytes of each text that a lookup table marks."""
        return sums_between(table[self.data], self.offsets)


def word_counts(texts: Texts) -> np.ndarray:
    return np.diff(texts.words.rows)


def word_characters(texts: Texts) -> np.ndarray:
    """Code points inside words."""
    return texts.count(~(SEPARATORS | _CONTINUES))


def symbol_counts(texts: Texts) -> np.ndarray:
    return texts.count(_SYMBOLS)


def _later_copies(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort order of ``(row, hash)`` and, in that order, whether an item equals the one before it."""
    order = np.lexsort((hashes, rows))
    equal = np.zeros(len(order), bool)
    equal[1:] = (hashes[order][1:] == hashes[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    return order, equal


def repeated_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of the text."""
    if not len(texts.data):
        return np.zeros(len(texts.offsets) - 1, np.int64)
    breaks = np.flatnonzero(texts.data == 10)
    inner = texts.offsets[1:-1]
    starts = np.unique(np.concatenate(([0], breaks + 1, inner)))
    starts = starts[starts < len(texts.data)]
    ends = np.concatenate((starts[1:], [len(texts.data)]))
    ends = ends - (texts.data[ends - 1] == 10)
    filled = np.searchsorted(texts.words.starts, ends) > np.searchsorted(texts.words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    order, equal = _later_copies(rows, texts.hasher(starts, ends))
    return np.bincount(rows[order][equal], minlength=len(texts.offsets) - 1)


def repeated_words(texts: Texts, length: int = REPEAT_WINDOW) -> np.ndarray:
    """Words inside windows of ``length`` words that occur at least twice in the text."""
    words = texts.words
    hashes, whole = windows(texts.hasher(words.starts, words.ends), words.rows, length)
    starts = np.flatnonzero(whole)
    rows = row_numbers(words.rows)[starts]
    # Hashes that also carry the row find repeats with one plain sort; most texts have none.
    keys = hashes[starts] ^ (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(words.rows) - 1, np.int64)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    starts = starts[twice[at] == keys]
    steps = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return sums_between(np.cumsum(steps[:-1]) > 0, words.rows)


def stuttered_words(texts: Texts) -> np.ndarray:
    """Words that equal the word before them."""
    words = texts.words
    hashes = texts.hasher(words.starts, words.ends)
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[words.rows[:-1][np.diff(words.rows) > 0]] = False
    return sums_between(same, words.rows)


class Rule(NamedTuple):
    """Rejects the texts for which ``rejects`` is true."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


RULES = (
    # Running text has hardly any of these symbols; debris and tables have one at every word.
    Rule("symbols", lambda t: 10 * symbol_counts(t) > word_counts(t)),
    Rule("capitals", lambda t: 2 * t.count(_UPPER) > t.count(_LETTER)),
    Rule("exclamations", lambda t: 5 * t.count(_STOPS) > word_counts(t)),
    Rule("repeated lines", lambda t: 2 * repeated_lines(t) > np.maximum(8, t.count(np.arange(256) == 10))),
    Rule("stutter", lambda t: 10 * stuttered_words(t) > 3 * word_counts(t)),
    Rule("repeated words", lambda t: 10 * repeated_words(t) > 3 * word_counts(t)),
    Rule("word length", lambda t: (word_characters(t) < 2 * word_counts(t)) | (word_characters(t) > 30 * word_counts(t))),
)


def cascade(texts: Texts, rules: tuple[Rule, ...], open_rows: np.ndarray) -> np.ndarray:
    """Index of the first rule that rejects each text, or -1; rows outside ``open_rows`` are not judged."""
    verdict = np.full(len(open_rows), -1, np.int32)
    rows = np.flatnonzero(open_rows)
    texts = texts.select(open_rows)
    for index, rule in enumerate(rules):
        if not len(rows):
            break
        rejected = rule.rejects(texts)
        verdict[rows[rejected]] = index
        rows, texts = rows[~rejected], texts.select(~rejected)
    return verdict


def order_rules(documents: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """Rules by rejections per second of cost, estimated on ``SAMPLE_ROWS`` rows inside Spark tasks."""

    def trial(batches):
        for batch in batches:
            for part in text_slices(batch.column(text_column)):
                for index, rule in enumerate(rules):
                    began = time.thread_time()
                    rejected = int(rule.rejects(Texts(part.data, part.offsets)).sum())
                    yield pa.RecordBatch.from_pydict({"rule": [index], "rejected": [rejected], "cost": [time.thread_time() - began]})

    found = (documents.select(text_column).limit(SAMPLE_ROWS).mapInArrow(trial, "rule long, rejected long, cost double")
             .groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("cost").alias("cost")).collect())
    gain = {r["rule"]: r["rejected"] / max(r["cost"], 1e-9) for r in found}
    return tuple(rules[k] for k in sorted(range(len(rules)), key=lambda k: -gain.get(k, 0.0)))


def judge_quality(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_words: int = 20,
                  most_repeated: int = 30, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Documents with fewer than ``least_words`` words, or more than ``most_repeated`` percent of their words
    in repeated windows, fail outright (``base_failed``); the others go through the cascade. Returns the id,
    the measures, ``base_failed``, ``kept`` and ``rejected_by`` (the rule, or NULL). NULL and empty texts
    have no words and fail. Where several rules reject a document, the first in the chosen order is named.
    """
    ordered = order_rules(documents, text_column, rules)
    kind = documents.select(id_column).schema[0].dataType.simpleString()
    names = [id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"]

    def run(batches):
        for batch in batches:
            for part in text_slices(batch.column(text_column)):
                texts = Texts(part.data, part.offsets)
                words, repeats = word_counts(texts), repeated_words(texts)
                failed = (words < least_words) | (100 * repeats > most_repeated * words)
                verdict = cascade(texts, ordered, ~failed)
                measures = (words, word_characters(texts), symbol_counts(texts), repeated_lines(texts), repeats)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_column)[part.first:part.last], *(pa.array(m, pa.int64()) for m in measures),
                     pa.array(failed), pa.array(~failed & (verdict < 0)),
                     pa.array([ordered[v].name if v >= 0 else None for v in verdict], pa.string())], names)

    return documents.select(id_column, text_column).mapInArrow(
        run, f"{id_column} {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "base_failed boolean, kept boolean, rejected_by string")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(read_documents(spark, root)).drop("rejected_by")
