"""Find benchmark items that documents repeat, word for word or with edits.

Windows of about a benchmark item's length slide over every document. Random walks (CGK embeddings) turn a
window's words into a longer sequence in which few edits leave most positions equal, so edit distance
becomes Hamming distance. Hashes of a few sampled positions put windows and items into common buckets;
many repetitions make a miss unlikely, and every candidate is settled by its exact edit distance.

Before a window is embedded, it has to share enough word pairs with the benchmark: an item of L words
within k edits keeps at least L - 1 - 2k of its word pairs, so this test loses nothing.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.arrays import LOWER, Hasher, find_words, mix, row_numbers, text_slices, windows
from branchwise.llm.documents import read_documents

#: Benchmark items handled in one pass over the documents; larger benchmarks take several passes.
BLOCK_ITEMS = 5000

#: Defaults: items below the first length are too common to tell anything; below the second they have to match exactly.
LEAST_WORDS, LEAST_EDITED_WORDS = 4, 8

WALKS, SAMPLES, SAMPLED_POSITIONS = 8, 12, 3


class Items(NamedTuple):
    """A block of benchmark items: ids, word hashes, allowed edits, and their sorted distinct word pairs."""

    ids: list[int]
    words: list[np.ndarray]
    edits: list[int]
    pairs: np.ndarray
    least_edited: int


def text_words(text: str) -> np.ndarray:
    """Hashes of the words of one text, A-Z in lower case."""
    data = LOWER[np.frombuffer(text.encode(), np.uint8)]
    words = find_words(data, np.array([0, len(data)]))
    return Hasher(data)(words.starts, words.ends)


def prepare_items(rows: list[tuple[int, str | None]], edit_percent: int, least_words: int, least_edited_words: int) -> Items:
    ids, words, edits = [], [], []
    for item, text in rows:
        found = text_words(text or "")
        if len(found) >= max(1, least_words):
            ids.append(item)
            words.append(found)
            edits.append(len(found) * edit_percent // 100 if len(found) >= least_edited_words else 0)
    pairs = [windows(w, np.array([0, len(w)]), 2)[0][:len(w) - 1] for w in words]
    return Items(ids, words, edits, np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.uint64), max(2, least_edited_words))


def embed(words: np.ndarray, walk: int) -> np.ndarray:
    """CGK embedding of equally long word sequences (one per row) by one random walk.

    At every step the current word is written down, and a coin that depends on the step and the word
    decides whether to move on to the next. Past the end, zeros are written.
    """
    count, length = words.shape
    padded = np.concatenate((words, np.zeros((count, 1), np.uint64)), axis=1).ravel()
    begins = np.arange(count) * (length + 1)
    ends, at = begins + length, begins
    coins = np.random.default_rng([3, walk]).integers(0, 1 << 63, 2 * length, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    steps = np.empty((2 * length, count), np.uint64)
    for step, coin in enumerate(coins):
        steps[step] = padded[at]
        at = np.minimum(at + ((steps[step] * coin) >> np.uint64(63)).astype(np.int64), ends)
    return steps


def bucket_keys(words: np.ndarray) -> np.ndarray:
    """Bucket of each sequence in each repetition: hashes of sampled positions of its embeddings."""
    length = words.shape[1]
    keys = np.empty((len(words), WALKS * SAMPLES), np.uint64)
    for walk in range(WALKS):
        steps = embed(words, walk)
        draws = np.random.default_rng([walk, length])
        for sample in range(SAMPLES):
            chosen = draws.integers(0, 2 * length, SAMPLED_POSITIONS)
            key = np.full(len(words), walk * SAMPLES + sample + 1, np.uint64)
            for position in chosen:
                key = mix(key * np.uint64(0xFF51AFD7ED558CCD) + steps[position])
            keys[:, walk * SAMPLES + sample] = key
    return keys


def edit_distances(item: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest word edits between ``item`` and any part of each text, and where that part ends."""
    ladder = np.arange(texts.shape[1] + 1)
    row = np.zeros((len(texts), texts.shape[1] + 1), np.int64)
    for index, word in enumerate(item):
        new = np.full_like(row, index + 1)
        new[:, 1:] = np.minimum(row[:, :-1] + (texts != word), row[:, 1:] + 1)
        row = np.minimum.accumulate(new - ladder, axis=1) + ladder
    return row.min(axis=1), row.argmin(axis=1)


def window_length(words: int, least: int) -> int:
    """Length of the windows compared with an item: the item's own, rounded down to one of a few steps from ``least``."""
    length = least
    while max(length + 1, length * 5 // 4) <= words:
        length = max(length + 1, length * 5 // 4)
    return length


class SortedKeys:
    """Hashes with an owner each, looked up by binary search."""

    def __init__(self, keys: np.ndarray, owners: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.owners = keys[order], owners[order]

    def owners_of(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a position in ``wanted`` and an owner of the same hash, by position."""
        low, high = np.searchsorted(self.keys, wanted), np.searchsorted(self.keys, wanted, "right")
        hits = np.flatnonzero(high > low)
        counts = (high - low)[hits]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(hits, counts), self.owners[np.repeat(low[hits], counts) + within]


class Finder:
    """Finds the items of one block in slices of documents."""

    def __init__(self, items: Items):
        self.items = items
        exact, self.edited = defaultdict(list), defaultdict(list)
        for index, words in enumerate(items.words):
            if len(words) < items.least_edited:
                exact[len(words)].append(index)
            else:
                self.edited[window_length(len(words), items.least_edited)].append(index)
        self.exact = {n: SortedKeys(np.array([windows(items.words[k], np.array([0, n]), n)[0][0] for k in own]), np.array(own))
                      for n, own in exact.items()}
        self.buckets = {n: SortedKeys(bucket_keys(np.stack([items.words[k][:n] for k in own])).ravel(), np.repeat(own, WALKS * SAMPLES))
                        for n, own in self.edited.items()}
        if self.edited:
            # A window of L words is covered by ceil(L / span) stretches of the shortest length; one holds its share of pairs.
            self.span = min(self.edited)
            self.needed = {n: n - 1 - 2 * max(items.edits[k] for k in own) for n, own in self.edited.items()}
            self.share = min(-(-need // -(-n // self.span)) for n, need in self.needed.items())

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> dict[int, np.ndarray]:
        """First words, by window length, of the windows that hold enough word pairs of the benchmark."""
        pairs, whole = windows(hashes, bounds, 2)
        at = np.minimum(np.searchsorted(self.items.pairs, pairs), len(self.items.pairs) - 1)
        hits = np.concatenate(([0], np.cumsum((self.items.pairs[at] == pairs) & whole)))
        n = len(hashes)
        dense = np.zeros(n + 1, np.int64)
        dense[1:] = np.cumsum(hits[np.minimum(np.arange(n) + self.span, n)] - hits[:-1] >= self.share)
        longest = max(self.edited)
        near = np.flatnonzero(dense[np.minimum(np.arange(n) + longest, n)] > dense[:-1])
        return {length: near[hits[np.minimum(near + length, n)] - hits[near] >= need] for length, need in self.needed.items()}

    def find(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int]]:
        """``(row, item index, first word, edits)`` of the closest occurrence of every item found in each row."""
        data = LOWER[data]
        words = find_words(data, offsets)
        hashes = Hasher(data)(words.starts, words.ends)
        if not len(hashes):
            return []
        rows = row_numbers(words.rows)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for length, own in self.exact.items():
            runs, whole = windows(hashes, words.rows, length)
            starts = np.flatnonzero(whole)
            at, owners = own.owners_of(runs[starts])
            starts = starts[at]
            # Starts rise, so the first of each row and item is its first occurrence.
            for k in np.unique(rows[starts] * len(self.items.ids) + owners, return_index=True)[1]:
                row = int(rows[starts[k]])
                best[row, int(owners[k])] = (0, int(starts[k] - words.rows[row]))
        if self.edited:
            padded = np.concatenate((hashes, np.zeros(2 * max(map(len, self.items.words)), np.uint64)))
            for length, starts in self.candidates(hashes, words.rows).items():
                for part in np.array_split(starts, len(starts) // 20_000 + 1):
                    self._settle(length, part, padded, words.rows, rows, best)
        return [(row, index, start, edits) for (row, index), (edits, start) in best.items()]

    def _settle(self, length, starts, padded, bounds, rows, best) -> None:
        """Look candidate windows up in the buckets and keep those within an item's edit distance."""
        if not len(starts):
            return
        around = starts[:, None] + np.arange(length)
        inside = around < bounds[rows[starts] + 1][:, None]
        keys = bucket_keys(np.where(inside, padded[around], 0)).ravel()
        at, owners = self.buckets[length].owners_of(keys)
        pairs = np.unique(np.stack((starts[at // (WALKS * SAMPLES)], owners), axis=1), axis=0)
        for index in np.unique(pairs[:, 1]):
            item, edits = self.items.words[index], self.items.edits[index]
            own = pairs[pairs[:, 1] == index, 0]
            first = np.maximum(own - edits, bounds[rows[own]])
            around = first[:, None] + np.arange(len(item) + 2 * edits)
            inside = around < bounds[rows[own] + 1][:, None]
            distance, end = edit_distances(item, np.where(inside, padded[np.minimum(around, len(padded) - 1)], 0))
            for k in np.flatnonzero(distance <= edits):
                row = int(rows[own[k]])
                found = (int(distance[k]), int(max(0, first[k] + end[k] - len(item) - bounds[row])))
                best[row, int(index)] = min(found, best.get((row, int(index)), found))


def item_finders(benchmark: DataFrame, edit_percent: int, least_words: int = LEAST_WORDS, least_edited_words: int = LEAST_EDITED_WORDS) -> Iterator[Broadcast]:
    """Finders for all benchmark items, in blocks of ``BLOCK_ITEMS`` items on average."""
    blocks = max(1, -(-benchmark.count() // BLOCK_ITEMS))
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text").collect()
        items = prepare_items([(r[0], r[1]) for r in rows], edit_percent, least_words, least_edited_words)
        if items.ids:
            yield benchmark.sparkSession.sparkContext.broadcast(Finder(items))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    edit_percent: int = 15, least_words: int = LEAST_WORDS, least_edited_words: int = LEAST_EDITED_WORDS) -> DataFrame:
    """Benchmark items found in documents.

    Returns one row for each row of ``documents`` and item that it holds within ``edit_percent`` percent of
    the item's words in edits: the document's id, ``item_id``, ``first_word`` (from 0) and ``edits`` of the
    closest occurrence. NULL and empty texts match nothing. Items with fewer than ``least_words`` words are left out, with 1
    none is; those with fewer than ``least_edited_words`` have to occur word for word. Repeated rows each have their own.
    Each block of benchmark items takes its own pass over the documents.
    """
    schema = f"{id_column} {documents.select(id_column).schema[0].dataType.simpleString()}, item_id long, first_word long, edits long"
    found = documents.sparkSession.createDataFrame([], schema)
    for shared in item_finders(benchmark, edit_percent, least_words, least_edited_words):

        def run(batches, shared=shared):
            for batch in batches:
                for part in text_slices(batch.column(text_column)):
                    leaks = shared.value.find(part.data, part.offsets)
                    if leaks:
                        row, index, start, edits = (np.array(c) for c in zip(*leaks))
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(id_column).take(pa.array(row + part.first)), pa.array([shared.value.items.ids[k] for k in index], pa.int64()),
                             pa.array(start, pa.int64()), pa.array(edits, pa.int64())], [id_column, "item_id", "first_word", "edits"])

        found = found.unionByName(documents.select(id_column, text_column).mapInArrow(run, schema))
    return found


def drop_leaking(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", edit_percent: int = 15,
                 least_words: int = LEAST_WORDS, least_edited_words: int = LEAST_EDITED_WORDS) -> DataFrame:
    """The rows whose text holds no benchmark item (as in ``benchmark_leaks``), with their columns unchanged."""
    for shared in item_finders(benchmark, edit_percent, least_words, least_edited_words):

        def run(batches, shared=shared):
            for batch in batches:
                for part in text_slices(batch.column(text_column)):
                    clean = np.ones(part.last - part.first, bool)
                    clean[[leak[0] for leak in shared.value.find(part.data, part.offsets)]] = False
                    yield batch.slice(part.first, len(clean)).filter(pa.array(clean))

        documents = documents.mapInArrow(run, documents.schema)
    return documents


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """All benchmark items that documents repeat."""
    return benchmark_leaks(read_documents(spark, root), read_documents(spark, root, "benchmark"))
