"""Secrets in documents: fixed formats, and a character network for tokens that only look like one.

Assigned passwords and tokens, access key ids and long hexadecimal strings are found by expressions. All
other tokens of secret-like characters are candidates for a small convolutional network that reads the token
and the text around it; a long token is read in overlapping pieces, and its likeliest piece counts. It is trained in numpy on labelled findings. Its threshold is the
highest that still finds the wanted share of held-out secrets; the share of false alarms there is kept with it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.arrays import text_slices
from branchwise.llm.documents import read_documents

# Formats in order of precedence: expression, group whose length counts, and its least length.
FORMATS = {
    "assign": (re.compile(rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(rb"[0-9a-f]{16,}"), 0, 16),
}
LEARNED = "learned"

#: A candidate has this many token characters in a row. It is read in pieces, each with the text around it.
LEAST_LENGTH, TOKEN_BYTES, BEFORE_BYTES, AFTER_BYTES = 16, 40, 20, 8

#: Rows of the corpus from which labelled findings are taken, and findings of each label used for training.
SAMPLE_ROWS, SAMPLE_FINDINGS = 4000, 3000

#: Secrets that every two megabytes of text with any secret give at least, redrawn ones included.
LEAST_FINDINGS = 1500
RECALL = 0.95

CHARACTERS, WIDTH, FILTERS, REACH = 128, 8, 16, 4
EPOCHS, BATCH, RATE = 12, 64, 0.02

_TOKEN = np.zeros(256, bool)
_TOKEN[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = True
_JOINTS = np.frombuffer(b"/-_", np.uint8)
_BASE64 = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


class Network(NamedTuple):
    """Character vectors, filters, output weights, the threshold of the score, and the share of held-out harmless pieces that reach it."""

    characters: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    threshold: float
    false_alarms: float = 0.0


def separated(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a slice with a line feed after each, which no expression matches, and their new offsets."""
    return np.insert(data, offsets[1:], 10), offsets + np.arange(len(offsets))


def format_matches(text: bytes) -> Iterator[tuple[int, int, int]]:
    """``(start, end, kind)`` of all matches long enough, kind by kind."""
    for kind, (expression, group, least) in enumerate(FORMATS.values()):
        for match in expression.finditer(text):
            if match.end(group) - match.start(group) >= least:
                yield match.start(), match.end(), kind


def token_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of token characters long enough to be a candidate."""
    inside = np.concatenate(([False], _TOKEN[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    chosen = ends - starts >= LEAST_LENGTH
    return starts[chosen], ends[chosen]


def pieces(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Candidates in pieces of at most ``TOKEN_BYTES``, three quarters of each also in the next: index of the candidate, start and end."""
    step = TOKEN_BYTES // 4
    last = np.maximum(ends - TOKEN_BYTES, starts)
    counts = 1 + -(-(last - starts) // step)
    owners = np.repeat(np.arange(len(starts)), counts)
    place = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = np.minimum(starts[owners] + step * place, last[owners])
    return owners, begins, np.minimum(begins + TOKEN_BYTES, ends[owners])


def overlapping(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which ranges overlap one of the ``(start, end)`` spans."""
    if not len(spans):
        return np.zeros(len(starts), bool)
    spans = spans[np.argsort(spans[:, 0])]
    reach = np.maximum.accumulate(spans[:, 1])
    before = np.searchsorted(spans[:, 0], ends)
    return (before > 0) & (reach[np.maximum(before - 1, 0)] > starts)


def views(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What the network reads of each piece: text before, the piece itself, text after; zeros past a line."""
    padded = np.concatenate((np.full(BEFORE_BYTES, 10, np.uint8), data, np.full(max(TOKEN_BYTES, AFTER_BYTES), 10, np.uint8)))
    before = padded[starts[:, None] + np.arange(BEFORE_BYTES)]
    cut = np.maximum.accumulate((before == 10)[:, ::-1], axis=1)[:, ::-1]
    token = np.arange(TOKEN_BYTES)
    inner = np.where(token < (ends - starts)[:, None], padded[starts[:, None] + BEFORE_BYTES + token], 0)
    after = padded[ends[:, None] + BEFORE_BYTES + np.arange(AFTER_BYTES)]
    after = np.where(np.maximum.accumulate(after == 10, axis=1), 0, after)
    return np.minimum(np.concatenate((np.where(cut, 0, before), inner, after), axis=1), CHARACTERS - 1)


def _forward(network: Network, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Patches of neighbouring characters, filter responses, and pooled features of each view."""
    vectors = network.characters[seen]
    patches = np.concatenate([vectors[:, k:seen.shape[1] - REACH + 1 + k] for k in range(REACH)], axis=2)
    responses = np.maximum(patches @ network.filters, 0)
    return patches, responses, np.concatenate((responses.max(axis=1), responses[:, BEFORE_BYTES:BEFORE_BYTES + 16].mean(axis=1)), axis=1)


def scores(network: Network, seen: np.ndarray) -> np.ndarray:
    """Log odds that each view shows a secret."""
    if not len(seen):
        return np.zeros(0)
    return np.concatenate([_forward(network, part)[2] @ network.output[:-1] + network.output[-1]
                           for part in np.array_split(seen, len(seen) // 4096 + 1)])


def token_scores(network: Network, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log odds that each candidate holds a secret: those of its likeliest piece."""
    best = np.full(len(starts), -np.inf)
    owners, begins, stops = pieces(starts, ends)
    for first in range(0, len(owners), 1 << 15):
        part = slice(first, first + (1 << 15))
        np.maximum.at(best, owners[part], scores(network, views(data, begins[part], stops[part])))
    return best


def train(seen: np.ndarray, labels: np.ndarray, seed: int = 2) -> Network:
    """Fit the network by Adagrad on four fifths of the findings, and its threshold on the others."""
    rng = np.random.default_rng(seed)
    network = Network(rng.normal(0, 0.3, (CHARACTERS, WIDTH)), rng.normal(0, 0.2, (REACH * WIDTH, FILTERS)), rng.normal(0, 0.1, 2 * FILTERS + 1), 0.0)
    if len(labels) < 10 or labels.min() == labels.max():
        return network._replace(threshold=np.inf)
    order = rng.permutation(len(labels))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    memory = [np.full_like(p, 1e-3) for p in network[:3]]
    for _ in range(EPOCHS):
        for start in range(0, len(used), BATCH):
            chosen = used[start:start + BATCH]
            patches, responses, features = _forward(network, seen[chosen])
            error = (1 / (1 + np.exp(-np.clip(features @ network.output[:-1] + network.output[-1], -30, 30))) - labels[chosen]) / len(chosen)
            back = np.zeros_like(responses)
            pull = error[:, None] * network.output[:-1]
            rows, columns = np.ogrid[:len(chosen), :FILTERS]
            back[rows, responses.argmax(axis=1), columns] += pull[:, :FILTERS]
            back[:, BEFORE_BYTES:BEFORE_BYTES + 16] += pull[:, None, FILTERS:] / 16
            back *= responses > 0
            into = back @ network.filters.T
            vectors = np.zeros_like(network.characters)
            for k in range(REACH):
                np.add.at(vectors, seen[chosen][:, k:seen.shape[1] - REACH + 1 + k], into[:, :, k * WIDTH:(k + 1) * WIDTH])
            gradients = (vectors, np.einsum("npi,npf->if", patches, back), np.concatenate((error @ features, [error.sum()])))
            for parameter, total, gradient in zip(network, memory, gradients):
                total += gradient**2
                parameter -= RATE * gradient / np.sqrt(total)
    found = scores(network, seen[held])
    secrets, harmless = found[labels[held] == 1], found[labels[held] == 0]
    if not len(secrets):
        return network._replace(threshold=np.inf)
    threshold = float(np.quantile(secrets, 1 - RECALL, method="lower"))
    return network._replace(threshold=threshold, false_alarms=float((harmless >= threshold).mean()) if len(harmless) else 0.0)


def _letters(data: np.ndarray) -> np.ndarray:
    """The ASCII letters of a text without what stands between them."""
    return data[((data | 32) >= 97) & ((data | 32) <= 122)]


def _with_long_words(shown: np.ndarray, length: np.ndarray, data: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Add a copy of each view with a long word of the text's own letters in place of its token, a quarter of them in capitals."""
    letters = _letters(data)
    if len(letters) < 2 * TOKEN_BYTES or not len(shown):
        return shown, length
    sizes = rng.integers(LEAST_LENGTH, TOKEN_BYTES * 3 // 4, len(shown))
    words = letters[rng.integers(0, len(letters) - TOKEN_BYTES, len(shown))[:, None] + np.arange(TOKEN_BYTES)] | 32
    words[rng.random(len(words)) < 0.25] -= 32
    longer = shown.copy()
    longer[:, BEFORE_BYTES:BEFORE_BYTES + TOKEN_BYTES] = np.where(np.arange(TOKEN_BYTES) < sizes[:, None], words, 0)
    return np.concatenate((shown, longer)), np.concatenate((length, sizes))


def _add_prefixes(tokens: np.ndarray, length: np.ndarray, data: np.ndarray, rng: np.random.Generator) -> None:
    """Let a third of the tokens begin with letters of the text and a joint, where enough random characters remain."""
    letters = _letters(data)
    if len(letters) < 2 * TOKEN_BYTES:
        return
    sizes = rng.integers(3, 10, len(tokens))
    chosen = np.flatnonzero((rng.random(len(tokens)) < 1 / 3) & (length - sizes >= LEAST_LENGTH - 2))
    words = letters[rng.integers(0, len(letters) - TOKEN_BYTES, len(chosen))[:, None] + np.arange(TOKEN_BYTES)] | 32
    place = np.arange(TOKEN_BYTES)
    tokens[chosen] = np.where(place < sizes[chosen, None], words, tokens[chosen])
    tokens[chosen, sizes[chosen]] = rng.choice(_JOINTS, len(chosen))


def labelled_findings(texts: pd.Series, seed: int = 9) -> tuple[np.ndarray, np.ndarray]:
    """Views and labels for training, from texts in which the formats mark the secrets.

    Format matches are secrets; they are shown in their own alphabet and redrawn from base 64, most of
    them with the text around a harmless token, so that the network cannot rely on a key word. Some begin with a word, as
    the keys of many services do. Other long tokens are harmless, and so are words joined to paths, names and longer
    words; they are shown as they are and with a number at the end.
    """
    rng = np.random.default_rng(seed)
    seen, labels = [], []
    for part in text_slices(pa.array(texts, pa.string())):
        data, _ = separated(part.data, part.offsets)
        spans = np.array([(s, e) for s, e, _ in format_matches(data.tobytes())], np.int64).reshape(-1, 2)
        _, starts, ends = pieces(*token_runs(data))
        marked = overlapping(starts, ends, spans)
        around = np.zeros((0, BEFORE_BYTES + TOKEN_BYTES + AFTER_BYTES), np.uint8)
        for secret in (False, True):
            own = np.flatnonzero(marked == secret)
            own = rng.permutation(own)[:SAMPLE_FINDINGS]
            shown, length = views(data, starts[own], ends[own]), ends[own] - starts[own]
            if not secret:
                begins = rng.integers(0, len(data), min(SAMPLE_FINDINGS, len(data) // 2000))
                stops = np.minimum(begins + rng.integers(LEAST_LENGTH, TOKEN_BYTES + 1, len(begins)), len(data))
                plain = (stops - begins >= LEAST_LENGTH) & ~overlapping(begins, stops, spans)
                joined = np.where(_TOKEN[data], data, rng.choice(_JOINTS, len(data)))
                shown = np.concatenate((shown, views(joined, begins[plain], stops[plain])))
                length = np.concatenate((length, (stops - begins)[plain]))
                shown, length = _with_long_words(shown, length, data, rng)
            # Few findings are redrawn more often, so that a small corpus teaches and tests the look of random characters as well.
            times = -(-LEAST_FINDINGS // max(len(shown), 1)) if secret else 1
            changed, length = np.repeat(shown, times, axis=0), np.repeat(length, times)
            token = changed[:, BEFORE_BYTES:BEFORE_BYTES + TOKEN_BYTES]
            if secret:
                token[:] = np.where(token > 0, rng.choice(_BASE64, token.shape), 0)
                _add_prefixes(token, length, data, rng)
                for one in (shown, changed):
                    moved = np.flatnonzero(rng.random(len(one)) < 0.8)
                    other = around[rng.integers(0, len(around), len(moved))] if len(around) else np.zeros((len(moved), one.shape[1]), np.uint8)
                    one[moved, :BEFORE_BYTES], one[moved, -AFTER_BYTES:] = other[:, :BEFORE_BYTES], other[:, -AFTER_BYTES:]
            else:
                around = shown
                for k in range(1, 5):
                    token[np.arange(len(token)), length - k] = rng.integers(48, 58, len(token))
            seen += [shown, changed]
            labels += [np.full(len(shown) + len(changed), int(secret))]
    if not seen:
        return np.zeros((0, BEFORE_BYTES + TOKEN_BYTES + AFTER_BYTES), np.uint8), np.zeros(0, np.int64)
    return np.concatenate(seen), np.concatenate(labels)


def fit_secret_network(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Network:
    """Train on the labelled findings of at most ``SAMPLE_ROWS`` documents of up to 10,000 bytes, chosen by a hash of their id."""
    draw = F.xxhash64(F.lit(4), id_column).alias("draw")
    # The last draw of the sample comes first, so that only the sampled texts leave their tasks.
    last = documents.select(draw).orderBy("draw").limit(SAMPLE_ROWS).agg(F.max("draw")).first()[0]
    sample = (documents.select(draw, F.col(text_column).alias("text")).where((F.col("draw") <= F.lit(last)) & (F.octet_length("text") <= 10_000))
              .orderBy("draw", "text").limit(SAMPLE_ROWS).toPandas())
    return train(*labelled_findings(sample["text"]))


def find_secrets(documents: DataFrame, network: Network, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of secrets in every whole text.

    Returns per row the id, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (SHA-256 of the format
    spans) and ``spans`` (all spans, those of kind ``learned`` included). Spans are written ``kind:start:end``
    in code points, end exclusive, by start and then kind, joined by commas. NULL and empty texts have none.
    """
    kind_of_id = documents.select(id_column).schema[0].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(network)
    kinds = [*FORMATS, LEARNED]
    names = [id_column, *(f"n_{k}" for k in FORMATS), "base_sha256", "spans"]

    def run(batches):
        nothing = hashlib.sha256(b"").hexdigest()
        for batch in batches:
            for part in text_slices(batch.column(text_column)):
                data, offsets = separated(part.data, part.offsets)
                spans = np.array(list(format_matches(data.tobytes())), np.int64).reshape(-1, 3)
                starts, ends = token_runs(data)
                free = ~overlapping(starts, ends, spans[:, :2])
                starts, ends = starts[free], ends[free]
                likely = token_scores(shared.value, data, starts, ends) >= shared.value.threshold
                added = np.stack((starts[likely], ends[likely], np.full(likely.sum(), len(FORMATS))), axis=1)
                spans = np.concatenate((spans, added))
                spans = spans[np.lexsort((spans[:, 2], spans[:, 0]))]
                points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                rows = np.searchsorted(offsets, spans[:, 0], "right") - 1
                count = len(offsets) - 1
                written, digests = [""] * count, [nothing] * count
                for row in np.unique(rows):
                    own = spans[rows == row] if len(spans) < 64 else spans[np.searchsorted(rows, row):np.searchsorted(rows, row, "right")]
                    base = points[offsets[row]]
                    text = [(k, f"{kinds[k]}:{points[s] - base}:{points[e] - base}") for s, e, k in own]
                    written[row] = ",".join(t for _, t in text)
                    digests[row] = hashlib.sha256(",".join(t for k, t in text if k < len(FORMATS)).encode()).hexdigest()
                counts = [pa.array(np.bincount(rows[spans[:, 2] == k], minlength=count), pa.int64()) for k in range(len(FORMATS))]
                yield pa.RecordBatch.from_arrays([batch.column(id_column)[part.first:part.last], *counts, pa.array(digests, pa.string()),
                                                  pa.array(written, pa.string())], names)

    return documents.select(id_column, text_column).mapInArrow(
        run, f"{id_column} {kind_of_id}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document."""
    documents = read_documents(spark, root)
    return find_secrets(documents, fit_secret_network(documents))
