"""Resample documents so that their wording follows that of a target collection.

A text's features are its runs of one to a few words, hashed into buckets by CRC-32. A bucket that is more common
in the target than among the documents has a positive gain. A document weighs as much as its features gain on
average, and adding Gumbel noise to the weights turns "take the highest" into sampling without replacement.

Each text is read once, with one space between words, and its running CRC is stored at the end of every word.
A CRC is linear over GF(2): moving the CRC of a prefix past the bytes that follow it and adding the CRC of the
longer prefix cancels the shared part and leaves the CRC of the run of words between both. So runs of any length cost
two look-ups in the stored CRCs, and no text is hashed twice.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchwise.llm.arrays import text_slices
from branchwise.llm.documents import read_documents
from branchwise.operators.ranking import number_rows
from branchwise.sources.workspace import ensure_checkpoint_dir

BUCKETS, LONGEST = 10_000, 2

# A-Z become a-z; digits, letters and all bytes beyond ASCII stay; everything else separates words.
NORMALISED = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256))

_BITS = np.arange(32, dtype=np.uint32)


def _combine(images: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Apply a linear map over GF(2), given by the images of single bits, to each value."""
    chosen = (values[..., None] >> _BITS[:len(images)]) & np.uint32(1)
    return np.bitwise_xor.reduce(np.where(chosen, images, np.uint32(0)), axis=-1)


@lru_cache(maxsize=8)
def _shifts(digit: int) -> np.ndarray:
    """What 0 to 63 times ``64**digit`` more bytes make of each byte of a CRC: an array by count, place and byte."""
    bits = np.uint32(1) << _BITS
    if digit:
        # 64 steps of the lower digit are one of this digit.
        step = shift(bits, np.full(32, 64**digit - 64**(digit - 1)), digit)
        step = shift(step, np.full(32, 64**(digit - 1)), digit)
    else:
        step = np.array([crc32(b"\0", int(bit)) ^ crc32(b"\0") for bit in bits], np.uint32)
    images = [bits]
    for _ in range(63):
        images.append(_combine(step, images[-1]))
    bytes_ = np.arange(256, dtype=np.uint32)
    return np.array([[_combine(image[place:place + 8], bytes_) for place in range(0, 32, 8)] for image in images])


def shift(crcs: np.ndarray, lengths: np.ndarray, digits: int = 6) -> np.ndarray:
    """The part that a prefix with each CRC has in the CRC of a text with ``lengths`` more bytes."""
    for digit in range(digits):
        if not lengths.any():
            break
        table, count = _shifts(digit), lengths & 63
        crcs = (table[count, 0, crcs & 255] ^ table[count, 1, (crcs >> 8) & 255]
                ^ table[count, 2, (crcs >> 16) & 255] ^ table[count, 3, crcs >> 24])
        lengths = lengths >> 6
    return crcs


class Features(NamedTuple):
    """Words of each text, and the text number and CRC-32 of every run of words."""

    words: np.ndarray
    texts: np.ndarray
    crcs: np.ndarray


def word_runs(texts: list[bytes], longest: int = LONGEST) -> Features:
    """CRC-32 of every run of 1 to ``longest`` words of each text, its words joined by one space."""
    split = [text.translate(NORMALISED).split() for text in texts]
    counts = np.array([len(words) for words in split], np.int64)
    words = [word for found in split for word in found]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    # All texts form one stream with a space before each word; runs across texts are left out below.
    ends = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    starts = shift(ends[:-1], np.ones(len(words), np.int64)) ^ np.uint32(crc32(b" "))
    text_of = np.repeat(np.arange(len(texts)), counts)
    found, owners, size = [], [], np.zeros(len(words), np.int64)
    for more in range(min(longest, len(words))):
        n = len(words) - more
        size = size[:n] + sizes[more:] + (more > 0)
        whole = text_of[:n] == text_of[more:]
        found.append(ends[1 + more:][whole] ^ shift(starts[:n][whole], size[whole]))
        owners.append(text_of[:n][whole])
    return Features(counts, np.concatenate([np.zeros(0, np.int64), *owners]), np.concatenate([np.zeros(0, np.uint32), *found]))


def _texts(column: pa.Array):
    """Slices of a text column as lists of bytes, with the rows they cover."""
    for part in text_slices(column):
        data = part.data.tobytes()
        yield part.first, part.last, [data[a:b] for a, b in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist())]


def bucket_counts(texts: DataFrame, column: str = "text", buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many features of all texts fall into each bucket. Tasks send one row per bucket, whatever they read."""
    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, part in _texts(batch.column(0)):
                counts += np.bincount(word_runs(part, longest).crcs % buckets, minlength=buckets)
        filled = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])

    found = texts.select(column).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the source, rounded down."""
    n, source_all, target_all = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float((t + 1) * (source_all + n)) / float((s + 1) * (target_all + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def importance_weights(documents: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       buckets: int = BUCKETS, longest: int = LONGEST) -> DataFrame:
    """The id, ``n_words``, ``n_features`` and ``weight`` of every document: the mean gain of its features, rounded down.

    Both tables have their texts in ``text_column``. A text without words, NULL ones included, weighs 0.
    """
    gains = bucket_gains(*(bucket_counts(table, text_column, buckets, longest) for table in (documents, target)))

    def run(batches):
        for batch in batches:
            found = []
            for first, last, part in _texts(batch.column(1)):
                features = word_runs(part, longest)
                n = np.bincount(features.texts, minlength=last - first)
                total = np.bincount(features.texts, gains[features.crcs % buckets], last - first).astype(np.int64)
                found.append(np.stack([features.words, n, total // np.maximum(n, 1)]))
            columns = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], [id_column, "n_words", "n_features", "weight"])

    schema = T.StructType([documents.schema[id_column], *(T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight"))])
    return documents.select(id_column, text_column).mapInArrow(run, schema)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise, rounded down; the same for a key in every run with one seed."""
    drawn = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(seed), key.cast("string")), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0**32)))


def resample(documents: DataFrame, target: DataFrame, percent: int, seed: int, least_words: int = 20,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, likelier the closer they are to the target.

    Returns every document's id, ``n_features``, ``weight``, ``score`` and ``rank``: 1 for the highest score, NULL for
    documents that were not drawn. Ties go to the smaller id. Each of several rows with one id counts; a NULL id is
    an id like any other and comes first. No document is drawn twice.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    scored = (importance_weights(documents, target, id_column, text_column)
              .withColumn("score", F.col("weight") + gumbel_noise(F.col(id_column), seed))
              .withColumn("fit", F.col("n_words") >= least_words).checkpoint())
    drawn = scored.where("fit").count() * percent // 100
    # A range of scores and ids is sorted by each task, so the order needs no task that sees all documents.
    ranked = number_rows(scored, [F.desc("fit"), F.desc("score"), F.asc(id_column), F.asc("n_features")])
    return ranked.select(id_column, "n_features", "weight", "score", F.when(F.col("position") <= drawn, F.col("position")).alias("rank"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a quarter of the documents by their likeness to the benchmark's texts."""
    return resample(read_documents(spark, root), read_documents(spark, root, "benchmark"), percent=25, seed=7)
