"""Importance resampling against a plain version, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from branchwise.llm import importance


def words_of(text):
    lowered = (text or "").translate({code: code + 32 for code in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def runs_of(text, longest=2):
    words = words_of(text)
    return [crc32(" ".join(words[k:k + n]).encode()) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]


def test_checksums_of_all_runs():
    texts = ["Hello  World, a b_c", "", "é" * 3000 + " x", "one", "z" * 300_000 + " q r", "ÀB\x00c\x7fd \U0001f600"]
    found = importance.word_runs([text.encode() for text in texts], longest=3)
    for number, text in enumerate(texts):
        assert Counter(found.crcs[found.texts == number].tolist()) == Counter(runs_of(text, 3))
        assert found.words[number] == len(words_of(text))


def test_drawn_documents_match_a_plain_version(spark):
    rng = random.Random(4)
    words = ["river", "Stone", "cloud", "ünder", "7", "seven", "path", "gate"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(200)] + [None, "", "?!", "gate " * 40_000, "a-b " * 30, "a-b " * 30]
    target = [" ".join(rng.choices(words[:3], k=30)) for _ in range(9)] + [None]
    rows = [(i, text, 0.5, "x") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score double, weight string").repartition(5)
    benchmark = spark.createDataFrame([(text, i) for i, text in enumerate(target)], "text string, item_id long")
    found = {r.doc_id: r for r in importance.resample(documents, benchmark, percent=25, seed=7).collect()}

    source, aim = (Counter(crc % 10_000 for text in side for crc in runs_of(text)) for side in (texts, target))
    expected = {}
    for i, text in enumerate(texts):
        gains = [math.floor(1000 * math.log((aim[b] + 1) * (source.total() + 10_000) / ((source[b] + 1) * (aim.total() + 10_000))))
                 for b in (crc % 10_000 for crc in runs_of(text))]
        weight = sum(gains) // len(gains) if gains else 0
        drawn = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = (len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))))
    assert {i: (r.n_features, r.weight, r.score) for i, r in found.items()} == expected
    fit = sorted((i for i, text in enumerate(texts) if len(words_of(text)) >= 20), key=lambda i: (-expected[i][2], i))
    ranks = {i: place + 1 for place, i in enumerate(fit[:25 * len(fit) // 100])}
    assert {i: r.rank for i, r in found.items() if r.rank is not None} == ranks


def test_empty_tables_and_repeated_or_missing_ids(spark):
    documents = spark.createDataFrame([(1, "a " * 30), (1, "a " * 30), (None, "b " * 30), (2, None)], "doc_id long, text string")
    none = documents.limit(0)
    found = importance.resample(documents, none, percent=100, seed=1).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3] and len(found) == 4
    assert importance.resample(none, documents, percent=100, seed=1).count() == 0
