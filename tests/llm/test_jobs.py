"""Whole jobs against plain Python versions, on small tables that the tests write, and on the stored ones."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from branchwise.llm import decontamination, mixing, secrets, sharding, toxicity
from branchwise.llm.documents import read_documents
from tests.conftest import data_dir

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ru") for b in ("ben", "dor", "fil", "gam") for c in ("", "s", "ta", "ne")]


def write_tables(spark, folder, **tables) -> str:
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def sentence(draw: random.Random, n: int) -> str:
    return " ".join(draw.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def stored_texts():
    """Repeated, NULL, empty, blank, long and non-Latin texts with sources of which one holds most rows and one is NULL."""
    draw = random.Random(3)
    texts = [sentence(draw, draw.randrange(1, 60)) for _ in range(400)] + [None, "", " \n\t", "Ünï çödé", sentence(draw, 20_000)] * 2
    return [(k, text, (None, "b", "b", "b", "a", "c")[k % 6]) for k, text in enumerate(texts)]


def test_shards_follow_from_id_and_shard_count(spark, tmp_path, stored_texts):
    root = write_tables(spark, tmp_path, documents=(stored_texts, "doc_id long, text string, source string"))
    found = {r.doc_id: r for r in sharding.sharded_documents(spark, root).collect()}
    assert len(found) == len(stored_texts)
    slots = defaultdict(list)
    for doc_id, text, _ in stored_texts:
        data, r = (text or "").encode(), found[doc_id]
        assert (r.size, r.text_crc32, r.law) == (len(data) + 16, zlib.crc32(data), "key")
        assert 0 <= r.shard < 40 and r.grown_shard in (r.shard, 40)
        slots[r.shard].append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    # The shard depends on nothing but the id: other texts and fewer rows change none.
    fewer = write_tables(spark, tmp_path / "fewer", documents=([(k, "x", "y") for k, _, _ in stored_texts[::3]], "doc_id long, text string, source string"))
    assert all(r.shard == found[r.doc_id].shard for r in sharding.sharded_documents(spark, fewer).collect())


def test_rows_without_a_group_are_numbered_too(spark):
    rows = spark.createDataFrame([(k, None if k % 2 else "a") for k in range(50)], "id long, team string").repartition(4)
    found = sharding.number_within(rows, "team", ["id"]).collect()
    assert sorted((r.team or "", r.slot) for r in found) == [(team, k) for team in ("", "a") for k in range(25)]


def test_mix_meets_its_targets(spark, tmp_path, stored_texts):
    root = write_tables(spark, tmp_path, documents=(stored_texts, "doc_id long, text string, source string"))
    sizes = {k: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for k, text, _ in stored_texts}
    totals = Counter()
    for k, _, source in stored_texts:
        totals[source] += sizes[k]
    weights, target, free = dict(zip(["a", "b", "c", None], (5, 2, 1, 5))), {}, set(totals)
    while True:
        left = sum(totals.values()) - sum(target.values())
        shares = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        above = {s for s in free if shares[s] > 3 * totals[s]}
        if not above:
            target.update(shares)
            break
        target.update({s: 3 * totals[s] for s in above})
        free -= above
    found = {r.doc_id: r for r in mixing.mixed_documents(spark, root).collect()}
    assert len(found) == len(stored_texts)
    taken = Counter()
    for k, _, source in stored_texts:
        r = found[k]
        assert (r.size, r.source_size) == (sizes[k], totals[source]) and r.target == pytest.approx(target[source])
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        taken[source] += r.taken
    for source in totals:
        largest = max(sizes[k] for k, _, s in stored_texts if s == source)
        assert abs(taken[source] - target[source]) <= largest / 2 + 1
    assert found == {r.doc_id: r for r in mixing.mixed_documents(spark, root).collect()}


def fewest_edits(item: list[str], text: list[str]) -> int:
    """Word edits between the item and the closest part of the text."""
    row = [0] * (len(text) + 1)
    for k, word in enumerate(item, 1):
        new = [k]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (word != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_benchmark_items_match_exhaustive_search(spark, tmp_path):
    """Items of 1 to 60 words stand in documents whole, edited, twice or not at all; one item is stored under two ids."""
    draw = random.Random(11)
    items = [(k, sentence(draw, n)) for k, n in enumerate([1, 3, 4, 5, 7, 8, 9, 12, 20, 33, 60])] + [(90, None), (91, "")]
    items.append((92, items[4][1]))
    documents = [(200, None), (201, ""), (202, items[3][1].upper()), (203, items[3][1])]
    for k in range(80):
        words = draw.choice(items[:11])[1].split()
        for _ in range(draw.randrange(0, len(words) // 6 + 1)):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
        documents.append((k, f"{sentence(draw, draw.randrange(40))} {' '.join(words)} {sentence(draw, 9)} {' '.join(words) if k % 9 == 0 else ''}"))
    root = write_tables(spark, tmp_path, documents=(documents, "doc_id long, text string"), benchmark=(items, "item_id long, text string"))

    def expected(least_words):
        found = {}
        for doc_id, text in documents:
            for item_id, item in items:
                words = (item or "").split()
                if len(words) >= max(1, least_words):
                    edits = fewest_edits(words, (text or "").lower().split()) if text else len(words)
                    if edits <= (len(words) * 15 // 100 if len(words) >= 8 else 0):
                        found[doc_id, item_id] = edits
        return found

    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.leaked_benchmark_items(spark, root).collect()}
    assert len(found) > 50 and found == expected(4)
    tables = [read_documents(spark, root, name) for name in ("documents", "benchmark")]
    every = decontamination.benchmark_leaks(*tables, least_words=1).collect()
    assert {(r.doc_id, r.item_id): r.edits for r in every} == expected(1)
    assert not decontamination.benchmark_leaks(tables[0].limit(0), tables[1]).count() + decontamination.benchmark_leaks(tables[0], tables[1].limit(0)).count()
    twice = decontamination.benchmark_leaks(tables[0].unionByName(tables[0]), tables[1])
    assert twice.count() == 2 * len(found)


def secrets_by_brute_force(text: str | None) -> list[tuple[int, int, str, int]]:
    formats = {"assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 12),
               "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16)}
    return sorted((m.start(), place, kind, m.end()) for place, (kind, (pattern, valid)) in enumerate(formats.items())
                  for m in re.finditer(pattern, text or "") if valid(m))


def test_secret_formats_of_the_stored_documents(spark):
    root = data_dir("sf0.01")
    found = {r.doc_id: r for r in secrets.secret_spans(spark, root).collect()}
    for row in read_documents(spark, root).collect():
        spans, r = secrets_by_brute_force(row.text), found[row.doc_id]
        written = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(r.spans.split(","))
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(kind == k for _, _, k, _ in spans) for kind in ("assign", "access", "hex"))


def test_toxicity_never_learns_from_held_out_labels(spark, tmp_path):
    """An invented insult marks toxic rows; the held-out labels are right in one copy of the tables and turned round in the other."""
    draw, schema = random.Random(2), "doc_id long, text string, lang string, source string"
    documents = [(k, f"{sentence(draw, 12)}{' zounderkite' if k % 3 == 0 else ''} {sentence(draw, 9)}", "xx", "s") for k in range(500)] + [(900, None, None, None), (901, "", "xx", "s")]
    held_out = {k for k, *_ in documents if zlib.crc32(str(k).encode()) % 4 == 2}
    scores = []
    for turned in (False, True):
        labels = [(k, int((k % 3 == 0) != (turned and k in held_out))) for k in range(500)]
        root = write_tables(spark, tmp_path / str(turned), documents=(documents, schema), labels=(labels * 2, "doc_id long, toxic int"))
        scores.append({r.doc_id: r for r in toxicity.toxicity_scores(spark, root).collect()})
    first = scores[0]
    assert len(first) == len(documents) and {k for k, r in first.items() if r.held_out} == held_out
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in first.values())
    right = [r.predicted == (k % 3 == 0) for k, r in first.items() if r.held_out and k < 500]
    assert sum(right) >= 0.95 * len(right)
    assert all(abs(r.score - scores[1][k].score) < 1e-9 for k, r in first.items())
