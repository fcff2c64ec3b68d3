"""Every stage of the corpus pipeline does its work on what the stage before it kept."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from branchwise.llm.documents import read_documents
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Documents before the first stage and after each one."""
    root, folder = data_dir("sf0.01"), tmp_path_factory.mktemp("stages")
    kept = [read_documents(spark, root)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, kept[-1], root).write.parquet(str(folder / name))
        kept.append(spark.read.parquet(str(folder / name)))
        assert kept[-1].columns[:5] == kept[0].columns
    return [docs.toPandas() for docs in kept]


def shingles_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(w.lower() for w in words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def similar_pairs(texts):
    """Pairs of documents with a similarity of 0.8 or more, found through the shingles that they share."""
    sets, holders, shared = {i: shingles_of(text) for i, text in texts.items()}, defaultdict(list), Counter()
    for i, shingles in sets.items():
        for shingle in shingles:
            shared.update((j, i) for j in holders[shingle])
            holders[shingle].append(i)
    return {(a, b) for (a, b), n in shared.items() if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n)}


def test_toxic_documents_go(spark, stages):
    labels = read_documents(spark, data_dir("sf0.01"), "labels").toPandas().set_index("doc_id").toxic.dropna()
    left = set(stages[1].doc_id)
    # The stored folder has only about fifty toxic examples to learn from.
    assert sum(i not in left for i in labels.index[labels == 1]) >= 0.8 * (labels == 1).sum()
    assert sum(i in left for i in labels.index[labels == 0]) >= 0.97 * (labels == 0).sum()


def test_one_document_of_each_group_stays(stages):
    before, after = (dict(zip(docs.doc_id, docs.text)) for docs in stages[1:3])
    pairs = similar_pairs(before)
    assert pairs and not similar_pairs(after)
    linked = {i for pair in pairs for i in pair}
    assert set(before) - set(after) <= linked


def test_benchmark_texts_go(spark, stages):
    items = [r.text for r in read_documents(spark, data_dir("sf0.01"), "benchmark").collect() if r.text and len(r.text.split()) >= 8]
    leaking = {i for i, text in zip(stages[2].doc_id, stages[2].text) if any(item in (text or "") for item in items)}
    left = set(stages[3].doc_id)
    assert leaking and not leaking & left
    assert len(left) >= len(stages[2]) - 2 * len(leaking)


def test_mixed_documents_are_sharded(stages):
    assert set(stages[4].doc_id) <= set(stages[3].doc_id) and stages[4].doc_id.value_counts().max() <= 3
    assert len(stages[5]) == len(stages[4]) and stages[5].shard.between(0, corpus_pipeline.SHARDS - 1).all()
    assert stages[5].groupby("doc_id").shard.nunique().max() == 1
