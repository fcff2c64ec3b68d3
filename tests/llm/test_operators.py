"""Document operators against plain Python versions, on small rows that include odd ones."""

from __future__ import annotations

import glob
import hashlib
import itertools
import math
import random
import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from branchwise.llm import (
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    secrets,
    sharding,
    toxicity,
)
from branchwise.llm.documents import read_documents
from branchwise.sources.workspace import shared_root
from tests.conftest import data_dir

PROSE = ("the quick brown fox jumps over the lazy dog while seven grey geese fly south across a quiet lake and "
         "an old farmer counts them twice before closing the red wooden gate behind his tired horse").split()
SCHEMA = "doc_id long, text string, source string, score double, kept string, shard string"


def words_of(text: str | None) -> list[str]:
    lowered = (text or "").translate({code: code + 32 for code in range(65, 91)})
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Near copies, exact copies, and texts that are NULL, empty, blank, one word or very long. Credentials are made up."""
    base = " ".join(PROSE)
    rows = [base, base, base.replace("lazy", "sleepy"), base.upper(), " ".join(PROSE[::-1]), None, "", " \n\t ", "word", "word",
            "Ünï çödé, wörds", "spam " * 30_000, "a\nb\na\n\na", "token = 'abcdefGHIJ123456' and 0123456789abcdef0123",
            "mail a.b@example.com or +1 (555) 010-9999 from 10.0.0.255 paying 4111 1111 1111 1111", base + " extra words here"]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def documents(spark, texts):
    # Columns named like those of the operators must not get in their way.
    return spark.createDataFrame([(i, t, [None, "a", "b"][i % 3], 0.5, "x", "y") for i, t in texts.items()], SCHEMA).repartition(3)


def test_near_duplicates_match_brute_force(documents, texts):
    def shingles(text):
        words = words_of(text)
        return {tuple(words[k:k + 2]) for k in range(len(words) - 1)} or ({tuple(words)} if words else set())

    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.near_duplicates(documents, shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    one_each = near_duplicates.keep_one_of_each(documents.unionByName(documents), shingle_words=2)
    assert sorted(r.doc_id for r in one_each.collect()) == sorted(i for i in group if group[i] == i)
    assert one_each.columns == documents.columns


def test_quality_measures_and_verdict(documents, texts):
    found = {r.doc_id: r for r in quality.judge_quality(documents).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        spots = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if spots[tuple(words[k:k + 8])] > 1 for j in range(8)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert found[12].n_dup_lines == 2
    assert found[0].kept and not found[11].kept and not found[5].kept


def test_secrets_keep_format_spans(documents):
    network = secrets.fit_secret_network(documents)
    found = {r.doc_id: r for r in secrets.find_secrets(documents, network).collect()}
    assert found[13].spans.startswith("assign:0:25,hex:31:51")
    assert found[5].spans == "" and found[5].base_sha256 == found[6].base_sha256
    assert sum(r.n_assign + r.n_access for r in found.values()) == 1


def test_secrets_late_in_long_tokens_and_without_digits_are_found(spark):
    # A network that answers to the letter Z alone; the keys are made up.
    characters = np.zeros((secrets.CHARACTERS, secrets.WIDTH))
    characters[ord("Z")] = 1
    output = np.zeros(2 * secrets.FILTERS + 1)
    output[0] = 1
    network = secrets.Network(characters, np.ones((secrets.REACH * secrets.WIDTH, secrets.FILTERS)), output, 0.5)
    path = "/".join(PROSE)
    rows = [(0, f"see {path}/kZZZZk there"), (1, "see abcdefghijkZZZZk there"), (2, f"see {path}/7 there"), (3, f"see {path}/kZk/{path} there")]
    found = {r.doc_id: r.spans for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), network).collect()}
    assert found == {k: "" if k == 2 else f"learned:4:{len(text) - 6}" for k, text in rows}


def test_secret_threshold_keeps_its_recall_where_classes_overlap():
    # Random characters with random labels cannot be told apart.
    rng = np.random.default_rng(1)
    seen, labels = rng.integers(48, 120, (1000, secrets.BEFORE_BYTES + secrets.TOKEN_BYTES + secrets.AFTER_BYTES)), rng.integers(0, 2, 1000)
    network = secrets.train(seen, labels)
    assert (secrets.scores(network, seen)[labels == 1] >= network.threshold).mean() >= 0.9
    assert network.false_alarms > 0.5


def personal_data_by_brute_force(text: str | None) -> list[tuple[int, str, int]]:
    """Start, kind and end of everything that has one of the fixed formats."""
    def luhn(digits):
        doubled = [2 * int(d) if k % 2 else int(d) for k, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    formats = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
               "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
               "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
               "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    digits = partial(re.sub, "[^0-9]", "")
    found = [(m.start(), place, kind, m.end()) for place, (kind, (pattern, valid)) in enumerate(formats.items())
             for m in re.finditer(pattern, text or "") if valid(m[0])]
    return [(start, kind, end) for start, _, kind, end in sorted(found)]


def test_personal_data_of_every_row(spark, texts):
    """Ids repeat, with equal and with different texts, or are missing."""
    rows = [(i % 5 or None, text) for i, text in enumerate([*texts.values(), texts[14], "ip 1.2.3.4 or 1.2.3.999 or 10.0.0.1.7, +1-2", "a@b.cc " * 3000])]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    got = Counter((r.doc_id, tuple((s.start, s.kind, s.end) for s in r.spans if s.kind != "context")) for r in found.collect())
    assert got == Counter((i, tuple(personal_data_by_brute_force(text))) for i, text in rows)


def test_personal_data_formats_of_the_stored_documents(spark):
    root = data_dir("sf0.01")
    found = {r.doc_id: r for r in personal_data.personal_data_spans(spark, root).collect()}
    stored = read_documents(spark, root).collect()
    assert len(found) == len(stored)
    for row in stored:
        spans, r = personal_data_by_brute_force(row.text), found[row.doc_id]
        assert r.base_sha256 == hashlib.sha256(",".join(f"{kind}:{start}:{end}" for start, kind, end in spans).encode()).hexdigest()
        counts = Counter(kind for _, kind, _ in spans)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(counts[kind] for kind in ("email", "ip", "card", "phone"))


def test_identifiers_of_unseen_form_are_found_by_their_context(spark):
    # Made-up member numbers stand where mail addresses stand elsewhere.
    rows = [(k, f"please contact member{k}@example.org today") for k in range(40)] + [
        (99, "please write to contact 77-ab-12 today"), (98, "we saw 77-ac-12 today"), (97, "please contact nobody today")]
    trusted = personal_data.trusted_patterns(spark.createDataFrame(
        [(f"i{k}", "contact _", True) for k in range(5)] + [("x", "contact _", False), ("x", "rare _", False)],
        "instance string, pattern string, seed boolean"))
    assert [r.pattern for r in trusted.collect()] == ["contact _"]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[99] == [("context", 24, 32)] and found[98] == found[97] == []
    assert all(found[k] == [("email", 15, 34 + (k > 9))] for k in range(40))


def test_language_model_base_scores(documents, texts):
    found = {r.doc_id: r for r in language_model.score_texts(documents, F.col("doc_id") % 2 == 0).collect()}
    counts = Counter(w for i, t in texts.items() if i % 2 == 0 for w in [*words_of(t), None])
    total, types = sum(counts.values()), len(counts)
    for i, text in texts.items():
        tokens = [*words_of(text), None]
        expected = sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in tokens)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert math.isclose(found[i].base_score, expected, rel_tol=1e-9)
        assert found[i].score < 0


def test_language_model_counts_every_row_of_repeated_files(spark, tmp_path):
    """A file stored twice has twice the tokens. An id is missing."""
    rows = spark.createDataFrame([(1, "a b a"), (None, "b c"), (2, "d")], "doc_id long, text string").coalesce(1)
    for _ in range(2):
        rows.write.mode("append").parquet(str(tmp_path / "twice"))
    found = language_model.score_texts(spark.read.parquet(str(tmp_path / "twice")), F.lit(True)).collect()
    counts = Counter({"a": 4, "b": 4, "c": 2, "d": 2, None: 6})
    expected = {i: sum(math.log10((counts[w] + 1) / (18 + 5 + 1)) for w in [*text.split(), None]) for i, text in ((1, "a b a"), (None, "b c"), (2, "d"))}
    assert sorted((r.doc_id or 0, r.train_tokens) for r in found) == [(0, 18), (0, 18), (1, 18), (1, 18), (2, 18), (2, 18)]
    assert all(math.isclose(r.base_score, expected[r.doc_id]) for r in found)


def test_different_texts_with_one_id_all_stay(spark):
    rows = [(1, " ".join(PROSE)), (1, " ".join(PROSE[::-1])), (2, " ".join(PROSE)), (None, "only here"), (None, "only here"), (3, "more words")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted({text for _, text in rows})


def test_language_model_stores_each_chunk_apart(spark):
    earlier = set(glob.glob(f"{shared_root(spark).removeprefix('file:')}/branchwise/language-model-*"))
    rows = spark.range(0, 5, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat('wort ', 700000)").alias("text"))
    found = language_model.score_texts(rows, F.lit(True)).collect()
    assert {(r.n_tokens, r.n_known, r.train_tokens) for r in found} == {(700_001, 700_001, 3_500_005)} and len(found) == 5
    folder, = set(glob.glob(f"{shared_root(spark).removeprefix('file:')}/branchwise/language-model-*")) - earlier
    files = [pq.ParquetFile(path).metadata for path in glob.glob(f"{folder}/**/*.parquet", recursive=True)]
    chunks = [m for m in files if "tokens" in m.schema.to_arrow_schema().names]
    assert [m.row_group(k).num_rows for m in chunks for k in range(m.num_row_groups)] == [1, 1, 1]


def test_language_model_context_stays_within_its_text():
    classes, bounds = np.array([3, 9, 9, 4, 9, 9, 5, 9]), np.array([0, 4, 7, 8])
    assert language_model._contexts(classes, bounds, end=0, shared=9).tolist() == [0, 3, 3, 3, 0, 0, 0, 0]


def test_language_model_learns_the_language_of_a_text(spark):
    # Words of two made-up languages in random order: only what came before tells which one a text is in.
    draw = random.Random(4)
    rows = [(k, " ".join(draw.choices([f"{'ab'[k % 2]}{n}" for n in range(12)], k=60))) for k in range(300)]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 200)
    held_out = found.where("doc_id >= 200").agg((F.sum("score") / F.sum("n_tokens")).alias("model"), (F.sum("base_score") / F.sum("n_tokens")).alias("base")).first()
    assert held_out.model > held_out.base + 0.2


def test_language_model_predicts_rare_words_and_learns_from_them(spark):
    # Two made-up languages that share no word; nearly all words are too rare for the vocabulary, but endings tell the languages apart.
    draw = random.Random(8)
    rows = [(k, " ".join(f"{draw.randrange(10**6)}{('ka', 'lo')[k % 2]}" for _ in range(60))) for k in range(300)]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 200)
    held_out = found.where("doc_id >= 200").agg((F.sum("score") / F.sum("n_tokens")).alias("model"), (F.sum("base_score") / F.sum("n_tokens")).alias("base")).first()
    assert held_out.model > held_out.base + 0.15


def test_language_model_has_more_classes_for_a_larger_corpus():
    assert [1 << language_model._ending_class_bits(n) for n in (0, 400_000, 4_000_000)] == [8, 512, 1024]


def test_benchmark_items_are_found_with_edits(spark, documents):
    edited = [w for k, w in enumerate(PROSE) if k != 9]
    edited[3] = "wolf"
    benchmark = spark.createDataFrame([(1, " ".join(edited)), (2, "nothing like any of the documents in this small table at all"),
                                       (3, None), (4, "word")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(documents, benchmark).collect()}
    assert found == {(i, 1) for i in (0, 1, 2, 3, 15)}
    assert decontamination.drop_leaking(documents, benchmark).count() == documents.count() - 5


def test_shards_are_numbered_and_growth_only_fills_the_new_shard(spark):
    layout = sharding.even_layout(7, 2, 2)
    rows = spark.range(3000).select("id", sharding.shard_of(F.col("id"), layout).alias("shard"),
                                    sharding.shard_of(F.col("id"), sharding.with_new_region(layout)).alias("grown"))
    found = sharding.number_within(rows, "shard", ["id"]).toPandas()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard")["slot"])
    assert set(found["grown"][found["grown"] != found["shard"]]) == {7}
    assert found["shard"].value_counts().between(300, 560).all()


def test_quotas_are_met_from_shared_documents():
    assert mixing.route_quotas({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10}) == {("a",): 10, ("a", "b"): 10}
    targets = mixing.capped_targets({"a": 10, "b": 90}, {"a": 9, "b": 1})
    assert targets == {"a": 30, "b": 70}


def test_mix_takes_words_near_the_quotas(spark):
    sized = spark.range(6000).selectExpr("id as doc_id", "id % 13 as size", "if(id % 3 = 0, null, cast(id % 3 as string)) as source")
    sizes, quotas = mixing.source_quotas(sized)
    own = F.array("source")
    mixed = mixing.with_copies(sized, mixing.plan_mix(sized, quotas, own), own)
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(F.col("_copies") * F.col("size")).alias("n")).collect()}
    assert all(abs(taken[s] - quotas[s]) <= 13 for s in sizes)
    assert mixed.agg(F.max("_copies")).first()[0] <= 3


def test_toxicity_is_learnt(spark, documents):
    # Invented insults among ordinary words mark the toxic rows.
    rows = [(k, " ".join([*PROSE[k % 7:], *(["zounderkite"] if k % 4 == 0 else []), *PROSE[:k % 11]]), int(k % 4 == 0)) for k in range(600)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model, thresholds = toxicity.fit_toxicity(known.select("doc_id", "text"), known.where("doc_id < 400").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(known, model, thresholds).join(known, "doc_id").where("doc_id >= 400").collect()
    assert sum((r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in scored) >= 0.95 * len(scored)
    assert toxicity.drop_toxic(documents, model, thresholds).columns == documents.columns


def test_long_harmless_texts_do_not_hide_an_insult(spark):
    # Invented insults; every toxic training text holds several, the long texts only one each.
    insults, draw = ["zounderkite", "gobermouch", "bedswerver", "driggle"], random.Random(6)
    rows = [(k, " ".join(draw.sample([*PROSE, *(draw.sample(insults, 2) if k % 4 == 0 else [])], len(PROSE) + 2 * (k % 4 == 0))), int(k % 4 == 0))
            for k in range(800)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model, thresholds = toxicity.fit_toxicity(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    long_texts = [(k, " ".join([*PROSE * 40, word, *PROSE * 40])) for k, word in enumerate([*insults, "horse"])]
    scored = toxicity.score_toxicity(spark.createDataFrame(long_texts, "doc_id long, text string"), model, thresholds).orderBy("doc_id").collect()
    assert [r.score >= toxicity.THRESHOLD for r in scored] == [True] * 4 + [False]


@pytest.mark.parametrize("part_bytes", [1 << 24, 1 << 19])
def test_every_labelled_text_is_learnt_from(spark, monkeypatch, part_bytes):
    # Invented insults: one occurs in short texts, the other only in long ones.
    monkeypatch.setattr(toxicity, "PART_BYTES", part_bytes)
    rows = [(k, " ".join([*PROSE * (70 if k % 4 > 1 else 1), *([["zounderkite", "gobermouch"][k % 4 // 2]] if k % 2 else []), *PROSE[:k % 11]]), k % 2)
            for k in range(400)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model, thresholds = toxicity.fit_toxicity(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    short = [(k, " ".join([*PROSE, word])) for k, word in enumerate(["zounderkite", "gobermouch", "horse"])]
    scored = toxicity.score_toxicity(spark.createDataFrame(short, "doc_id long, text string"), model, thresholds).orderBy("doc_id").collect()
    assert [r.score >= toxicity.THRESHOLD for r in scored] == [True, True, False]


def test_labelled_texts_move_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, None), (None, "d"), (4, "e")], "doc_id long, text string")
        known = spark.createDataFrame([(1, 0), (1, 1), (2, 1), (2, 1), (3, 1), (None, 1)], "doc_id long, label int")
        found = toxicity._labelled_texts(texts, known, "doc_id", 3)
        assert sorted((r.text, r.label) for r in found.collect()) == [("a", 0), ("a", 1), ("b", 0), ("b", 1), ("c", 1), ("c", 1)]
        # Grouping by part afterwards needs no further exchange either.
        grouped = found.groupBy("part").applyInArrow(lambda table: table.select(["part"]), "part long")
        assert grouped._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert language_model.score_texts(none, F.lit(True)).count() == 0
    assert quality.judge_quality(none).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert secrets.find_secrets(none, secrets.fit_secret_network(none)).count() == 0
    assert mixing.keep_mix(none).count() == 0
    assert sharding.number_within(none.select("doc_id", "shard"), "shard", ["doc_id"]).count() == 0
    model, thresholds = toxicity.fit_toxicity(none, none.select("doc_id", F.lit(1).alias("toxic")))
    assert toxicity.score_toxicity(none, model, thresholds).count() == 0
