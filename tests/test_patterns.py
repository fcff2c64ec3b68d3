"""Patterns, misspellings, level changes and streamed alerts against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from branchwise.functions.text import NULL_LIKE_WORDS
from branchwise.operators import changes, complaints, forecast, misspellings
from branchwise.plans import complaints as complaint_jobs
from branchwise.plans import corrections
from branchwise.plans import general as general_jobs
from branchwise.plans.feeds import VALIDATE_FEED_FILES_SQL
from branchwise.sources.export import CSV_OPTIONS
from branchwise.sources.tables import Tables
from tests.compare import duckdb_rows
from tests.conftest import data_dir


def rules_by_brute_force(baskets, least_percent=1):
    counts = Counter(frozenset(subset) for items in baskets for size in range(1, len(items) + 1) for subset in itertools.combinations(items, size))
    found = {}
    for items, n in counts.items():
        if len(items) > 1 and 100 * n >= least_percent * len(baskets):
            for outcome in items:
                condition = items - {outcome}
                if 2 * n >= counts[condition]:
                    confidence = n / counts[condition]
                    found["\n".join(sorted(condition)), outcome] = (n, confidence, confidence * len(baskets) / counts[frozenset([outcome])])
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_complaint_patterns_match_brute_force(spark, folder):
    baskets = []
    for row in complaint_jobs.parse_complaints(spark, data_dir(folder)).collect():
        product = [] if row.product == complaints.NOT_PRODUCT_RELATED else [row.product]
        named = {"type": row.types, "product": product, "quality": row.quality_details, "order": row.order_errors}
        baskets.append({f"{kind}: {value.strip()}" for kind, values in named.items() for value in values
                        if value and value.strip() and value.strip().lower() not in NULL_LIKE_WORDS})
    found = {(r.condition, r.outcome): (r.n, r.confidence, r.lift) for r in complaint_jobs.complaint_patterns(spark, data_dir(folder)).collect()}
    expected = rules_by_brute_force(baskets)
    assert expected and found.keys() == expected.keys()
    assert all(found[rule] == pytest.approx(expected[rule]) for rule in found)


def test_complaint_patterns_at_the_limits(spark):
    """7 of 700 complaints are exactly one percent, and half of those with the condition; a table without rows has no patterns."""
    rows = [(["a", "b"], None)] * 7 + [(["a"], None)] * 7 + [([], None)] * 686
    parsed = (spark.createDataFrame(rows, "types array<string>, product string")
              .withColumn("quality_details", F.array().cast("array<string>")).withColumn("order_errors", F.col("quality_details")))
    found = {(r.condition, r.outcome): r.n for r in complaints.complaint_patterns(parsed).collect()}
    assert found == {("type: a", "type: b"): 7, ("type: b", "type: a"): 7}
    assert complaints.complaint_patterns(parsed.limit(0)).count() == 0


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_no_misspelling_is_missed(spark):
    rng = random.Random(6)
    letters = "abcمن\U0001f600 "
    words = ["".join(rng.choices(letters, k=rng.randint(3, 24))) for _ in range(25)]
    counts = {word: rng.randint(1, 9) for word in words}
    for word in words * 12:
        changed = list(word)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(changed) + 1)
            changed[at:at + rng.randint(0, 1)] = rng.choice(["", *letters])
        counts.setdefault("".join(changed), rng.randint(1, 3))
    long = "very long text " * 1000
    counts |= {long: 4, long[:7000] + "x" + long[7001:]: 1, long[2:]: 2}
    expected = {}
    for text, n in counts.items():
        near = [(distance(text, other), -m, other) for other, m in counts.items()
                if m > n and abs(len(text) - len(other)) <= 2 and len(text) < 100]
        near = [found for found in near if 1 <= found[0] <= min(2, len(text) // 5)]
        if near:
            expected[text] = min(near)
    expected[long[:7000] + "x" + long[7001:]], expected[long[2:]] = (1, -4, long), (2, -4, long)
    found = misspellings.misspelt_texts(spark.createDataFrame(list(counts.items()), "issue string, frequency long").repartition(4)).collect()
    assert len(expected) > 50
    assert {r.issue: (r.distance, -r.suggestion_frequency, r.suggestion) for r in found} == expected
    assert all(counts[r.issue] == r.frequency for r in found)


def test_short_texts_that_only_share_words_are_no_candidates(spark):
    words = ["drain", "sauce", "bread", "smell", "floor", "queue", "stack", "tray"]
    rows = [(f"{a} {b}", 1 + (a < b), len(f"{a} {b}"), f"={a} {b}") for a in words for b in words] + [("drain sauca", 1, 11, "=drain sauca")]
    texts = spark.createDataFrame(rows, "issue string, frequency long, length int, key string")
    assert [tuple(r) for r in misspellings.candidate_pairs(texts).collect()] == [("=drain sauca", "=drain sauce")]


def cost_of(series, starts):
    total = 3 * np.var(series) * math.log(len(series)) * len(starts)
    return total + sum(((part - part.mean())**2).sum() for part in np.split(series, starts[1:]))


def test_level_changes_match_exhaustive_search():
    rng = np.random.default_rng(2)
    for _ in range(40):
        n = int(rng.integers(1, 36))
        series = rng.poisson(np.repeat(rng.integers(0, 12, 8), 7)[:n])
        cuts = [starts for k in range(n // 7 + 1) for starts in itertools.combinations(range(7, n - 6), k)
                if all(b - a >= 7 for a, b in itertools.pairwise(starts))]
        best = min((round(cost_of(series, [0, *starts]), 7), len(starts), starts) for starts in cuts)
        assert changes.level_starts(series) == [0, *best[2]]
    assert changes.level_starts(np.full(60, 4)) == [0]


def test_planted_level_changes_are_found(spark):
    first = dt.date(2024, 1, 1)
    rows = [("A", first + dt.timedelta(day)) for day in range(60) for _ in range(9 if 20 <= day < 45 else 2)] + [("B", first), (None, first)]
    found = changes.level_shifts(spark.createDataFrame(rows, "branch string, date date"), first, first + dt.timedelta(59)).collect()
    levels = defaultdict(list)
    for r in sorted(found, key=lambda r: r.start_date):
        levels[r.branch].append(((r.start_date - first).days, (r.end_date - first).days, r.mean_n, r.change))
    assert levels["A"] == [(0, 19, 2, None), (20, 44, 9, 7), (45, 59, 2, -7)]
    assert levels["B"] == levels[None] == [(0, 59, 1 / 60, None)]


def test_level_shifts_cover_every_day(spark):
    found = general_jobs.incident_level_shifts(spark, data_dir("odd")).toPandas().sort_values(["branch", "start_date"])
    for _, levels in found.groupby("branch", dropna=False):
        assert (levels.start_date.iloc[1:].to_numpy() - levels.end_date.iloc[:-1].to_numpy() == dt.timedelta(1)).all()


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    """The fact table in five files, dealt in the order in which the batches were stored."""
    root, folder = data_dir("sf0.01"), tmp_path_factory.mktemp("arrivals")
    t = Tables(spark, root)
    ordered = t.issues.join(t.uploads.selectExpr("id as upload_id", "timestamp"), "upload_id", "left").toPandas().sort_values("timestamp")
    ordered = ordered[t.issues.columns]
    files = []
    for number, part in enumerate(np.array_split(np.arange(len(ordered)), 5)):
        files.append(folder / f"{number}.parquet")
        ordered.iloc[part].to_parquet(files[-1], index=False)
    return root, files


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_is_as_good_as_the_mean(spark, folder):
    root = data_dir(folder)
    predicted = {(r.branch, r.date): r.predicted_n for r in complaint_jobs.forecast_branch_complaints(spark, root).collect()}
    names = {r.name for r in Tables(spark, root).branch_list.collect()}
    assert len(predicted) == 28 * len(names) and min(predicted.values()) >= 0
    true, training = Counter(), Counter()
    for r in complaint_jobs.complaint_rows(Tables(spark, root).view).select("branch", "date").collect():
        true[r.branch, r.date] += 1
        training[r.branch] += r.date <= dt.date(2024, 11, 30)
    errors = [sum((guess(key) - true[key])**2 for key in predicted) for guess in (predicted.get, lambda key: training[key[0]] / 335)]
    assert errors[0] <= 1.02 * errors[1]


def test_forecast_learns_a_real_weekly_pattern(spark):
    """Four rows on Mondays, one on other days; the same number of rows without a pattern; and no rows at all."""
    first, last = dt.date(2024, 1, 1), dt.date(2024, 6, 30)
    days = [first + dt.timedelta(k) for k in range(182)]
    weekly = spark.createDataFrame([("A", day) for day in days for _ in range(1 + 3 * (day.weekday() == 0))], "branch string, date date")
    branches = spark.createDataFrame([("A",), ("B",)], "name string")
    predicted = {(r.branch, r.date): r.predicted_n for r in forecast.forecast_counts(weekly, branches, first, last, 7).collect()}
    assert [predicted["A", last + dt.timedelta(k)] for k in range(1, 8)] == pytest.approx([4, 1, 1, 1, 1, 1, 1], rel=0.02)
    assert {n for (branch, _), n in predicted.items() if branch == "B"} == {0}
    one_day = spark.createDataFrame([("A", days[40])] * 500, "branch string, date date")
    assert forecast.weekday_shares(one_day, first, last) == [1] * 7
    assert forecast.forecast_counts(weekly.limit(0), branches, first, last, 7).agg({"predicted_n": "max"}).first()[0] == 0


def test_correction_sheets_are_written_by_uploader(spark, tmp_path):
    root = data_dir("sf0.01")
    found = corrections.feed_correction_sheets(spark, root, str(tmp_path / "out"))
    sheets = spark.read.options(**CSV_OPTIONS).csv(str(tmp_path / "out/sheets"))
    assert {r.uploader for r in sheets.select("uploader").distinct().collect()} == {r.uploader for r in found.select("uploader").distinct().collect()}
    assert sheets.count() == found.select("file_id", "row_no").distinct().count()
    refused = spark.read.options(**CSV_OPTIONS).csv(str(tmp_path / "out/refused"))
    assert refused.count() == duckdb_rows(root, f"SELECT count(*) FROM ({VALIDATE_FEED_FILES_SQL}) WHERE NOT ok")[1][0][0]
