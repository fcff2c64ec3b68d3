"""Stateful jobs survive reruns and restarts; approximate jobs stay inside their error bounds."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from branchwise.plans import branches, feeds, general, store
from branchwise.plans.feeds import FeedBatch
from branchwise.sources.export import export_csv, read_csv
from branchwise.sources.tables import Tables
from tests.compare import assert_same, duckdb_rows, spark_rows
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_rerun_stores_nothing_twice(spark):
    root = data_dir("odd")
    t = Tables(spark, root)
    store_root = tempfile.mkdtemp(prefix="ingest-") + "/store"
    job = store.IngestJob(spark, store_root)
    job.run(FeedBatch(t.feed_files, t.feed_cells, t.branch_list), stored_uploads=t.uploads, tag="first")
    first = _rows(job.stored_rows())
    job.run(FeedBatch(t.feed_files, t.feed_cells, t.branch_list), stored_uploads=t.uploads, tag="second")
    assert _rows(job.stored_rows()) == first
    expected = _rows(feeds.ingest_rows(spark, root).select(*feeds.INGEST_COLUMNS))
    assert first == expected
    assert job.store.uploads().count() == job.stored_rows().select("file_id").distinct().count()


def test_batch_removal_is_idempotent(spark):
    root = data_dir("odd")
    store_root = tempfile.mkdtemp(prefix="store-") + "/s"
    s = store.import_store(spark, root, store_root)
    requests = Tables(spark, root).batch_deletions
    s.remove_batches(requests)
    once = _rows(s.view().select("id", "upload_id"))
    s.remove_batches(requests)
    assert _rows(s.view().select("id", "upload_id")) == once
    assert_same(spark_rows(s.view().select("id", "upload_id")), duckdb_rows(root, store.DELETE_BATCHES_SQL))
    gone = [r.upload_id for r in requests.select("upload_id").distinct().collect()]
    for bid in gone:
        assert not os.path.exists(f"{store_root}/facts/upload_id={bid}")
    assert s.manifest_runs().where(F.col("id").isin(gone)).count() == 0
    assert spark.read.parquet(f"{store_root}/facts").where(F.col("upload_id").isin(gone)).count() == 0


def test_files_of_the_store_do_not_grow_with_its_batches(spark):
    columns = "'' code", "'' issues", "'' branch", "'' area_manager", "date'2024-01-01' date", "'' report_type", "'' shift"
    s = store.IncidentStore(spark, tempfile.mkdtemp(prefix="store-") + "/s")
    s.write_facts(spark.range(0, 600, 1, 2).selectExpr("id", "id div 2 as upload_id", *columns))
    assert sum(name.endswith(".parquet") for _, _, names in os.walk(s.root) for name in names) == 2
    s.write_facts(spark.range(5).selectExpr("id", "7L as upload_id", *columns))
    assert (s.raw_facts().count(), s.raw_facts().where("upload_id = 7").count()) == (603, 5)


def test_monthly_counts_merge_twice_changes_nothing(spark):
    root = data_dir("odd")
    t = Tables(spark, root)
    state = tempfile.mkdtemp(prefix="monthly-")
    deltas = store.batch_group_counts(store.analysis_view(t.issues, t.uploads))
    counts = store.MonthlyBranchCounts(spark, state)
    ids = t.uploads.select(F.col("id").alias("upload_id"))
    counts.add_batches(deltas, ids)
    counts.add_batches(deltas, ids)
    removals = t.batch_deletions.select("upload_id")
    counts.remove_batches(deltas, removals)
    counts.remove_batches(deltas, removals)
    assert_same(spark_rows(counts.current()), duckdb_rows(root, store.MERGE_MONTHLY_BRANCH_COUNTS_SQL))


def test_csv_export_round_trip(spark):
    # Made-up values with spaces, line feeds, quotes, commas and Arabic text.
    rows = [(1, "  lead", "trail  ", "a\nb", 'say "hi", ok', "مكتمل"), (2, None, "", "x", "y", None)]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string, d string, e string")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    export_csv(df, path)
    first = [f for f in sorted(os.listdir(path)) if f.endswith(".csv")][0]
    with open(f"{path}/{first}", encoding="utf-8") as fh:
        assert fh.read(1) == "\ufeff"
    back = {r.id: r for r in read_csv(spark, path, "id long, a string, b string, c string, d string, e string").collect()}
    assert tuple(back[1]) == rows[0]
    assert back[2].a is None and back[2].b in ("", None) and back[2].e is None


def test_approx_top_texts_within_bounds(spark):
    root = data_dir("sf0.01")
    got = {r.issue: r.est_frequency for r in general.approx_top_issue_texts(spark, root).collect()}
    exact_rows = duckdb_rows(root, general.TOP_ISSUE_TEXTS_SQL.replace("position <= 20", "position > 0"))[1]
    freq = {issue: f for _, issue, f in exact_rows}
    n = sum(freq.values())
    f20 = sorted(freq.values(), reverse=True)[19]
    assert len(got) == 20
    for issue, est in got.items():
        assert abs(est - freq[issue]) <= 0.001 * n
        assert freq[issue] >= f20 - 0.002 * n
    for issue, f in freq.items():
        if f > f20 + 0.002 * n:
            assert issue in got


def test_approx_distinct_within_five_percent(spark):
    root = data_dir("sf0.01")
    got = {r.branch: r.approx_distinct for r in general.approx_distinct_issue_texts_by_branch(spark, root).collect()}
    exact = {b: v for b, v in duckdb_rows(root, general.APPROX_DISTINCT_EXACT_SQL)[1]}
    assert got.keys() == exact.keys()
    for b, v in exact.items():
        assert abs(got[b] - v) <= 0.05 * v


def test_alias_groups_match_union_find(spark):
    root = data_dir("odd")
    rows = FeedBatch.from_tables(spark, root).resolved_rows().select("raw_code", "raw_branch")
    got = {(r.kind, r.text): (r.group_id, r.n_rows) for r in branches.alias_groups(rows).collect()}
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    counts: dict = {}
    for r in rows.collect():
        code = (r.raw_code or "").strip().upper()
        name = " ".join((r.raw_branch or "").upper().split())
        nodes = [n for n in (("code", code), ("name", name)) if n[1]]
        for n in nodes:
            counts[n] = counts.get(n, 0) + 1
            find(n)
        if len(nodes) == 2:
            parent[find(nodes[0])] = find(nodes[1])
    groups: dict = {}
    for n in counts:
        groups.setdefault(find(n), []).append(n)
    want = {}
    for members in groups.values():
        gid = min(text for _, text in members)
        for n in members:
            want[n] = (gid, counts[n])
    assert got == want


def test_branch_suggestions_recover_held_out_spellings(spark):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    resolved = FeedBatch.from_tables(spark, root).resolved_rows().where(F.col("match_tier").isNotNull())
    pairs = resolved.select("raw_branch", "branch").where(F.col("raw_branch").isNotNull()).distinct()
    # Only spellings with one true branch can be scored; some resolve to many through their code cell.
    single = pairs.groupBy("raw_branch").agg(F.count(F.lit(1)).alias("k")).where("k = 1").select("raw_branch")
    spellings = pairs.join(single, "raw_branch")
    held = spellings.where(F.pmod(F.xxhash64("raw_branch"), F.lit(4)) == 0)
    train = resolved.join(held.select("raw_branch"), "raw_branch", "left_anti")
    asked = held.select("raw_branch").withColumn("n_rows", F.lit(1).cast("long"))
    suggested = branches.suggest_branches(train.select("raw_branch", "branch"), asked, t.branch_list)
    joined = suggested.join(held, "raw_branch").collect()
    assert len(joined) == held.count() > 0
    accuracy = sum(r.suggested_branch == r.branch for r in joined) / len(joined)
    assert accuracy >= 0.8, accuracy


def test_purge_orphan_rows_removes_only_orphans(spark):
    root = data_dir("odd")
    store_root = tempfile.mkdtemp(prefix="store-") + "/s"
    s = store.import_store(spark, root, store_root)
    before = _rows(s.view().select("id", "upload_id"))
    orphans = {r.upload_id for r in store.orphan_issue_rows(spark, root).collect()}
    assert orphans
    purged = {r.upload_id for r in s.purge_orphans().collect()}
    assert purged == orphans
    left = {r.upload_id for r in s.raw_facts().select("upload_id").distinct().collect()}
    assert not (left & orphans)
    assert _rows(s.view().select("id", "upload_id")) == before


def test_report_download_sets(spark):
    from branchwise.plans.exports import export_report_tables

    root = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="reports-")
    listing = {(r.kind, r.table): r.n_rows for r in export_report_tables(spark, root, out_dir=out).collect()}
    assert {k for k, _ in listing} == {"general", "complaints", "compliance", "closures"}
    assert listing[("compliance", "summary")] == Tables(spark, root).branch_list.select("name").distinct().count()
    assert listing[("closures", "status_distribution")] == 6
    first = sorted(f for f in os.listdir(f"{out}/complaints/type_counts") if f.endswith(".csv"))[0]
    with open(f"{out}/complaints/type_counts/{first}", encoding="utf-8") as fh:
        assert fh.readline().startswith("\ufeffcomplaint_type,n")


def test_score_sheet_report_writes_rows_and_means(spark):
    from branchwise.plans.scores import score_sheet_report

    root = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="scores-")
    kept = score_sheet_report(spark, root, out_dir=out)
    n = kept.count()
    back = spark.read.option("header", "true").csv(f"{out}/rows")
    assert back.columns == ["date", "category", "performance", "branch", "note"]
    assert back.count() == n > 0
    means = spark.read.parquet(f"{out}/mean_by_time")
    assert means.count() == kept.select("date").distinct().count()
