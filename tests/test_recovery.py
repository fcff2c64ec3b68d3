"""Stops, removals and repeats of the jobs that keep state, and limits that large inputs would meet."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from branchwise.functions.dates import parse_feed_date
from branchwise.operators.graph import connected_components
from branchwise.operators.ranking import number_rows
from branchwise.plans import branches, feeds, resends, store, upkeep
from branchwise.plans.feeds import FeedBatch
from branchwise.sources.tables import Tables
from tests.conftest import data_dir


def _batches(job) -> set[int]:
    return {r.file_id for r in job.stored_rows().select("file_id").distinct().collect()}


def _ingest(spark, folder, tag, stop_before_manifest=False):
    t = Tables(spark, data_dir("sf0.001"))
    job = store.IngestJob(spark, folder)
    if stop_before_manifest:
        def stopped(*_):
            raise InterruptedError
        job.store.write_manifest = stopped
        with pytest.raises(InterruptedError):
            job.run(FeedBatch(t.feed_files, t.feed_cells, t.branch_list), tag=tag)
    else:
        job.run(FeedBatch(t.feed_files, t.feed_cells, t.branch_list), stored_uploads=t.uploads, tag=tag)
    return job


def test_import_survives_a_stop_a_purge_and_a_removal(spark):
    folder = tempfile.mkdtemp(prefix="ingest-") + "/store"
    stopped = _ingest(spark, folder, "first", stop_before_manifest=True)
    assert not _batches(stopped)
    stopped.store.purge_orphans()
    job = _ingest(spark, folder, "second")
    expected = {r.file_id for r in feeds.ingest_rows(spark, data_dir("sf0.001")).select("file_id").distinct().collect()}
    assert _batches(job) == expected
    warned = {r.file_id for r in spark.read.parquet(f"{folder}/duplicates/second").collect()}
    assert warned == {r.file_id for r in feeds.find_duplicate_batches(spark, data_dir("sf0.001")).collect()}
    gone = min(expected)
    job.store.remove_batches(spark.createDataFrame([(gone,)], "upload_id long").withColumn(
        "requested_at", F.current_timestamp().cast("timestamp_ntz")))
    assert _batches(job) == expected - {gone}
    assert _batches(_ingest(spark, folder, "third")) == expected


def test_monthly_counts_survive_a_stop_between_writes(spark):
    root, state = data_dir("sf0.001"), tempfile.mkdtemp(prefix="monthly-")
    t = Tables(spark, root)
    deltas = store.batch_group_counts(store.analysis_view(t.issues, t.uploads))
    ids = t.uploads.select(F.col("id").alias("upload_id"))
    counts = store.MonthlyBranchCounts(spark, state)

    def stopped(*_):
        raise InterruptedError
    counts.summary.write = stopped
    with pytest.raises(InterruptedError):
        counts.add_batches(deltas, ids)
    again = store.MonthlyBranchCounts(spark, state)
    again.add_batches(deltas, ids)
    again.add_batches(deltas, ids)
    assert again.current().agg(F.sum("n")).first()[0] == deltas.agg(F.sum("n")).first()[0]


def test_a_long_chain_is_one_group(spark):
    nodes = spark.range(1000).select(F.col("id").alias("node"), F.col("id").alias("label"))
    edges = spark.range(999).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(nodes, edges)
    assert found.count() == 1000
    assert found.agg(F.max("component")).first()[0] == 0


def test_row_numbers_have_no_gaps_on_many_rows(spark):
    rows = spark.range(0, 200_000, 1, 23).select(F.xxhash64("id").alias("key"), "id")
    found = number_rows(rows, ["key", "id"]).toPandas().sort_values(["key", "id"])
    assert found["position"].tolist() == list(range(1, 200_001))


def test_slashed_dates_have_one_or_two_digits(spark):
    texts = ["1/5/2024", "01/05/2024", "001/05/2024", "1/005/2024", "2024-01-05", "2024-01-05T10:00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_feed_date(F.col("t")).alias("d")).collect()
    assert [r.d is not None for r in rows] == [True, True, False, False, True, True]


def test_spellings_without_a_likely_branch_are_returned(spark):
    standard = spark.createDataFrame([("AA01", "Airport")], "code string, name string")
    resolved = spark.createDataFrame([("airport", "Airport")], "raw_branch string, branch string")
    unmapped = spark.createDataFrame([("مطعم", 2), ("air port", 1)], "raw_branch string, n_rows long")
    found = {r.raw_branch: r.suggested_branch for r in branches.suggest_branches(resolved, unmapped, standard).collect()}
    assert found == {"مطعم": None, "air port": "Airport"}


def test_counted_spellings_teach_as_much_as_their_rows(spark):
    standard = spark.createDataFrame([("AA01", "Airport"), ("BB02", "Harbour")], "code string, name string")
    rows = [("port 1", "Airport")] * 2 + [("port 2", "Harbour")] * 9
    unmapped = spark.createDataFrame([("port", 1)], "raw_branch string, n_rows long")
    resolved = spark.createDataFrame(rows, "raw_branch string, branch string")
    counted = resolved.groupBy("raw_branch", "branch").agg(F.count(F.lit(1)).alias("n_rows"))
    one_by_one, together = (branches.suggest_branches(r, unmapped, standard).first() for r in (resolved, counted))
    once = branches.suggest_branches(resolved.distinct(), unmapped, standard).first()
    assert together == one_by_one
    assert together.score != once.score


def test_store_upkeep_changes_nothing_the_second_time(spark):
    root = data_dir("odd")
    s = store.import_store(spark, root, tempfile.mkdtemp(prefix="upkeep-") + "/s")
    branch_list = Tables(spark, root).branch_list
    rows = s.raw_facts().count()
    changed = upkeep.correct_branch_mappings_in(s, upkeep.CORRECTIONS, branch_list).collect()
    assert changed and s.raw_facts().count() == rows
    assert {(r.old_branch, r.branch) for r in changed}.isdisjoint({(r.branch, r.branch) for r in changed})
    assert not upkeep.correct_branch_mappings_in(s, upkeep.CORRECTIONS, branch_list).collect()
    seen = s.view().count()
    retired = upkeep.retire_resent_batches_in(s).where("retired").agg(F.sum("n_rows")).first()[0] or 0
    assert s.view().count() == seen - retired
    assert not upkeep.retire_resent_batches_in(s).where("retired").collect()
    assert s.purge_orphans().collect()
    assert not s.purge_orphans().collect()


def test_only_batches_with_equal_rows_are_retired(spark):
    # Made-up batches of one workbook: 2 repeats 1 in another order, 3 repeats one row too often, 4 and 5 are empty.
    uploads = spark.createDataFrame([(i,) for i in range(1, 6)], "id long").selectExpr(
        "'f' filename", "'u' uploader", "timestamp_ntz'2024-01-01' timestamp", "cast(null as string) file_type",
        "'visits' category", "date'2024-01-01' submission_date", "'p' source_path", "id")
    texts = [(1, "a", None), (1, None, "a"), (2, None, "a"), (2, "a", None), (3, "a", None), (3, "a", None)]
    issues = spark.createDataFrame(texts, "upload_id long, code string, issues string").selectExpr(
        "monotonically_increasing_id() id", "upload_id", "code", "issues", "'b' branch", "'m' area_manager",
        "date'2024-01-01' date", "cast(null as string) report_type", "cast(null as string) shift")
    s = store.IncidentStore(spark, tempfile.mkdtemp(prefix="resent-") + "/s")
    s.load_tables(issues, uploads)
    found = {r.id: (r.kept_id, r.retired, r.n_rows) for r in upkeep.retire_resent_batches_in(s).collect()}
    assert found == {1: (1, False, 2), 2: (1, True, 2), 3: (3, False, 2), 4: (4, False, 0), 5: (4, True, 0)}
    assert {r.id for r in s.uploads().collect()} == {1, 3, 4}


def _stored_twice(spark, folder):
    """A store that holds one accepted workbook of the incoming ones under another id, with a row of its own. Made up for the test."""
    t = Tables(spark, data_dir("sf0.001"))
    batch = FeedBatch(t.feed_files, t.feed_cells, t.branch_list)
    file_id = feeds.ingest_rows(spark, data_dir("sf0.001")).agg(F.min("file_id")).first()[0]
    uploads = (t.feed_files.where(F.col("file_id") == file_id).join(batch.validated.select("file_id", F.col("file_type").alias("known_type")), "file_id")
               .selectExpr("filename", "uploader", "received_at as timestamp", "upper(known_type) || ' ' as file_type", "' ' || category as category",
                           "import_from as submission_date", "'old' as source_path", "7L as id"))
    issues = spark.createDataFrame([(1, 7, "old")], "id long, upload_id long, issues string").selectExpr(
        "id", "upload_id", "'' code", "issues", "'' branch", "'' area_manager", "date'2024-01-01' date", "'' report_type", "'' shift")
    job = resends.ResendJob(spark, folder)
    job.store.load_tables(issues, uploads)
    return job, batch, file_id


def _seen(job) -> set[int]:
    return {r.upload_id for r in job.store.view().select("upload_id").distinct().collect()}


@pytest.mark.parametrize("stop_at", ["write_manifest", "clear_replaced"])
def test_a_resent_workbook_replaces_its_batch_also_after_a_stop(spark, stop_at):
    job, batch, file_id = _stored_twice(spark, tempfile.mkdtemp(prefix="resent-") + "/store")
    assert _seen(job) == {7}

    def stopped(*_):
        raise InterruptedError
    whole, job.store.__dict__[stop_at] = getattr(job.store, stop_at), stopped
    with pytest.raises(InterruptedError):
        job.replace(batch)
    assert (7 in _seen(job), file_id in _seen(job)) == ((True, False) if stop_at == "write_manifest" else (False, True))
    job.store.__dict__[stop_at] = whole
    first = {r.file_id: r for r in job.replace(batch).collect()}
    if stop_at == "write_manifest":
        assert (first[file_id].action, first[file_id].n_removed) == ("replaced", 1)
    seen, rows = _seen(job), job.store.view().count()
    assert 7 not in seen and file_id in seen
    assert not job.store.raw_facts().where("upload_id = 7").count()
    again = job.replace(batch).collect()
    assert (_seen(job), job.store.view().count()) == (seen, rows)
    assert {r.action for r in again} <= {"refused", "superseded", "added"}
    # A store that is opened again, and a removal, bring nothing back.
    job.store.remove_batches(spark.createDataFrame([(file_id,)], "upload_id long").withColumn("requested_at", F.localtimestamp()))
    assert _seen(resends.ResendJob(spark, job.store.root)) == seen - {file_id}


def test_corrected_rows_are_seen_although_the_write_stopped(spark):
    s = store.import_store(spark, data_dir("odd"), tempfile.mkdtemp(prefix="rewrite-") + "/s")
    branch_list, rows = Tables(spark, data_dir("odd")).branch_list, s.raw_facts().count()

    def stopped(*_):
        raise InterruptedError
    whole, s.write_facts = s.write_facts, stopped
    with pytest.raises(InterruptedError):
        upkeep.correct_branch_mappings_in(s, upkeep.CORRECTIONS, branch_list)
    fixed = s.raw_facts().groupBy("branch").count().collect()
    assert s.raw_facts().count() == rows
    s.write_facts = whole
    assert not upkeep.correct_branch_mappings_in(s, upkeep.CORRECTIONS, branch_list).collect()
    s.rewrite_facts(s.raw_facts().where("upload_id = 1"))
    assert not s._unfinished_rewrites()
    assert sorted(s.raw_facts().groupBy("branch").count().collect(), key=str) == sorted(fixed, key=str)
