"""Batch-level jobs on the store: listing, duplicates, lateness, orphans, removal, maintained counts,
ingest of incoming workbooks and exports."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.dates import month_start
from branchwise.operators import arrivals
from branchwise.operators import branches as br
from branchwise.plans.feeds import INGEST_COLUMNS, FeedBatch
from branchwise.sources import feeds
from branchwise.sources.export import export_csv, read_csv
from branchwise.sources.store import IncidentStore, analysis_view
from branchwise.sources.tables import Tables
from branchwise.sources.versioned import VersionedTable
from branchwise.sources.workspace import ensure_checkpoint_dir, new_work_dir
from branchwise.plans.sql_common import VIEW

# ---------------------------------------------------------------- manifest views


def list_batches(spark: SparkSession, root: str) -> DataFrame:
    """Stored batches newest first (by import-window start, NULL last, then id), numbered from 1."""
    from branchwise.operators.ranking import number_rows

    u = Tables(spark, root).uploads.select(
        "id", "filename", "category", F.coalesce("file_type", F.lit("N/A")).alias("file_type_label"),
        "submission_date")
    numbered = number_rows(u, [F.col("submission_date").desc_nulls_last(), F.col("id").desc()])
    return numbered.select(F.col("position").cast("int").alias("position"), "id", "filename", "category", "file_type_label", "submission_date")


def duplicate_stored_batches(spark: SparkSession, root: str) -> DataFrame:
    """Stored batches repeating an earlier batch of the same workbook."""
    return repeated_batches(Tables(spark, root).uploads)


def repeated_batches(u: DataFrame) -> DataFrame:
    """Manifest rows that share all details of their workbook with another (NULL equal to NULL)."""
    keys = ["filename", "uploader", "category", "file_type", "submission_date"]
    # Aggregate the groups (combined map-side), then join back NULL-safe on the workbook keys.
    groups = u.groupBy(*keys).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n_in_group"))
    repeated = groups.where(F.col("n_in_group") >= 2)
    cond = [u[k].eqNullSafe(repeated[k]) for k in keys]
    out = u.join(repeated, cond).select(u["id"], "first_id", "n_in_group")
    return out.withColumn("is_first", F.col("id") == F.col("first_id"))


def batch_arrival_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from each batch's window start to its storage day, and the dates its rows cover."""
    t = Tables(spark, root)
    per_batch = t.issues.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("min_date"),
                                                  F.max("date").alias("max_date"))
    u = t.uploads.select("id", F.datediff(F.to_date("timestamp"), F.col("submission_date")).alias("lag_days"))
    return (u.join(per_batch, u.id == per_batch.upload_id, "left")
            .select("id", "lag_days", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "min_date", "max_date"))


def arrival_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Days after which half, nine tenths and 99% of the incidents had reached the store, by month and category."""
    t = Tables(spark, root)
    stored = t.uploads.select(F.col("id").alias("upload_id"), F.col("timestamp").cast("date").alias("stored"))
    rows = t.view.select("upload_id", "date", "upload_category").join(stored, "upload_id")
    return arrivals.lag_quantiles(rows).select("level", "month", "upload_category", "n", "lag_p50", "lag_p90", "lag_p99")


def report_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How late and deleted batches changed each month's counts after its report was drawn."""
    t = Tables(spark, root)
    return arrivals.restatements(t.issues, t.uploads, t.batch_deletions)


def orphan_issue_rows(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of batches whose manifest row is gone, per batch id."""
    t = Tables(spark, root)
    orphans = t.issues.join(t.uploads.select(F.col("id").alias("upload_id")), "upload_id", "left_anti")
    return orphans.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("min_date"),
                                            F.max("date").alias("max_date"))


# ---------------------------------------------------------------- removal


def import_store(spark: SparkSession, root: str, store_root: str | None = None) -> IncidentStore:
    """Copy a folder's stored tables into a store (facts first, then the manifest)."""
    t = Tables(spark, root)
    store = IncidentStore(spark, store_root or new_work_dir(spark, "store"))
    store.load_tables(t.issues, t.uploads)
    return store


def delete_batches(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Remove every requested batch from the store and return the analysis view that remains.

    The folder's tables are imported into a store, the requests in
    ``batch_deletions`` are applied (unknown ids and repeats change nothing), and the remaining view
    is returned. Applying the same requests again changes nothing.
    """
    store = import_store(spark, root, store_root)
    store.remove_batches(Tables(spark, root).batch_deletions)
    return store.view().select("id", "upload_id")


# ---------------------------------------------------------------- maintained monthly counts

SUMMARY_SCHEMA = "month DATE, upload_category STRING, branch STRING, n BIGINT"
APPLIED_SCHEMA = "upload_id BIGINT, sign INT"
KEYS = ["month", "upload_category", "branch"]


def batch_group_counts(view: DataFrame) -> DataFrame:
    """Rows per (batch, month, category, branch): the deltas that batches add or remove.

    One scan and one partially aggregated shuffle of the facts; every later merge works on this
    far smaller table instead of the facts.
    """
    return view.groupBy("upload_id", month_start(F.col("date")).alias("month"), "upload_category", "branch").agg(
        F.count(F.lit(1)).alias("n"))


class MonthlyBranchCounts:
    """Monthly row counts per (category, branch), kept current by merging batch deltas.

    ``applied`` remembers which batches were added (+1) and removed (-1), so applying a batch or a
    removal twice changes nothing. Each merge sums only the new batches' deltas, full-outer-joins
    that small delta into the summary, drops groups that fall to zero and writes a new version.
    The applied batches are written first and the summary last: a stop in between leaves the version before.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.summary = VersionedTable(spark, f"{root}/summary", SUMMARY_SCHEMA)
        self.applied = VersionedTable(spark, f"{root}/applied", APPLIED_SCHEMA)
        self._version = (self.summary.latest_before() or 0)

    def current(self) -> DataFrame:
        return self.summary.read()

    def applied_batches(self) -> DataFrame:
        """Batches that the current summary holds (``sign`` 1) or has taken out again (-1)."""
        if not self._version:
            return self.spark.createDataFrame([], APPLIED_SCHEMA)
        return self.applied.read(self._version + 1)

    def _merge(self, deltas: DataFrame, batch_ids: DataFrame, sign: int) -> None:
        applied = self.applied_batches()
        if sign > 0:
            todo = batch_ids.join(applied.select("upload_id"), "upload_id", "left_anti")
        else:
            added = applied.where("sign = 1").select("upload_id")
            removed = applied.where("sign = -1").select("upload_id")
            todo = batch_ids.join(added, "upload_id", "left_semi").join(removed, "upload_id", "left_anti")
        ensure_checkpoint_dir(self.spark)
        todo = todo.distinct().checkpoint()
        delta = (deltas.join(todo, "upload_id", "left_semi").groupBy(*KEYS)
                 .agg((F.sum("n") * F.lit(sign)).alias("d")))
        cur = self.summary.read()
        cond = [cur[k].eqNullSafe(delta[k]) for k in KEYS]
        merged = cur.join(delta, cond, "full").select(
            *[F.coalesce(cur[k], delta[k]).alias(k) for k in KEYS],
            (F.coalesce(cur["n"], F.lit(0)) + F.coalesce(delta["d"], F.lit(0))).cast("long").alias("n"))
        self.applied.write(applied.unionByName(todo.withColumn("sign", F.lit(sign))), self._version + 1)
        self.summary.write(merged.where(F.col("n") != 0), self._version + 1)
        self._version += 1

    def add_batches(self, deltas: DataFrame, batch_ids: DataFrame) -> None:
        """Add the deltas (``batch_group_counts``) of batches not applied yet."""
        self._merge(deltas, batch_ids.select("upload_id"), +1)

    def remove_batches(self, deltas: DataFrame, batch_ids: DataFrame) -> None:
        """Subtract the deltas of applied batches not removed yet."""
        self._merge(deltas, batch_ids.select("upload_id"), -1)


def merge_monthly_branch_counts(spark: SparkSession, root: str, state_root: str | None = None,
                                wave: str = "quarter") -> DataFrame:
    """Maintain the monthly counts by merging batches as they arrived, then the removal requests.

    Batches are merged in arrival order, one merge per arrival period (``wave``: a ``date_trunc``
    unit such as month or quarter); then every requested removal of an existing batch is
    subtracted once. The result equals a full recount.
    """
    t = Tables(spark, root)
    ensure_checkpoint_dir(spark)
    counts = MonthlyBranchCounts(spark, state_root or new_work_dir(spark, "monthly-counts"))
    # Per-batch deltas of the batches that are new, or whose removal is, computed in one scan and kept in
    # the shared checkpoint folder.
    done = counts.applied_batches().groupBy("upload_id").agg(F.min("sign").alias("sign")).checkpoint()
    requested = t.batch_deletions.select("upload_id").distinct().withColumn("requested", F.lit(True))
    pending = (t.uploads.select(F.col("id").alias("upload_id"), "category").join(done, "upload_id", "left")
               .join(requested, "upload_id", "left").where("sign is null or (sign = 1 and requested)"))
    deltas = batch_group_counts(analysis_view(t.issues, pending.select(F.col("upload_id").alias("id"), "category"))).checkpoint()
    arrivals = t.uploads.join(done.select(F.col("upload_id").alias("id")), "id", "left_anti").select(F.col("id").alias("upload_id"), F.date_trunc(wave, "timestamp").alias("wave"))
    # One merge per arrival period: a short, calendar-bounded list.
    waves = sorted(r.wave for r in arrivals.select("wave").distinct().toLocalIterator())
    for wave in waves:
        counts.add_batches(deltas, arrivals.where(F.col("wave") == F.lit(wave)))
    removals = requested.select("upload_id").join(pending.select("upload_id"), "upload_id", "left_semi")
    counts.remove_batches(deltas, removals)
    return counts.current()


# ---------------------------------------------------------------- ingest


class IngestJob:
    """Import incoming workbooks into a store, all or nothing per workbook.

    For each accepted workbook (valid, with at least one row in its import window) the rows are
    stored under batch id ``file_id`` and only then its manifest row is written. Workbooks already in
    the manifest are skipped, so a rerun after a stop stores no batch twice and loses none. Refusals,
    the per-file audit, duplicate warnings and unmapped branch spellings are written beside the store.
    """

    def __init__(self, spark: SparkSession, store_root: str):
        self.spark = spark
        self.store = IncidentStore(spark, store_root)
        self.root = store_root.rstrip("/")

    def run(self, batch: FeedBatch, stored_uploads: DataFrame | None = None, tag: str | None = None) -> None:
        """Store the accepted workbooks of ``batch`` and write the side outputs of this run under ``tag``.

        ``tag`` names the run; rerunning with the same tag (a replayed micro-batch) rewrites exactly
        that run's output. Without a tag each call is a new run.

        The pivoted workbook rows and the validation results are persisted for the run, so the facts,
        audit and unmapped outputs share one pass over the cells.
        """
        tag = tag or f"run-{uuid.uuid4().hex}"
        batch.persist()
        try:
            self._run(batch, stored_uploads, tag)
        finally:
            batch.unpersist()

    def _run(self, batch: FeedBatch, stored_uploads: DataFrame | None, tag: str, left_out: DataFrame | None = None) -> None:
        # Batches published by earlier runs; this run's own earlier attempt is redone in full.
        already = self.store.published_ids(except_run=tag).select(F.col("id").alias("file_id"))
        if left_out is not None:
            already = already.unionByName(left_out)
        rows = batch.ingest_rows().join(already, "file_id", "left_anti")
        facts = rows.select(F.col("row_no").cast("long").alias("id"), F.col("file_id").alias("upload_id"), "code",
                            "issues", "branch", "area_manager", "date", "report_type", "shift", "match_tier")
        self.store.write_facts(facts)
        # The facts are stored; publish a manifest row for each accepted workbook (valid, with at
        # least one row in its window), which are exactly the workbooks that had rows to store.
        audit = batch.audit().persist()
        accepted = (audit.where(~F.col("refused")).select("file_id")
                    .join(batch.validated.select("file_id", "category", "file_type"), "file_id")
                    .join(batch.files.select("file_id", "filename", "uploader", "received_at", "import_from"), "file_id")
                    .join(already, "file_id", "left_anti"))
        manifest = accepted.select(
            "filename", "uploader", F.col("received_at").alias("timestamp"), "file_type", "category",
            F.col("import_from").alias("submission_date"),
            F.concat(F.lit("feeds/"), F.col("file_id").cast("string"), F.lit("/"), F.col("filename")).alias("source_path"),
            F.col("file_id").alias("id"))
        self.store.write_manifest(manifest, tag)
        refused = (batch.validated.where(~F.col("ok")).select("file_id", "reason", "missing_columns")
                   .unionByName(audit.where("refused").select(
                       "file_id", F.lit("no rows in import window").alias("reason"),
                       F.lit(None).cast("array<string>").alias("missing_columns"))))
        refused.write.mode("overwrite").parquet(f"{self.root}/refused/{tag}")
        audit.write.mode("overwrite").parquet(f"{self.root}/audit/{tag}")
        # Compare with what was stored before this run, or every workbook would match its own batch.
        earlier = self.store.uploads(except_run=tag)
        known = earlier if stored_uploads is None else stored_uploads.unionByName(earlier)
        feeds.find_duplicate_batches(batch.files, known).write.mode("overwrite").parquet(f"{self.root}/duplicates/{tag}")
        br.unmapped_branches(rows).write.mode("overwrite").parquet(f"{self.root}/unmapped/{tag}")
        audit.unpersist()

    def stored_rows(self) -> DataFrame:
        """Stored rows of published batches in the ingest output shape."""
        facts = self.store.raw_facts()
        manifest = self.store.uploads().select(F.col("id").alias("upload_id"), "category")
        return facts.join(manifest, "upload_id").select(
            F.col("upload_id").alias("file_id"), F.col("id").cast("int").alias("row_no"), "category", "report_type",
            "code", "branch", "match_tier", "area_manager", "issues", "date", "shift")


def ingest_feed_batches(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Import the folder's incoming workbooks into a store and return the rows stored."""
    t = Tables(spark, root)
    job = IngestJob(spark, store_root or new_work_dir(spark, "ingest"))
    job.run(FeedBatch(t.feed_files, t.feed_cells, t.branch_list), stored_uploads=t.uploads)
    return job.stored_rows().select(*INGEST_COLUMNS)


# ---------------------------------------------------------------- exports

EXPORT_SCHEMA = ("id BIGINT, upload_id BIGINT, code STRING, issues STRING, branch STRING, area_manager STRING, "
                 "date DATE, report_type STRING, shift STRING, upload_category STRING")


def export_selection_csv(spark: SparkSession, root: str, start=dt.date(2024, 6, 1), end=dt.date(2024, 6, 30),
                         out_dir: str | None = None) -> DataFrame:
    """Write the analysis-view rows of a period as CSV with a byte-order mark; returns the rows read back."""
    from branchwise.operators.scope import filter_period

    rows = filter_period(Tables(spark, root).view, start, end)
    path = out_dir or new_work_dir(spark, "export-selection")
    export_csv(rows, path)
    back = read_csv(spark, path, EXPORT_SCHEMA)
    # Empty text and NULL are both written as an empty field; read both back as NULL.
    return back.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if t == "STRING" else F.col(c)
                         for c, t in (f.split(" ") for f in EXPORT_SCHEMA.split(", "))])


# ---------------------------------------------------------------- reference SQL (DuckDB)

LIST_BATCHES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY submission_date DESC NULLS LAST, id DESC) AS INTEGER) AS position,
       id, filename, category, coalesce(file_type, 'N/A') AS file_type_label, submission_date FROM uploads"""

DUPLICATE_STORED_BATCHES_SQL = """
WITH g AS (SELECT id, min(id) OVER w AS first_id, count(*) OVER w AS n_in_group FROM uploads
           WINDOW w AS (PARTITION BY filename, uploader, category, file_type, submission_date))
SELECT id, first_id, n_in_group, id = first_id AS is_first FROM g WHERE n_in_group >= 2"""

BATCH_ARRIVAL_LAG_SQL = """
SELECT u.id, CAST(date_diff('day', u.submission_date, CAST(u.timestamp AS DATE)) AS INTEGER) AS lag_days,
       count(i.id) AS n_rows, min(i.date) AS min_date, max(i.date) AS max_date
FROM uploads u LEFT JOIN issues i ON i.upload_id = u.id GROUP BY u.id, u.submission_date, u.timestamp"""

ORPHAN_ISSUE_ROWS_SQL = """
SELECT upload_id, count(*) AS n_rows, min(date) AS min_date, max(date) AS max_date FROM issues
WHERE upload_id NOT IN (SELECT id FROM uploads) GROUP BY upload_id"""

DELETE_BATCHES_SQL = f"""
SELECT id, upload_id FROM ({VIEW}) WHERE upload_id NOT IN (SELECT upload_id FROM batch_deletions)"""

MERGE_MONTHLY_BRANCH_COUNTS_SQL = f"""
SELECT date_trunc('month', date)::DATE AS month, upload_category, branch, count(*) AS n FROM ({VIEW})
WHERE upload_id NOT IN (SELECT upload_id FROM batch_deletions) GROUP BY ALL"""

# Empty text may read back from CSV as NULL, so this SQL treats the two alike.
EXPORT_SELECTION_CSV_SQL = f"""
SELECT id, upload_id, nullif(code, '') AS code, nullif(issues, '') AS issues, nullif(branch, '') AS branch,
       nullif(area_manager, '') AS area_manager, date, nullif(report_type, '') AS report_type,
       nullif(shift, '') AS shift, nullif(upload_category, '') AS upload_category
FROM ({VIEW}) WHERE date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'"""

ARRIVAL_LAG_QUANTILES_SQL = f"""
WITH r AS (SELECT date_trunc('month', i.date)::DATE AS month, u.category AS upload_category, u.timestamp::DATE - i.date AS lag
           FROM issues i JOIN uploads u ON i.upload_id = u.id WHERE i.date IS NOT NULL AND u.timestamp IS NOT NULL)
SELECT 2 - bit_count(grouping(month, upload_category)) AS level, month, upload_category, count(*) AS n,
       quantile_disc(lag, 0.5) AS lag_p50, quantile_disc(lag, 0.9) AS lag_p90, quantile_disc(lag, 0.99) AS lag_p99
FROM r GROUP BY ROLLUP (month, upload_category)"""

REPORT_RESTATEMENTS_SQL = """
WITH b AS (SELECT u.id, u.category, u.timestamp, min(d.requested_at) FILTER (WHERE d.requested_at >= u.timestamp) AS removed_at
           FROM uploads u LEFT JOIN batch_deletions d ON d.upload_id = u.id GROUP BY ALL),
r AS (SELECT date_trunc('month', date)::DATE AS month, category AS upload_category, branch, removed_at IS NULL AS now,
             coalesce(timestamp <= drawn AND (removed_at IS NULL OR removed_at > drawn), false) AS reported
      FROM (SELECT i.date, i.branch, b.*, date_trunc('month', i.date) + INTERVAL 1 MONTH + INTERVAL 10 DAY AS drawn
            FROM issues i JOIN b ON i.upload_id = b.id))
SELECT month, upload_category, branch, count(*) FILTER (WHERE reported) AS n_reported, count(*) FILTER (WHERE now AND NOT reported) AS n_added,
       count(*) FILTER (WHERE reported AND NOT now) AS n_removed, count(*) FILTER (WHERE now) AS n_now
FROM r GROUP BY ALL HAVING n_reported > 0 OR n_now > 0"""
