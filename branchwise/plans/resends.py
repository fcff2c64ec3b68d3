"""Import workbooks that were sent again in the place of their stored batches."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.text import ustrip
from branchwise.plans.feeds import INGEST_AUDIT_SQL, VALIDATE_FEED_FILES_SQL, FeedBatch
from branchwise.plans.sql_common import norm
from branchwise.plans.store import IngestJob
from branchwise.sources.tables import Tables
from branchwise.sources.workspace import ensure_checkpoint_dir, new_work_dir

WORKBOOK = ["w_filename", "w_uploader", "w_start", "w_category", "w_file_type"]


def _with_workbook(batches: DataFrame, start: str) -> DataFrame:
    """Add the details that tell workbooks apart; case and outer spaces of category and file type don't matter."""
    return batches.withColumns(dict(zip(WORKBOOK, [
        F.col("filename"), F.col("uploader"), F.col(start), F.lower(ustrip("category")), F.lower(ustrip("file_type"))])))


def _same_workbook(a: str, b: str) -> Column:
    """Whether all details of two aliased tables are equal. File types may both be missing; other missing details match nothing."""
    same = F.col(f"{a}.w_file_type").eqNullSafe(F.col(f"{b}.w_file_type"))
    for name in WORKBOOK[:-1]:
        same = same & (F.col(f"{a}.{name}") == F.col(f"{b}.{name}"))
    return same


class ResendJob(IngestJob):
    """Import workbooks; one sent again takes the place of its stored batch, and of several copies the last one counts.

    The new rows are stored first. Its manifest row then makes a new batch visible and hides the old ones in one step, so a
    stop leaves either version in the reports. Batches that were hidden are removed at the end, or by the next removal.
    """

    def replace(self, batch: FeedBatch, tag: str | None = None) -> DataFrame:
        """Import ``batch``; returns what became of each workbook, with the numbers of rows stored and removed for it.

        ``action`` is refused, superseded (a later copy is stored instead), replaced (it took the place of a stored batch)
        or added. Workbooks that are stored already stay as they are, so a second run changes nothing.
        """
        ensure_checkpoint_dir(self.spark)
        tag = tag or f"run-{uuid.uuid4().hex}"
        batch.persist()
        try:
            return self._replace(batch, tag)
        finally:
            batch.unpersist()

    def _replace(self, batch: FeedBatch, tag: str) -> DataFrame:
        accepted = _with_workbook(
            batch.audit().where(~F.col("refused")).select("file_id")
            .join(batch.validated.select("file_id", "category", "file_type"), "file_id")
            .join(batch.files.select("file_id", "filename", "uploader", "received_at", "import_from"), "file_id"), "import_from")
        last = accepted.groupBy(*WORKBOOK).agg(F.max(F.struct("received_at", "file_id"))["file_id"].alias("last_id"))
        files = (accepted.alias("file").join(last.alias("last"), _same_workbook("file", "last"), "left")
                 .select("file_id", *[f"file.{c}" for c in WORKBOOK], (F.coalesce("last_id", "file_id") == F.col("file_id")).alias("kept"))
                 .checkpoint())

        stored = _with_workbook(self.store.live_runs(except_run=tag), "submission_date")
        runs = stored.select(F.col("id").alias("file_id"), F.col("run").alias("stored_run"))
        kept = files.where("kept").join(runs, "file_id", "left").withColumn("by_run", F.coalesce("stored_run", F.lit(tag)))
        replaced = (kept.alias("file").join(stored.alias("stored"), _same_workbook("file", "stored") & (F.col("file_id") != F.col("id")))
                    .select(F.col("id").alias("upload_id"), F.col("run").alias("published_run"), F.col("file_id").alias("by_id"), "by_run")
                    .distinct().checkpoint())
        gone = replaced.select("upload_id", "by_id").distinct()
        # Counted before the rows are deleted; the batches' rows are summed first, so each is read once.
        sizes = self.store.raw_facts().join(gone.select("upload_id").distinct(), "upload_id", "left_semi").groupBy("upload_id").count()
        removed = (gone.join(sizes, "upload_id", "left").groupBy(F.col("by_id").alias("file_id"))
                   .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n_removed")).withColumn("replaces", F.lit(True)).checkpoint())

        self.store.announce_replacements(replaced)
        self._run(batch, None, tag, left_out=files.where("not kept").select("file_id"))
        self.store.clear_replaced()

        n_stored = (self.store.raw_facts().withColumnRenamed("upload_id", "file_id").join(files.where("kept"), "file_id", "left_semi")
                    .groupBy("file_id").agg(F.count(F.lit(1)).alias("n_stored")))
        action = (F.when(F.col("kept").isNull(), "refused").when(~F.col("kept"), "superseded")
                  .when(F.col("replaces"), "replaced").otherwise("added"))
        return (batch.files.select("file_id").join(files.select("file_id", "kept"), "file_id", "left")
                .join(n_stored, "file_id", "left").join(removed, "file_id", "left")
                .select("file_id", action.alias("action"), F.coalesce("n_stored", F.lit(0)).alias("n_stored"),
                        F.coalesce("n_removed", F.lit(0)).alias("n_removed")))


def replace_resent_workbooks(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Import the folder's incoming workbooks beside its stored batches, so that no incident counts twice."""
    t = Tables(spark, root)
    job = ResendJob(spark, store_root or new_work_dir(spark, "resends"))
    job.store.load_tables(t.issues, t.uploads)
    return job.replace(FeedBatch(t.feed_files, t.feed_cells, t.branch_list))


# ---------------------------------------------------------------- reference SQL (DuckDB)

REPLACE_RESENT_WORKBOOKS_SQL = f"""
WITH a AS (SELECT f.file_id, f.filename, f.uploader, f.import_from, f.received_at, lower(v.category) AS category,
                  lower(v.file_type) AS file_type, n.n_in_window
           FROM feed_files f JOIN ({VALIDATE_FEED_FILES_SQL}) v USING (file_id) JOIN ({INGEST_AUDIT_SQL}) n USING (file_id)
           WHERE NOT n.refused),
k AS (SELECT *, row_number() OVER (PARTITION BY filename, uploader, import_from, category, file_type
                                   ORDER BY received_at DESC, file_id DESC) = 1 AS kept FROM a),
r AS (SELECT k.file_id, count(DISTINCT u.id) AS n_batches, count(i.id) AS n_removed
      FROM k JOIN uploads u ON k.filename = u.filename AND k.uploader = u.uploader AND k.import_from = u.submission_date
       AND k.category = {norm('u.category')} AND k.file_type IS NOT DISTINCT FROM {norm('u.file_type')}
      LEFT JOIN issues i ON i.upload_id = u.id WHERE k.kept GROUP BY k.file_id)
SELECT f.file_id, CASE WHEN kept IS NULL THEN 'refused' WHEN NOT kept THEN 'superseded'
                       WHEN n_batches > 0 THEN 'replaced' ELSE 'added' END AS action,
       CASE WHEN kept THEN n_in_window ELSE 0 END AS n_stored, coalesce(n_removed, 0) AS n_removed
FROM feed_files f LEFT JOIN k USING (file_id) LEFT JOIN r USING (file_id)"""
