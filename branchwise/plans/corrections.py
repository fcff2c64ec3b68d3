"""Correction sheets: rows of incoming workbooks that their uploaders should mend, with every problem found."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.plans.feeds import (
    PARSE_FEED_DATES_SQL,
    REPEATED_FEED_ROWS_SQL,
    RESOLVE_FEED_BRANCHES_SQL,
    VALIDATE_FEED_FILES_SQL,
    FeedBatch,
)
from branchwise.sources import feeds
from branchwise.sources.export import export_csv
from branchwise.sources.workspace import new_work_dir


def row_problems(batch: FeedBatch) -> DataFrame:
    """One row per data row of an accepted workbook and problem, with the ``value`` to look at."""
    def problem(name: str, value: str, holds=None):
        found = F.struct(F.lit(name).alias("problem"), F.col(value).cast("string").alias("value"))
        return found if holds is None else F.when(holds, found)

    def having(rows: DataFrame, *problems) -> DataFrame:
        return rows.select("file_id", "row_no", F.inline(F.array_compact(F.array(*problems))))

    found = (having(batch.rows, problem("bad date", "date_text", F.col("bad")),
                    problem("outside window", "date_text", F.col("date").isNotNull() & ~feeds.in_window()))
             .unionByName(having(batch.resolved_rows().where("match_tier is null"), problem("unmapped branch", "raw_branch")))
             .unionByName(having(feeds.repeated_feed_rows(batch.cells), problem("repeated row", "first_row_no"))))
    accepted = batch.validated.where("ok").select("file_id").join(batch.files.select("file_id", "uploader"), "file_id")
    return found.join(accepted, "file_id").select("uploader", "file_id", "row_no", "problem", "value")


def write_correction_sheets(batch: FeedBatch, out_dir: str) -> DataFrame:
    """Write what uploaders need to correct their workbooks; returns all problems.

    ``sheets`` has a folder of CSV files for each uploader: every faulty row with its cells and problems. ``refused`` lists
    the workbooks that can't be imported at all, with the reason and the columns they lack.
    """
    spark, names = batch.files.sparkSession, batch.files.select("file_id", "filename")
    batch.persist()
    try:
        row_problems(batch).write.parquet(f"{out_dir}/problems")
        refused = batch.validated.where("not ok").join(batch.files.select("file_id", "filename", "uploader"), "file_id")
        export_csv(refused.select("uploader", "file_id", "filename", "reason", F.array_join("missing_columns", ", ").alias("missing_columns")),
                   f"{out_dir}/refused")
    finally:
        batch.unpersist()
    problems = spark.read.parquet(f"{out_dir}/problems")
    faulty = problems.groupBy("uploader", "file_id", "row_no").agg(F.array_join(F.sort_array(F.collect_set("problem")), ", ").alias("problems"))
    cells = (batch.cells.join(faulty.select("file_id", "row_no"), ["file_id", "row_no"], "left_semi").groupBy("file_id", "row_no")
             .agg(F.sort_array(F.collect_list(F.struct("col_no", F.concat_ws(": ", "header", "value").alias("cell")))).alias("cells")))
    sheets = (faulty.join(cells, ["file_id", "row_no"], "left").join(names, "file_id")
              .select("filename", "file_id", "row_no", "problems", F.array_join("cells.cell", "\n").alias("cells"), "uploader"))
    export_csv(sheets.hint("rebalance", "uploader"), f"{out_dir}/sheets", partition_by="uploader")
    return problems


def feed_correction_sheets(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write a correction sheet for every uploader of the folder's incoming workbooks and return all problems."""
    return write_correction_sheets(FeedBatch.from_tables(spark, root), out_dir or new_work_dir(spark, "correction-sheets"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

FEED_CORRECTION_SHEETS_SQL = f"""
WITH ok AS (SELECT f.file_id, f.uploader, f.import_from, f.import_to FROM feed_files f JOIN ({VALIDATE_FEED_FILES_SQL}) v USING (file_id) WHERE v.ok),
d AS (SELECT * FROM ({PARSE_FEED_DATES_SQL})),
p AS (SELECT file_id, row_no, 'bad date' AS problem, date_text AS value FROM d WHERE bad
      UNION ALL SELECT d.file_id, row_no, 'outside window', date_text FROM d JOIN ok USING (file_id) WHERE date NOT BETWEEN import_from AND import_to
      UNION ALL SELECT file_id, row_no, 'unmapped branch', raw_branch FROM ({RESOLVE_FEED_BRANCHES_SQL}) WHERE match_tier IS NULL
      UNION ALL SELECT file_id, row_no, 'repeated row', first_row_no::VARCHAR FROM ({REPEATED_FEED_ROWS_SQL}))
SELECT uploader, file_id, row_no, problem, value FROM p JOIN ok USING (file_id)"""
