"""Score-sheet jobs: trailing windows of chosen categories and the mean score over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from branchwise.catalogue import SCORE_CATEGORIES
from branchwise.operators import scores
from branchwise.sources.export import export_csv
from branchwise.sources.tables import Tables
from branchwise.sources.workspace import new_work_dir


def trailing_score_window(spark: SparkSession, root: str, as_of=dt.datetime(2024, 12, 31, 12, 0, 0),
                          frequency: str = "Weekly", categories=("CCTV", "complaints")) -> DataFrame:
    """Score rows of chosen categories in a trailing window before a moment."""
    return scores.trailing_window(Tables(spark, root).scores, frequency, list(categories), as_of)


def mean_score_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Mean score per exact score time stamp."""
    return scores.mean_score_by_time(Tables(spark, root).scores)


def score_sheet_report(spark: SparkSession, root: str, as_of=dt.datetime(2025, 1, 1, 0, 0, 0),
                       frequency: str = "Monthly", categories=tuple(SCORE_CATEGORIES),
                       out_dir: str | None = None) -> DataFrame:
    """Check the sheet, keep the trailing window, export the kept rows and their mean score over time.

    Writes ``rows/`` (CSV with a header) and ``mean_by_time/`` below ``out_dir`` and returns the kept rows.
    """
    sheet = scores.check_score_sheet(Tables(spark, root).scores)
    kept = scores.trailing_window(sheet, frequency, list(categories), as_of)
    path = out_dir or new_work_dir(spark, "score-sheet")
    export_csv(kept, f"{path}/rows", bom=False)
    scores.mean_score_by_time(kept).write.mode("overwrite").parquet(f"{path}/mean_by_time")
    return kept


# ---------------------------------------------------------------- reference SQL (DuckDB)

TRAILING_SCORE_WINDOW_SQL = """
SELECT * FROM scores WHERE date BETWEEN TIMESTAMP '2024-12-24 12:00:00' AND TIMESTAMP '2024-12-31 12:00:00'
  AND category IN ('CCTV', 'complaints')"""

MEAN_SCORE_BY_TIME_SQL = "SELECT date, avg(performance) AS avg_performance FROM scores WHERE date IS NOT NULL GROUP BY date"

SCORE_SHEET_REPORT_SQL = """
SELECT * FROM scores WHERE date BETWEEN TIMESTAMP '2024-12-02 00:00:00' AND TIMESTAMP '2025-01-01 00:00:00'
  AND category IN ('operation-training', 'CCTV', 'complaints', 'missing', 'visits')"""
