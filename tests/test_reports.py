"""Whole reports on a selection: their sections, detail rows and files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from branchwise.catalogue import CLOSURE_REPORT_TYPE, COMPLETED_STATUS
from branchwise.operators import scope
from branchwise.plans import compare, complaints, exports, general
from branchwise.sources.tables import Tables
from tests.conftest import data_dir

PERIOD = (dt.date(2024, 3, 1), dt.date(2024, 5, 31))
CATEGORIES = ["complaints", "visits"]


def _selected(spark, root):
    return scope.select_rows(Tables(spark, root).view, PERIOD, categories=CATEGORIES)


def test_general_report_covers_its_selection(spark):
    root = data_dir("sf0.001")
    expected = {r.id for r in _selected(spark, root).where(scope.in_primary_scope()).collect()}
    rows = general.general_issues_report(spark, root, PERIOD, categories=CATEGORIES).collect()
    assert expected and {r.detail.id for r in rows if r.section == "detail"} == expected
    assert sum(r.n for r in rows if r.section == "daily_trend") == len(expected)
    assert sum(r.n for r in rows if r.section == "branch_ranking") == len(expected)


def test_complaints_report_covers_its_selection(spark):
    root = data_dir("sf0.001")
    expected = {r.id for r in _selected(spark, root).where(scope.is_complaint()).collect()}
    rows = complaints.complaints_report(spark, root, PERIOD, categories=CATEGORIES).collect()
    assert expected and {r.detail.id for r in rows if r.section == "detail"} == expected
    assert sum(r.n for r in rows if r.section == "daily_trend") == len(expected)


def test_comparison_writes_the_rows_of_each_period(spark, tmp_path):
    root = data_dir("sf0.001")
    totals = {r.feed: (r.p1_total, r.p2_total) for r in compare.period_totals(spark, root).collect()}
    rows = compare.compare_periods_report(spark, root, export_dir=str(tmp_path)).collect()
    assert {(r.label, r.period): r.value for r in rows if r.section == "totals"} == {
        (feed, p + 1): n[p] for feed, n in totals.items() for p in (0, 1)}
    assert sorted(os.listdir(tmp_path)) == ["period_1", "period_2"]


def _view(spark, rows):
    """Analysis-view rows made up for a test, from category, report type, branch and text."""
    day = dt.date(2024, 3, 1)
    full = [(i, 1, "BR01", text, branch, "Manager A", day, report_type, None, category)
            for i, (category, report_type, branch, text) in enumerate(rows)]
    return spark.createDataFrame(full, "id BIGINT, upload_id BIGINT, code STRING, issues STRING, branch STRING, area_manager STRING, "
                                       "date DATE, report_type STRING, shift STRING, upload_category STRING")


def test_tables_written_one_by_one_read_the_incidents_once(spark, monkeypatch, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    rows = [("complaints", CLOSURE_REPORT_TYPE, f"B{i % 3}", COMPLETED_STATUS if i % 2 else "other") for i in range(30)]
    view = _view(spark, rows).withColumn("issues", counted.asNondeterministic()("issues"))
    monkeypatch.setattr(exports.Tables, "view", property(lambda self: view))
    written = exports.write_report_tables(spark, data_dir("sf0.001"), "closures", str(tmp_path))
    assert {r.table: r.n_rows for r in written.collect()}["by_branch"] == 3
    assert read.value == len(rows)


def test_complaint_tables_count_every_row_of_a_repeated_or_missing_text(spark):
    text = "Type: Late, Cold; Product: Tea"
    tables = complaints.complaints_report_tables(_view(spark, [("complaints", " Performance", "B1", t) for t in (text, text, None, None, "Type: Late")]))
    assert {tuple(r) for r in tables["type_counts"].collect()} == {("Late", 3), ("Cold", 2)}
    assert [(r.id, r.types_text, r.product) for r in tables["detail"].orderBy("id").collect()] == [
        (0, "Late, Cold", "Tea"), (1, "Late, Cold", "Tea"), (2, "", None), (3, "", None), (4, "Late", None)]
    assert [tuple(r) for r in tables["branch_ranking"].collect()] == [("B1", 5, 1)]
