"""Two-period comparison jobs over the analysis view of a table folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.operators import compliance, periods, scope
from branchwise.plans.complaints import PARSED_SQL, parsed
from branchwise.plans.sql_common import (
    COMPARISON,
    IS_CLOSURE,
    IS_CLOSURE_ANY,
    IS_COMPLAINT,
    VIEW,
    clean,
    key_value,
    split_list,
)
from branchwise.sources.export import export_csv
from branchwise.sources.tables import Tables
from branchwise.sources.workspace import new_work_dir

DEFAULT_PERIODS = ((dt.date(2024, 3, 1), dt.date(2024, 3, 31)), (dt.date(2024, 3, 25), dt.date(2024, 4, 30)))


def default_periods(spark: SparkSession, root: str) -> DataFrame:
    """The first week of data and the week after, clipped to the last date."""
    return periods.default_periods(Tables(spark, root).view)


def label_periods(spark: SparkSession, root: str, chosen=DEFAULT_PERIODS) -> DataFrame:
    """Stored rows tagged with each comparison period their date falls in."""
    return periods.label_periods(Tables(spark, root).view, list(chosen)).select("id", "period")


def period_totals(spark: SparkSession, root: str, chosen=DEFAULT_PERIODS) -> DataFrame:
    """Complaint, closure and general totals of the two periods, with the signed change."""
    return periods.period_totals(periods.label_periods(Tables(spark, root).view, list(chosen)))


def count_by_period(spark: SparkSession, root: str, chosen=DEFAULT_PERIODS) -> DataFrame:
    """Chart counts per measure, label and period."""
    return periods.count_by_period(periods.label_periods(Tables(spark, root).view, list(chosen)))


def compare_top_issues(spark: SparkSession, root: str, chosen=DEFAULT_PERIODS) -> DataFrame:
    """Per-period counts of the fifteen most common general texts over both periods."""
    general_rows = Tables(spark, root).view.where(scope.in_comparison_scope())
    return periods.compare_top_issues(periods.label_periods(general_rows, list(chosen)), k=15)


def compare_complaint_types(spark: SparkSession, root: str, chosen=DEFAULT_PERIODS) -> DataFrame:
    """How often each complaint type occurs in each of two periods, with the change."""
    return periods.compare_complaint_types(parsed(Tables(spark, root).view), list(chosen))


def compare_periods_report_tables(view: DataFrame, branches: DataFrame, schedule: DataFrame,
                                  chosen) -> dict[str, DataFrame]:
    """Every table of the two-period comparison for one selection of the analysis view."""
    chosen = list(chosen)
    labelled = periods.label_periods(view, chosen)
    missed = view.where(scope.is_missed_task())
    return {
        "compliance": compliance.compare_compliance(missed, branches, schedule, chosen),
        "totals": periods.period_totals(labelled),
        "counts": periods.count_by_period(labelled),
        "top_issues": periods.compare_top_issues(labelled.where(scope.in_comparison_scope()), k=15),
        "rows": labelled,
    }


def compare_periods_report(spark: SparkSession, root: str, chosen=DEFAULT_PERIODS,
                           export_dir: str | None = None, **filters) -> DataFrame:
    """The whole comparison as ``(section, label, period, value)`` rows; each period's rows are exported as CSV.

    Sections: compliance done rates per branch, feed totals, chart counts and the top texts.
    """
    t = Tables(spark, root)
    tables = compare_periods_report_tables(scope.select_rows(t.view, **filters), t.branch_list, t.task_schedule, chosen)
    export_dir = export_dir or new_work_dir(spark, "compared-periods")
    for p in (1, 2):
        export_csv(tables["rows"].where(F.col("period") == p).drop("period"), f"{export_dir}/period_{p}")
    lit = F.lit
    totals = tables["totals"].select("feed", F.inline(F.array(
        F.struct(lit(1).alias("period"), F.col("p1_total").cast("double").alias("value")),
        F.struct(lit(2).alias("period"), F.col("p2_total").cast("double").alias("value")))))
    parts = [
        tables["compliance"].select(lit("compliance_done_rate").alias("section"), F.col("branch").alias("label"),
                                    "period", F.col("done_rate").alias("value")),
        totals.select(lit("totals").alias("section"), F.col("feed").alias("label"), "period", "value"),
        tables["counts"].select(F.col("measure").alias("section"), "label", "period",
                                F.col("n").cast("double").alias("value")),
        tables["top_issues"].select(lit("top_issues").alias("section"), F.col("issue").alias("label"), "period",
                                    F.col("n").cast("double").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

DEFAULT_PERIODS_SQL = f"""
WITH b AS (SELECT min(date) AS lo, max(date) AS hi FROM ({VIEW})),
p1 AS (SELECT lo AS s1, least(lo + 6, hi) AS e1, hi FROM b),
p2 AS (SELECT s1, e1, least(e1 + 1, hi) AS s2, hi FROM p1)
SELECT 1 AS period, s1 AS start_date, e1 AS end_date FROM p2
UNION ALL SELECT 2, s2, least(s2 + 6, hi) FROM p2"""

_LABELLED = f"""
SELECT v.*, p.period FROM ({VIEW}) v
JOIN (VALUES (1, DATE '2024-03-01', DATE '2024-03-31'), (2, DATE '2024-03-25', DATE '2024-04-30')) p(period, s, e)
  ON v.date BETWEEN p.s AND p.e"""

LABEL_PERIODS_SQL = f"SELECT id, CAST(period AS INTEGER) AS period FROM ({_LABELLED})"

PERIOD_TOTALS_SQL = f"""
WITH l AS ({_LABELLED}),
f AS (SELECT 'complaints' AS feed, {IS_COMPLAINT} AS hit, period FROM l
      UNION ALL SELECT 'closures', {IS_CLOSURE_ANY}, period FROM l
      UNION ALL SELECT 'general', {COMPARISON}, period FROM l),
a AS (SELECT feed, count(*) FILTER (WHERE hit AND period = 1) AS p1_total,
             count(*) FILTER (WHERE hit AND period = 2) AS p2_total FROM f GROUP BY feed)
SELECT feed, p1_total, p2_total, p2_total - p1_total AS delta,
       CASE WHEN p2_total - p1_total >= 0 THEN '+' ELSE '' END || CAST(p2_total - p1_total AS VARCHAR) AS delta_text
FROM a"""

COUNT_BY_PERIOD_SQL = f"""
WITH l AS ({_LABELLED}),
m AS (SELECT 'complaints_branch' AS measure, branch AS label, period FROM l WHERE {IS_COMPLAINT}
      UNION ALL SELECT 'complaints_type', unnest({split_list(key_value('issues', 'Type'))}), period FROM l
        WHERE {IS_COMPLAINT}
      UNION ALL SELECT 'closures_branch', branch, period FROM l WHERE {IS_CLOSURE}
      UNION ALL SELECT 'closures_status', issues, period FROM l WHERE {IS_CLOSURE}
      UNION ALL SELECT 'general_branch', branch, period FROM l WHERE {COMPARISON}
      UNION ALL SELECT 'general_category', upload_category, period FROM l WHERE {COMPARISON}),
c AS (SELECT measure, {clean('label')} AS label, CAST(period AS INTEGER) AS period FROM m)
SELECT measure, label, period, count(*) AS n FROM c WHERE label IS NOT NULL GROUP BY ALL"""

COMPARE_TOP_ISSUES_SQL = f"""
WITH l AS (SELECT * FROM ({_LABELLED}) WHERE {COMPARISON} AND issues IS NOT NULL),
c AS (SELECT issues AS issue, count(*) FILTER (WHERE period = 1) AS n1, count(*) FILTER (WHERE period = 2) AS n2
      FROM l GROUP BY 1),
t AS (SELECT * FROM c ORDER BY n1 + n2 DESC, issue LIMIT 15)
SELECT issue, 1 AS period, n1 AS n FROM t UNION ALL SELECT issue, 2, n2 FROM t"""

COMPARE_COMPLAINT_TYPES_SQL = f"""
WITH t AS (SELECT {clean('unnest(types)')} AS complaint_type, date FROM ({PARSED_SQL})),
c AS (SELECT complaint_type, count(*) FILTER (WHERE date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31') AS p1_n,
             count(*) FILTER (WHERE date BETWEEN DATE '2024-03-25' AND DATE '2024-04-30') AS p2_n
      FROM t WHERE complaint_type IS NOT NULL GROUP BY 1)
SELECT complaint_type, p1_n, p2_n, p2_n - p1_n AS delta FROM c WHERE p1_n + p2_n > 0"""
