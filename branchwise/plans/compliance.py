"""Task-compliance jobs: the standard branch list against the task schedule and missed-task facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from branchwise.operators import compliance, ranking, scope
from branchwise.plans.sql_common import IS_MISSING, VIEW, norm_task, pct
from branchwise.sources.tables import Tables

YEAR_START = dt.date(2024, 1, 1)
YEAR_END = dt.date(2024, 12, 31)


def missed_rows(view: DataFrame) -> DataFrame:
    """Missed-task rows of the view."""
    return view.where(scope.is_missed_task())


def _inputs(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return missed_rows(t.view), t.branch_list, t.task_schedule


def normalized_task_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Schedule rows with the task key that missed-task rows are matched on."""
    return compliance.normalized_task_schedule(Tables(spark, root).task_schedule)


def expected_task_counts(spark: SparkSession, root: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Due counts of every scheduled task over a date range (default: 2024)."""
    return compliance.expected_task_counts(Tables(spark, root).task_schedule, start, end)


def task_compliance(spark: SparkSession, root: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Due against missed tasks for every standard branch over a date range (default: 2024)."""
    missed, branches, schedule = _inputs(spark, root)
    return compliance.task_compliance(missed, branches, schedule, start, end)


def compliance_bands(spark: SparkSession, root: str) -> DataFrame:
    """Colour band of each branch's done rate."""
    return compliance.compliance_bands(task_compliance(spark, root))


def compliance_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Branches ranked by missed share, best first."""
    return compliance.compliance_ranking(task_compliance(spark, root))


def best_and_worst_branches(spark: SparkSession, root: str) -> DataFrame:
    """The ten best and ten worst branches of the compliance ranking."""
    return ranking.best_and_worst(compliance_ranking(spark, root), "missing_rate", key="branch", k=10)


def order_by_text_rate(spark: SparkSession, root: str) -> DataFrame:
    """The compliance table ordered by its done-rate text read as a number."""
    ordered = ranking.order_by_text_rate(task_compliance(spark, root), "done_pct", key="branch")
    return ordered.select("position", "branch", "done_pct", "done_value")


def monthly_task_compliance(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Each branch's compliance for every month of a year."""
    missed, branches, schedule = _inputs(spark, root)
    return compliance.monthly_task_compliance(missed, branches, schedule, year)


def missed_counts_by_task(spark: SparkSession, root: str, start=YEAR_START, end=YEAR_END) -> DataFrame:
    """Missed rows per branch and task key, flagged when the task is scheduled."""
    missed, _, schedule = _inputs(spark, root)
    return compliance.missed_counts_by_task(scope.filter_period(missed, start, end), schedule)


def compare_compliance(spark: SparkSession, root: str,
                       periods=((dt.date(2024, 3, 1), dt.date(2024, 3, 31)),
                                (dt.date(2024, 4, 1), dt.date(2024, 4, 30)))) -> DataFrame:
    """Each branch's done rate in two periods, each against its own due count."""
    missed, branches, schedule = _inputs(spark, root)
    return compliance.compare_compliance(missed, branches, schedule, list(periods))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Due counts are counted day by day over a generated calendar, independently of the closed form.


def _due_sql(start: str, end: str) -> str:
    return f"""
SELECT task, {norm_task('task')} AS task_norm, frequency,
       (SELECT count(*) FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) g(d)
        WHERE frequency = 'daily' OR (frequency = 'weekly' AND weekday IS NOT NULL
                                      AND isodow(d::DATE) - 1 = weekday)) AS expected
FROM task_schedule"""


def compliance_sql(start: str, end: str, view: str = VIEW) -> str:
    return f"""
WITH due AS (SELECT task_norm, max(expected) AS expected FROM ({_due_sql(start, end)}) GROUP BY 1 HAVING max(expected) > 0),
e AS (SELECT coalesce(sum(expected), 0) AS expected FROM due),
m AS (SELECT branch, count(*) AS missed FROM ({view}) v
      WHERE {IS_MISSING} AND date BETWEEN DATE '{start}' AND DATE '{end}'
        AND {norm_task('issues')} IN (SELECT task_norm FROM due) GROUP BY branch),
b AS (SELECT DISTINCT name AS branch FROM branch_list),
r AS (SELECT b.branch, CAST(e.expected AS BIGINT) AS expected, coalesce(m.missed, 0) AS missed
      FROM b CROSS JOIN e LEFT JOIN m USING (branch))
SELECT branch, expected, missed,
       CASE WHEN expected = 0 THEN 100.0::DOUBLE ELSE {pct('expected - missed', 'expected')} END AS done_rate,
       CASE WHEN expected = 0 THEN 0.0::DOUBLE ELSE {pct('missed', 'expected')} END AS missing_rate
FROM r"""


def _with_text(sql: str) -> str:
    return f"""SELECT *, printf('%.1f', done_rate) || '%' AS done_pct, printf('%.0f', missing_rate) || '%' AS missing_pct
FROM ({sql})"""


NORMALIZED_TASK_SCHEDULE_SQL = f"SELECT task, {norm_task('task')} AS task_norm, frequency, weekday FROM task_schedule"
EXPECTED_TASK_COUNTS_SQL = _due_sql("2024-01-01", "2024-12-31")
TASK_COMPLIANCE_SQL = _with_text(compliance_sql("2024-01-01", "2024-12-31"))

COMPLIANCE_BANDS_SQL = f"""
SELECT branch, done_rate, CASE WHEN done_rate = 100 THEN 'exactly_100' WHEN done_rate >= 99 THEN 'at_least_99'
  WHEN done_rate >= 98 THEN 'at_least_98' WHEN done_rate >= 96 THEN 'at_least_96'
  WHEN done_rate >= 93 THEN 'at_least_93' WHEN done_rate >= 90 THEN 'at_least_90'
  WHEN done_rate >= 85 THEN 'at_least_85' ELSE 'below_85' END AS band
FROM ({TASK_COMPLIANCE_SQL})"""

COMPLIANCE_RANKING_SQL = f"""
SELECT branch, CAST(rank() OVER (ORDER BY missing_rate) AS INTEGER) AS rank_no, missing_rate, done_pct, missing_pct
FROM ({TASK_COMPLIANCE_SQL})"""

BEST_AND_WORST_BRANCHES_SQL = f"""
WITH r AS ({COMPLIANCE_RANKING_SQL}),
s AS (SELECT 'best' AS side, CAST(row_number() OVER (ORDER BY missing_rate, branch) AS INTEGER) AS position,
             branch, missing_rate FROM r
      UNION ALL
      SELECT 'worst', CAST(row_number() OVER (ORDER BY missing_rate DESC, branch DESC) AS INTEGER), branch,
             missing_rate FROM r)
SELECT * FROM s WHERE position <= 10 AND (SELECT count(*) FROM r) > 1"""

ORDER_BY_TEXT_RATE_SQL = f"""
WITH t AS (SELECT branch, done_pct, TRY_CAST(regexp_replace(done_pct, '%+$', '') AS DOUBLE) AS done_value
           FROM ({TASK_COMPLIANCE_SQL}))
SELECT CAST(row_number() OVER (ORDER BY done_value DESC NULLS LAST, branch) AS INTEGER) AS position,
       branch, done_pct, done_value FROM t"""

MONTHLY_TASK_COMPLIANCE_SQL = " UNION ALL ".join(
    f"SELECT DATE '2024-{m:02d}-01' AS month, branch, expected, missed, done_rate FROM ("
    + compliance_sql(f"2024-{m:02d}-01", str(dt.date(2024 + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)))
    + ")" for m in range(1, 13))

MISSED_COUNTS_BY_TASK_SQL = f"""
WITH m AS (SELECT branch, {norm_task('issues')} AS task_norm FROM ({VIEW}) v
           WHERE {IS_MISSING} AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
s AS (SELECT DISTINCT {norm_task('task')} AS task_norm FROM task_schedule)
SELECT branch, task_norm, count(*) AS n, task_norm IN (SELECT task_norm FROM s) AS scheduled FROM m GROUP BY ALL"""

COMPARE_COMPLIANCE_SQL = f"""
WITH p1 AS ({compliance_sql("2024-03-01", "2024-03-31")}), p2 AS ({compliance_sql("2024-04-01", "2024-04-30")}),
b AS (SELECT branch FROM p1 UNION SELECT branch FROM p2)
SELECT b.branch, 1 AS period, coalesce(p1.done_rate, 0) AS done_rate FROM b LEFT JOIN p1 USING (branch)
UNION ALL
SELECT b.branch, 2, coalesce(p2.done_rate, 0) FROM b LEFT JOIN p2 USING (branch)"""
