"""Jobs that point at missed tasks to act on, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchwise.operators import follow_up, scope
from branchwise.plans.complaints import PARSED_SQL, parsed
from branchwise.plans.compliance import missed_rows
from branchwise.plans.sql_common import IS_MISSING, VIEW, clean, norm_task
from branchwise.sources.tables import Tables


def missed_task_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled tasks that a branch missed time after time without a break."""
    t = Tables(spark, root)
    return follow_up.missed_task_streaks(missed_rows(t.view), t.task_schedule)


def missed_tasks_before_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Which missed tasks are followed by more complaints of which type in the week after."""
    t = Tables(spark, root)
    span = scope.selection_summary(t.view).first()
    return follow_up.missed_tasks_before_complaints(missed_rows(t.view), parsed(t.view), t.branch_list, t.task_schedule,
                                                    span.min_date, span.max_date)


# ---------------------------------------------------------------- reference SQL (DuckDB)

MISSED_TASK_STREAKS_SQL = f"""
WITH s AS (SELECT {norm_task('task')} AS task_norm, bool_or(frequency = 'daily') AS daily FROM task_schedule
           WHERE frequency = 'daily' OR (frequency = 'weekly' AND weekday IS NOT NULL) GROUP BY 1),
m AS (SELECT branch, task_norm, date,
             CASE WHEN daily THEN date ELSE date_trunc('week', date)::DATE END AS start, CASE WHEN daily THEN 1 ELSE 7 END AS step
      FROM (SELECT *, {norm_task('issues')} AS task_norm FROM ({VIEW}) WHERE {IS_MISSING} AND date IS NOT NULL)
      JOIN s USING (task_norm)),
b AS (SELECT *, coalesce(start - lag(start) OVER w > step, true) AS starts FROM m WINDOW w AS (PARTITION BY branch, task_norm ORDER BY start)),
r AS (SELECT *, sum(starts::INT) OVER (PARTITION BY branch, task_norm ORDER BY start) AS run FROM b)
SELECT branch, task_norm, min(date) AS first_date, max(date) AS last_date, count(DISTINCT start) AS n_occasions, count(*) AS n_rows
FROM r GROUP BY branch, task_norm, run HAVING count(DISTINCT start) >= 2"""

# Builds the whole calendar of branches, days, tasks and types.
MISSED_TASKS_BEFORE_COMPLAINTS_SQL = f"""
WITH days AS (SELECT unnest(generate_series(min(date), max(date) - 7, INTERVAL 1 DAY))::DATE AS day FROM ({VIEW})),
c AS (SELECT branch, date, complaint_type FROM (SELECT branch, date, {clean('unnest(types)')} AS complaint_type FROM ({PARSED_SQL}))
      WHERE complaint_type IS NOT NULL),
bd AS (SELECT * FROM (SELECT DISTINCT name AS branch FROM branch_list WHERE name IS NOT NULL) CROSS JOIN days),
f AS (SELECT bd.branch, day, t.complaint_type, count(c.date) AS f
      FROM bd CROSS JOIN (SELECT DISTINCT complaint_type FROM c) t
      LEFT JOIN c ON c.branch = bd.branch AND c.complaint_type = t.complaint_type AND c.date - day BETWEEN 1 AND 7 GROUP BY ALL),
m AS (SELECT DISTINCT branch, date AS day, {norm_task('issues')} AS task_norm, true AS missed FROM ({VIEW}) WHERE {IS_MISSING}),
g AS (SELECT f.*, s.task_norm, coalesce(missed, false) AS missed
      FROM f CROSS JOIN (SELECT DISTINCT {norm_task('task')} AS task_norm FROM task_schedule) s
      LEFT JOIN m USING (branch, day, task_norm))
SELECT task_norm, complaint_type, count(*) FILTER (WHERE missed) AS n_missed_days,
       avg(f) FILTER (WHERE missed) AS mean_after_missed, avg(f) FILTER (WHERE NOT missed) AS mean_otherwise
FROM g GROUP BY task_norm, complaint_type"""
