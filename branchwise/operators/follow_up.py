"""Missed tasks that call for action: unbroken streaks, and tasks whose neglect comes before complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchwise.functions.dates import week_start
from branchwise.functions.text import normalize_task
from branchwise.operators.compliance import normalized_task_schedule
from branchwise.operators.general import count_labels

DAYS_AFTER = 7


def missed_task_streaks(missed_rows: DataFrame, schedule: DataFrame) -> DataFrame:
    """Runs of two or more consecutive occasions on which a branch missed the same task.

    An occasion is a day for a daily task and a week from Monday for a weekly one; a task listed as both is
    daily. Rows are first counted per occasion, so a branch and task have at most one row a day in the window.
    """
    tasks = (normalized_task_schedule(schedule)
             .where("frequency = 'daily' or (frequency = 'weekly' and weekday is not null)")
             .groupBy("task_norm").agg(F.bool_or(F.col("frequency") == "daily").alias("daily")))
    rows = missed_rows.where("date is not null").select("branch", "date", normalize_task("issues").alias("task_norm"))
    week = F.floor(F.datediff(week_start(F.col("date")), F.lit("1970-01-05").cast("date")) / 7)
    occasion = F.when(F.col("daily"), F.unix_date("date")).otherwise(week)
    missed = (rows.groupBy("branch", "task_norm", "date").agg(F.count(F.lit(1)).alias("n_rows"))
              .join(tasks, "task_norm")
              .groupBy("branch", "task_norm", occasion.alias("occasion"))
              .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.sum("n_rows").alias("n_rows")))
    # Consecutive occasions keep the same distance to their row number.
    order = Window.partitionBy("branch", "task_norm").orderBy("occasion")
    return (missed.withColumn("run", F.col("occasion") - F.row_number().over(order))
            .groupBy("branch", "task_norm", "run")
            .agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
                 F.count(F.lit(1)).alias("n_occasions"), F.sum("n_rows").alias("n_rows"))
            .where("n_occasions >= 2").drop("run"))


def missed_tasks_before_complaints(missed_rows: DataFrame, complaints: DataFrame, branches: DataFrame,
                                   schedule: DataFrame, first, last) -> DataFrame:
    """Per scheduled task and complaint type, the mean number of complaints in the week after a branch missed the
    task on a day, and after the other days.

    ``complaints`` are decoded complaint rows with ``branch``, ``date`` and ``types``; ``first`` and ``last`` are the
    dates that the stored rows span (NULL without rows, which gives no result). Both feeds are counted per branch
    and day before they meet. The means over the other days follow from the totals, so no calendar is built.
    """
    names = branches.select(F.col("name").alias("branch")).where("branch is not null").distinct()
    n_days = max((last - first).days - DAYS_AFTER + 1, 0) if first else 0
    total_days = names.agg((F.count(F.lit(1)) * n_days).alias("n")).scalar()
    in_span = F.datediff("day", F.lit(first).cast("date")).between(0, n_days - 1)

    typed = count_labels(complaints.select("branch", "date", F.explode("types").alias("_value")),
                         ["branch", "date"], "_value", "complaint_type")
    # A complaint follows each of the seven days before it.
    days_before = F.explode(F.array(*[F.date_sub("date", k) for k in range(1, DAYS_AFTER + 1)]))
    following = (typed.join(names, "branch", "left_semi").select("branch", "complaint_type", "n", days_before.alias("day"))
                 .where(in_span).groupBy("branch", "day", "complaint_type").agg(F.sum("n").alias("n")))

    tasks = normalized_task_schedule(schedule).select("task_norm").distinct()
    missed = (missed_rows.select("branch", F.col("date").alias("day"), normalize_task("issues").alias("task_norm"))
              .where(in_span).distinct().join(names, "branch", "left_semi").join(tasks, "task_norm", "left_semi"))
    missed_days = tasks.join(missed.groupBy("task_norm").agg(F.count(F.lit(1)).alias("n_missed_days")), "task_norm", "left")
    after_missed = (missed.join(following, ["branch", "day"]).groupBy("task_norm", "complaint_type")
                    .agg(F.sum("n").alias("n_after")))

    # Every task meets every type: the schedule is a short list, carried as an array.
    listed = missed_days.agg(F.collect_list(F.struct("task_norm", F.coalesce("n_missed_days", F.lit(0)).alias("n_missed_days"))))
    types = (typed.select("complaint_type").distinct()
             .join(following.groupBy("complaint_type").agg(F.sum("n").alias("n_all")), "complaint_type", "left"))
    grid = (types.withColumn("tasks", listed.scalar()).withColumn("total_days", total_days)
            .select("complaint_type", "n_all", "total_days", F.inline("tasks")))
    after, everywhere = F.coalesce("n_after", F.lit(0)), F.coalesce("n_all", F.lit(0))
    return grid.join(after_missed, ["task_norm", "complaint_type"], "left").select(
        "task_norm", "complaint_type", "n_missed_days",
        F.try_divide(after, "n_missed_days").alias("mean_after_missed"),
        F.try_divide(everywhere - after, F.col("total_days") - F.col("n_missed_days")).alias("mean_otherwise"))
