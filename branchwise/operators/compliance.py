"""Task compliance: scheduled tasks due in a date range against tasks reported missed, per branch.

The schedule and branch list are small fixed dimensions (tens of rows), so they are broadcast. Due
counts come from a closed form over each date window, computed once for all branches. Missed-task
facts are tagged with the windows they fall in by a narrow ``explode`` (no join), semi-joined to the
due tasks through a broadcast, and counted per (window, branch) with map-side partial aggregation;
only then are they joined to the branch list, so the skew of a hot branch never reaches a join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchwise.catalogue import COMPLIANCE_BANDS
from branchwise.functions.numbers import pct, pct_text
from branchwise.functions.text import normalize_task

DateWindow = tuple[int, dt.date, dt.date]


def normalized_task_schedule(schedule: DataFrame) -> DataFrame:
    """Schedule rows with ``task_norm``, the key that missed-task rows are matched on."""
    return schedule.select("task", normalize_task(F.col("task")).alias("task_norm"), "frequency", "weekday")


def _due_count(start: Column, end: Column) -> Column:
    """How often a schedule row falls due in ``[start, end]``.

    With ``n`` days in the range (0 if reversed), a daily task is due ``n`` times and a weekly task once
    per day whose weekday (Monday 0) equals its own; other frequencies, and weekly tasks without a
    weekday, are never due.
    """
    n = F.greatest(F.datediff(end, start) + 1, F.lit(0))
    offset = F.pmod(F.col("weekday") - F.weekday(start), F.lit(7))
    weekly = F.floor((n + F.lit(6) - offset) / F.lit(7))
    valid_weekday = F.col("weekday").between(0, 6)
    return (F.when(F.col("frequency") == "daily", n)
            .when((F.col("frequency") == "weekly") & F.coalesce(valid_weekday, F.lit(False)), weekly)
            .otherwise(F.lit(0))).cast("long")


def expected_task_counts(schedule: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Due count of every schedule row over ``[start, end]``, with its task key."""
    norm = normalized_task_schedule(schedule)
    return norm.select("task", "task_norm", "frequency",
                       _due_count(F.lit(start), F.lit(end)).alias("expected"))


def _windows_column(windows: Sequence[DateWindow]) -> Column:
    return F.array(*[F.struct(F.lit(k).alias("window"), F.lit(s).alias("start"), F.lit(e).alias("end"))
                     for k, s, e in windows])


def due_tasks(schedule: DataFrame, windows: Sequence[DateWindow]) -> DataFrame:
    """Per window, the distinct task keys due at least once, with their due count."""
    norm = normalized_task_schedule(schedule)
    per_window = norm.select("task_norm", "frequency", "weekday", F.inline(_windows_column(windows)))
    counted = per_window.select("window", "task_norm", _due_count(F.col("start"), F.col("end")).alias("expected"))
    # One row per distinct key; if two schedule rows share a key the larger due count is used.
    return counted.groupBy("window", "task_norm").agg(F.max("expected").alias("expected")).where(F.col("expected") > 0)


def tag_windows(rows: DataFrame, windows: Sequence[DateWindow], date_col: str = "date") -> DataFrame:
    """One row per (row, window containing its date); a narrow explode, no join."""
    hits = F.filter(
        F.array(*[F.when(F.col(date_col).between(F.lit(s), F.lit(e)), F.lit(k)) for k, s, e in windows]),
        lambda x: x.isNotNull())
    # The plain range predicate lets the Parquet scan skip row groups outside every window.
    lo, hi = min(s for _, s, _ in windows), max(e for _, _, e in windows)
    return rows.where(F.col(date_col).between(F.lit(lo), F.lit(hi))).withColumn("window", F.explode(hits))


def compliance_by_window(
    missed_rows: DataFrame,
    branches: DataFrame,
    schedule: DataFrame,
    windows: Sequence[DateWindow],
) -> DataFrame:
    """Due against missed tasks for every distinct branch name, in every window.

    ``missed_rows`` are analysis-view rows of the missed-task feed. ``missed`` counts rows whose
    normalized task is due at least once in the window; rows are not de-duplicated and need not fall
    on a due day. ``expected`` is the same for all branches. With nothing due the rates are 100 and 0.
    """
    due = due_tasks(schedule, windows)
    expected = due.groupBy("window").agg(F.sum("expected").alias("expected"))
    window_keys = F.array(*[F.lit(k) for k, _, _ in windows])
    names = branches.select(F.col("name").alias("branch")).distinct()
    grid = names.select("branch", F.explode(window_keys).alias("window"))
    tagged = tag_windows(missed_rows.select("branch", "date", normalize_task(F.col("issues")).alias("task_norm")),
                         windows)
    missed = (tagged.join(due.select("window", "task_norm"), ["window", "task_norm"], "left_semi")
              .groupBy("window", "branch").agg(F.count(F.lit(1)).alias("missed")))
    out = (grid.join(missed, ["window", "branch"], "left")
           .join(expected, "window", "left")
           .select("window", "branch",
                   F.coalesce("expected", F.lit(0)).cast("long").alias("expected"),
                   F.coalesce("missed", F.lit(0)).cast("long").alias("missed")))
    e, m = F.col("expected"), F.col("missed")
    done = F.when(e == 0, F.lit(100.0)).otherwise(pct(e - m, e))
    missing = F.when(e == 0, F.lit(0.0)).otherwise(pct(m, e))
    return out.select("window", "branch", "expected", "missed", done.alias("done_rate"), missing.alias("missing_rate"))


def with_rate_text(compliance: DataFrame) -> DataFrame:
    """Done rate with one decimal and missing rate with none, each with a percent sign."""
    return compliance.withColumn("done_pct", pct_text(F.col("done_rate"), 1)).withColumn(
        "missing_pct", pct_text(F.col("missing_rate"), 0))


def task_compliance(missed_rows: DataFrame, branches: DataFrame, schedule: DataFrame,
                    start: dt.date, end: dt.date) -> DataFrame:
    """Compliance of every standard branch over one date range, with rate texts."""
    one = compliance_by_window(missed_rows, branches, schedule, [(1, start, end)])
    return with_rate_text(one).select("branch", "expected", "missed", "done_rate", "missing_rate",
                                      "done_pct", "missing_pct")


def month_windows(year: int) -> list[DateWindow]:
    """The twelve calendar months of a year as numbered date windows."""
    out = []
    for m in range(1, 13):
        first = dt.date(year, m, 1)
        nxt = dt.date(year + (m == 12), m % 12 + 1, 1)
        out.append((m, first, nxt - dt.timedelta(days=1)))
    return out


def monthly_task_compliance(missed_rows: DataFrame, branches: DataFrame, schedule: DataFrame, year: int) -> DataFrame:
    """Compliance of every standard branch for each month of a year, in one pass over the facts."""
    per_month = compliance_by_window(missed_rows, branches, schedule, month_windows(year))
    return per_month.select(F.make_date(F.lit(year), F.col("window"), F.lit(1)).alias("month"), "branch",
                            "expected", "missed", "done_rate")


def compare_compliance(missed_rows: DataFrame, branches: DataFrame, schedule: DataFrame,
                       periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Done rate per branch and period, each period against its own due count; 0 when absent."""
    windows = [(i + 1, s, e) for i, (s, e) in enumerate(periods)]
    both = compliance_by_window(missed_rows, branches, schedule, windows)
    keys = both.select("branch").distinct()
    grid = keys.select("branch", F.explode(F.array(*[F.lit(k) for k, _, _ in windows])).alias("period"))
    rates = both.select("branch", F.col("window").alias("period"), "done_rate")
    return (grid.join(rates, ["branch", "period"], "left")
            .select("branch", F.col("period").cast("int").alias("period"),
                    F.coalesce("done_rate", F.lit(0.0)).alias("done_rate")))


def compliance_bands(compliance: DataFrame) -> DataFrame:
    """Colour band of each unrounded done rate; the first band that holds wins."""
    rate = F.col("done_rate")
    band = F.when(rate == 100.0, F.lit("exactly_100"))
    for lower, name in COMPLIANCE_BANDS:
        band = band.when(rate >= lower, F.lit(name))
    return compliance.select("branch", "done_rate", band.otherwise(F.lit("below_85")).alias("band"))


def missed_counts_by_task(missed_rows: DataFrame, schedule: DataFrame) -> DataFrame:
    """Missed rows per (branch, task key), flagged when the key is on the schedule at all."""
    scheduled = normalized_task_schedule(schedule).select("task_norm").distinct().withColumn("scheduled", F.lit(True))
    counts = (missed_rows.select("branch", normalize_task(F.col("issues")).alias("task_norm"))
              .groupBy("branch", "task_norm").agg(F.count(F.lit(1)).alias("n")))
    return (counts.join(scheduled, "task_norm", "left")
            .select("branch", "task_norm", "n", F.coalesce("scheduled", F.lit(False)).alias("scheduled")))


def compliance_ranking(compliance: DataFrame) -> DataFrame:
    """Rank branches by unrounded missing rate, best first (ties share a rank)."""
    ranked = compliance.withColumn("rank_no", F.rank().over(Window.orderBy(F.col("missing_rate").asc())))
    return ranked.select("branch", "rank_no", "missing_rate", "done_pct", "missing_pct")
