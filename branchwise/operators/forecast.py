"""Expected daily row counts per branch for the days after a training period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weekday_shares(rows: DataFrame, first: dt.date, last: dt.date) -> list[float]:
    """How each weekday's mean count (from Monday) compares with that of all days from ``first`` to ``last``.

    Weekdays also differ by chance, most of all when a few days hold most rows. Their differences are shrunk by the part of
    them that the spread between days of one weekday explains, down to none.
    """
    length = (last - first).days + 1
    days = [len(range((day - first.weekday()) % 7, length, 7)) for day in range(7)]
    daily = rows.groupBy("date").agg(F.count(F.lit(1)).cast("double").alias("n"))
    found = {r.weekday: r for r in daily.groupBy(F.weekday("date").alias("weekday")).agg(F.sum("n").alias("n"), F.sum(F.col("n")**2).alias("squares")).collect()}
    if not found or length < 21:
        return [1.0] * 7
    means = [found[day].n / days[day] if day in found else 0.0 for day in range(7)]
    mean = sum(r.n for r in found.values()) / length
    within = (sum(r.squares for r in found.values()) - sum(n * m**2 for n, m in zip(days, means))) / (length - 7)
    between = sum(n * (m - mean)**2 for n, m in zip(days, means)) / 6
    # By chance alone, both are equal on average; differences only count from twice that on.
    real = max(0.0, 1 - 2 * within / between) if between else 0.0
    return [1 + real * (m / mean - 1) for m in means]


def forecast_counts(rows: DataFrame, branches: DataFrame, first: dt.date, last: dt.date, n_days: int) -> DataFrame:
    """``predicted_n`` rows for every distinct branch name on each of the ``n_days`` days after ``last``.

    Learns from the rows dated ``first`` to ``last``: each branch's mean per calendar day, and the weekly pattern of all branches
    together, as single branches have too few rows for one of their own.
    """
    used = rows.where(F.col("date").between(F.lit(first), F.lit(last)))
    levels = used.groupBy("branch").agg((F.count(F.lit(1)) / ((last - first).days + 1)).alias("level"))
    share = F.get(F.array(*map(F.lit, weekday_shares(used, first, last))), F.weekday("date"))
    days = F.explode(F.sequence(F.lit(last + dt.timedelta(1)), F.lit(last + dt.timedelta(n_days))))
    grid = branches.where("name is not null").select(F.col("name").alias("branch")).distinct().select("branch", days.alias("date"))
    return grid.join(levels, "branch", "left").select("branch", "date", (F.coalesce("level", F.lit(0.0)) * share).alias("predicted_n"))
