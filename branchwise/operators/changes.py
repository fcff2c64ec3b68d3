"""When a branch's daily counts stand out: bursts of complaints, and lasting changes of the incident level."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A busy day has at least this many times the branch's daily mean; busy days so many days apart form one burst.
BUSY_TIMES, BURST_GAP = 2, 3

#: Days that a level must last, and how much a change of level must explain to count.
LEAST_DAYS, CHANGE_COST = 7, 3.0


def bursts(rows: DataFrame, n_days: int, by: str = "branch") -> DataFrame:
    """Stretches of days on which a branch had unusually many of ``rows``; ``n_days`` is the length of the whole period.

    Rows are counted per branch and day first. A burst counts the rows of all its days, quieter ones between
    busy ones included.
    """
    by_date = Window.partitionBy(by).orderBy("date")
    days = (rows.where(F.col("date").isNotNull()).groupBy(by, "date").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("so_far", F.sum("n").over(by_date)).withColumn("total", F.sum("n").over(Window.partitionBy(by))))
    busy = (days.where(F.col("n") * n_days >= BUSY_TIMES * F.col("total"))
            .withColumn("starts", F.coalesce(F.date_diff("date", F.lag("date").over(by_date)) > BURST_GAP, F.lit(True)))
            .withColumn("burst", F.count_if("starts").over(by_date)))
    return (busy.groupBy(by, "burst").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_busy_days"),
        (F.max("so_far") - F.min(F.col("so_far") - F.col("n"))).alias("n"),
        F.min_by("date", F.struct(-F.col("n"), F.col("date"))).alias("peak_date")).drop("burst"))


def level_starts(counts: np.ndarray, least: int = LEAST_DAYS, cost: float = CHANGE_COST) -> list[int]:
    """First positions of the segments that describe a series best.

    The squared differences from each segment's mean are weighed against ``cost * variance * ln(length)`` per segment. The best
    rest of the series is found for every start, from the last to the first. Of equally good ways to cut it, the one with
    the fewest segments wins, then the one that cuts earliest.
    """
    n = len(counts)
    if n < 2 * least:
        return [0]
    sums, squares = (np.concatenate(([0], np.cumsum(values))) for values in (counts, counts.astype(np.int64)**2))
    price = cost * (n * squares[-1] - sums[-1]**2) / n**2 * np.log(n)
    best, segments, following = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.full(n + 1, n)
    best[n] = 0
    for start in range(n - least, -1, -1):
        ends = np.append(np.arange(start + least, n - least + 1), n)
        lengths = ends - start
        spread = (lengths * (squares[ends] - squares[start]) - (sums[ends] - sums[start])**2) / lengths
        totals = spread + price + best[ends]
        low = totals.min()
        equal = np.flatnonzero(totals <= low + 1e-9 * max(low, 1))
        chosen = equal[segments[ends[equal]].argmin()]
        best[start], segments[start], following[start] = totals[chosen], segments[ends[chosen]] + 1, ends[chosen]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def level_shifts(rows: DataFrame, first, last, by: str = "branch") -> DataFrame:
    """Levels that a branch's daily number of ``rows`` kept for a while between the dates ``first`` and ``last``.

    One row per level: ``start_date``, ``end_date``, ``mean_n`` and the ``change`` from the level before. Rows are counted per branch
    and day first, so a task receives one row per day of the period for each branch.
    """
    n_days = (last - first).days + 1 if first else 0
    start = np.datetime64(first or "1970-01-01", "D")

    def cut(table: pa.Table) -> pa.Table:
        counts = np.zeros(n_days, np.int64)
        counts[(table.column("date").to_numpy().astype("datetime64[D]") - start).astype(int)] = table.column("n").to_numpy()
        starts = np.array(level_starts(counts))
        ends = np.append(starts[1:], n_days)
        means = np.add.reduceat(counts, starts) / (ends - starts)
        change = pa.array(np.diff(means, prepend=0), mask=np.arange(len(means)) == 0)
        return pa.table([pa.array([table.column(by)[0].as_py()] * len(starts), pa.string()), pa.array(start + starts), pa.array(start + ends - 1),
                         pa.array(means), change], [by, "start_date", "end_date", "mean_n", "change"])

    counted = rows.where(F.col("date").isNotNull()).groupBy(by, "date").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy(by).applyInArrow(cut, f"{by} string, start_date date, end_date date, mean_n double, change double")
