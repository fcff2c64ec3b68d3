"""Complaint-closure report: status cross-tabs, completion rates and the low-completion section.

The six known statuses are fixed, so each cross-tab is one aggregation of six conditional counts
(no pivot pass). Status text is compared exactly as stored: a trailing space makes a status unknown.
Per-group totals count known statuses only, while the overall totals count every closure row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchwise.catalogue import CLOSURE_STATUSES, COMPLETED_STATUS
from branchwise.functions.numbers import fixed_text, pct, pct_text, round_tenths
from branchwise.operators.general import count_rows

STATUS_COLUMNS = [name for name, _ in CLOSURE_STATUSES]
OPEN_STATUSES = [(name, value) for name, value in CLOSURE_STATUSES if value != COMPLETED_STATUS]


def closure_summary(closures: DataFrame, by: str, weight: str | None = None) -> DataFrame:
    """Zero-filled status counts per group, their total, and completion rounded to one decimal.

    A group whose rows all have unknown statuses stays, with total 0 and completion 0.
    """
    counts = [count_rows(weight, F.col("issues") == value).alias(name) for name, value in CLOSURE_STATUSES]
    agg = closures.groupBy(by).agg(*counts)
    total = sum((F.col(c) for c in STATUS_COLUMNS[1:]), F.col(STATUS_COLUMNS[0]))
    return (agg.withColumn("total", total)
            .withColumn("completion_pct", round_tenths(pct(F.col("completed"), F.col("total")))))


def closure_totals(closures: DataFrame, weight: str | None = None) -> DataFrame:
    """Overall closures, completed closures and unrounded completion over all closure rows."""
    agg = closures.agg(count_rows(weight).alias("total"),
                       count_rows(weight, F.col("issues") == COMPLETED_STATUS).alias("completed"))
    return agg.withColumn("completion_pct", pct(F.col("completed"), F.col("total")))


def closure_status_distribution(closures: DataFrame, weight: str | None = None) -> DataFrame:
    """Count and share of each known status, zero-filled, against all rows and known rows."""
    known_values = [value for _, value in CLOSURE_STATUSES]
    aggs = [count_rows(weight, F.col("issues") == value).alias(f"s{i}") for i, (_, value) in enumerate(CLOSURE_STATUSES)]
    one = closures.agg(count_rows(weight).alias("n_all"),
                       count_rows(weight, F.col("issues").isin(*known_values)).alias("n_known"), *aggs)
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("status_order"), F.lit(value).alias("status"), F.col(f"s{i}").alias("n"))
        for i, (_, value) in enumerate(CLOSURE_STATUSES)])
    return one.select("n_all", "n_known", F.inline(rows)).select(
        "status_order", "status", "n",
        pct(F.col("n"), F.col("n_all")).alias("pct_of_all"),
        pct(F.col("n"), F.col("n_known")).alias("pct_of_known"))


def low_completion_branches(summary: DataFrame, threshold: float = 50.0, by: str = "branch") -> DataFrame:
    """Groups whose rounded completion is below the threshold, lowest first, ties by key (NULL first)."""
    low = summary.where(F.col("completion_pct") < threshold)
    w = Window.orderBy(F.col("completion_pct").asc(), F.col(by).asc_nulls_first())
    return low.withColumn("position", F.row_number().over(w)).select(
        "position", by, *STATUS_COLUMNS, "total", "completion_pct")


def low_completion_totals(low: DataFrame) -> DataFrame:
    """Size of the low-completion group and its completion as a ratio of sums."""
    agg = low.agg(F.count(F.lit(1)).alias("n_branches"),
                  F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total"),
                  F.coalesce(F.sum("completed"), F.lit(0)).cast("long").alias("completed"))
    return agg.withColumn("completion_pct", pct(F.col("completed"), F.col("total")))


def low_completion_reasons(low: DataFrame) -> DataFrame:
    """Share of each non-completed status within the low-completion group; zero counts are left out."""
    sums = low.agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name, _ in OPEN_STATUSES])
    rows = F.array(*[F.struct(F.lit(value).alias("status"), F.col(name).alias("n")) for name, value in OPEN_STATUSES])
    all_open = sum((F.col(name) for name, _ in OPEN_STATUSES[1:]), F.col(OPEN_STATUSES[0][0]))
    return (sums.select(all_open.alias("n_open"), F.inline(rows)).where(F.col("n") > 0)
            .select("status", "n", pct(F.col("n"), F.col("n_open")).alias("pct")))


def format_closure_summary(summary: DataFrame, by: str = "branch") -> DataFrame:
    """Display text: each status as ``count (share%)`` of the group total, completion with ``%``."""
    def cell(name: str):
        share = pct(F.col(name), F.col("total"))
        return F.concat(F.col(name).cast("string"), F.lit(" ("), fixed_text(share, 1), F.lit("%)")).alias(name)

    return summary.select(by, *[cell(c) for c in STATUS_COLUMNS], "total",
                          pct_text(F.col("completion_pct"), 1).alias("completion_text"))


def top_closure_branches(summary: DataFrame, k: int = 15, by: str = "branch") -> DataFrame:
    """The ``k`` groups with most classified closures, ties by key (NULL first)."""
    w = Window.orderBy(F.col("total").desc(), F.col(by).asc_nulls_first())
    return (summary.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
            .select("position", by, "total", "completed", "completion_pct"))
