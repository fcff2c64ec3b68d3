"""Score sheets: trailing time windows of chosen categories and the mean score over time."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.catalogue import SCORE_WINDOW_DAYS

REQUIRED_SCORE_COLUMNS = ("date", "category", "performance")


def check_score_sheet(scores: DataFrame) -> DataFrame:
    """Refuse a sheet lacking the date, category or performance column (case-blind names)."""
    present = {c.lower() for c in scores.columns}
    missing = [c for c in REQUIRED_SCORE_COLUMNS if c not in present]
    if missing:
        raise ValueError(f"score sheet lacks required columns: {', '.join(missing)}")
    return scores


def trailing_window(scores: DataFrame, frequency: str, categories: Sequence[str], as_of: dt.datetime) -> DataFrame:
    """Rows of the listed categories (exact, case counts) dated within the trailing window.

    The window runs from ``as_of`` minus 1, 7, 30 or 365 days (Daily, Weekly, Monthly, Yearly) to
    ``as_of``, both ends included, comparing full timestamps.
    """
    if frequency not in SCORE_WINDOW_DAYS:
        raise ValueError(f"unknown frequency {frequency!r}; expected one of {sorted(SCORE_WINDOW_DAYS)}")
    start = as_of - dt.timedelta(days=SCORE_WINDOW_DAYS[frequency])
    lo = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
    hi = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    return scores.where(F.col("date").between(lo, hi) & F.col("category").isin(*categories))


def mean_score_by_time(scores: DataFrame) -> DataFrame:
    """Mean of non-NULL scores per exact time stamp (not cut to a day)."""
    return (scores.where(F.col("date").isNotNull()).groupBy("date")
            .agg(F.avg("performance").alias("avg_performance")))
