"""General-incident report: counts by dimension, manager shares, daily trend, top texts and detail rows.

Inputs are analysis-view rows already limited to the wanted scope (see ``scope``). Every count is an
exact aggregate that Spark plans as a partial (map-side) plus a final aggregation, so a hot branch or
day is pre-combined on each executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchwise.functions.dates import month_start
from branchwise.functions.numbers import round_tenths
from branchwise.functions.text import clean_label, ustrip


def tally(rows: DataFrame, *cols: str) -> DataFrame:
    """Number of rows (``n_rows``) per combination of values, from which reports can count with ``weight="n_rows"``."""
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))


def count_rows(weight: str | None = None, where: Column | None = None) -> Column:
    """Aggregate that counts the rows that meet a condition (all without one), or adds up their ``weight``."""
    if weight is None:
        return F.count(F.lit(1)) if where is None else F.count_if(where)
    return F.coalesce(F.sum(weight if where is None else F.when(where, F.col(weight))), F.lit(0))


def given(weight: str | None) -> list[str]:
    """The weight column to select along, if there is one."""
    return [] if weight is None else [weight]


def count_labels(rows: DataFrame, keys: list[str], value: str, label: str, weight: str | None = None) -> DataFrame:
    """Row counts (or sums of ``weight``) per ``keys`` and cleaned label of ``value``.

    Rows are first counted per raw value, so the label cleaning (Unicode strip, missing-value
    check) runs once per distinct raw value instead of once per row; the cleaned labels are then
    summed. Missing-value labels are dropped after the final aggregation, with a condition that
    involves the count, so the optimizer keeps it there instead of moving it down to every row.
    """
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    raw = rows.groupBy(*keys, value).agg(measure.cast("long").alias("_c"))
    cleaned = raw.select(*keys, clean_label(F.col(value)).alias(label), "_c")
    counted = cleaned.groupBy(*keys, label).agg(F.sum("_c").cast("long").alias("n"))
    return counted.where(F.when(F.col(label).isNotNull(), F.col("n")).isNotNull())


def report_label() -> Column:
    """Readable report type: ``CCTV issues`` for issue reports of the cctv category."""
    cctv_issues = (F.lower(ustrip(F.col("report_type"))) == "issues") & (F.lower(ustrip(F.col("upload_category"))) == "cctv")
    return F.when(F.coalesce(cctv_issues, F.lit(False)), F.lit("CCTV issues")).otherwise(F.col("report_type"))


def general_detail(rows: DataFrame) -> DataFrame:
    """Detail rows with the readable report type and the upload category."""
    return rows.select("id", "date", "branch", report_label().alias("report_label"),
                       F.col("upload_category").alias("category"), "issues", "area_manager", "code", "shift")


def issue_counts_by_dimension(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Counts by branch, report type label, category and shift, skipping missing-value labels.

    The four dimensions are unpivoted in one narrow step, so the table is scanned and shuffled once.
    """
    dims = F.array(
        F.struct(F.lit("branch").alias("dimension"), F.col("branch").alias("value")),
        F.struct(F.lit("report_type").alias("dimension"), report_label().alias("value")),
        F.struct(F.lit("category").alias("dimension"), F.col("upload_category").alias("value")),
        F.struct(F.lit("shift").alias("dimension"), F.col("shift").alias("value")),
    )
    return count_labels(rows.select(*given(weight), F.inline(dims)), ["dimension"], "value", "label", weight)


def count_by(rows: DataFrame, col: str, label: str | None = None, weight: str | None = None) -> DataFrame:
    """Count per cleaned value of one column; missing-value labels are dropped."""
    label = label or col
    return count_labels(rows.select(F.col(col).alias("_value"), *given(weight)), [], "_value", label, weight)


def share_by(rows: DataFrame, col: str, weight: str | None = None) -> DataFrame:
    """Count and percentage share per cleaned value; the shares sum to 100."""
    counts = count_by(rows, col, weight=weight)
    # The window runs on the aggregated rows, one per distinct label.
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("pct", F.col("n") * F.lit(100.0) / total)


def daily_counts(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows per observed date; days without rows are absent."""
    return rows.groupBy("date").agg(count_rows(weight).alias("n"))


def daily_moving_average(daily: DataFrame) -> DataFrame:
    """Centred moving average over the daily rows, with a width that depends on the number of days.

    The width is ``max(2, min(7, D))`` for ``D`` observed days. Position ``i`` averages positions
    ``i - w//2`` to ``i + (w-1)//2`` that exist, so an even width leans backward; gaps between dates do
    not matter. The six possible frames are computed side by side in one window pass over the
    (small, one row per day) input and the right one is picked per row.
    """
    order = Window.orderBy("date")
    n_days = F.count(F.lit(1)).over(Window.partitionBy())
    width = F.greatest(F.lit(2), F.least(F.lit(7), n_days))
    frames = {w: F.avg("n").over(order.rowsBetween(-(w // 2), (w - 1) // 2)) for w in range(2, 8)}
    pick = F.when(width == 2, frames[2])
    for w in range(3, 8):
        pick = pick.when(width == w, frames[w])
    return daily.select("date", "n", width.cast("int").alias("window_size"), round_tenths(pick).alias("moving_avg"))


def issue_text_counts(rows: DataFrame, weight: str | None = None) -> DataFrame:
    """Each stripped, non-empty ``issue`` text with its ``frequency``."""
    return (rows.select(ustrip(F.col("issues")).alias("issue"), *given(weight)).where(F.col("issue") != "")
            .groupBy("issue").agg(count_rows(weight).alias("frequency")))


def top_issue_texts(rows: DataFrame, k: int = 20, weight: str | None = None) -> DataFrame:
    """The ``k`` most frequent stripped, non-empty texts; ties by text in binary order."""
    counts = issue_text_counts(rows, weight)
    w = Window.orderBy(F.desc("frequency"), F.asc("issue"))
    return (counts.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
            .select("position", "issue", "frequency"))


def approx_distinct_texts(rows: DataFrame, by: str = "branch", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stripped texts per group.

    Each executor keeps a fixed-size sketch per group, so memory and shuffle volume stay bounded
    however many rows or distinct texts a group has. ``rsd=0.01`` keeps the error far inside 5%.
    """
    texts = rows.select(by, ustrip(F.col("issues")).alias("text")).where(F.col("text") != "")
    return texts.groupBy(by).agg(F.approx_count_distinct("text", rsd).cast("double").alias("approx_distinct"))


def monthly_trend(rows: DataFrame, year: int, by: str = "branch") -> DataFrame:
    """Monthly counts per group over one year, zero-filled, with the change from the month before.

    Every group with at least one row in the year gets twelve months. The grid is built by exploding
    the twelve months on the distinct groups (no cross join), then joined to the aggregated counts.
    """
    in_year = rows.where(F.year("date") == year)
    counts = in_year.groupBy(by, F.trunc("date", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    months = F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(1)),
                        F.expr("INTERVAL 1 MONTH"))
    grid = counts.select(by).distinct().select(by, F.explode(months).alias("month"))
    filled = grid.join(counts, [by, "month"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    prev = F.lag("n").over(Window.partitionBy(by).orderBy("month"))
    return filled.select(by, "month", "n", (F.col("n") - prev).alias("change"))


def issue_counts_rollup(rows: DataFrame) -> DataFrame:
    """Row counts by area manager, branch, category and month, with subtotals at every level up to the total of all rows.

    ``level`` is the number of columns that a row is broken down by; those below it are NULL. A missing manager is NULL too. Rows
    are counted once in full detail, and only these counts are added up for the subtotals.
    """
    keys = ["area_manager", "branch", "upload_category", "month"]
    counts = (rows.groupBy(clean_label("area_manager").alias("area_manager"), "branch", "upload_category", month_start(F.col("date")).alias("month"))
              .agg(F.count(F.lit(1)).alias("n")))
    level = (len(keys) - F.bit_count(F.grouping_id())).cast("int")
    return (counts.rollup(*keys).agg(level.alias("level"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
            .select("level", *keys, "n"))
