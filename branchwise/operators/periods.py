"""Two-period comparison: default periods, period tagging, totals, counts and top texts.

Periods are parameters (date pairs), so rows are tagged with a narrow ``explode`` over the periods
their date falls in; a row in two overlapping periods becomes two rows. No join is needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchwise.functions.numbers import signed_int_text
from branchwise.operators.general import count_labels
from branchwise.operators.complaints import complaint_types
from branchwise.operators.scope import in_comparison_scope, is_closure, is_complaint

Period = tuple[dt.date, dt.date]


def default_periods(view: DataFrame) -> DataFrame:
    """Period 1 is the first week of data, period 2 the week after, both clipped to the last date."""
    bounds = view.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    end1 = F.least(F.date_add("lo", 6), F.col("hi"))
    start2 = F.least(F.date_add(end1, 1), F.col("hi"))
    end2 = F.least(F.date_add(start2, 6), F.col("hi"))
    two = bounds.select(F.inline(F.array(
        F.struct(F.lit(1).alias("period"), F.col("lo").alias("start_date"), end1.alias("end_date")),
        F.struct(F.lit(2).alias("period"), start2.alias("start_date"), end2.alias("end_date")),
    )))
    label = F.concat(F.lit("Period "), F.col("period").cast("string"), F.lit(": "),
                     F.date_format("start_date", "yyyy-MM-dd"), F.lit(" to "), F.date_format("end_date", "yyyy-MM-dd"))
    return two.where(F.col("start_date").isNotNull()).withColumn("label", label)


def period_hits(periods: Sequence[Period], date_col: str = "date") -> Column:
    """Array of the period numbers (from 1) whose inclusive range holds the date."""
    for start, end in periods:
        if start > end:
            raise ValueError(f"reversed comparison period {start} to {end}")
    tags = F.array(*[F.when(F.col(date_col).between(F.lit(s), F.lit(e)), F.lit(i + 1).cast("int"))
                     for i, (s, e) in enumerate(periods)])
    return F.filter(tags, lambda x: x.isNotNull())


def in_any_period(periods: Sequence[Period], date_col: str = "date") -> Column:
    """OR of the period ranges: a plain predicate that Parquet scans can use to skip data."""
    cond = F.lit(False)
    for s, e in periods:
        cond = cond | F.col(date_col).between(F.lit(s), F.lit(e))
    return cond


def label_periods(rows: DataFrame, periods: Sequence[Period], date_col: str = "date") -> DataFrame:
    """One row per (row, period holding its date); rows in no period drop out."""
    hits = period_hits(periods, date_col)
    return rows.where(in_any_period(periods, date_col)).withColumn("period", F.explode(hits))


def period_totals(labelled: DataFrame) -> DataFrame:
    """Complaint, closure and general totals per period with the signed change, in one pass."""
    feeds = {"complaints": is_complaint(), "closures": is_closure(require_category=False),
             "general": in_comparison_scope()}
    aggs = []
    for name, cond in feeds.items():
        for p in (1, 2):
            aggs.append(F.count_if(cond & (F.col("period") == p)).alias(f"{name}_{p}"))
    one = labelled.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(n).alias("feed"), F.col(f"{n}_1").alias("p1_total"), F.col(f"{n}_2").alias("p2_total"))
                     for n in feeds])
    out = one.select(F.inline(rows)).withColumn("delta", F.col("p2_total") - F.col("p1_total"))
    return out.withColumn("delta_text", signed_int_text(F.col("delta")))


MEASURE_ARRAY = "array<struct<measure:string,label:string>>"


def count_by_period(labelled: DataFrame) -> DataFrame:
    """Counts per (measure, cleaned label, period) for the comparison charts; not zero-filled.

    All six measures are unpivoted in one narrow step and counted with a single aggregation.
    """
    complaint, closure, general = is_complaint(), is_closure(require_category=True), in_comparison_scope()
    type_measures = F.when(complaint, F.transform(
        complaint_types(), lambda t: F.struct(F.lit("complaints_type").alias("measure"), t.alias("label"))))

    def m(name: str, cond: Column, value: Column) -> Column:
        return F.when(cond, F.struct(F.lit(name).alias("measure"), value.alias("label")))

    fixed = F.filter(F.array(
        m("complaints_branch", complaint, F.col("branch")),
        m("closures_branch", closure, F.col("branch")),
        m("closures_status", closure, F.col("issues")),
        m("general_branch", general, F.col("branch")),
        m("general_category", general, F.col("upload_category")),
    ), lambda x: x.isNotNull())
    measures = F.concat(fixed, F.coalesce(type_measures, F.array().cast(MEASURE_ARRAY)))
    both = labelled.select("period", F.inline(measures)).withColumnRenamed("label", "_value")
    counted = count_labels(both, ["measure", "period"], "_value", "label")
    return counted.select("measure", "label", "period", "n")


def compare_top_issues(labelled_general: DataFrame, k: int = 15) -> DataFrame:
    """Top ``k`` texts over both periods together, with a zero-filled count for each period.

    Text is used as stored; NULL is skipped. One aggregation gives both period counts.
    """
    counts = (labelled_general.where(F.col("issues").isNotNull()).groupBy(F.col("issues").alias("issue"))
              .agg(F.count_if(F.col("period") == 1).alias("n1"), F.count_if(F.col("period") == 2).alias("n2")))
    w = Window.orderBy((F.col("n1") + F.col("n2")).desc(), F.col("issue").asc())
    top = counts.withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= k)
    return top.select("issue", F.inline(F.array(
        F.struct(F.lit(1).alias("period"), F.col("n1").alias("n")),
        F.struct(F.lit(2).alias("period"), F.col("n2").alias("n")))))


def compare_complaint_types(parsed: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Complaint-type counts of two periods side by side, 0 where a type is absent, with the change.

    ``parsed`` holds decoded complaints with ``date`` and ``types``; each list element counts in every period that
    holds its date.
    """
    labelled = label_periods(parsed, periods).select("period", F.explode("types").alias("_value"))
    counts = count_labels(labelled, ["period"], "_value", "complaint_type").groupBy("complaint_type").agg(
        *[F.sum(F.when(F.col("period") == p, F.col("n")).otherwise(0)).alias(f"p{p}_n") for p in (1, 2)])
    return counts.withColumn("delta", F.col("p2_n") - F.col("p1_n"))
