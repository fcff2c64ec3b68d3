"""Customer-complaint jobs over the analysis view of a table folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.operators import changes, complaints, forecast, general, ranking, scope
from branchwise.catalogue import NOT_PRODUCT_RELATED, ORDER_ERROR_TYPE, QUALITY_TYPE
from branchwise.plans.sql_common import IS_COMPLAINT, VIEW, clean, key_value, split_list
from branchwise.sources.tables import Tables


def complaint_rows(view: DataFrame) -> DataFrame:
    """Customer-complaint rows of the view."""
    return view.where(scope.is_complaint())


def parsed(view: DataFrame) -> DataFrame:
    """Complaint rows decoded, keeping id, date, branch and code."""
    return complaints.parse_complaints(complaint_rows(view), keep=("id", "date", "branch", "code"))


def parse_complaints(spark: SparkSession, root: str) -> DataFrame:
    """Stored complaint rows decoded into types, product, quality details and order errors."""
    return parsed(Tables(spark, root).view).select("id", "types", "product", "quality_details", "order_errors")


def complaint_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Complaint counts per complaint type (a complaint may count under several)."""
    return complaints.complaint_type_counts(parsed(Tables(spark, root).view))


def complaint_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Complaint counts per product, leaving out complaints not about a product."""
    return complaints.complaint_product_counts(parsed(Tables(spark, root).view))


def complaint_quality_details(spark: SparkSession, root: str) -> DataFrame:
    """Quality complaints broken down by the quality problem."""
    return complaints.complaint_quality_details(parsed(Tables(spark, root).view))


def complaint_order_errors(spark: SparkSession, root: str) -> DataFrame:
    """Order-error complaints broken down by the kind of error."""
    return complaints.complaint_order_errors(parsed(Tables(spark, root).view))


def daily_complaint_counts(spark: SparkSession, root: str) -> DataFrame:
    """Complaints per day."""
    return general.daily_counts(complaint_rows(Tables(spark, root).view))


def complaint_branch_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Branches ranked by complaint count, fewest first."""
    return ranking.rank_by_count(complaint_rows(Tables(spark, root).view), by="branch")


def complaint_detail(spark: SparkSession, root: str) -> DataFrame:
    """Decoded complaint rows with their lists as text."""
    return complaints.complaint_detail(parsed(Tables(spark, root).view))


def weekly_complaint_type_trend(spark: SparkSession, root: str) -> DataFrame:
    """Complaint-type counts per week starting Monday."""
    return complaints.weekly_type_trend(parsed(Tables(spark, root).view))


def complaints_report_tables(view: DataFrame, share: Callable[[DataFrame], DataFrame] = lambda step: step) -> dict[str, DataFrame]:
    """Every table of the complaints report for one selection of the analysis view.

    Each distinct text is decoded once. ``share`` is called with each step that several tables need, and may keep its rows.
    """
    rows = complaint_rows(view)
    p = share(complaints.parse_complaints(general.tally(rows, "issues"), keep=("issues", "n_rows")))
    decoded = rows.select("id", "date", "branch", "code", F.col("issues").alias("text")).join(p, F.col("text").eqNullSafe(p.issues))
    counts = share(general.tally(rows, "branch", "date"))
    return {
        "type_counts": complaints.complaint_type_counts(p, "n_rows"),
        "product_counts": complaints.complaint_product_counts(p, "n_rows"),
        "quality_details": complaints.complaint_quality_details(p, "n_rows"),
        "order_errors": complaints.complaint_order_errors(p, "n_rows"),
        "per_branch": general.count_by(counts, "branch", weight="n_rows"),
        "branch_ranking": ranking.rank_by_count(counts, by="branch", weight="n_rows"),
        "daily_trend": general.daily_counts(counts, "n_rows"),
        "detail": complaints.complaint_detail(decoded),
    }


def complaints_report(spark: SparkSession, root: str, period=None, **filters) -> DataFrame:
    """The whole complaints report of a selection (by default all rows) as ``(section, label, n, detail)`` rows.

    ``period`` is a pair of dates, and ``filters`` are those of ``filter_issues``. Rows of the section ``detail`` carry
    one decoded complaint each in ``detail``.
    """
    t = complaints_report_tables(scope.select_rows(Tables(spark, root).view, period, **filters))
    sections = [
        ("type_counts", "complaint_type"), ("product_counts", "product"), ("quality_details", "detail"),
        ("order_errors", "order_error"), ("per_branch", "branch"),
    ]
    out = t["daily_trend"].select(F.lit("daily_trend").alias("section"), F.col("date").cast("string").alias("label"), "n")
    for name, col in sections:
        out = out.unionByName(t[name].select(F.lit(name).alias("section"), F.col(col).alias("label"), "n"))
    detail = t["detail"].select(F.lit("detail").alias("section"), F.struct(*t["detail"].columns).alias("detail"))
    return out.unionByName(detail, allowMissingColumns=True)


def complaint_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of days in which a branch drew unusually many complaints."""
    view = Tables(spark, root).view
    span = scope.selection_summary(view).first()
    n_days = (span.max_date - span.min_date).days + 1 if span.min_date else 0
    return changes.bursts(complaint_rows(view), n_days).withColumnRenamed("n", "n_complaints")


def complaint_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Complaint types, products, quality problems and order errors that tend to occur together."""
    return complaints.complaint_patterns(parsed(Tables(spark, root).view))


def forecast_branch_complaints(spark: SparkSession, root: str, first=dt.date(2024, 1, 1), last=dt.date(2024, 11, 30), n_days: int = 28) -> DataFrame:
    """Expected complaints of every standard branch on each of the days after the training period."""
    t = Tables(spark, root)
    return forecast.forecast_counts(complaint_rows(t.view), t.branch_list, first, last, n_days)


# ---------------------------------------------------------------- reference SQL (DuckDB)

PARSED_SQL = f"""
SELECT id, date, branch, code,
       {split_list(key_value('issues', 'Type'))} AS types,
       nullif({key_value('issues', 'Product')}, '') AS product,
       {split_list(key_value('issues', 'Quality Detail'))} AS quality_details,
       {split_list(key_value('issues', 'Order Error'))} AS order_errors
FROM ({VIEW}) WHERE {IS_COMPLAINT}"""

PARSE_COMPLAINTS_SQL = f"SELECT id, types, product, quality_details, order_errors FROM ({PARSED_SQL})"

COMPLAINT_TYPE_COUNTS_SQL = f"""
WITH t AS (SELECT {clean('unnest(types)')} AS complaint_type FROM ({PARSED_SQL}))
SELECT complaint_type, count(*) AS n FROM t WHERE complaint_type IS NOT NULL GROUP BY 1"""

COMPLAINT_PRODUCT_COUNTS_SQL = f"""
WITH t AS (SELECT {clean('product')} AS product FROM ({PARSED_SQL})
           WHERE product IS NOT NULL AND product <> '{NOT_PRODUCT_RELATED}')
SELECT product, count(*) AS n FROM t WHERE product IS NOT NULL GROUP BY 1"""


def _drilldown_sql(type_value: str, detail_col: str, label: str) -> str:
    return f"""
WITH p AS (SELECT * FROM ({PARSED_SQL})),
w AS (SELECT len(list_filter(types, lambda x: x = '{type_value}')) AS w, {detail_col} AS d FROM p),
e AS (SELECT w, {clean('unnest(d)')} AS {label} FROM w WHERE w > 0)
SELECT {label}, CAST(sum(w) AS BIGINT) AS n FROM e WHERE {label} IS NOT NULL GROUP BY 1"""


COMPLAINT_QUALITY_DETAILS_SQL = _drilldown_sql(QUALITY_TYPE, "quality_details", "detail")
COMPLAINT_ORDER_ERRORS_SQL = _drilldown_sql(ORDER_ERROR_TYPE, "order_errors", "order_error")

DAILY_COMPLAINT_COUNTS_SQL = f"SELECT date, count(*) AS n FROM ({VIEW}) WHERE {IS_COMPLAINT} GROUP BY date"

COMPLAINT_BRANCH_RANKING_SQL = f"""
WITH c AS (SELECT branch, count(*) AS n FROM ({VIEW}) WHERE {IS_COMPLAINT} GROUP BY branch)
SELECT branch, n, CAST(rank() OVER (ORDER BY n) AS INTEGER) AS rank_no FROM c"""

COMPLAINT_DETAIL_SQL = f"""
SELECT id, date, branch, code, array_to_string(types, ', ') AS types_text, product,
       array_to_string(quality_details, ', ') AS quality_text, array_to_string(order_errors, ', ') AS order_errors_text
FROM ({PARSED_SQL})"""

WEEKLY_COMPLAINT_TYPE_TREND_SQL = f"""
WITH t AS (SELECT (date - CAST(isodow(date) - 1 AS INTEGER))::DATE AS week_start,
                  {clean('unnest(types)')} AS complaint_type FROM ({PARSED_SQL}))
SELECT week_start, complaint_type, count(*) AS n FROM t WHERE complaint_type IS NOT NULL GROUP BY ALL"""

COMPLAINT_BURSTS_SQL = f"""
WITH d AS (SELECT branch, date, count(*) AS n FROM ({VIEW}) WHERE {IS_COMPLAINT} GROUP BY ALL),
s AS (SELECT max(date) - min(date) + 1 AS n_days FROM ({VIEW})),
b AS (SELECT * FROM d QUALIFY n * (SELECT n_days FROM s) >= 2 * sum(n) OVER (PARTITION BY branch)),
g AS (SELECT *, coalesce(date - lag(date) OVER (PARTITION BY branch ORDER BY date) > 3, true)::INT AS starts FROM b),
r AS (SELECT *, sum(starts) OVER (PARTITION BY branch ORDER BY date) AS burst FROM g),
p AS (SELECT branch, min(date) AS first_date, max(date) AS last_date, count(*) AS n_busy_days FROM r GROUP BY branch, burst)
SELECT branch, first_date, last_date, n_busy_days, CAST(sum(n) AS BIGINT) AS n_complaints, first(date ORDER BY n DESC, date) AS peak_date
FROM p JOIN d USING (branch) WHERE date BETWEEN first_date AND last_date GROUP BY ALL"""
