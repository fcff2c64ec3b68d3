"""Which feed a stored row comes from, the general-incident scopes, report filters and selection facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.catalogue import CLOSURE_REPORT_TYPE, NULL_LIKE_WORDS
from branchwise.functions.text import is_null_like, ustrip
from branchwise.operators.ranking import number_rows


def _norm(c: str) -> Column:
    return F.lower(ustrip(F.col(c)))


def _is_word(c: str, word: str) -> Column:
    """Whether a column, stripped and in lower case, equals a word.

    Neither step adds bytes up to the word's length, so values that equal the word as stored and shorter ones need neither.
    """
    long_enough = F.octet_length(F.col(c)) >= len(word.encode())
    return (F.col(c) == word) | (long_enough & (_norm(c) == word))


def is_closure(category_col: str = "upload_category", require_category: bool = True) -> Column:
    """Complaint-closure row: report type is the closure type (and, by default, category is complaints)."""
    cond = _is_word("report_type", CLOSURE_REPORT_TYPE)
    if require_category:
        cond = cond & _is_word(category_col, "complaints")
    return F.coalesce(cond, F.lit(False))


def is_complaint(category_col: str = "upload_category") -> Column:
    """Customer-complaint row: category complaints, report type performance."""
    return F.coalesce(_is_word(category_col, "complaints") & _is_word("report_type", "performance"), F.lit(False))


def is_missed_task(category_col: str = "upload_category") -> Column:
    """Missed-task row: category missing, report type performance."""
    return F.coalesce(_is_word(category_col, "missing") & _is_word("report_type", "performance"), F.lit(False))


def in_primary_scope() -> Column:
    """General incidents of the main view: everything but closures (by report type alone) and complaints.

    Rows with a NULL report type, such as visits, stay in scope.
    """
    return ~(is_closure(require_category=False) | is_complaint())


def in_comparison_scope() -> Column:
    """General incidents of a period comparison: the main scope without missed-task rows."""
    return in_primary_scope() & ~is_missed_task()


def general_scope_rows(view: DataFrame) -> DataFrame:
    """Per stored row, whether it is in the main and in the comparison general scope."""
    return view.select("id", in_primary_scope().alias("in_primary_scope"),
                       in_comparison_scope().alias("in_comparison_scope"))


def filter_issues(
    view: DataFrame,
    upload_id: int | None = None,
    branches: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    managers: Sequence[str] | None = None,
    report_types: Sequence[str] | None = None,
) -> DataFrame:
    """Report filters, combined with AND. ``None`` turns a filter off.

    Branch, category and manager match exactly; an empty list of these matches nothing. Report types match
    case-blind; an empty list, or one of blank entries only, turns that filter off. Listing ``none`` or ``nan`` also admits rows whose report type is NULL or, stripped, empty, ``none`` or ``nan``.
    """
    cond = F.lit(True)
    if upload_id is not None:
        cond = cond & (F.col("upload_id") == F.lit(upload_id))
    for col, values in (("branch", branches), ("upload_category", categories), ("area_manager", managers)):
        if values is not None:
            cond = cond & (F.col(col).isin(*values) if values else F.lit(False))
    wanted = [t.lower() for t in report_types or []]
    if any(t.strip() for t in wanted):
        rt_cond = F.lower(F.col("report_type")).isin(*wanted)
        if any(t in ("none", "nan") for t in wanted):
            null_like = F.col("report_type").isNull() | _norm("report_type").isin("", "none", "nan")
            rt_cond = rt_cond | null_like
        cond = cond & F.coalesce(rt_cond, F.lit(False))
    return view.where(cond)


def filter_period(df: DataFrame, start, end, col: str = "date") -> DataFrame:
    """Rows whose date lies in ``[start, end]``; a reversed range is swapped."""
    lo, hi = (start, end) if start <= end else (end, start)
    return df.where(F.col(col).between(F.lit(lo), F.lit(hi)))


def select_rows(view: DataFrame, period=None, **filters) -> DataFrame:
    """Rows of a period (all dates without one) that pass the filters of ``filter_issues``."""
    return filter_issues(view if period is None else filter_period(view, *period), **filters)


def selection_summary(view: DataFrame) -> DataFrame:
    """Row count and date span of a selection; the span is the default report period."""
    return view.agg(F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("min_date"),
                    F.max("date").alias("max_date"))


NULL_MARK = "\u0000"


def classify_selection(view: DataFrame, by: str = "branch") -> DataFrame:
    """Which report applies to each group's rows.

    A group is a pure closures, complaints or missed-task selection when every row is of that feed and
    the stored category and report type each have one distinct value; otherwise it gets the general
    report, with the flags telling which sub-reports exist.
    """
    closure = is_closure(require_category=True)
    complaint = is_complaint()
    missing = is_missed_task()
    agg = view.groupBy(by).agg(
        F.bool_or(complaint).alias("has_complaints"),
        F.bool_or(missing).alias("has_missing"),
        F.bool_or(closure).alias("has_closures"),
        F.bool_and(closure).alias("all_closures"),
        F.bool_and(complaint).alias("all_complaints"),
        F.bool_and(missing).alias("all_missing"),
        # One distinct value (NULL counted as a value) exactly when the smallest equals the largest;
        # this needs no distinct aggregation, which would expand every row.
        F.min(F.coalesce(F.col("upload_category"), F.lit(NULL_MARK))).alias("cat_lo"),
        F.max(F.coalesce(F.col("upload_category"), F.lit(NULL_MARK))).alias("cat_hi"),
        F.min(F.coalesce(F.col("report_type"), F.lit(NULL_MARK))).alias("rt_lo"),
        F.max(F.coalesce(F.col("report_type"), F.lit(NULL_MARK))).alias("rt_hi"),
    )
    single = (F.col("cat_lo") == F.col("cat_hi")) & (F.col("rt_lo") == F.col("rt_hi"))
    kind = (F.when(single & F.col("all_closures"), "closures")
            .when(single & F.col("all_complaints"), "complaints")
            .when(single & F.col("all_missing"), "missing")
            .otherwise("general"))
    return agg.select(by, kind.alias("kind"), "has_complaints", "has_missing", "has_closures")


def filter_options(view: DataFrame) -> DataFrame:
    """Distinct filter choices per dimension, numbered in ascending binary order."""
    pairs = view.select(F.explode(F.array(
        F.struct(F.lit("branch").alias("dimension"), F.col("branch").alias("value")),
        F.struct(F.lit("category").alias("dimension"), F.col("upload_category").alias("value")),
        F.struct(F.lit("area_manager").alias("dimension"), F.col("area_manager").alias("value")),
        F.struct(F.lit("report_type").alias("dimension"), F.col("report_type").alias("value")),
    )).alias("p")).select("p.dimension", "p.value")
    bad_report_type = (F.col("dimension") == "report_type") & _norm("value").isin("", "nan", "none")
    distinct = pairs.where(F.col("value").isNotNull() & ~bad_report_type).distinct()
    # All values are numbered in one order, spread over many tasks; each dimension then starts from 1 again.
    numbered = number_rows(distinct, [F.asc("dimension"), F.asc("value")])
    starts = numbered.groupBy("dimension").agg(F.min("position").alias("start"))
    return (numbered.join(starts, "dimension")
            .select("dimension", "value", (F.col("position") - F.col("start") + 1).cast("int").alias("position")))


def null_like_profile(issues: DataFrame, columns: Sequence[str] = (
        "code", "issues", "branch", "area_manager", "report_type", "shift")) -> DataFrame:
    """How missing values appear in each text column, in one pass over the table."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        stripped = ustrip(F.col(c))
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(stripped == "").alias(f"{c}__blank"),
            F.count_if(F.lower(stripped).isin(*NULL_LIKE_WORDS)).alias(f"{c}__null_text"),
            F.count_if(F.col(c) == "N/A").alias(f"{c}__na"),
        ]
    one = issues.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("n_rows").alias("n_rows"),
                 F.col(f"{c}__null").alias("n_null"), F.col(f"{c}__blank").alias("n_blank"),
                 F.col(f"{c}__null_text").alias("n_null_text"), F.col(f"{c}__na").alias("n_na"))
        for c in columns])
    return one.select(F.inline(rows))


def drop_null_like(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose (already stripped) label is a real value."""
    return df.where(~is_null_like(F.col(col)))
