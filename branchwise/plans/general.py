"""General-incident jobs over the analysis view of a table folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.operators import changes, general, managers, misspellings, ranking, scope, sketches
from branchwise.plans.sql_common import IS_CLOSURE, IS_COMPLAINT, IS_MISSING, PRIMARY, VIEW, clean, norm, strip
from branchwise.sources.tables import Tables


def _primary(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).view.where(scope.in_primary_scope())


def analysis_view(spark: SparkSession, root: str) -> DataFrame:
    """Stored incidents of batches still in the manifest, with the batch category."""
    return Tables(spark, root).view


def general_scope_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per stored row, its general-report scopes."""
    return scope.general_scope_rows(Tables(spark, root).view)


def selection_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count and date span of the stored incidents."""
    return scope.selection_summary(Tables(spark, root).view)


def filter_issues(spark: SparkSession, root: str,
                  branches=("Dunmarrow BR07", "Event EV01", "Pop-up Stall"),
                  categories=("CCTV", "visits", "operation-training"),
                  report_types=("Issues", "opening", "none")) -> DataFrame:
    """The report filters with a sample choice: three branches, three categories, three report types."""
    view = Tables(spark, root).view
    return scope.filter_issues(view, upload_id=None, branches=list(branches), categories=list(categories),
                               managers=None, report_types=list(report_types)).select("id")


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    """The choices offered for filtering reports."""
    return scope.filter_options(Tables(spark, root).view)


def classify_selection(spark: SparkSession, root: str) -> DataFrame:
    """Report routing for each branch's rows taken as one selection."""
    return scope.classify_selection(Tables(spark, root).view, by="branch")


def null_like_profile(spark: SparkSession, root: str) -> DataFrame:
    """How missing values appear in each text column of the fact table."""
    return scope.null_like_profile(Tables(spark, root).issues)


def general_detail(spark: SparkSession, root: str, start=dt.date(2024, 3, 1), end=dt.date(2024, 3, 31)) -> DataFrame:
    """General incident rows of a period with a readable report type."""
    rows = scope.filter_period(_primary(spark, root), start, end)
    return general.general_detail(rows)


def issue_counts_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    """General incident counts by branch, report type, category and shift."""
    return general.issue_counts_by_dimension(_primary(spark, root))


def manager_issue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each area manager's count and share of general incidents."""
    return general.share_by(_primary(spark, root), "area_manager")


def daily_issue_counts(spark: SparkSession, root: str) -> DataFrame:
    """General incidents per day."""
    return general.daily_counts(_primary(spark, root))


def daily_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Daily general-incident counts with their centred moving average."""
    return general.daily_moving_average(general.daily_counts(_primary(spark, root)))


def top_issue_texts(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent general incident texts."""
    return general.top_issue_texts(_primary(spark, root), k=20)


def approx_top_issue_texts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Top texts from mergeable frequent-item summaries: one pass, error at most N/2001."""
    from branchwise.functions.text import ustrip

    texts = _primary(spark, root).select(ustrip(F.col("issues")).alias("issue")).where(F.col("issue") != "")
    return sketches.frequent_items(texts, "issue", top=k).select(
        F.col("item").alias("issue"), F.col("est").alias("est_frequency"))


def approx_distinct_issue_texts_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of different incident texts per branch."""
    return general.approx_distinct_texts(_primary(spark, root), by="branch")


def general_branch_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Branches ranked by general incident count, fewest first."""
    return ranking.rank_by_count(_primary(spark, root), by="branch")


def monthly_branch_trend(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Monthly general-incident counts per branch with the change from the month before."""
    return general.monthly_trend(_primary(spark, root), year, by="branch")


def general_report_tables(view: DataFrame, share: Callable[[DataFrame], DataFrame] = lambda step: step) -> dict[str, DataFrame]:
    """Every table of the general-incident report for one selection of the analysis view.

    ``share`` is called with each step that several tables need, and may keep its rows.
    """
    primary = view.where(scope.in_primary_scope())
    counts = share(general.tally(primary, "branch", "report_type", "upload_category", "shift", "area_manager", "date"))
    daily = general.daily_counts(counts, "n_rows")
    return {
        "counts_by_dimension": general.issue_counts_by_dimension(counts, "n_rows"),
        "manager_share": general.share_by(counts, "area_manager", "n_rows"),
        "daily_trend": general.daily_moving_average(daily),
        "top_issues": general.top_issue_texts(primary, k=20),
        "branch_ranking": ranking.rank_by_count(counts, by="branch", weight="n_rows"),
        "detail": general.general_detail(primary),
    }


def general_issues_report(spark: SparkSession, root: str, period=None, **filters) -> DataFrame:
    """The whole general-incident report of a selection, as ``(section, label, n, value, detail)`` rows.

    Sections: counts by dimension, manager shares, the daily trend with its moving average, the top texts, the branch
    ranking, and ``detail``, whose rows carry one incident each in ``detail``. ``period`` is a pair of dates, and
    ``filters`` are those of ``filter_issues``; by default the report covers all rows.
    """
    t = general_report_tables(scope.select_rows(Tables(spark, root).view, period, **filters))
    s = F.lit
    parts = [
        t["counts_by_dimension"].select(F.concat(s("count_by_"), "dimension").alias("section"), "label", "n",
                                        F.col("n").cast("double").alias("value")),
        t["manager_share"].select(s("manager_share").alias("section"), F.col("area_manager").alias("label"), "n",
                                  F.col("pct").alias("value")),
        t["daily_trend"].select(s("daily_trend").alias("section"), F.col("date").cast("string").alias("label"), "n",
                                F.col("moving_avg").alias("value")),
        t["top_issues"].select(s("top_issues").alias("section"), F.col("issue").alias("label"),
                               F.col("frequency").alias("n"), F.col("position").cast("double").alias("value")),
        t["branch_ranking"].select(s("branch_ranking").alias("section"), F.col("branch").alias("label"), "n",
                                   F.col("rank_no").cast("double").alias("value")),
        t["detail"].select(s("detail").alias("section"), F.struct(*t["detail"].columns).alias("detail")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def manager_in_charge(spark: SparkSession, root: str) -> DataFrame:
    """The area manager in charge of every stored row's branch on its day, and since when."""
    return managers.manager_in_charge(Tables(spark, root).view)


def issue_counts_rollup(spark: SparkSession, root: str) -> DataFrame:
    """General incidents by area manager, branch, category and month, with subtotals at every level."""
    return general.issue_counts_rollup(_primary(spark, root))


def incident_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Lasting levels of each branch's daily general incidents over all stored days."""
    span = scope.selection_summary(Tables(spark, root).view).first()
    return changes.level_shifts(_primary(spark, root), span.min_date, span.max_date)


def misspelt_issue_texts(spark: SparkSession, root: str) -> DataFrame:
    """General incident texts that differ by a typing slip from a more frequent one."""
    return misspellings.misspelt_texts(general.issue_text_counts(_primary(spark, root)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ANALYSIS_VIEW_SQL = VIEW

GENERAL_SCOPE_ROWS_SQL = f"""
WITH v AS ({VIEW})
SELECT id, {PRIMARY} AS in_primary_scope, ({PRIMARY} AND NOT {IS_MISSING}) AS in_comparison_scope FROM v"""

SELECTION_SUMMARY_SQL = f"WITH v AS ({VIEW}) SELECT count(*) AS n_rows, min(date) AS min_date, max(date) AS max_date FROM v"

FILTER_ISSUES_SQL = f"""
WITH v AS ({VIEW})
SELECT id FROM v
WHERE branch IN ('Dunmarrow BR07', 'Event EV01', 'Pop-up Stall')
  AND upload_category IN ('CCTV', 'visits', 'operation-training')
  AND (lower(report_type) IN ('issues', 'opening', 'none')
       OR report_type IS NULL OR {norm('report_type')} IN ('', 'none', 'nan'))"""

FILTER_OPTIONS_SQL = f"""
WITH v AS ({VIEW}),
p AS (SELECT 'branch' AS dimension, branch AS value FROM v
      UNION SELECT 'category', upload_category FROM v
      UNION SELECT 'area_manager', area_manager FROM v
      UNION SELECT 'report_type', report_type FROM v
        WHERE report_type IS NOT NULL AND {norm('report_type')} NOT IN ('', 'nan', 'none'))
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM p WHERE value IS NOT NULL"""

NULL_LIKE_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  count(*) FILTER (WHERE {strip(c)} = '') AS n_blank,
  count(*) FILTER (WHERE lower({strip(c)}) IN ('nan', 'none', '<na>')) AS n_null_text,
  count(*) FILTER (WHERE {c} = 'N/A') AS n_na FROM issues"""
    for c in ("code", "issues", "branch", "area_manager", "report_type", "shift"))

REPORT_LABEL = (f"CASE WHEN {norm('report_type')} = 'issues' AND {norm('upload_category')} = 'cctv' "
                f"THEN 'CCTV issues' ELSE report_type END")

GENERAL_DETAIL_SQL = f"""
WITH v AS ({VIEW})
SELECT id, date, branch, {REPORT_LABEL} AS report_label, upload_category AS category, issues, area_manager,
       code, shift
FROM v WHERE {PRIMARY} AND date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"""

ISSUE_COUNTS_BY_DIMENSION_SQL = f"""
WITH v AS (SELECT * FROM ({VIEW}) WHERE {PRIMARY}),
d AS (SELECT 'branch' AS dimension, {clean('branch')} AS label FROM v
      UNION ALL SELECT 'report_type', {clean(REPORT_LABEL)} FROM v
      UNION ALL SELECT 'category', {clean('upload_category')} FROM v
      UNION ALL SELECT 'shift', {clean('shift')} FROM v)
SELECT dimension, label, count(*) AS n FROM d WHERE label IS NOT NULL GROUP BY ALL"""

MANAGER_ISSUE_SHARE_SQL = f"""
WITH v AS (SELECT * FROM ({VIEW}) WHERE {PRIMARY}),
c AS (SELECT {clean('area_manager')} AS area_manager, count(*) AS n FROM v GROUP BY 1)
SELECT area_manager, n, n * 100.0::DOUBLE / sum(n) OVER () AS pct FROM c WHERE area_manager IS NOT NULL"""

DAILY_ISSUE_COUNTS_SQL = f"WITH v AS ({VIEW}) SELECT date, count(*) AS n FROM v WHERE {PRIMARY} GROUP BY date"

DAILY_MOVING_AVERAGE_SQL = f"""
WITH v AS ({VIEW}),
d AS (SELECT date, count(*) AS n FROM v WHERE {PRIMARY} GROUP BY date),
p AS (SELECT date, n, row_number() OVER (ORDER BY date) - 1 AS i, count(*) OVER () AS days FROM d),
w AS (SELECT *, greatest(2, least(7, days)) AS ws FROM p)
SELECT a.date, a.n, CAST(a.ws AS INTEGER) AS window_size,
       round_even(avg(b.n) * 10, 0) / 10 AS moving_avg
FROM w a JOIN w b ON b.i BETWEEN a.i - a.ws // 2 AND a.i + (a.ws - 1) // 2
GROUP BY a.date, a.n, a.ws"""

TOP_ISSUE_TEXTS_SQL = f"""
WITH v AS ({VIEW}),
c AS (SELECT {strip('issues')} AS issue, count(*) AS frequency FROM v WHERE {PRIMARY} GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY frequency DESC, issue) AS INTEGER) AS position, issue, frequency
      FROM c WHERE issue <> '')
SELECT * FROM r WHERE position <= 20"""

GENERAL_BRANCH_RANKING_SQL = f"""
WITH v AS ({VIEW}), c AS (SELECT branch, count(*) AS n FROM v WHERE {PRIMARY} GROUP BY branch)
SELECT branch, n, CAST(rank() OVER (ORDER BY n) AS INTEGER) AS rank_no FROM c"""

MONTHLY_BRANCH_TREND_SQL = f"""
WITH v AS ({VIEW}),
r AS (SELECT branch, date_trunc('month', date)::DATE AS month FROM v WHERE {PRIMARY} AND year(date) = 2024),
b AS (SELECT DISTINCT branch FROM r),
m AS (SELECT (DATE '2024-01-01' + to_months(k))::DATE AS month FROM range(12) t(k)),
c AS (SELECT branch, month, count(*) AS n FROM r GROUP BY ALL),
g AS (SELECT b.branch, m.month, coalesce(c.n, 0) AS n FROM b CROSS JOIN m LEFT JOIN c USING (branch, month))
SELECT branch, month, n, n - lag(n) OVER (PARTITION BY branch ORDER BY month) AS change FROM g"""

CLASSIFY_SELECTION_SQL = f"""
WITH v AS ({VIEW}),
f AS (SELECT branch, {IS_COMPLAINT} AS c, {IS_MISSING} AS m, {IS_CLOSURE} AS x,
             coalesce(upload_category, chr(0)) AS cat, coalesce(report_type, chr(0)) AS rt FROM v),
g AS (SELECT branch, bool_or(c) AS has_complaints, bool_or(m) AS has_missing, bool_or(x) AS has_closures,
             bool_and(c) AS all_c, bool_and(m) AS all_m, bool_and(x) AS all_x,
             count(DISTINCT cat) = 1 AND count(DISTINCT rt) = 1 AS single FROM f GROUP BY branch)
SELECT branch, CASE WHEN single AND all_x THEN 'closures' WHEN single AND all_c THEN 'complaints'
                    WHEN single AND all_m THEN 'missing' ELSE 'general' END AS kind,
       has_complaints, has_missing, has_closures FROM g"""

APPROX_DISTINCT_EXACT_SQL = f"""
WITH v AS ({VIEW})
SELECT branch, CAST(count(DISTINCT {strip('issues')}) AS DOUBLE) AS approx_distinct FROM v
WHERE {PRIMARY} AND {strip('issues')} <> '' GROUP BY branch"""

MANAGER_IN_CHARGE_SQL = f"""
WITH v AS ({VIEW}),
r AS (SELECT branch, date, {clean('area_manager')} AS name FROM v WHERE {PRIMARY}),
n AS (SELECT branch, date, name, count(*) AS n FROM r WHERE name <> 'N/A' GROUP BY branch, date, name),
d AS (SELECT branch, date, name FROM n QUALIFY row_number() OVER (PARTITION BY branch, date ORDER BY n DESC, name) = 1),
t AS (SELECT branch, date, name FROM d QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY branch ORDER BY date))
SELECT v.id, t.name AS area_manager, t.date AS since FROM v ASOF LEFT JOIN t ON v.branch = t.branch AND v.date >= t.date"""

ISSUE_COUNTS_ROLLUP_SQL = f"""
WITH r AS (SELECT {clean('area_manager')} AS area_manager, branch, upload_category, date_trunc('month', date)::DATE AS month
           FROM ({VIEW}) WHERE {PRIMARY})
SELECT 4 - bit_count(grouping(area_manager, branch, upload_category, month)) AS level,
       area_manager, branch, upload_category, month, count(*) AS n
FROM r GROUP BY ROLLUP (area_manager, branch, upload_category, month)"""
