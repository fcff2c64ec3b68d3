"""Reports on a selection: filter the stored incidents, choose the reports that fit them, and deliver those."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.catalogue import CLOSURE_REPORT_TYPE
from branchwise.operators import periods, scope
from branchwise.plans.compare import DEFAULT_PERIODS
from branchwise.plans.compliance import compliance_sql
from branchwise.plans.exports import report_tables, shared_steps, write_tables
from branchwise.plans.sql_common import IS_CLOSURE, IS_COMPLAINT, IS_MISSING, PRIMARY, VIEW, closure_summary_sql
from branchwise.sources.export import export_csv
from branchwise.sources.tables import Tables
from branchwise.sources.workspace import new_work_dir

PERIOD = (dt.date(2024, 2, 1), dt.date(2024, 10, 31))
SELECTIONS = {
    "A": {"branches": ["Dunmarrow BR07", "Event EV01"]},
    "B": {"categories": ["complaints"], "report_types": ["performance"]},
    "C": {"categories": ["missing"]},
    "D": {"report_types": [CLOSURE_REPORT_TYPE]},
}


def fitting_reports(rows: DataFrame) -> list[str]:
    """The reports for a selection: that of its only feed, or the general one and one for each other feed present."""
    found = scope.classify_selection(rows.withColumn("selection", F.lit(1)), by="selection").first()
    if found is None:
        return []
    if found.kind != "general":
        return [found.kind]
    return ["general"] + [r for r in ("complaints", "missing", "closures") if found[f"has_{r}"]]


def branch_figures(report: str, rows: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """A report's ``branch``, ``n`` (rows, missed tasks or closures) and ``rate`` (NULL without one)."""
    if report == "missing":
        return tables["summary"].select("branch", F.col("missed").alias("n"), F.col("done_rate").alias("rate"))
    if report == "closures":
        return tables["by_branch"].select("branch", F.col("total").alias("n"), F.col("completion_pct").alias("rate"))
    wanted = scope.in_primary_scope() if report == "general" else scope.is_complaint()
    counts = rows.where(wanted).groupBy("branch").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("rate", F.lit(None).cast("double"))


def selection_report(spark: SparkSession, root: str, selections: Mapping[str, Mapping] = SELECTIONS, period=PERIOD,
                     compared=DEFAULT_PERIODS, out_dir: str | None = None) -> DataFrame:
    """Deliver the fitting reports of each selection and return their figures per branch.

    ``selections`` maps a name to report filters. Below ``out_dir/<selection>`` stand the tables of each report (details
    and branch rankings included), the selection's rows, and its rows in each compared period, all as CSV.
    """
    t, out_dir = Tables(spark, root), out_dir or new_work_dir(spark, "selections")
    for name, filters in selections.items():
        rows = scope.select_rows(t.view, period, **filters).persist()
        folder = f"{out_dir}/{name}"
        export_csv(rows, f"{folder}/rows")
        labelled = periods.label_periods(rows, list(compared))
        for number in range(1, len(compared) + 1):
            export_csv(labelled.where(F.col("period") == number).drop("period"), f"{folder}/period_{number}")
        for report in fitting_reports(rows):
            kind = "compliance" if report == "missing" else report
            with shared_steps() as share:
                tables = report_tables(rows, kind, t.branch_list, t.task_schedule, *period, share=share)
                write_tables(tables, f"{folder}/{report}")
                branch_figures(report, rows, tables).write.parquet(f"{out_dir}/figures/selection={name}/report={report}")
        rows.unpersist()
    figures = "branch STRING, n BIGINT, rate DOUBLE, selection STRING, report STRING"
    # The base folder exists even if every selection is empty.
    spark.createDataFrame([], figures).write.mode("append").parquet(f"{out_dir}/figures")
    return spark.read.schema(figures).parquet(f"{out_dir}/figures").select("selection", "report", "branch", "n", "rate")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_FILTERS = {
    "A": "branch IN ('Dunmarrow BR07', 'Event EV01')",
    "B": "upload_category = 'complaints' AND lower(report_type) = 'performance'",
    "C": "upload_category = 'missing'",
    "D": f"lower(report_type) = '{CLOSURE_REPORT_TYPE}'",
}


def _selection_sql(name: str) -> str:
    rows = f"SELECT * FROM ({VIEW}) WHERE date BETWEEN DATE '2024-02-01' AND DATE '2024-10-31' AND {_FILTERS[name]}"
    feeds = {"complaints": IS_COMPLAINT, "missing": IS_MISSING, "closures": IS_CLOSURE}
    one = "count(DISTINCT coalesce(upload_category, '?')) = 1 AND count(DISTINCT coalesce(report_type, '?')) = 1"
    pure = {f: f"({one} AND bool_and({cond}))" for f, cond in feeds.items()}
    general = f"NOT ({' OR '.join(pure.values())})"
    figures = {
        "general": (general, f"SELECT branch, count(*) AS n, NULL AS rate FROM ({rows}) WHERE {PRIMARY} GROUP BY branch"),
        "complaints": (None, f"SELECT branch, count(*) AS n, NULL AS rate FROM ({rows}) WHERE {IS_COMPLAINT} GROUP BY branch"),
        "missing": (None, f"SELECT branch, missed AS n, done_rate AS rate FROM ({compliance_sql('2024-02-01', '2024-10-31', rows)})"),
        "closures": (None, f"SELECT branch, total AS n, completion_pct AS rate FROM ({closure_summary_sql('branch', rows)})"),
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS selection, '{report}' AS report, branch, n, CAST(rate AS DOUBLE) AS rate FROM ({sql}) "
        f"WHERE (SELECT {fits or f'{pure[report]} OR ({general} AND bool_or({feeds[report]}))'} FROM ({rows}))"
        for report, (fits, sql) in figures.items())


SELECTION_REPORT_SQL = " UNION ALL ".join(_selection_sql(name) for name in _FILTERS)
