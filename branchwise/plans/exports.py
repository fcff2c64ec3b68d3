"""Download sets: every table of one report kind written as CSV files with a byte-order mark."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from branchwise.operators import compliance, scope
from branchwise.plans.closures import closure_report_tables
from branchwise.plans.complaints import complaints_report_tables
from branchwise.plans.general import general_report_tables
from branchwise.sources.export import export_csv
from branchwise.sources.tables import Tables
from branchwise.sources.workspace import new_work_dir

REPORT_KINDS = ("general", "complaints", "compliance", "closures")


def report_tables(view: DataFrame, kind: str, branches: DataFrame, schedule: DataFrame, start=dt.date(2024, 1, 1),
                  end=dt.date(2024, 12, 31), share: Callable[[DataFrame], DataFrame] = lambda step: step) -> dict[str, DataFrame]:
    """The tables of one report kind for a selection of the analysis view, by table name.

    ``share`` is called with each step that several tables need, and may keep its rows.
    """
    if kind == "general":
        return general_report_tables(view, share)
    if kind == "complaints":
        return complaints_report_tables(view, share)
    if kind == "closures":
        return closure_report_tables(view, share)
    if kind == "compliance":
        summary = share(compliance.task_compliance(view.where(scope.is_missed_task()), branches, schedule, start, end))
        return {"summary": summary, "bands": compliance.compliance_bands(summary),
                "ranking": compliance.compliance_ranking(summary)}
    raise ValueError(f"unknown report kind {kind!r}; expected one of {REPORT_KINDS}")


@contextmanager
def shared_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that keeps the rows of a step until the block ends, so that tables written one by one don't repeat it."""
    kept = []

    def share(step: DataFrame) -> DataFrame:
        kept.append(step.persist())
        return kept[-1]

    try:
        yield share
    finally:
        for step in kept:
            step.unpersist()


def _flatten_arrays(df: DataFrame) -> DataFrame:
    """CSV holds no arrays: join list columns with ``, ``."""
    cols = [F.array_join(F.col(f.name), ", ").alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def write_tables(tables: dict[str, DataFrame], folder: str) -> list[tuple[str, str, int]]:
    """Write each table as CSV below ``folder``; returns its name, path and number of rows, counted while writing."""
    written = []
    for name, table in tables.items():
        counted = Observation()
        export_csv(_flatten_arrays(table).observe(counted, F.count(F.lit(1)).alias("n")), f"{folder}/{name}")
        written.append((name, f"{folder}/{name}", counted.get["n"]))
    return written


def write_report_tables(spark: SparkSession, root: str, kind: str, out_dir: str) -> DataFrame:
    """Write each table of the report kind to ``out_dir/<kind>/<table>``; returns ``(kind, table, path, n_rows)``."""
    t = Tables(spark, root)
    with shared_steps() as share:
        tables = report_tables(t.view, kind, t.branch_list, t.task_schedule, share=share)
        written = write_tables(tables, f"{out_dir.rstrip('/')}/{kind}")
    return spark.createDataFrame([(kind, *table) for table in written], "kind STRING, table STRING, path STRING, n_rows BIGINT")


def export_report_tables(spark: SparkSession, root: str, kinds=REPORT_KINDS, out_dir: str | None = None) -> DataFrame:
    """Write the download set of each report kind and list the files written with their row counts."""
    path = out_dir or new_work_dir(spark, "report-tables")
    out = None
    for kind in kinds:
        part = write_report_tables(spark, root, kind, path)
        out = part if out is None else out.unionByName(part)
    return out
