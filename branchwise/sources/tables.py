"""Table access for a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from branchwise.sources.store import FACT_SCHEMA, ISSUE_COLUMNS, MANIFEST_SCHEMA, analysis_view

TABLE_NAMES = (
    "issues", "uploads", "branch_list", "task_schedule", "batch_deletions", "feed_files", "feed_cells", "scores",
)

# Older files of these tables lack the columns added later (``shift``, ``submission_date``), which then read as NULL.
SCHEMAS = {"issues": ", ".join(c for c in FACT_SCHEMA.split(", ") if c.split(" ")[0] in ISSUE_COLUMNS),
           "uploads": MANIFEST_SCHEMA}


def table_path(root: str, name: str) -> str:
    """Path of one table in a table folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; Parquet supplies column pruning, filter pushdown and, for most tables, the schema."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy handles on the tables of one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    @property
    def view(self) -> DataFrame:
        """The analysis view: stored incidents of batches present in the manifest."""
        return analysis_view(self.issues, self.uploads)
