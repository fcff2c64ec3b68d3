"""CSV exports that spreadsheet tools open with Arabic text intact.

Spark's CSV writer has no UTF-8-with-BOM encoding, so the byte-order mark is written as the first
character of the first header name. Values are written untrimmed and quoted where needed, with line
feeds kept inside quoted values; arrays must be joined to text first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BOM = "\ufeff"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
    "escape": '"',
    "multiLine": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def export_csv(df: DataFrame, path: str, bom: bool = True, partition_by: str | None = None) -> None:
    """Write a folder of CSV part files with a header row, UTF-8, optionally with a byte-order mark.

    With ``partition_by``, each value of that column (not the first one) gets a folder of its own.
    """
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    writer = out.write.mode("overwrite").options(**CSV_OPTIONS)
    (writer.partitionBy(partition_by) if partition_by else writer).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an exported folder back with an explicit schema (the header row is skipped)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
