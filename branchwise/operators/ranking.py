"""Rankings of branches and ordering of formatted report tables.

All of these run on already aggregated rows (one per branch), so their single-partition windows
stay small whatever the size of the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchwise.operators.general import count_rows
from branchwise.sources.workspace import ensure_checkpoint_dir


def rank_by_count(rows: DataFrame, by: str = "branch", weight: str | None = None) -> DataFrame:
    """Count rows per group and rank fewest first; ties share the lowest rank and the next skips."""
    counts = rows.groupBy(by).agg(count_rows(weight).alias("n"))
    return counts.withColumn("rank_no", F.rank().over(Window.orderBy("n")))


def rank_by_metric(table: DataFrame, metric: str, ascending: bool = True) -> DataFrame:
    """Competition rank (1, 2, 2, 4) on an unrounded metric."""
    order = F.col(metric).asc() if ascending else F.col(metric).desc()
    return table.withColumn("rank_no", F.rank().over(Window.orderBy(order)))


def best_and_worst(table: DataFrame, metric: str, key: str = "branch", k: int = 10) -> DataFrame:
    """First and last ``k`` rows of a ranking by metric, ties by key; empty with one row or none.

    The worst side is the exact reverse of the best order. The two sides may share rows.
    """
    n_rows = F.count(F.lit(1)).over(Window.partitionBy())
    best = F.row_number().over(Window.orderBy(F.col(metric).asc(), F.col(key).asc()))
    worst = F.row_number().over(Window.orderBy(F.col(metric).desc(), F.col(key).desc()))
    ranked = table.select(key, metric, n_rows.alias("n_rows"), best.alias("best_pos"), worst.alias("worst_pos"))
    ranked = ranked.where(F.col("n_rows") > 1)
    sides = F.array(
        F.struct(F.lit("best").alias("side"), F.col("best_pos").alias("position")),
        F.struct(F.lit("worst").alias("side"), F.col("worst_pos").alias("position")),
    )
    return (ranked.select(key, metric, F.inline(sides)).where(F.col("position") <= k)
            .select("side", F.col("position").cast("int").alias("position"), key, metric))


def order_by_text_rate(table: DataFrame, text_col: str, key: str = "branch", value_col: str = "done_value") -> DataFrame:
    """Order a formatted table by its percentage text read as a number, largest first, NULLs last."""
    value = F.regexp_replace(F.col(text_col), "%+$", "").try_cast("double")
    with_value = table.withColumn(value_col, value)
    w = Window.orderBy(F.col(value_col).desc_nulls_last(), F.col(key).asc())
    return with_value.withColumn("position", F.row_number().over(w))


def number_rows(df: DataFrame, order: list, partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1, 2, 3, ... without gaps) in a total order, without a single-task window.

    Rows are range-partitioned on the order and sorted within each range; each range's row count
    gives its offset (a table with one row per range), and a row's position is its range offset
    plus its rank inside the range. Every step is spread over all ranges. The ranges come from a sample
    that another pass could draw differently, so the partitioned rows are checkpointed and read twice.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    # One offset row per range: bounded by the partition count, so it is always broadcast.
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn("position", (F.col("_offset") + inside).cast("long"))
            .drop("_range", "_offset"))
