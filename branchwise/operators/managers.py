"""Who was in charge of a branch, and since when, from what incident rows say about their area manager."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchwise.catalogue import NO_MANAGER
from branchwise.functions.text import clean_label
from branchwise.operators.scope import in_primary_scope


def manager_terms_by_day(view: DataFrame) -> DataFrame:
    """Per branch and day with rows: the area manager in charge and the first day of their term.

    A general incident names its branch's manager for that day; placeholders and missing values name nobody. The
    name with most rows counts, the smallest of tied ones. A term lasts until another name takes over. Both
    columns are NULL before the first name. Rows are counted per branch, day and name first, so the window sees one
    row a day however many incidents a branch has.
    """
    manager = clean_label("area_manager")
    named = F.when(in_primary_scope() & (manager != NO_MANAGER), manager)
    most = F.when(F.col("name").isNotNull(), F.struct(-F.col("n"), F.col("name")))
    days = (view.groupBy("branch", "date", named.alias("name")).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("branch", "date").agg(F.min_by("name", most).alias("name")))
    so_far = Window.partitionBy("branch").orderBy("date")
    before = F.last("name", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("name").isNotNull() & ~F.col("name").eqNullSafe(F.col("before")), F.col("date"))
    return (days.withColumn("before", before).withColumn("begins", begins)
            .select("branch", "date", F.coalesce("name", "before").alias("area_manager"),
                    F.last("begins", ignorenulls=True).over(so_far).alias("since")))


def manager_in_charge(view: DataFrame) -> DataFrame:
    """Attribute every stored row to the manager whose term at its branch holds its date, whatever the row itself says."""
    rows, terms = view.select("id", "branch", "date").alias("r"), manager_terms_by_day(view).alias("t")
    same_day = F.col("r.branch").eqNullSafe(F.col("t.branch")) & F.col("r.date").eqNullSafe(F.col("t.date"))
    return rows.join(terms, same_day, "left").select("r.id", "t.area_manager", "t.since")
