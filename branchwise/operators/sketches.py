"""Frequent items in one pass with a bounded error (mergeable Misra-Gries summaries).

Each task keeps at most ``k`` counters for its partition. For every Arrow batch it adds the batch's
exact value counts to the counters; when more than ``k`` counters exist it subtracts the
``(k+1)``-th largest count from all of them and drops those that fall to zero or below. Each
estimate is then at most the true partition count and at least that count minus
``rows / (k + 1)``. The per-task summaries (at most ``k`` rows each) are summed by a normal
aggregation, so the estimate of a text over all ``N`` rows lies in ``[f - N/(k+1), f]``.
Memory per task is ``O(k)`` whatever the data size or skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _summaries(col: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[col].value_counts(dropna=True)
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        yield pd.DataFrame({"item": counters.index.astype(str), "est": counters.values.astype("int64")})

    return run


def frequent_items(values: DataFrame, col: str, top: int, k: int = 2000) -> DataFrame:
    """Estimated ``top`` most frequent values of ``col`` with error at most ``N / (k + 1)``.

    Returns ``(item, est)``; ties in the estimate are broken by the item text.
    """
    partial = values.select(col).where(F.col(col).isNotNull()).mapInPandas(
        _summaries(col, k), "item string, est long")
    merged = partial.groupBy("item").agg(F.sum("est").alias("est"))
    w = Window.orderBy(F.col("est").desc(), F.col("item").asc())
    return merged.withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= top).select("item", "est")
