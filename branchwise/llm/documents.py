"""Access to the document tables, and what several operators ask of a document's text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchwise.llm.arrays import find_words, text_slices
from branchwise.sources.tables import table_path


def read_documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def fold_of(key: Column, folds: int) -> Column:
    """Stable fold of a row: the CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def with_word_counts(documents: DataFrame, id_columns: list[str], text_column: str = "text", name: str = "size") -> DataFrame:
    """The id columns of every row and its number of words; a NULL text has none."""

    def run(batches):
        for batch in batches:
            counts = [np.diff(find_words(part.data, part.offsets).rows) for part in text_slices(batch.column(text_column))]
            counted = pa.array(np.concatenate(counts) if counts else [], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in id_columns), counted], [*id_columns, name])

    schema = T.StructType([*(documents.schema[c] for c in id_columns), T.StructField(name, T.LongType())])
    return documents.select(*id_columns, text_column).mapInArrow(run, schema)
