"""Whiten embedding vectors: project them on their principal components and scale each to unit variance.

The vectors are held in fixed point, so their sums are exact whatever the order in which tasks add them. Every
task adds up products of centred vectors, and tasks then merge the matrices row by row; the driver receives one
matrix of dimensions by dimensions, however many vectors there are.

Its eigenvectors are first computed in single precision. Ogita-Aishima iterations, which are a few matrix products
each, then correct them to double precision: every step squares the error. Eigenvalues that a step can't tell
apart form a cluster; a small eigenproblem of their own, shifted to their mean, separates their vectors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.documents import read_documents
from branchwise.llm.vectors import as_matrix, is_finite, usual_length

#: Larger entries take no part: sums of their fixed-point values could leave the range of a long.
LARGEST_ENTRY = 1e9

MOST_STEPS = 12


class Whitening(NamedTuple):
    """A fitted transformation: number of vectors, exact sums, components in columns, their variances and shares of the whole."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def to_fixed_point(vector: Column, scale: float = 64.0, offset: int = 0) -> Column:
    """``floor(scale * entry) + offset`` of every entry as a long; NULL where an entry is NULL, not finite or too large."""
    return F.when(is_finite(vector, LARGEST_ENTRY), F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long")))


def _separate(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Eigenvectors within the space of a cluster's vectors, largest eigenvalue first."""
    basis, _ = np.linalg.qr(vectors)
    inner = basis.T @ (matrix @ basis - values.mean() * basis)
    return basis @ np.linalg.eigh((inner + inner.T) / 2)[1][:, ::-1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and its unit eigenvectors in columns, to double precision."""
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(size), np.eye(size)
    matrix = matrix / scale
    found = np.linalg.eigh(matrix.astype(np.float32))[1][:, ::-1].astype(np.float64)
    norm, last = np.linalg.norm(matrix, 2), np.inf
    for _ in range(MOST_STEPS):
        skew = np.eye(size) - found.T @ found
        inner = found.T @ (matrix @ found)
        inner = (inner + inner.T) / 2
        values = np.diag(inner) / (1 - np.diag(skew))
        unsure = 2 * (np.linalg.norm(inner - np.diag(values), 2) + norm * np.linalg.norm(skew, 2))
        # Rounding errors are divided by the gaps, so eigenvalues alike in single precision always go to the sub-solves.
        unsure = max(unsure, norm * np.finfo(np.float32).eps)
        gaps = values - values[:, None]
        apart = np.abs(gaps) > unsure
        change = np.where(apart, (inner + values * skew) / np.where(apart, gaps, 1), skew / 2)
        order = np.argsort(-values, kind="stable")
        found, values = (found + found @ change)[:, order], values[order]
        edges = np.flatnonzero(np.concatenate(([True], values[:-1] - values[1:] > unsure, [True])))
        for first, end in zip(edges[:-1], edges[1:]):
            if end - first > 1:
                found[:, first:end] = _separate(matrix, found[:, first:end], values[first:end])
        size_of_change = np.abs(change).max()
        if size_of_change < 1e-15 or size_of_change >= last / 2 and size_of_change < 1e-12:
            break
        last = size_of_change
    found /= np.linalg.norm(found, axis=0)
    return (found * (matrix @ found)).sum(axis=0) * scale, found


def _exact_sums(vectors: DataFrame, column: str, length: int) -> tuple[int, np.ndarray]:
    """Number of vectors and the sum of each dimension."""
    def run(batches):
        n, sums = 0, np.zeros(length, np.int64)
        for batch in batches:
            n += batch.num_rows
            sums += as_matrix(batch.column(0), length).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, length)), pa.array(np.concatenate(([n], sums)))], ["at", "total"])

    totals = dict(vectors.select(column).mapInArrow(run, "at long, total long").groupBy("at").agg(F.sum("total")).collect())
    return totals.get(-1, 0), np.array([totals.get(at, 0) for at in range(length)], np.int64)


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors minus their mean. The whole part of the mean is taken off before anything is rounded."""
    whole = sums // n
    return (vectors - whole).astype(np.float64) - (sums - n * whole) / n


def _covariance(vectors: DataFrame, column: str, n: int, sums: np.ndarray, onto: np.ndarray | None = None) -> np.ndarray:
    """Covariance (divisor ``n``) of the centred vectors, or of what they become when multiplied with ``onto``."""
    length = len(sums)
    size = length if onto is None else onto.shape[1]

    def multiply(batches):
        products = np.zeros((size, size))
        for batch in batches:
            rows = _centred(as_matrix(batch.column(0), length), n, sums)
            rows = rows if onto is None else rows @ onto
            products += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(list(products), pa.list_(pa.float64()))], ["at", "products"])

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, products in zip(batch.column("at").to_pylist(), as_matrix(batch.column("products"), size)):
                total[at] = total[at] + products if at in total else products
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.list_(pa.float64()))], ["at", "products"])

    schema = "at long, products array<double>"
    found = dict(vectors.select(column).mapInArrow(multiply, schema).repartition("at").mapInArrow(add, schema).collect())
    return np.array([found[at] for at in range(size)]).reshape(size, size) / n


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 32) -> Whitening:
    """Fit the first ``components`` principal components of fixed-point vectors (arrays of long).

    NULL vectors and those of another length than most take no part; repeated rows count as often as they occur.
    A variance that can't be told from zero is given as zero.
    """
    length = usual_length(vectors.where(F.col(column).isNotNull()), column)
    fitted = vectors.where(F.size(column) == length)
    n, sums = _exact_sums(fitted, column, length)
    if not n or not length:
        return Whitening(0, np.zeros(length, np.int64), np.zeros((length, 0)), np.zeros(0), np.zeros(0))
    values, found = eigenvectors(_covariance(fitted, column, n, sums))
    total = max(values.sum(), 0.0)
    values = np.where(values > total * length * np.finfo(np.float64).eps, values, 0.0)
    return Whitening(n, sums, found[:, :components], values[:components], values[:components] / (total or 1.0))


def _scales(model: Whitening) -> np.ndarray:
    return np.divide(1, np.sqrt(model.variances), out=np.zeros(len(model.variances)), where=model.variances > 0)


def whiten(vectors: DataFrame, model: Whitening, id_column: str, column: str = "vector") -> DataFrame:
    """The id, squared distance from the mean and whitened components of every vector of the model's length.

    ``deviation`` is the sum of ``(n * entry - sum)**2`` over the dimensions, exact, or NULL if it is too large for a long.
    In ``whitened``, a component along which the vectors don't vary is NULL.
    """
    length, flat = len(model.sums), model.variances <= 0
    onto = model.components * _scales(model)

    def run(batches):
        for batch in batches:
            rows = as_matrix(batch.column(1), length)
            whole = model.sums // model.n
            away = (rows - whole) * model.n - (model.sums - model.n * whole)
            fits = (away.astype(np.float64)**2).sum(axis=1) < 2.0**62
            white = _centred(rows, model.n, model.sums) @ onto
            values = pa.array(white.ravel(), mask=np.tile(flat, len(rows)))
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(flat))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((away**2).sum(axis=1), mask=~fits), pa.ListArray.from_arrays(ends, values)],
                                             [id_column, "deviation", "whitened"])

    id_type = vectors.schema[id_column].dataType.simpleString()
    return (vectors.where((F.size(column) == length) & F.lit(model.n > 0)).select(id_column, column)
            .mapInArrow(run, f"`{id_column}` {id_type}, deviation long, whitened array<double>"))


def identity_error(vectors: DataFrame, model: Whitening, column: str = "vector") -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest difference of an entry.

    Components along which the vectors don't vary are left out.
    """
    kept = model.variances > 0
    if not kept.any():
        return 0.0
    onto = (model.components * _scales(model))[:, kept]
    found = _covariance(vectors.where(F.size(column) == len(model.sums)), column, model.n, model.sums, onto)
    return float(np.abs(found - np.eye(len(found))).max())


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row each, with the quality of the fit.

    Embeddings that are NULL or hold a NULL or non-finite entry are left out.
    """
    vectors = read_documents(spark, root, "embeddings").select("vec_id", to_fixed_point(F.col("embedding"), 64.0, 1_000_000).alias("vector"))
    model = fit_whitening(vectors)
    explained = F.array(*(F.lit(float(share)) for share in model.explained)).cast("array<double>")
    return (whiten(vectors, model, "vec_id").select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(identity_error(vectors, model)).alias("identity_error")))
