"""Approximate nearest neighbours by largest inner product, from a few stable projections and kd-trees.

One more dimension gives all vectors the same length, so the largest inner product is the smallest distance. A few
Gaussian projections then shrink the vectors. The distribution being 2-stable, the squared distance between two
projected vectors is the true one times a chi-square variable, whatever the data. So projected neighbours can be
verified on the full vectors, nearest first, until a chi-square test says that a point still to come is unlikely
to beat the worst neighbour held.

The projected space is cut into cells by a kd-tree that is fitted on a bounded sample; every row is indexed. A
cell's rows are dealt into blocks of bounded size, each with a kd-tree of its own. Queries travel in batches, only
to the cells that the test does not exclude. Searching a block means visiting its leaves in order of distance.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.documents import read_documents
from branchwise.llm.vectors import as_matrix, is_finite, usual_length

#: Chance that the test excludes a vector exactly as near as the worst neighbour held. Nearer ones are lost less often.
MISS = 0.05

#: Number of projections (even). More of them tell distances apart better, but boxes of the trees exclude less.
PROJECTIONS = 8

#: Rows that the cells and first distances are fitted on, rows of a block and of a leaf, queries of a batch.
SAMPLE, BLOCK, LEAF, BATCH = 16_384, 4096, 128, 512


class Index(NamedTuple):
    """What all tasks know: the longest squared length, projections, cuts of the cells, blocks of each cell, and the sample."""

    longest: float
    projections: np.ndarray
    dimensions: np.ndarray
    cuts: np.ndarray
    blocks: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray


def chi_square_limit(freedom: int, miss: float) -> float:
    """The value that a chi-square variable (with an even number of degrees of freedom) exceeds with chance ``miss``."""
    low, high = 0.0, 1e4
    while high - low > 1e-9 * high:
        middle = (low + high) / 2
        above = math.exp(-middle / 2) * sum((middle / 2)**k / math.factorial(k) for k in range(freedom // 2))
        low, high = (middle, high) if above > miss else (low, middle)
    return high


def _project(vectors: np.ndarray, index: Index, queries: bool = False) -> np.ndarray:
    """Projected vectors. Rows get the entry that makes all equally long, queries a zero in its place."""
    found = vectors @ index.projections[:-1]
    if not queries:
        found += np.sqrt(np.maximum(index.longest - (vectors**2).sum(axis=1), 0))[:, None] * index.projections[-1]
    return found


def _cells(points: np.ndarray, dimensions: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The cell of each projected vector: its leaf in the tree of cuts."""
    node = np.zeros(len(points), np.int64)
    for _ in range(len(cuts).bit_length()):
        node = 2 * node + 1 + (points[np.arange(len(points)), dimensions[node]] > cuts[node])
    return node - len(cuts)


def _cell_distances(points: np.ndarray, index: Index) -> np.ndarray:
    """Squared projected distance from each query to the nearest spot of each cell."""
    n, nodes = len(points), len(index.cuts)
    beyond = np.zeros((n, 1, points.shape[1]))
    for first in (2**level - 1 for level in range(nodes.bit_length())):
        here = np.arange(first, 2 * first + 1)
        away = points[:, index.dimensions[here]] - index.cuts[here]
        beyond = np.repeat(beyond, 2, axis=1)
        spots = np.arange(len(here))
        for side, distance in ((0, np.maximum(away, 0)), (1, np.maximum(-away, 0))):
            at = (slice(None), 2 * spots + side, index.dimensions[here])
            beyond[at] = np.maximum(beyond[at], distance)
    return (beyond**2).sum(axis=2)


def _fit(vectors: DataFrame, length: int, seed: int) -> Index:
    """Fit projections and cells on a sample of the rows; two numbers are taken from all of them."""
    n, longest = vectors.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda sum_, c: sum_ + c.cast("double")**2))).first()
    sample = vectors.sample(min(1.0, SAMPLE / max(n, 1)), seed).limit(2 * SAMPLE).toArrow()
    ids, rows = sample.column("id").to_numpy(), as_matrix(sample.column("vector").combine_chunks(), length).astype(np.float64)
    projections = np.random.default_rng(seed).normal(size=(length + 1, PROJECTIONS))
    levels = max(0, min(math.ceil(math.log2(max(n, 1) / BLOCK)), int(math.log2(max(len(rows), 1) / 32))) if len(rows) else 0)
    index = Index(longest or 0.0, projections, np.zeros(2**levels - 1, np.int64), np.zeros(2**levels - 1), np.ones(2**levels, np.int64), ids, rows)
    points = _project(rows, index)
    members = [np.arange(len(rows))]
    for node in range(len(index.cuts)):
        inside = points[members[node]]
        if len(inside):
            index.dimensions[node] = np.ptp(inside, axis=0).argmax()
            index.cuts[node] = np.median(inside[:, index.dimensions[node]])
        right = inside[:, index.dimensions[node]] > index.cuts[node]
        members += [members[node][~right], members[node][right]]
    shares = np.bincount(_cells(points, index.dimensions, index.cuts), minlength=2**levels) / max(len(rows), 1)
    index.blocks[:] = np.maximum(np.ceil(shares * n / BLOCK), 1)
    return index


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree that halves the widest dimension until a leaf is small."""
    done, waiting = [], [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= LEAF:
            done.append(rows)
            continue
        values = points[rows, np.ptp(points[rows], axis=0).argmax()]
        order = np.argpartition(values, len(rows) // 2)
        waiting += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


def _without_spare_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows to index: of equal vectors, those with the ``most`` smallest ids, each once.

    Others can't be among fewer than ``most`` neighbours of any query, because those with smaller ids are as near.
    """
    _, group = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, group))
    new = np.concatenate(([True], (np.diff(group[order]) != 0) | (np.diff(ids[order]) != 0)))
    order = order[new]
    starts = np.concatenate(([True], np.diff(group[order]) != 0))
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))
    return order[place < most]


class Block(NamedTuple):
    """Rows of a block in the order of its leaves, where the leaves end, and the box around each."""

    ids: np.ndarray
    vectors: np.ndarray
    ends: np.ndarray
    low: np.ndarray
    high: np.ndarray


def search_block(block: Block, ids: np.ndarray, queries: np.ndarray, points: np.ndarray, limits: np.ndarray, index: Index, k: int
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``k`` best rows of a block for each query: the query's position, the row's id and their inner product.

    ``limits`` are inner products that better neighbours must reach. Leaves are visited nearest first, in rounds of
    one, one, two, four and so on, and a query leaves the search when the test excludes its next leaf.
    """
    away = np.maximum(np.maximum(block.low - points[:, None], points[:, None] - block.high), 0)
    distances = (away**2).sum(axis=2)
    ranks = distances.argsort(axis=1, kind="stable").argsort(axis=1, kind="stable")
    test, reach = chi_square_limit(points.shape[1], MISS), index.longest + (queries**2).sum(axis=1)
    # Twice as many are held while scores may still differ in their last digits.
    held = 2 * k + 2
    best, rows = np.full((len(ids), held), -np.inf), np.zeros((len(ids), held), np.int64)
    first, end = 0, 1
    while first < len(block.ends):
        worst = np.maximum(limits, np.partition(best, held - k, axis=1)[:, held - k])
        wanted = (ranks >= first) & (ranks < end) & (distances <= test * np.maximum(reach - 2 * worst, 0)[:, None])
        for leaf in np.flatnonzero(wanted.any(axis=0)):
            chosen = np.flatnonzero(wanted[:, leaf])
            start, stop = (block.ends[leaf - 1] if leaf else 0), block.ends[leaf]
            scores = queries[chosen] @ block.vectors[start:stop].T
            scores[ids[chosen, None] == block.ids[start:stop]] = -np.inf
            scores = np.concatenate((best[chosen], scores), axis=1)
            places = np.concatenate((rows[chosen], np.broadcast_to(np.arange(start, stop), (len(chosen), stop - start))), axis=1)
            top = np.argpartition(-scores, held - 1, axis=1)[:, :held]
            best[chosen], rows[chosen] = np.take_along_axis(scores, top, axis=1), np.take_along_axis(places, top, axis=1)
        first, end = end, 2 * end
    # Matrix products may round equal rows differently; these sums don't.
    exact = np.where(best > -np.inf, (block.vectors[rows] * queries[:, None]).sum(axis=2), -np.inf)
    found = block.ids[rows]
    order = np.lexsort((found, -exact), axis=1)[:, :k]
    exact, found = np.take_along_axis(exact, order, axis=1), np.take_along_axis(found, order, axis=1)
    query, place = np.nonzero((exact > -np.inf) & (exact >= limits[:, None]))
    return query, found[query, place], exact[query, place]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
                       seed: int = 12) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``, with high probability.

    Both tables have an integer id and a vector. A query's own id is no neighbour of it. Returns ``query_id``, ``rank``
    from 1, the id and ``score``, the exact inner product in double precision; ties go to the smaller id. Vectors that
    are NULL, zero, of an unusual length or hold NULL or non-finite entries take no part, nor do rows without an id.
    Rows that repeat both id and vector count once. Different vectors with one id are candidates of their own, and as
    queries they share one list.
    """
    spark = vectors.sparkSession

    def usable(table: DataFrame) -> DataFrame:
        vector = F.col(vector_column)
        return (table.where(F.col(id_column).isNotNull() & is_finite(vector) & F.exists(vector, lambda c: c != 0))
                .select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")))

    rows = usable(vectors)
    length = usual_length(rows, "vector")
    rows, asked = (table.where(F.size("vector") == length) for table in (rows, usable(queries)))
    shared = spark.sparkContext.broadcast(_fit(rows, length, seed))
    kind = rows.schema["vector"].dataType.simpleString()

    def place(batches):
        """Cell and block of every row."""
        index = shared.value
        for batch in batches:
            cell = _cells(_project(as_matrix(batch.column("vector"), length).astype(np.float64), index), index.dimensions, index.cuts)
            spread = (batch.column("id").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(spread.astype(np.int64) % index.blocks[cell]), *batch.columns],
                                             ["cell", "block", "id", "vector"])

    def build(table: pa.Table) -> pa.Table:
        """Kd-tree of one block, as one row."""
        ids, found = table.column("id").to_numpy(), as_matrix(table.column("vector").combine_chunks(), length)
        kept = _without_spare_copies(ids, found, k + 1)
        ids, found = ids[kept], found[kept]
        points = _project(found.astype(np.float64), shared.value)
        leaves = _leaves(points)
        order = np.concatenate(leaves)
        boxes = [np.concatenate([side(points[leaf], axis=0) for leaf in leaves]) for side in (np.min, np.max)]
        lists = [ids[order], found[order].ravel(), np.cumsum([len(leaf) for leaf in leaves]), *boxes]
        return pa.table([table.column("cell")[:1], table.column("block")[:1], *(pa.array([values]) for values in lists)],
                        ["cell", "block", "ids", "vectors", "ends", "low", "high"])

    def send(batches):
        """Batches of queries for every block of the cells that they have to visit."""
        index, test = shared.value, chi_square_limit(PROJECTIONS, MISS)
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                ids, found = batch.column("id").to_numpy(), as_matrix(batch.column("vector"), length)
                wide = found.astype(np.float64)
                scores = wide @ index.vectors.T
                scores[ids[:, None] == index.ids] = -np.inf
                # The sample's k-th best neighbour is a first limit; rounding must not exclude that row itself.
                limits = np.full(len(ids), -np.inf)
                if len(index.ids) >= k:
                    limits = np.partition(scores, len(index.ids) - k, axis=1)[:, len(index.ids) - k]
                    limits -= 1e-9 * (index.longest + (wide**2).sum(axis=1))
                near = _cell_distances(_project(wide, index, queries=True), index)
                wanted = near <= test * (index.longest + (wide**2).sum(axis=1) - 2 * limits)[:, None]
                for cell in np.flatnonzero(wanted.any(axis=0)):
                    chosen = wanted[:, cell]
                    for block in range(index.blocks[cell]):
                        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (cell, block, ids[chosen], found[chosen].ravel(), limits[chosen])],
                                                         ["cell", "block", "query_ids", "queries", "limits"])

    def search(batches):
        index = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                given = {name: batch.column(name)[row].values.to_numpy() for name in batch.schema.names}
                boxes = (given[side].reshape(-1, PROJECTIONS) for side in ("low", "high"))
                block = Block(given["ids"], given["vectors"].reshape(-1, length).astype(np.float64), given["ends"], *boxes)
                wide = given["queries"].reshape(-1, length).astype(np.float64)
                query, found, scores = search_block(block, given["query_ids"], wide, _project(wide, index, queries=True), given["limits"], index, k)
                yield pa.RecordBatch.from_arrays([pa.array(given["query_ids"][query]), pa.array(found), pa.array(scores)], ["query_id", "found", "score"])

    blocks = (rows.mapInArrow(place, f"cell long, block long, id long, vector {kind}").groupBy("cell", "block")
              .applyInArrow(build, f"cell long, block long, ids array<long>, vectors {kind}, ends array<long>, low array<double>, high array<double>"))
    batches = (asked.dropDuplicates(["id", "vector"])
               .mapInArrow(send, f"cell long, block long, query_ids array<long>, queries {kind}, limits array<double>"))
    found = (blocks.join(batches, ["cell", "block"]).drop("cell", "block")
             .mapInArrow(search, "query_id long, found long, score double"))
    return (found.selectExpr("query_id", "row_number() over (partition by query_id order by score desc, found) as rank", f"found as `{id_column}`", "score")
            .where(F.col("rank") <= k))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_documents(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
