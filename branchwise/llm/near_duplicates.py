"""Near-duplicate documents: groups linked by the Jaccard similarity of their word shingles.

Documents are cut into word shingles and every distinct shingle set is described by a SetSketch: one
register per hash function, holding the set's smallest hash value on an exponential scale (truncated to
16 bits). Registers of two sets agree with a probability close to their similarity, so:

1. Documents with equal sets are one class; its smallest id stands for it.
2. Bands of register values put similar classes into shared buckets. In each bucket the class that
   shares most buckets is the hub, and every other member is a candidate for a link to the hub, so a
   bucket with n members gives n - 1 pairs.
3. Candidates are estimated jointly from all registers (a likelihood test), then verified on full sets.
4. Buckets still holding members of different groups are settled exactly: their members are indexed
   by their rarest shingles, of which two sets above the threshold always share one.

A pair at the threshold 0.8 escapes all 40 bands of 6 registers with probability 5e-6. No cap applies
to buckets, candidates or group sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.arrays import LOWER, Hasher, find_words, mix, text_slices, windows
from branchwise.llm.documents import read_documents
from branchwise.operators.graph import component_stars
from branchwise.sources.workspace import ensure_checkpoint_dir

BANDS, BAND_REGISTERS = 40, 6
REGISTERS = BANDS * BAND_REGISTERS

# Scale of the registers: base of the exponential spacing and rate of the hash values.
SCALE, RATE = 1.001, 20.0

# Slots of the table that ranks shingles by frequency; it bounds the table's size, not its inputs.
FREQUENCY_SLOTS = 1 << 18

_MULTIPLIERS = np.random.default_rng(7).integers(1 << 8, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text of a slice.

    Texts of fewer than ``length`` words have their whole word sequence as the only shingle; texts
    without a word have none.
    """
    data = LOWER[data]
    words = find_words(data, offsets)
    hashes = Hasher(data)(words.starts, words.ends)
    shingles, _ = windows(hashes, words.rows, length)
    for first, last in zip(words.rows[:-1], words.rows[1:]):
        if last - first >= length:
            yield np.unique(shingles[first:last - length + 1])
        elif last > first:
            yield windows(hashes[first:last], np.array([0, last - first]), last - first)[0][:1]
        else:
            yield np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of 64-bit hashes."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 2048):
        products = _MULTIPLIERS[:, None] * values[None, start:start + 2048]
        np.minimum(lowest, products.min(axis=1), out=lowest)
    exponential = -np.log1p(-(lowest + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE)), 0, 65535).astype(np.uint16)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sketch of the union of two sets."""
    return np.maximum(left, right)


def likely_similar(left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray,
                   similarity: float) -> np.ndarray:
    """Whether the maximum-likelihood similarity of each pair of sketches reaches ``similarity``.

    The joint likelihood of "larger", "smaller" and "equal" registers is concave in the similarity, so
    its maximum lies at or above a value exactly where its slope there is not negative.
    """
    larger, smaller = (left > right).sum(axis=1), (left < right).sum(axis=1)
    equal = left.shape[1] - larger - smaller
    u = left_size / (left_size + right_size)
    v = 1 - u
    step = (SCALE - 1) / SCALE

    def chance(x):
        return -np.log1p(-x * step) / np.log(SCALE)

    def slope(x):
        return step / (np.log(SCALE) * (1 - x * step))

    x, y = np.maximum(u - v * similarity, 1e-9), np.maximum(v - u * similarity, 1e-9)
    rise = equal * (v * slope(x) + u * slope(y)) / np.maximum(1 - chance(x) - chance(y), 1e-9)
    fall = larger * v * slope(x) / chance(x) + smaller * u * slope(y) / chance(y)
    return rise >= fall


def _signatures(shingle_words: int):
    """Arrow function: set size, 128-bit set fingerprint, sketch and band keys of each text."""
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("high", pa.int64()), ("low", pa.int64()),
                        ("sketch", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def run(batches):
        for batch in batches:
            for part in text_slices(batch.column("text")):
                n, high, low, sketches, bands = [], [], [], [], []
                for shingles in shingle_sets(part.data, part.offsets, shingle_words):
                    n.append(len(shingles))
                    high.append(mix(shingles).sum(dtype=np.uint64).view(np.int64) if len(shingles) else 0)
                    low.append(shingles.sum(dtype=np.uint64).view(np.int64) if len(shingles) else 0)
                    if not len(shingles):
                        sketches.append(None)
                        bands.append(None)
                        continue
                    registers = sketch(shingles)
                    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
                    for column in registers.reshape(BANDS, BAND_REGISTERS).T:
                        keys = mix(keys * np.uint64(0xFF51AFD7ED558CCD) + column)
                    sketches.append(registers.tobytes())
                    bands.append(keys.view(np.int64))
                ids = batch.column("id")[part.first:part.last]
                yield pa.record_batch([ids, pa.array(n, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()),
                                       pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], schema=schema)

    return run


def _sets(shingle_words: int):
    """Arrow function: the sorted shingle hashes of each text."""
    schema = pa.schema([("id", pa.int64()), ("shingles", pa.list_(pa.int64()))])

    def run(batches):
        for batch in batches:
            for part in text_slices(batch.column("text")):
                found = [s.view(np.int64) for s in shingle_sets(part.data, part.offsets, shingle_words)]
                yield pa.record_batch([batch.column("id")[part.first:part.last], pa.array(found, pa.list_(pa.int64()))],
                                      schema=schema)

    return run


def _estimated(pairs: DataFrame, signatures: DataFrame, similarity: float) -> DataFrame:
    """Pairs ``(a, b)`` whose sketches leave a similarity of ``similarity`` possible.

    The test is six standard errors of the estimate below ``similarity``.
    """
    least = similarity - 6 * (similarity * (1 - similarity) / REGISTERS) ** 0.5
    sides = signatures.select("id", "n", "sketch")

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                               for c in ("sketch_a", "sketch_b"))
                near = likely_similar(left, right, batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy(), least)
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(near))

    return (pairs.join(sides.toDF("a", "n_a", "sketch_a"), "a").join(sides.toDF("b", "n_b", "sketch_b"), "b")
            .where(F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b") - 1e-6)
            .select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b").mapInArrow(run, "a long, b long"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets have at least ``percent`` / 100 of their union in common."""
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
            .withColumn("shared", shared)
            .where(100 * F.col("shared") >= percent * (F.size("x") + F.size("y") - F.col("shared")))
            .select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _rare_shingle_pairs(open_sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of different groups that can reach the threshold, found by their rarest shingles.

    With shingles in one global order, rare ones first, two sets of similarity t have a shingle in
    common among the first ``n - ceil(t * n) + 1`` of each. ``open_sets`` has ``(id, component, shingles)``.
    """

    def tally(batches):
        counts = np.zeros(FREQUENCY_SLOTS, np.int64)
        for batch in batches:
            hashes = batch.column("shingles").flatten().to_numpy(zero_copy_only=False)
            counts += np.bincount(hashes & (FREQUENCY_SLOTS - 1), minlength=FREQUENCY_SLOTS)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])

    frequency = np.zeros(FREQUENCY_SLOTS, np.int64)
    found = (open_sets.select("shingles").mapInArrow(tally, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
             .toPandas())
    frequency[found["slot"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    ranks = np.argsort(np.argsort(frequency, kind="stable"), kind="stable").astype(np.int32)

    def prefixes(batches):
        schema = pa.schema([("id", pa.int64()), ("component", pa.int64()), ("n", pa.int64()), ("shingle", pa.int64()),
                            ("left", pa.int64())])
        for batch in batches:
            for item, component, shingles in zip(batch.column("id").to_pylist(), batch.column("component").to_pylist(),
                                                 batch.column("shingles")):
                hashes = shingles.values.to_numpy(zero_copy_only=False)
                n = len(hashes)
                length = n - -(-percent * n // 100) + 1
                order = np.lexsort((hashes, ranks[hashes & (FREQUENCY_SLOTS - 1)]))[:length]
                yield pa.record_batch([pa.array(np.full(length, item)), pa.array(np.full(length, component)),
                                       pa.array(np.full(length, n)), pa.array(hashes[order]),
                                       pa.array(n - np.arange(length))], schema=schema)

    entries = open_sets.mapInArrow(prefixes, "id long, component long, n long, shingle long, left long").checkpoint()
    a, b = entries.alias("a"), entries.alias("b")
    reachable = F.least("a.left", "b.left") * (100 + percent) >= percent * (F.col("a.n") + F.col("b.n"))
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.id") < F.col("b.id"))
                   & (F.col("a.component") != F.col("b.component")) & reachable)
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group near-duplicate documents.

    Returns per row of ``documents``: the id, ``n_shingles`` (size of its shingle set), ``component_id``
    (smallest id linked to it directly or through others, itself included) and ``kept`` (whether it is
    that document). Words are runs without white space, A-Z in lower case. Two documents are linked if
    their sets' intersection is at least ``percent`` / 100 of their union. Texts that are NULL, empty or
    without words have no shingles and no links. Ids are integers. Rows that repeat an id with the same text
    get the same values. Rows without an id belong to no group and are kept.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signatures = texts.mapInArrow(
        _signatures(shingle_words), "id long, n long, high long, low long, sketch binary, bands array<long>").checkpoint()
    equal = ["n", "high", "low"]
    lowest = signatures.where("n > 0 and id is not null").groupBy(equal).agg(F.min("id").alias("class"))
    classes = signatures.join(lowest.select(F.col("class").alias("id")), "id", "left_semi")

    entries = classes.select("id", F.explode("bands").alias("bucket"))
    crowded = entries.groupBy("bucket").agg(F.count_distinct("id").alias("size")).where("size > 1")
    members = entries.join(crowded, "bucket").checkpoint()
    central = members.groupBy("id").agg(F.sum("size").alias("reach"))
    hubs = (members.join(central, "id").groupBy("bucket")
            .agg(F.max(F.struct("reach", (-F.col("id")).alias("id"))).alias("hub"))
            .select("bucket", (-F.col("hub.id")).alias("hub")))
    candidates = (members.join(hubs, "bucket").where("id != hub")
                  .select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct())
    similarity = percent / 100
    sets = texts.join(central.select("id"), "id", "left_semi").mapInArrow(_sets(shingle_words), "id long, shingles array<long>").checkpoint()
    links = _verified(_estimated(candidates, signatures, similarity), sets, percent).checkpoint()
    groups = component_stars(links)

    grouped = members.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = grouped.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    unsettled = grouped.join(mixed, "bucket", "left_semi").select("id", "component").distinct()
    pairs = _rare_shingle_pairs(sets.join(unsettled, "id").select("id", "component", "shingles"), percent)
    more = _verified(_estimated(pairs, signatures, similarity), sets, percent).checkpoint()
    if not more.isEmpty():
        # The groups found so far stand for their links.
        groups = component_stars(groups.toDF("src", "dst").unionByName(more))

    return (signatures.select("id", *equal).join(lowest, equal, "left")
            .join(groups.withColumnRenamed("node", "class"), "class", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "class", "id")).alias("component_id"))
            .withColumn("kept", F.col(id_column).isNull() | (F.col(id_column) == F.col("component_id"))))


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                     percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, and all others, with their columns unchanged.

    The document with the smallest id stays. If ids are missing or stand for different texts, rows are told apart by id and
    text together, and any one of a group stays.
    """
    row_key = F.xxhash64(id_column, text_column)
    unclear = documents.groupBy(id_column).agg(F.min(row_key).alias("low"), F.max(row_key).alias("high"))
    if not unclear.where(F.col(id_column).isNull() | (F.col("low") != F.col("high"))).isEmpty():
        name = "_".join([*documents.columns, "key"])
        return _keep_one_of_each(documents.withColumn(name, row_key), name, text_column, shingle_words, percent).drop(name)
    return _keep_one_of_each(documents, id_column, text_column, shingle_words, percent)


def _keep_one_of_each(documents: DataFrame, id_column: str, text_column: str, shingle_words: int, percent: int) -> DataFrame:
    """As ``keep_one_of_each``, where rows with equal ids are copies of each other."""
    groups = near_duplicates(documents, id_column, text_column, shingle_words, percent).checkpoint()
    removed = groups.where(~F.col("kept")).select(id_column).distinct()
    kept = documents.join(removed, id_column, "left_anti").select(*documents.columns)
    repeated = groups.where(F.col(id_column).isNotNull()).groupBy(id_column).count().where("count > 1").select(id_column)
    if repeated.isEmpty():
        return kept
    return (kept.join(repeated, id_column, "left_anti")
            .unionByName(kept.join(repeated, id_column, "left_semi").dropDuplicates([id_column])).select(*documents.columns))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by pairs of neighbouring words."""
    return near_duplicates(read_documents(spark, root), shingle_words=2, percent=80)
