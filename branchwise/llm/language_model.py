"""Score texts with a log-bilinear neural language model over exact corpus counts.

Words are counted over the whole training corpus. The most frequent ones form the model's vocabulary, each
a class of its own. All others, seen or not, are classed by their endings, which tell much about language and
grammar; a larger corpus gets more such classes. Within a class, words are told apart by their smoothed counts,
so every word has a probability and all of them sum to one.

Two models predict a word's class, and their probabilities are averaged. One reads the class of the word before,
the other the last vocabulary word before, which also tells the text's language. Each takes the product of both
class vectors with a matrix, plus a bias. They are trained in numpy with noise-contrastive estimation on the
corpus-wide counts of such pairs, and one matrix product then gives all normalised probabilities of a model.

Texts pass through the corpus-wide word counts in chunks: every task replaces its words by positions in a
chunk dictionary and only the dictionaries, one row per distinct word and chunk, are shuffled.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.arrays import LOWER, Hasher, find_words, text_slices
from branchwise.llm.documents import fold_of, read_documents
from branchwise.sources.workspace import new_work_dir

#: Tokens after which a task closes a chunk; it bounds the memory of a task.
CHUNK_TOKENS = 1_200_000

#: Most words with a class of their own.
VOCABULARY = 511
WIDTH, BATCH, NOISE, RATE = 24, 512, 64, 0.05

#: Training steps: at least so many, and more with many classes.
LEAST_STEPS, STEPS_PER_CLASS = 3000, 3

# A word's hash begins with these bits of its ending: first those of its last two bytes, then those of its last three.
TWO_BYTES, THREE_BYTES = 10, 5
ENDING_BITS = TWO_BYTES + THREE_BYTES

# The token that ends every text; also the context of a text's first word.
END = np.uint64(1)


class LanguageModel(NamedTuple):
    """Corpus size, distinct tokens, vocabulary in hash order, and class probabilities after the word before and after the last vocabulary word.

    ``masses`` holds the smoothed number of tokens of each ending class.
    """

    tokens: int
    types: int
    words: np.ndarray
    classes: np.ndarray
    tables: list[np.ndarray]
    masses: np.ndarray


CHUNK_SCHEMA = pa.schema([
    ("chunk", pa.int64()), ("ids", pa.list_(pa.int64())), ("training", pa.list_(pa.bool_())), ("bounds", pa.list_(pa.int64())),
    ("tokens", pa.list_(pa.int32())), ("words", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each word, led by the bits of its ending."""
    hasher = Hasher(data)
    two, three = (hasher(np.maximum(starts, ends - k), ends) for k in (2, 3))
    ending = (two >> np.uint64(64 - TWO_BYTES) << np.uint64(THREE_BYTES)) | (three >> np.uint64(64 - THREE_BYTES))
    return (ending << np.uint64(64 - ENDING_BITS)) | (hasher(starts, ends) >> np.uint64(ENDING_BITS))


def _chunks(batches):
    """Arrow function: texts as positions in a dictionary of their chunk's distinct words."""
    ids, training, lengths, hashes, size = [], [], [], [], 0
    # Chunks are numbered within their partition, so chunks of equal texts stay apart.
    names = count(TaskContext.get().partitionId() << 32)

    def close():
        tokens, lens, used = np.concatenate(hashes), np.concatenate(lengths), np.concatenate(training)
        words, inverse = np.unique(tokens, return_inverse=True)
        counts = np.bincount(inverse[np.repeat(used, lens)], minlength=len(words))
        keys = pa.concat_arrays(ids)
        return pa.record_batch([pa.array([next(names)]), pa.ListArray.from_arrays([0, len(keys)], keys), *(pa.array([v], kind) for v, kind in (
            (used, pa.list_(pa.bool_())), (np.concatenate(([0], np.cumsum(lens))), pa.list_(pa.int64())),
            (inverse.astype(np.int32), pa.list_(pa.int32())), (words.view(np.int64), pa.list_(pa.int64())),
            (counts, pa.list_(pa.int64()))))], schema=CHUNK_SCHEMA)

    for batch in batches:
        for part in text_slices(batch.column("text")):
            data = LOWER[part.data]
            words = find_words(data, part.offsets)
            found = _word_hashes(data, words.starts, words.ends)
            ids.append(batch.column("id")[part.first:part.last])
            training.append(batch.column("training")[part.first:part.last].to_numpy(zero_copy_only=False).astype(bool))
            lengths.append(np.diff(words.rows) + 1)
            hashes.append(np.insert(found, words.rows[1:], END))
            size += len(hashes[-1])
            if size >= CHUNK_TOKENS:
                yield close()
                ids, training, lengths, hashes, size = [], [], [], [], 0
    if hashes:
        yield close()


def _ending_class_bits(types: int) -> int:
    """Leading hash bits that tell ending classes apart: their number grows with the cube root of the distinct words.

    A table of all pairs of classes so grows more slowly than the corpus.
    """
    return min(3 + types.bit_length() // 3, ENDING_BITS)


def _class_of(words: np.ndarray, vocabulary: np.ndarray, classes: np.ndarray, bits: int) -> np.ndarray:
    """Model class of each word hash; the ending classes follow those of the vocabulary."""
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words, classes[at], len(vocabulary) + (words >> np.uint64(64 - bits)).astype(np.int64))


def _contexts(classes: np.ndarray, bounds: np.ndarray, end: int, shared: int) -> np.ndarray:
    """Class of the last vocabulary word before each token in its text, or ``end`` where there is none.

    ``shared`` is the first class of words outside the vocabulary.
    """
    places = np.maximum.accumulate(np.where(classes < shared, np.arange(len(classes)), -1))
    before = np.concatenate(([-1], places[:-1]))
    return np.where(before >= np.repeat(bounds[:-1], np.diff(bounds)), classes[before], end)


def _both_contexts(classes: np.ndarray, bounds: np.ndarray, end: int, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of the token before each one, and of the last vocabulary word before it. Before a text stands the end of another."""
    return np.concatenate(([end], classes[:-1])), _contexts(classes, bounds, end, shared)


def train_log_bilinear(pairs: np.ndarray, seed: int = 5) -> np.ndarray:
    """Normalised probabilities of each class (column) in the context of each class (row), from counts of pairs.

    Noise-contrastive estimation: the model learns to tell observed pairs from classes drawn by frequency.
    """
    rng = np.random.default_rng(seed)
    size = len(pairs)
    unigram = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * size)
    context, target, matrix = rng.normal(0, 0.1, (size, WIDTH)), rng.normal(0, 0.1, (size, WIDTH)), np.eye(WIDTH)
    bias = np.log(unigram)
    total = np.cumsum(pairs.ravel())
    if total[-1] > 0:
        memory = [np.full_like(p, 1e-6) for p in (context, target, matrix, bias)]
        noise_total = np.cumsum(unigram)

        def step(parameter, seen, gradient):
            seen += gradient**2
            parameter -= RATE * gradient / np.sqrt(seen)

        for _ in range(max(LEAST_STEPS, STEPS_PER_CLASS * size)):
            drawn = np.searchsorted(total, rng.random(BATCH) * total[-1], "right")
            before, after = drawn // size, drawn % size
            noise = np.minimum(np.searchsorted(noise_total, rng.random(NOISE) * noise_total[-1], "right"), size - 1)
            predicted = context[before] @ matrix
            true_odds = (predicted * target[after]).sum(axis=1) + bias[after] - np.log(NOISE * unigram[after])
            noise_odds = predicted @ target[noise].T + bias[noise] - np.log(NOISE * unigram[noise])
            pull = -1 / (1 + np.exp(np.clip(true_odds, -30, 30))) / BATCH
            push = 1 / (1 + np.exp(-np.clip(noise_odds, -30, 30))) / BATCH
            back = pull[:, None] * target[after] + push @ target[noise]
            gradients = [np.zeros_like(context), np.zeros_like(target), context[before].T @ back, np.zeros_like(bias)]
            np.add.at(gradients[0], before, back @ matrix.T)
            np.add.at(gradients[1], after, pull[:, None] * predicted)
            np.add.at(gradients[1], noise, push.T @ predicted)
            np.add.at(gradients[3], after, pull)
            np.add.at(gradients[3], noise, push.sum(axis=0))
            for parameter, seen, gradient in zip((context, target, matrix, bias), memory, gradients):
                step(parameter, seen, gradient)
    scores = (context @ matrix).astype(np.float32) @ target.T.astype(np.float32) + bias.astype(np.float32)
    scores -= scores.max(axis=1, keepdims=True)
    # No class is impossible, however low its score.
    np.exp(np.maximum(scores, -60, out=scores), out=scores)
    return scores / scores.sum(axis=1, keepdims=True)


def _pair_counts(chunks: DataFrame, vocabulary: np.ndarray, classes: np.ndarray, bits: int) -> np.ndarray:
    """How often each class occurs in the context of each other one in the training texts, for both kinds of context."""
    size = len(vocabulary) + (1 << bits)

    def run(batches):
        pairs = np.zeros(2 * size * size, np.int64)
        end = int(_class_of(np.array([END]), vocabulary, classes, bits)[0])
        for batch in batches:
            for row in range(batch.num_rows):
                words, tokens, bounds, used = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("words", "tokens", "bounds", "training"))
                found = _class_of(words.view(np.uint64), vocabulary, classes, bits)[tokens]
                chosen = np.repeat(used.astype(bool), np.diff(bounds))
                for kind, before in enumerate(_both_contexts(found, bounds, end, len(vocabulary))):
                    seen, times = np.unique(((kind * size + before) * size + found)[chosen], return_counts=True)
                    pairs[seen] += times
        filled = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(pairs[filled])], ["pair", "n"])

    found = (chunks.select("words", "tokens", "bounds", "training").mapInArrow(run, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toPandas())
    pairs = np.zeros(2 * size * size, np.int64)
    pairs[found["pair"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return pairs.reshape(2, size, size)


def score_texts(documents: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model of the rows where ``training`` holds.

    Words are runs without white space, A-Z in lower case, and every text ends with one end token; a NULL or
    empty text is that token alone. Every row counts, also where texts or ids repeat. Returns per row the id (an
    integer or NULL), ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add-one smoothed word counts) and ``score`` (the model).
    """
    spark = documents.sparkSession
    schema = ("chunk long, ids array<long>, training array<boolean>, bounds array<long>, tokens array<int>, words array<long>, "
              "counts array<long>")
    folder = new_work_dir(spark, "language-model")
    (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
     .mapInArrow(_chunks, schema)
     # A row group for each chunk: tasks write and read one chunk at a time, however many their partition has.
     .write.option("compression", "zstd").option("parquet.block.row.count.limit", 1).parquet(f"{folder}/chunks"))
    chunks = spark.read.schema(schema).parquet(f"{folder}/chunks")

    entries = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "entry")).selectExpr(
        "chunk", "at", "entry.words as word", "entry.counts as n")
    # One row per distinct word and chunk, so even the commonest word has no more rows than there are chunks.
    # ``new`` names each training word once, in its first chunk.
    entries.selectExpr("chunk", "at", "word", "sum(n) over (partition by word) as n", "min(chunk) over (partition by word) = chunk as first").selectExpr(
        "chunk", "at", "n", "case when first and n > 0 then word end as new").write.option("compression", "zstd").parquet(f"{folder}/counts")
    counted = spark.read.schema("chunk long, at int, n long, new long").parquet(f"{folder}/counts")
    distinct = counted.where("new is not null")

    totals = distinct.agg(F.count("new"), F.sum("n")).first()
    types, tokens = int(totals[0]), int(totals[1] or 0)
    top = distinct.select("n", "new").orderBy(F.desc("n"), "new").limit(VOCABULARY).collect()
    frequent = np.array([r["new"] for r in top] or [int(END)], np.int64).view(np.uint64)
    order, bits = np.argsort(frequent), _ending_class_bits(types)
    pairs = _pair_counts(chunks, frequent[order], order, bits)
    # Each ending class counts its tokens, one more for each of its words, and one for all unseen words.
    masses = pairs[0].sum(axis=0)[len(frequent):] + 1
    for ending, n in distinct.groupBy(F.expr(f"shiftrightunsigned(new, {64 - ENDING_BITS})").alias("ending")).count().collect():
        masses[ending >> (ENDING_BITS - bits)] += n
    if top:
        np.subtract.at(masses, (frequent >> np.uint64(64 - bits)).astype(np.int64), 1)
    model = spark.sparkContext.broadcast(LanguageModel(tokens, types, frequent[order], order, [train_log_bilinear(p) for p in pairs], masses))

    def run(chunk: pa.Table, found: pa.Table) -> pa.Table:
        lm = model.value
        shared, bits = len(lm.words), len(lm.masses).bit_length() - 1
        end = int(_class_of(np.array([END]), lm.words, lm.classes, bits)[0])
        masses = np.concatenate((np.zeros(shared), np.log10(lm.masses)))
        ids = chunk.column("ids")[0].values
        bounds, tokens, words = (chunk.column(c)[0].values.to_numpy(zero_copy_only=False) for c in ("bounds", "tokens", "words"))
        counts = np.zeros(len(words), np.int64)
        counts[found.column("at").to_numpy()] = found.column("n").to_numpy()
        classes = _class_of(words.view(np.uint64), lm.words, lm.classes, bits)
        smoothed = np.log10(counts + 1.0)
        own = np.where(classes >= shared, smoothed - masses[classes], 0)
        classes = classes[tokens]
        chances = sum(table[before, classes] for table, before in zip(lm.tables, _both_contexts(classes, bounds, end, shared)))
        score = np.log10(chances / 2, dtype=np.float64) + own[tokens]
        base = smoothed[tokens] - np.log10(lm.tokens + lm.types + 1.0)
        return pa.table(
            [ids, pa.array(np.diff(bounds)), pa.array(np.add.reduceat((counts > 0)[tokens].astype(np.int64), bounds[:-1])),
             pa.array(np.full(len(ids), lm.tokens)), pa.array(np.add.reduceat(base, bounds[:-1])),
             pa.array(np.add.reduceat(score, bounds[:-1]))],
            [id_column, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    # Grouped by chunk, a task holds the counts of one chunk at a time.
    return (chunks.select("chunk", "ids", "bounds", "tokens", "words").groupBy("chunk")
            .cogroup(counted.select("chunk", "at", "n").groupBy("chunk"))
            .applyInArrow(run, f"{id_column} long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; one fold in seven is held out of the training corpus."""
    held_out = fold_of(F.col("doc_id"), 7) == 2
    return (score_texts(read_documents(spark, root), ~held_out).withColumn("held_out", held_out)
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
