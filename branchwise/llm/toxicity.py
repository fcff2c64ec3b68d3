"""Toxicity of documents by a small convolutional network over hashed word embeddings.

A word's vector is the sum of the embeddings of hashed features: the whole word and its first few bytes,
so that forms of one stem share evidence. Filters of several widths slide over the word vectors, each
filter keeps its highest response in the text (max pooling), and a logistic layer combines them. Its
weights are never negative, so harmless words, however many, do not outweigh an insult. All labelled
documents take part in the training: they are dealt into parts of bounded size, every part goes on from the
same weights in a task of its own, and what the parts have learnt is averaged before the next round. Scores are
calibrated for each language on rows the training did not use; the language is recognised from the text's function words.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise.llm.arrays import LOWER, Hasher, find_words, row_numbers, text_slices
from branchwise.llm.documents import fold_of, read_documents

#: Bytes of labelled text that one task trains on. More text makes more parts.
PART_BYTES = 1 << 24

#: How often the parts' weights are averaged.
ROUNDS = 4

# Bytes of text handled at once: a word takes some 50 times its own size while it is scored.
SLICE_BYTES = 1 << 18

BUCKETS, WIDTH, FILTERS, FILTER_WIDTHS = 1 << 15, 8, 8, (1, 2, 3)
PREFIX_BYTES = (4, 5, 6, 7)
EPOCHS, BATCH, RATE = 16, 32, 0.05

# Share of a text's words hidden at each training step, so that every telling word is learnt and not only the clearest.
HIDDEN_WORDS = 0.5

#: Texts with this score or more count as toxic.
THRESHOLD = 0.3

# Frequent function words by language. A text's language is the one most of its words belong to.
FUNCTION_WORDS = {
    "de": "der die das und ist nicht ein eine den dem von mit auf für im des zu sich auch es",
    "en": "the of and to a in is it for that was on with be by this are as from at",
    "es": "el los las y en que del por con una para es se no su al lo como más pero",
    "fr": "le les et des est une dans qui au pour pas sur ce il elle par avec ne du la",
}


class Model(NamedTuple):
    """Embeddings, one filter matrix per width, and the logistic layer."""

    embeddings: np.ndarray
    filters: tuple[np.ndarray, ...]
    output: np.ndarray


SHAPES = [(BUCKETS, WIDTH), *[(width, WIDTH, FILTERS) for width in FILTER_WIDTHS], (FILTERS * len(FILTER_WIDTHS) + 1,)]


def model_of(weights: np.ndarray) -> Model:
    """The model whose weights stand in one array, without a copy."""
    first, *filters, last = (part.reshape(shape) for part, shape in zip(np.split(weights, np.cumsum([prod(s) for s in SHAPES])), SHAPES))
    return Model(first, tuple(filters), last)


def new_state(seed: int = 1) -> np.ndarray:
    """Weights of an untrained model, and the squared gradients that each has seen."""
    rng = np.random.default_rng(seed)
    columns = FILTERS * len(FILTER_WIDTHS)
    weights = [rng.normal(0, 0.01, SHAPES[0]), *[rng.normal(0, 0.4, shape) for shape in SHAPES[1:-1]],
               np.append(np.abs(rng.normal(0, 0.3, columns)), 0)]
    flat = np.concatenate([w.ravel() for w in weights])
    return np.stack([flat, np.full_like(flat, 1e-3)]).astype(np.float32)


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of every word (one column each), its whole-word hash, and the rows' word bounds."""
    data = LOWER[data]
    words = find_words(data, offsets)
    hasher = Hasher(data)
    # Punctuation at a word's end does not make it another word.
    ends = words.ends - np.isin(data[words.ends - 1], np.frombuffer(b".,;:!?", np.uint8)) if len(words.ends) else words.ends
    ends = np.maximum(ends, words.starts + 1)
    whole = hasher(words.starts, ends)
    columns = [whole]
    for length in PREFIX_BYTES:
        # A shorter word repeats its whole form, marked by the prefix length.
        columns.append(hasher(words.starts, np.minimum(ends, words.starts + length)) * np.uint64(2 * length + 1))
    return np.stack([(c >> np.uint64(40)).astype(np.int32) % BUCKETS for c in columns], axis=1), whole, words.rows


def _language_table() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the function words and the language index of each."""
    pairs = [(word, k) for k, language in enumerate(sorted(FUNCTION_WORDS)) for word in FUNCTION_WORDS[language].split()]
    text = " ".join(word for word, _ in pairs).encode()
    data = np.frombuffer(text, np.uint8)
    words = find_words(data, np.array([0, len(data)]))
    hashes = Hasher(data)(words.starts, words.ends)
    order = np.argsort(hashes)
    return hashes[order], np.array([k for _, k in pairs])[order]


def languages(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Index of each text's language in the sorted names, or their number where no function word occurs."""
    known, language = _language_table()
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hits = np.flatnonzero(known[at] == hashes)
    counts = np.zeros((len(bounds) - 1, len(FUNCTION_WORDS) + 1))
    np.add.at(counts, (row_numbers(bounds)[hits], language[at[hits]]), 1)
    counts[:, -1] = 0.5
    return counts.argmax(axis=1)


def _responses(model: Model, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word vectors, filter responses at every word, and the row of every word.

    A filter that would reach beyond its text sees zeros there.
    """
    vectors = model.embeddings.take(features[:, 0], axis=0)
    for column in features.T[1:]:
        vectors += model.embeddings.take(column, axis=0)
    rows = row_numbers(bounds)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(vectors))
    responses = np.zeros((len(vectors), FILTERS * len(FILTER_WIDTHS)), np.float32)
    for index, (width, weights) in enumerate(zip(FILTER_WIDTHS, model.filters)):
        block = responses[:, index * FILTERS:(index + 1) * FILTERS]
        for step in range(width):
            reach = vectors[step:] @ weights[step]
            if step:
                reach[left[:len(reach)] <= step] = 0
            block[:len(reach)] += reach
    return vectors, responses, rows


def _pooled(responses: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Highest response of each filter in each text, at least 0."""
    pooled = np.zeros((len(bounds) - 1, responses.shape[1]), np.float32)
    filled = np.diff(bounds) > 0
    if filled.any():
        pooled[filled] = np.maximum(np.maximum.reduceat(responses, bounds[:-1][filled]), 0)
    return pooled


def logits(model: Model, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Uncalibrated evidence for toxicity of each text."""
    _, responses, _ = _responses(model, features, bounds)
    return _pooled(responses, bounds) @ model.output[:-1] + model.output[-1]


def train(state: np.ndarray, texts: list[tuple[np.ndarray, int]], epochs: int = EPOCHS, seed: int = 1) -> None:
    """Fit the weights in ``state`` to ``(features, label)`` examples by Adagrad on the log loss."""
    rng = np.random.default_rng(seed)
    model, memory = (model_of(part) for part in state)
    seen = [memory.embeddings, *memory.filters, memory.output]

    def step(parameter, memory, gradient, rows=slice(None)):
        memory[rows] += gradient**2
        parameter[rows] -= RATE * gradient / np.sqrt(memory[rows])

    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            chosen = [(f.compress(rng.random(len(f), np.float32) >= HIDDEN_WORDS, axis=0), y)
                      for f, y in (texts[k] for k in order[start:start + BATCH])]
            features = np.concatenate([f for f, _ in chosen])
            bounds = np.concatenate(([0], np.cumsum([len(f) for f, _ in chosen])))
            if not len(features):
                continue
            vectors, responses, rows = _responses(model, features, bounds)
            pooled = _pooled(responses, bounds)
            error = 1 / (1 + np.exp(-(pooled @ model.output[:-1] + model.output[-1]))) - np.array([y for _, y in chosen])
            error = (error / len(chosen)).astype(np.float32)
            back = error[:, None] * model.output[:-1] * (pooled > 0)
            step(model.output, seen[-1], np.concatenate((error @ pooled, [error.sum()])))
            np.maximum(model.output[:-1], 0, out=model.output[:-1])
            # Only the word where a filter peaked carries its gradient.
            touched, pulls = [], []
            for index, width in enumerate(FILTER_WIDTHS):
                gradient = np.zeros_like(model.filters[index])
                for column in range(FILTERS):
                    place = index * FILTERS + column
                    hit = np.flatnonzero(back[:, place])
                    if not len(hit):
                        continue
                    peaks = np.array([bounds[r] + responses[bounds[r]:bounds[r + 1], place].argmax() for r in hit])
                    for offset in range(width):
                        inside = peaks + offset < bounds[hit + 1]
                        at, pull = peaks[inside] + offset, back[hit[inside], place][:, None]
                        gradient[offset, :, column] += (pull * vectors[at]).sum(axis=0)
                        touched.append(features[at])
                        pulls.append(np.repeat(pull * model.filters[index][offset, :, column], features.shape[1], axis=0))
                step(model.filters[index], seen[1 + index], gradient)
            if touched:
                buckets, where = np.unique(np.concatenate(touched).ravel(), return_inverse=True)
                gradient = np.zeros((len(buckets), WIDTH), np.float32)
                np.add.at(gradient, where, np.concatenate(pulls))
                step(model.embeddings, seen[0], gradient, buckets)


def calibrate(scores: np.ndarray, toxic: np.ndarray, clean: np.ndarray, groups: np.ndarray, least: int = 20) -> np.ndarray:
    """Logit threshold of each language: the cut with the fewest errors, where a miss and a false alarm cost the same.

    ``toxic`` and ``clean`` are the numbers of examples with a score and language. A language with fewer than ``least``
    examples of either label uses the cut of all languages.
    """

    def cut(chosen: np.ndarray) -> float:
        s, at = np.unique(scores[chosen], return_inverse=True)
        missed, alarms = np.bincount(at, toxic[chosen]), np.bincount(at, clean[chosen])
        errors = np.concatenate(([0], np.cumsum(missed))) + np.concatenate((np.cumsum(alarms[::-1])[::-1], [0]))
        best = np.flatnonzero(errors == errors.min())
        bounds = np.concatenate(([s[0] - 1], s, [s[-1] + 1]))
        # The widest gap among the equally good cuts.
        k = best[np.argmax(bounds[best + 1] - bounds[best])]
        return float((bounds[k] + bounds[k + 1]) / 2)

    if not toxic.sum() or not clean.sum():
        return np.zeros(len(FUNCTION_WORDS) + 1)
    common = cut(np.ones(len(scores), bool))
    return np.array([cut(groups == g) if min(toxic[groups == g].sum(), clean[groups == g].sum()) >= least else common
                     for g in range(len(FUNCTION_WORDS) + 1)])


def _features(texts: pa.Array) -> list[np.ndarray]:
    """Features of each text."""
    found = []
    for part in text_slices(texts, SLICE_BYTES):
        features, _, bounds = word_features(part.data, part.offsets)
        found += np.split(features.astype(np.int16), bounds[1:-1])
    return found


def _train_round(examples: DataFrame, state: np.ndarray, epochs: int, seed: int) -> np.ndarray:
    """Train on every part from the same ``state``; each weight then moves by the mean change of the parts that changed it."""
    shared = examples.sparkSession.sparkContext.broadcast(state)
    pieces = 64

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("position").combine_chunks()
        trained = shared.value.copy()
        labels = table.column("label").to_numpy()
        train(trained, list(zip(_features(table.column("text").combine_chunks()), labels)), epochs, seed)
        changes = [c.tobytes() for c in np.array_split((trained - shared.value).ravel(), pieces)]
        return pa.table([pa.array(range(pieces), pa.int32()), pa.array([table.column("part")[0].as_py()] * pieces, pa.int64()),
                         pa.array(changes, pa.binary())], ["piece", "part", "change"])

    def mean(table: pa.Table) -> pa.Table:
        changes = np.stack([np.frombuffer(c, np.float32) for c in table.sort_by("part").column("change").to_pylist()])
        moved = changes.sum(axis=0) / np.maximum((changes != 0).sum(axis=0), 1, dtype=np.float32)
        return pa.table([table.column("piece")[:1], pa.array([moved.tobytes()], pa.binary())], ["piece", "change"])

    found = (examples.groupBy("part").applyInArrow(run, "piece int, part long, change binary")
             .groupBy("piece").applyInArrow(mean, "piece int, change binary").collect())
    shared.destroy()
    if not found:
        return state
    return state + np.frombuffer(b"".join(bytes(r.change) for r in sorted(found, key=lambda r: r.piece)), np.float32).reshape(state.shape)


def _calibrated(examples: DataFrame, model: Model) -> np.ndarray:
    """Thresholds for the model from all ``examples``, counted by language and score in steps of 1/256."""
    shared = examples.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in text_slices(batch.column("text"), SLICE_BYTES):
                features, whole, bounds = word_features(part.data, part.offsets)
                steps = np.round(logits(shared.value, features, bounds) * 256).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(languages(whole, bounds)), pa.array(steps), batch.column("label")[part.first:part.last]],
                                                 ["language", "step", "label"])

    counts = (examples.select("text", "label").mapInArrow(run, "language long, step long, label int").groupBy("language", "step")
              .agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")).toPandas())
    return calibrate(*(counts[c].to_numpy(np.int64) / n for c, n in (("step", 256), ("toxic", 1), ("clean", 1), ("language", 1))))


def _labelled_texts(texts: DataFrame, known: DataFrame, id_column: str, parts: int) -> DataFrame:
    """Each ``text`` with each ``label`` of its id, dealt by id into ``parts`` parts.

    Texts and labels are dealt together and meet inside their part, so that the texts move only once.
    """
    draw = F.xxhash64(F.lit(11), id_column)
    rows = (texts.where("text is not null").withColumn("label", F.lit(None).cast("int"))
            .unionByName(known.withColumn("text", F.lit(None).cast("string"))).where(F.col(id_column).isNotNull())
            .withColumn("part", F.pmod(F.shiftright(draw, 8), F.lit(parts)).cast("long")).repartition("part"))
    return (rows.withColumn("labels", F.collect_list("label").over(Window.partitionBy("part", id_column))).where("text is not null")
            .withColumn("label", F.explode("labels"))
            .select("text", "label", F.xxhash64("text", "label").alias("position"), (F.pmod(draw, F.lit(5)) == 4).alias("held"), "part"))


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic") -> tuple[Model, np.ndarray]:
    """Train and calibrate on all labelled documents.

    Labels other than 0 and 1, and texts that are NULL, are not used. A fifth of the documents, chosen by a hash of the
    id, calibrates the thresholds instead of training the network.
    """
    known = labels.where(F.col(label_column).isin(0, 1)).select(id_column, F.col(label_column).cast("int").alias("label"))
    size = documents.agg(F.avg(F.octet_length(text_column))).first()[0] or 0
    parts = max(1, ceil(known.count() * size / PART_BYTES))
    examples = (_labelled_texts(documents.select(id_column, F.col(text_column).alias("text")), known, id_column, parts)
                .persist(StorageLevel.DISK_ONLY))
    state, rounds = new_state(), ROUNDS if parts > 1 else 1
    try:
        for number in range(rounds):
            state = _train_round(examples.where("not held"), state, EPOCHS // rounds, seed=number + 1)
        model = model_of(state[0])
        return model, _calibrated(examples.where("held"), model)
    finally:
        examples.unpersist()


def _scores(model: Model, thresholds: np.ndarray, texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Calibrated scores of an Arrow column's texts, slice by slice, each with the index of its first text."""
    shift = np.log(THRESHOLD / (1 - THRESHOLD))
    for part in text_slices(texts, SLICE_BYTES):
        features, whole, bounds = word_features(part.data, part.offsets)
        evidence = logits(model, features, bounds) - thresholds[languages(whole, bounds)] + shift
        yield part.first, pa.array(1 / (1 + np.exp(-np.clip(evidence.astype(np.float64), -30, 30))))


def score_toxicity(documents: DataFrame, model: Model, thresholds: np.ndarray, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1; ``THRESHOLD`` and above counts as toxic.

    NULL and empty texts get the score of a text without evidence. Returns the id and ``score`` per row.
    """
    kind = documents.select(id_column).schema[0].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast((model, thresholds))

    def run(batches):
        for batch in batches:
            for first, scores in _scores(*shared.value, batch.column(text_column)):
                yield pa.RecordBatch.from_arrays([batch.column(id_column).slice(first, len(scores)), scores], [id_column, "score"])

    return documents.select(id_column, text_column).mapInArrow(run, f"{id_column} {kind}, score double")


def drop_toxic(documents: DataFrame, model: Model, thresholds: np.ndarray, text_column: str = "text") -> DataFrame:
    """The rows whose text is not toxic, with their columns unchanged."""
    shared = documents.sparkSession.sparkContext.broadcast((model, thresholds))

    def run(batches):
        for batch in batches:
            for first, scores in _scores(*shared.value, batch.column(text_column)):
                yield batch.slice(first, len(scores)).filter(pc.less(scores, THRESHOLD))

    return documents.mapInArrow(run, documents.schema)


def _held_out(key: Column) -> Column:
    return fold_of(key, 4) == 2


def fit_on_labels(documents: DataFrame, labels: DataFrame) -> tuple[Model, np.ndarray]:
    """Train on the labelled documents outside the held-out fold."""
    return fit_toxicity(*(table.where(~_held_out(F.col("doc_id"))) for table in (documents, labels)))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents outside the held-out fold."""
    documents = read_documents(spark, root)
    model, thresholds = fit_on_labels(documents, read_documents(spark, root, "labels"))
    return (score_toxicity(documents, model, thresholds)
            .select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
