"""Mix documents of several sources to target weights.

Documents may belong to several sources. They are aggregated by membership pattern (the set of their
sources), and a minimum-cost flow routes each pattern's words to the sources' quotas: a pattern's first
copy is free, and each further copy costs more than the one before, so documents are repeated only where a
quota cannot be met otherwise, and evenly. The flow network has one node per pattern and per source; only
these totals reach the Spark driver. Which documents of a pattern are taken once more than the others is
decided by a seeded hash order, up to the word count that the flow assigned.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.documents import read_documents, with_word_counts
from branchwise.sources.workspace import ensure_checkpoint_dir

# Parts of a pattern's hash order that are summed as a whole; only the part where the quota ends is sorted.
ORDER_PARTS = 4096


def capped_targets(sizes: dict, weights: dict, most: float = 3.0) -> dict:
    """Share the total of ``sizes`` by weight, none above ``most`` times its own size.

    What a capped source leaves over is shared among the others by weight again.
    """
    targets, open_sources, rest = {}, [s for s in sizes if weights[s] > 0], float(sum(sizes.values()))
    while open_sources:
        scale = rest / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if weights[s] * scale > most * sizes[s]]
        if not full:
            targets |= {s: weights[s] * scale for s in open_sources}
            break
        targets |= {s: most * sizes[s] for s in full}
        rest -= sum(most * sizes[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return {s: targets.get(s, 0.0) for s in sizes}


def route_quotas(patterns: dict[tuple, int], quotas: dict, copies: int = 3) -> dict[tuple, int]:
    """Words to take from each membership pattern: a minimum-cost flow from patterns to source quotas.

    Every pattern offers its words ``copies`` times, the k-th time at cost k. Quotas beyond what their
    patterns offer stay unmet. Paths of the lowest cost are filled first (successive shortest paths), and
    may take words back from a source that another pattern can serve.
    """
    room = {p: [words] * copies for p, words in patterns.items()}
    missing = {s: int(round(q)) for s, q in quotas.items()}
    sent: dict[tuple, int] = defaultdict(int)  # words by (pattern, source)
    offering = defaultdict(list)
    for pattern in patterns:
        for source in pattern:
            offering[source].append(pattern)
    for level in range(copies):
        for wanted in missing:
            while missing[wanted] > 0:
                # Search back from the wanting source over patterns, and over sources they could stop serving.
                came_from: dict = {wanted: None}
                queue, found = [wanted], None
                for source in queue:
                    for pattern in offering[source]:
                        if ("pattern", pattern) in came_from:
                            continue
                        came_from["pattern", pattern] = source
                        if room[pattern][level] > 0:
                            found = pattern
                            break
                        for other in pattern:
                            if other not in came_from and sent[pattern, other] > 0:
                                came_from[other] = pattern
                                queue.append(other)
                    if found is not None:
                        break
                if found is None:
                    break
                path, pattern = [], found
                while pattern is not None:
                    source = came_from["pattern", pattern]
                    path.append((pattern, source))
                    pattern = came_from[source]
                amount = min([missing[wanted], room[found][level],
                              *(sent[path[k + 1][0], path[k][1]] for k in range(len(path) - 1))])
                for k, (pattern, source) in enumerate(path):
                    sent[pattern, source] += amount
                    if k + 1 < len(path):
                        sent[path[k + 1][0], source] -= amount
                room[found][level] -= amount
                missing[wanted] -= amount
    return {p: copies * words - sum(room[p]) for p, words in patterns.items()}


def _placed(documents: DataFrame, sources: Column, id_column: str, seed: int) -> DataFrame:
    """Add each row's membership pattern, its seeded draw, and the part of the order that the draw falls in."""
    pattern = F.to_json(F.struct(F.array_sort(F.array_distinct(sources)).alias("sources")), {"ignoreNullFields": "false"})
    return (documents.withColumn("_pattern", pattern).withColumn("_draw", F.xxhash64(F.lit(seed), id_column))
            .withColumn("_part", F.pmod("_draw", F.lit(ORDER_PARTS))))


def plan_mix(sized: DataFrame, quotas: dict, sources: Column, id_column: str = "doc_id", size_column: str = "size",
             copies: int = 3, seed: int = 0) -> DataFrame:
    """Decide how often the documents of each membership pattern enter a mix with ``quotas[source]`` words.

    ``sized`` has an id and a size in words; ``sources`` is the array of sources that hold a row (a NULL
    source is a source). Every document of a pattern is taken ``_whole`` times, and those up to a place in a
    seeded hash order once more. The quota is met up to half a document, or up to what ``copies`` copies give.
    Returns one row per pattern, for ``with_copies``.
    """
    ensure_checkpoint_dir(sized.sparkSession)
    rows = _placed(sized, sources, id_column, seed).select("_pattern", "_part", "_draw", F.col(size_column).alias("_size"))
    parts = rows.groupBy("_pattern", "_part").agg(F.sum("_size").alias("_words")).checkpoint()
    totals = (parts.groupBy("_pattern").agg(F.sum("_words").alias("words"))
              .withColumn("sources", F.from_json("_pattern", "sources array<string>")["sources"]).collect())
    names = {r["_pattern"]: tuple(r["sources"] or ()) for r in totals}
    words = {names[r["_pattern"]]: int(r["words"] or 0) for r in totals}
    taken = route_quotas(words, quotas, copies)
    shares = sized.sparkSession.createDataFrame(
        [(pattern, *(divmod(taken[name], words[name]) if words[name] else (0, 0))) for pattern, name in names.items()],
        "_pattern string, _whole long, _rest long")
    # The part of the order in which the rest is used up, then the last draw in it that is still taken.
    edges = (parts.join(shares, "_pattern")
             .selectExpr("_pattern", "_part", "_rest", "sum(_words) over (partition by _pattern order by _part) as _up_to", "_words")
             .where("_up_to > _rest and _up_to - _words <= _rest").selectExpr("_pattern", "_part", "_rest - _up_to + _words as _missing"))
    last = (rows.join(edges, ["_pattern", "_part"])
            .selectExpr("_pattern", "_part", "_draw", "sum(_size) over (partition by _pattern, _part order by _draw) - _size / 2 <= _missing as _fits")
            .groupBy("_pattern", "_part").agg(F.max(F.when(F.col("_fits"), F.col("_draw"))).alias("_last")))
    return shares.join(last.withColumnRenamed("_part", "_edge"), "_pattern", "left").drop("_rest").checkpoint()


def with_copies(documents: DataFrame, plan: DataFrame, sources: Column, id_column: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``_copies``, the number of times that the mix takes each row. Rows of equal id and sources agree."""
    more = F.coalesce((F.col("_part") < F.col("_edge")) | ((F.col("_part") == F.col("_edge")) & (F.col("_draw") <= F.col("_last"))), F.lit(False))
    return (_placed(documents, sources, id_column, seed).join(plan, "_pattern")
            .withColumn("_copies", (F.col("_whole") + more.cast("int")).cast("int")).select(*documents.columns, "_copies"))


def weighted_quotas(sizes: dict, weights: tuple[float, ...] = (5, 2, 1)) -> dict:
    """Quotas of all sources: weights repeat along the sources in code-point order, NULL last."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    return capped_targets(sizes, {s: weights[k % len(weights)] for k, s in enumerate(order)})


def source_quotas(sized: DataFrame) -> tuple[dict, dict]:
    """Words of every source in a table with ``source`` and ``size``, and its quota."""
    sizes = {r["source"]: int(r["words"]) for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    return sizes, weighted_quotas(sizes)


def keep_mix(documents: DataFrame) -> DataFrame:
    """The documents of a mix by source, each as often as the mix takes it, with their columns unchanged."""
    sized = with_word_counts(documents, ["doc_id", "source"])
    own = F.array("source")
    mixed = with_copies(documents, plan_mix(sized, source_quotas(sized)[1], own), own)
    return (mixed.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*documents.columns))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 (repeating) takes from every document."""
    ensure_checkpoint_dir(spark)
    sized = with_word_counts(read_documents(spark, root), ["doc_id", "source"]).checkpoint()
    sizes, quotas = source_quotas(sized)
    targets = spark.createDataFrame([(s, sizes[s], quotas[s]) for s in sizes], "source string, source_size long, target double")
    own = F.array("source")
    mixed = with_copies(sized, plan_mix(sized, quotas, own), own)
    return (mixed.alias("m").join(targets.alias("t"), F.expr("m.source <=> t.source"))
            .select("doc_id", "size", "source_size", "target", (F.col("_copies") * F.col("size")).alias("taken")))
