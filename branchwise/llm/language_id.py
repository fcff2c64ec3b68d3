"""Language of web pages by Bayesian fusion of their text, markup, address suffix and host.

Each piece of evidence moves the odds of every language:

- the text, by the frequency of its three-byte sequences in documents of known language;
- the language that the page's markup declares, by how often pages of each language declare it;
- the host, by the languages of its other pages. A host with few pages leans on all pages under its
  address suffix, and a rare suffix on all pages.

The frequencies of declarations, suffixes and hosts come from the pages themselves, by grouped sums of
what their texts alone suggest, so no page needs a label.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.arrays import LOWER, text_slices
from branchwise.llm.documents import read_documents
from branchwise.sources.workspace import ensure_checkpoint_dir

#: Different texts that the text model learns from: in all, and at least for each language that has so many.
SAMPLE_ROWS, LEAST_ROWS = 3000, 100

#: Characters read of each of these texts.
SAMPLE_CHARACTERS = 10_000

BUCKETS = 1 << 14

#: Neighbouring sequences depend on each other: a text counts as at most this many independent ones.
MOST_EVIDENCE = 40

#: Weight, in pages, of a suffix's languages for its hosts, and of all languages for a suffix.
SMOOTHING = 5.0

# As in a browser, a script, style or comment that is never closed takes the rest of the page. So no search for an end is repeated.
MARKUP = r"(?is)<script\b.*?(?:</script>|\z)|<style\b.*?(?:</style>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"


def _buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the three-byte sequence that starts at each byte, A-Z in lower case."""
    codes = LOWER[np.concatenate((data, [32, 32]))].astype(np.int64)
    return (codes[:-2] * 7919 + codes[1:-1] * 131 + codes[2:]) % BUCKETS


def fit_text_model(documents: DataFrame, text_column: str = "text", language_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages in order and the log frequency of every sequence in each.

    Every language of the documents is learnt, however rare, from an equal share of ``SAMPLE_ROWS`` different texts
    or all it has. Rows without a text or a language are not used.
    """
    usable = (documents.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
              .select(F.xxhash64(F.lit(8), text_column).alias("draw"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")))
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n")).collect()}
    languages = sorted(sizes) or ["und"]
    share = max(SAMPLE_ROWS // len(languages), LEAST_ROWS)
    # Somewhat more than the share is drawn, as sizes are estimates. Copies have one draw and leave their tasks as one text.
    rates = documents.sparkSession.createDataFrame([(k, min(1.0, 1.5 * share / max(n, 1))) for k, n in sizes.items()], "lang string, rate double")
    sample = (usable.join(F.broadcast(rates), "lang").where(F.pmod("draw", F.lit(1 << 30)) < F.col("rate") * (1 << 30))
              .groupBy("lang", "draw").agg(F.min(F.substring("text", 1, SAMPLE_CHARACTERS)).alias("text")).toPandas())
    sample = sample.sort_values(["lang", "draw"]).groupby("lang").head(share)
    counts = np.full((len(languages), BUCKETS), 0.5)
    for language, text in zip(sample["lang"], sample["text"]):
        counts[languages.index(language)] += np.bincount(_buckets(np.frombuffer(text.encode(), np.uint8)), minlength=BUCKETS)
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True))


def _shares(scores: list[Column]) -> list[Column]:
    """Probabilities in proportion to the exponentials of ``scores``."""
    if len(scores) == 1:
        return [F.lit(1.0)]
    powers = [F.exp(s - F.greatest(*scores)) for s in scores]
    return [p / reduce(add, powers) for p in powers]


def identify_languages(pages: DataFrame, languages: list[str], frequencies: np.ndarray, id_column: str = "page_id",
                       url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Most probable language of every page.

    Returns per row the id, ``language``, its ``probability``, the ``declared`` language and the ``host`` (NULL
    where there is none). A page without text is judged by the other evidence. Ties go to the first language.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(url_column, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce(html_column, F.lit("")), r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})\b""", 1))
    texts = pages.select(F.col(id_column).alias("id"), host.alias("host"), declared.alias("declared"),
                         F.regexp_replace(html_column, MARKUP, " ").alias("text"))
    names = [f"text_{k}" for k in range(len(languages))]

    def run(batches):
        for batch in batches:
            found = [np.zeros((0, len(languages)))]
            for part in text_slices(batch.column("text")):
                buckets, lengths = _buckets(part.data), np.diff(part.offsets)
                sums = np.stack([np.diff(np.concatenate(([0], np.cumsum(row[buckets])))[part.offsets]) for row in frequencies], axis=1)
                found.append(sums / np.maximum(lengths, 1)[:, None] * np.minimum(lengths, MOST_EVIDENCE)[:, None])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "host", "declared")), *map(pa.array, np.concatenate(found).T)],
                                             ["id", "host", "declared", *names])

    kind = pages.select(id_column).schema[0].dataType.simpleString()
    scored = texts.mapInArrow(run, f"id {kind}, host string, declared string, " + ", ".join(f"{n} double" for n in names))
    alone = _shares([F.col(n) for n in names])
    rows = (scored.withColumn("suffix", F.substring_index("host", ".", -1))
            .withColumns({f"p_{k}": p for k, p in enumerate(alone)}).checkpoint())

    def sums(key: str) -> DataFrame:
        return rows.groupBy(key).agg(*(F.sum(f"p_{k}").alias(f"{key}_{k}") for k in range(len(languages))))

    total = rows.agg(*(F.sum(f"p_{k}") for k in range(len(languages)))).first()
    total = [float(t or 0) for t in total]
    joined = rows.join(sums("declared"), "declared").join(sums("suffix"), "suffix").join(sums("host"), "host")

    def evidence(k: int) -> Column:
        # The page's own share is taken out of every sum, or it would count twice.
        own = F.col(f"p_{k}")
        everywhere = (total[k] + 1) / (sum(total) + len(languages))
        pages_of = {key: reduce(add, (F.col(f"{key}_{j}") for j in range(len(languages)))) - 1 for key in ("suffix", "host")}
        suffix = (F.greatest(F.col(f"suffix_{k}") - own, F.lit(0.0)) + SMOOTHING * everywhere) / (pages_of["suffix"] + SMOOTHING)
        prior = (F.greatest(F.col(f"host_{k}") - own, F.lit(0.0)) + SMOOTHING * suffix) / (pages_of["host"] + SMOOTHING)
        declares = (F.greatest(F.col(f"declared_{k}") - own, F.lit(0.0)) + 1) / (total[k] + len(languages))
        return F.col(f"text_{k}") + F.log(prior) + F.log(declares)

    fused = joined.withColumns({f"e_{k}": evidence(k) for k in range(len(languages))})
    probabilities = F.array(*_shares([F.col(f"e_{k}") for k in range(len(languages))]))
    return (fused.withColumn("all", probabilities).withColumn("probability", F.array_max("all"))
            .select(F.col("id").alias(id_column), F.element_at(F.array(*map(F.lit, languages)), F.array_position("all", F.col("probability")).cast("int")).alias("language"),
                    "probability", F.nullif("declared", F.lit("")).alias("declared"), F.nullif("host", F.lit("")).alias("host")))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page, with a text model learnt from the documents of known language."""
    return identify_languages(read_documents(spark, root, "pages"), *fit_text_model(read_documents(spark, root)))
