"""Personal data in documents: fixed formats, and identifiers that appear in the same contexts.

E-mail addresses, IP addresses, payment cards and phone numbers have formats that a regular expression and
a check can settle. They are also the seeds of a bootstrapped search for identifiers of other formats:

1. Every word with a digit or an at sign is an instance. It occurs in lexical patterns: the words on both sides
   of it, and a word on one side together with its own shape.
2. A pattern is as trustworthy as the instances seen in it, and an instance as trustworthy as its best
   patterns. Starting from the seeds, the scores pass back and forth over the pattern-instance graph.
3. Instances of patterns that end up trustworthy are reported too.

All of it is DataFrame functions. Each expression takes time in proportion to the text: possessive
repetition does not back up, and a match starts where its run of characters starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise.llm.documents import read_documents
from branchwise.sources.workspace import ensure_checkpoint_dir

# Formats in order of precedence; \G lets a match start where the one before it ended.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORD_WITH_DIGIT = r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D0-9@]*+[0-9@])[^\x20\x09-\x0D]++"
CONTEXT = "context"

ROUNDS = 3
#: A trustworthy pattern has this score and this many different instances.
LEAST_SCORE, LEAST_INSTANCES = 0.5, 3

# Characters of the text around an instance in which its neighbouring words are looked for.
REACH = 40


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit of those before it."""
    def value(position: Column) -> Column:
        digit = F.substring(F.reverse(digits), position, F.lit(1)).cast("int")
        return F.when(position % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda sum_, position: sum_ + value(position))
    return total % 10 == 0


def _valid(kind: Column, match: Column) -> Column:
    """Checks that a format's expression cannot make."""
    parts = F.transform(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", ""))
    digits = F.length(_digits(match))
    return (F.when(kind == "ip", F.forall(parts, lambda part: (F.length(part) <= 3) & (part.try_cast("int") <= 255)))
            .when(kind == "card", F.when(digits.between(12, 19), passes_luhn(_digits(match))).otherwise(False))
            .when(kind == "phone", digits.between(9, 15)).otherwise(True))


def _matches(documents: DataFrame) -> DataFrame:
    """All matches of all expressions, with start, end and the text around them, keyed by input ``row``.

    ``split`` gives the text between matches, so a match starts after all text and matches before it. Every row of the
    input also has one row of kind ``context`` without a match.
    """
    text = F.col("text")
    has_digit = text.rlike("[0-9]")
    needs = {"email": F.contains(text, F.lit("@")), "ip": has_digit, "card": has_digit,
             "phone": has_digit & F.contains(text, F.lit("+")), CONTEXT: has_digit | F.contains(text, F.lit("@"))}

    def found(kind: str, pattern: str) -> Column:
        pieces = F.when(needs[kind], F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                                                  F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")))
        return F.struct(F.lit(kind).alias("kind"), F.transform(pieces, lambda p: F.struct(
            F.length(p["gap"]).alias("gap"), F.right(p["gap"], F.lit(REACH)).alias("before"),
            F.left(p["gap"], F.lit(REACH)).alias("gap_start"), p["match"].alias("match"))).alias("pieces"))

    return (documents.select(F.monotonically_increasing_id().alias("row"), "id", "text")
            .select("row", "id", F.explode(F.array(*(found(k, p) for k, p in [*FORMATS.items(), (CONTEXT, WORD_WITH_DIGIT)]))).alias("f"))
            .where((F.size("f.pieces") > 1) | (F.col("f.kind") == CONTEXT))
            .select("row", "id", "f.kind", F.posexplode_outer("f.pieces").alias("at", "p"))
            .selectExpr("row", "id", "kind", "p.match as match", "p.before as before",
                        "lead(p.gap_start) over (partition by row, kind order by at) as after",
                        "sum(p.gap + coalesce(length(p.match), 0)) over (partition by row, kind order by at) as end")
            .where((F.col("kind") == CONTEXT) | F.col("match").isNotNull()).withColumn("start", F.expr("end - length(match)")))


def _with_overlaps(matches: DataFrame) -> DataFrame:
    """Mark the matches that share characters with personal data of a fixed format.

    One pass in order of start finds how far the formats before a match reach, another where the next one begins.
    """
    formats = F.when(F.col("kind") != CONTEXT, F.struct("start", "end"))
    reach = F.max(formats["end"]).over(Window.partitionBy("row").orderBy("start"))
    following = F.min(formats["start"]).over(Window.partitionBy("row").orderBy(F.desc("start")))
    return matches.withColumn("seed", F.coalesce((reach > F.col("start")) | (following < F.col("end")), F.lit(False)))


def _patterns(instances: DataFrame) -> DataFrame:
    """Lexical patterns of every instance: ``(instance, pattern)``, each once.

    The words on both sides make a pattern by themselves, so identifiers of any form can stand between them. A word on one
    side says less and only counts together with the form of the instance.
    """
    shape = F.regexp_replace(F.regexp_replace("match", "[0-9]+", "9"), r"\p{L}+", "a")
    before = F.lower(F.regexp_extract("before", r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*$", 1))
    after = F.lower(F.regexp_extract(F.coalesce("after", F.lit("")), r"^[\x20\x09-\x0D]*([^\x20\x09-\x0D]+)", 1))
    patterns = F.array(F.when((before != "") & (after != ""), F.concat_ws(" ", before, F.lit("_"), after)),
                       F.when(before != "", F.concat_ws(" ", before, shape, F.lit("_"))),
                       F.when(after != "", F.concat_ws(" ", F.lit("_"), shape, after)))
    return instances.select("row", "id", "start", "end", F.lower("match").alias("instance"), "seed",
                            F.explode(F.array_compact(patterns)).alias("pattern"))


def trusted_patterns(occurrences: DataFrame) -> DataFrame:
    """Patterns that mostly hold personal data, scored over the pattern-instance graph.

    ``occurrences`` has ``instance``, ``pattern`` and whether the instance is a ``seed``. A pattern's score is
    the mean score of its instances, counted with one more of score 0; an instance that is no seed takes the
    score of its best pattern.
    """
    edges = occurrences.groupBy("instance", "pattern").agg(F.max(F.col("seed").cast("double")).alias("seed")).checkpoint()
    known = edges.groupBy("instance").agg(F.max("seed").alias("score"))
    for _ in range(ROUNDS):
        patterns = (edges.join(known, "instance").groupBy("pattern")
                    .agg((F.sum("score") / (F.count("*") + 1)).alias("trust"), F.count("*").alias("instances")).checkpoint())
        known = (edges.join(patterns.where(F.col("instances") >= LEAST_INSTANCES), "pattern", "left").groupBy("instance")
                 .agg(F.greatest(F.max("seed"), F.coalesce(F.max("trust"), F.lit(0.0))).alias("score")))
    return patterns.where((F.col("trust") >= LEAST_SCORE) & (F.col("instances") >= LEAST_INSTANCES)).select("pattern")


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and the ``spans`` of personal data of every document, in order of start and then of kind.

    A span has its ``kind``, ``start`` and ``end`` (code points, end exclusive). Matches of one format do not overlap; different
    formats may. ``context`` spans were found by their context only and overlap no other. NULL and empty texts have
    no spans. Every row has its own result, also where ids repeat or are NULL.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    matches = _matches(documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))).checkpoint()
    given = matches.where(F.when(F.col("kind") == CONTEXT, F.lit(True)).otherwise(_valid(F.col("kind"), F.col("match"))))
    words = _with_overlaps(given.where("match is not null")).where(F.col("kind") == CONTEXT)
    occurrences = _patterns(words).checkpoint()
    discovered = (occurrences.where(~F.col("seed")).join(trusted_patterns(occurrences), "pattern", "left_semi")
                  .select("row", "id", F.lit(CONTEXT).alias("kind"), "start", "end").distinct())
    # Rows of kind context without a match keep documents without personal data in the result.
    spans = (given.where((F.col("kind") != CONTEXT) | F.col("match").isNull()).select("row", "id", "kind", F.when(F.col("match").isNotNull(), F.col("start")).alias("start"), "end")
             .unionByName(discovered))
    order = F.array_position(F.array(*map(F.lit, [*FORMATS, CONTEXT])), F.col("kind"))
    listed = F.sort_array(F.collect_list(F.when(F.col("start").isNotNull(), F.struct("start", order.alias("order"), "end", "kind"))))
    return (spans.groupBy("row", "id").agg(listed.alias("spans"))
            .select(F.col("id").alias(id_column), F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans")))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by format, all spans, and a digest of the format spans.

    Spans are written ``kind:start:end`` in order of start, then kind, joined by commas.
    """
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number_of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(read_documents(spark, root)).select(
        "doc_id", *map(number_of, FORMATS),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != CONTEXT)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
