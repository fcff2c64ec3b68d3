"""Find texts that are a typing slip away from a more frequent text.

Cut a text into one piece more than it may have slips: at least one piece then occurs unchanged in the other text,
moved by no more places than there are slips. So pieces are joined instead of texts. A text of any length has
few pieces, and only texts that share one are compared. Short pieces are shared by many texts, so short texts travel
with their pieces and are compared where they meet: only pairs that are close are kept. Long texts travel as hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_SLIPS, CHARACTERS_PER_SLIP = 2, 5

#: Texts of at most so many characters are compared as soon as they share a piece.
SHORT = 60


def _slips(length: Column) -> Column:
    """How many slips a text of some length may have."""
    return F.least(F.lit(MOST_SLIPS), F.floor(length / CHARACTERS_PER_SLIP)).cast("int")


def _piece(text: Column, length: Column, number: Column, moved: Column) -> Column:
    """Hash of a piece of a misspelt text of some length, read from ``text`` some places further on."""
    start, end = (F.floor(length * at / (_slips(length) + 1)).cast("int") for at in (number, number + 1))
    inside = (start + moved >= 0) & (end + moved <= F.length(text))
    return F.when(inside, F.xxhash64(length, number, F.substring(text, start + moved + 1, end - start)))


def candidate_pairs(texts: DataFrame) -> DataFrame:
    """Keys of texts and of more frequent ones that may be their correct spelling; of short texts, only those that are."""
    slips = F.sequence(F.lit(0), _slips(F.col("length")))
    misspelt = texts.where(F.col("length") >= CHARACTERS_PER_SLIP).select(
        F.col("key").alias("misspelt"), F.col("frequency").alias("rarer"),
        F.explode(F.transform(slips, lambda number: _piece(F.col("issue"), F.col("length"), number, F.lit(0)))).alias("piece"))

    def pieces_at(length: Column) -> Column:
        allowed = _slips(length)
        found = F.flatten(F.transform(F.sequence(F.lit(0), allowed), lambda number: F.transform(
            F.sequence(-allowed, allowed), lambda moved: _piece(F.col("issue"), length, number, moved))))
        return F.when((allowed > 0) & (F.abs(length - F.col("length")) <= allowed), found).otherwise(F.array().cast("array<bigint>"))

    lengths = F.sequence(F.greatest(F.col("length") - MOST_SLIPS, F.lit(1)), F.col("length") + MOST_SLIPS)
    # No text is rarer than one that occurs once.
    correct = texts.where("frequency > 1").select(
        F.col("key").alias("correct"), F.col("frequency").alias("more_frequent"),
        F.explode(F.array_compact(F.array_distinct(F.flatten(F.transform(lengths, pieces_at))))).alias("piece"))
    # Only keys of short texts begin with this sign, which adds nothing to their distance.
    both_short = F.col("misspelt").startswith("=") & F.col("correct").startswith("=")
    close = F.levenshtein("misspelt", "correct", MOST_SLIPS).between(1, _slips(F.length("misspelt") - 1))
    return (misspelt.join(correct, "piece").where(F.col("rarer") < F.col("more_frequent")).where(F.when(both_short, close).otherwise(True))
            .select("misspelt", "correct").distinct())


def misspelt_texts(counts: DataFrame) -> DataFrame:
    """For each text with a likely correct spelling: that spelling, both frequencies, and their distance.

    ``counts`` has each ``issue`` once with its ``frequency``. The distance is the number of characters to insert, delete or
    replace, at most two and one for every five characters of the text. A likely spelling is strictly more
    frequent; the nearest one is suggested, then the most frequent, then the smallest.
    """
    texts = counts.select("issue", "frequency", F.length("issue").alias("length"),
                          F.when(F.length("issue") <= SHORT, F.concat(F.lit("="), "issue")).otherwise(F.md5(F.col("issue").cast("binary"))).alias("key"))
    pairs = candidate_pairs(texts)
    suggestions = texts.select(F.col("key").alias("correct"), F.col("issue").alias("suggestion"), F.col("frequency").alias("suggestion_frequency"))
    compared = (pairs.join(suggestions, "correct").join(texts.withColumnRenamed("key", "misspelt"), "misspelt")
                .withColumn("distance", F.levenshtein("issue", "suggestion", MOST_SLIPS))
                .where((F.col("distance") > 0) & (F.col("distance") <= _slips(F.col("length")))))
    best = F.min(F.struct("distance", (-F.col("suggestion_frequency")).alias("order"), "suggestion")).alias("best")
    return (compared.groupBy("misspelt").agg(F.first("issue").alias("issue"), F.first("frequency").alias("frequency"), best)
            .select("issue", "frequency", "best.suggestion", (-F.col("best.order")).alias("suggestion_frequency"), "best.distance"))
