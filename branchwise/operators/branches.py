"""Branch resolution: map raw workbook codes and branch text to the standard branch list.

The branch list is a small fixed dimension, so every lookup is a broadcast hash join against it and
resolution runs as one narrow pass over the rows, with no shuffle of the facts.

Rules, first hit wins, with ``C`` and ``N`` the stripped, upper-cased code and branch cells and ``T``
the first 2-5 character run of ``A-Z0-9`` in ``N`` bounded by non-word characters of any script:

1. ``C`` is a lookup key: its name, code ``C``.
2. ``T`` is a lookup key: its name, code ``T``.
3. ``N`` equals an upper-cased canonical name: that name, its smallest code.
4. ``N`` is a lookup key: its name, code ``N``.

Otherwise the row is unmapped: branch is the raw text and code is ``C``, else ``T``, else empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchwise.functions.text import ustrip

# First code-like token: 2 to 5 of A-Z0-9, bounded by the text ends or a character that is not a
# letter, digit or underscore in any script.
TOKEN_PATTERN = r"(?:^|[^\p{L}\p{N}_])([A-Z0-9]{2,5})(?:$|[^\p{L}\p{N}_])"


def code_token(upper_text: Column) -> Column:
    """First code-like token of an upper-cased text, or empty text."""
    return F.coalesce(F.regexp_extract(upper_text, TOKEN_PATTERN, 1), F.lit(""))


def branch_lookup_keys(branches: DataFrame) -> DataFrame:
    """Every code (stripped, upper-cased) and every upper-cased name as a key to its canonical name.

    A code key wins over a name key with the same text; of two codes with one key the smaller raw
    code wins.
    """
    code_keys = branches.select(F.upper(ustrip(F.col("code"))).alias("key"), "name",
                                F.lit(True).alias("from_code"), F.col("code").alias("rank_code"))
    name_keys = branches.select(F.upper(F.col("name")).alias("key"), "name",
                                F.lit(False).alias("from_code"), F.col("code").alias("rank_code"))
    both = code_keys.unionByName(name_keys)
    w = Window.partitionBy("key").orderBy(F.col("from_code").desc(), F.col("rank_code").asc())
    return (both.withColumn("rk", F.row_number().over(w)).where(F.col("rk") == 1)
            .select("key", "name", "from_code"))


def canonical_names(branches: DataFrame) -> DataFrame:
    """Upper-cased canonical names with the name and the smallest code listed with it."""
    return branches.groupBy(F.upper(F.col("name")).alias("name_upper")).agg(
        F.min_by("name", "code").alias("name"), F.min("code").alias("first_code"))


def resolve_branches(rows: DataFrame, branches: DataFrame, raw_code: str = "raw_code",
                     raw_branch: str = "raw_branch") -> DataFrame:
    """Add ``code``, ``branch`` and ``match_tier`` (1-4, NULL when unmapped); never changes row count."""
    keys = branch_lookup_keys(branches).select("key", "name")
    names = canonical_names(branches)
    c = F.upper(ustrip(F.coalesce(F.col(raw_code), F.lit(""))))
    n = F.upper(ustrip(F.coalesce(F.col(raw_branch), F.lit(""))))
    prepared = rows.withColumn("_c", c).withColumn("_n", n).withColumn("_t", code_token(F.col("_n")))

    def lookup(df: DataFrame, table: DataFrame, key_col: str, on: str, out: str, extra: dict[str, str]) -> DataFrame:
        renamed = table.select(F.col(key_col).alias(f"_{out}_key"),
                               *[F.col(src).alias(dst) for src, dst in extra.items()])
        return df.join(renamed, F.col(on) == F.col(f"_{out}_key"), "left").drop(f"_{out}_key")

    j = lookup(prepared, keys, "key", "_c", "k1", {"name": "_name1"})
    j = lookup(j, keys, "key", "_t", "k2", {"name": "_name2"})
    j = lookup(j, names, "name_upper", "_n", "k3", {"name": "_name3", "first_code": "_code3"})
    j = lookup(j, keys, "key", "_n", "k4", {"name": "_name4"})
    hit1 = (F.col("_c") != "") & F.col("_name1").isNotNull()
    hit2 = (F.col("_t") != "") & F.col("_name2").isNotNull()
    hit3 = (F.col("_n") != "") & F.col("_name3").isNotNull()
    hit4 = (F.col("_n") != "") & F.col("_name4").isNotNull()
    tier = (F.when(hit1, 1).when(hit2, 2).when(hit3, 3).when(hit4, 4)).cast("int")
    branch = (F.when(hit1, F.col("_name1")).when(hit2, F.col("_name2")).when(hit3, F.col("_name3"))
              .when(hit4, F.col("_name4")).otherwise(F.col(raw_branch)))
    unmapped_code = F.when(F.col("_c") != "", F.col("_c")).otherwise(F.col("_t"))
    code = (F.when(hit1, F.col("_c")).when(hit2, F.col("_t")).when(hit3, F.col("_code3"))
            .when(hit4, F.col("_n")).otherwise(unmapped_code))
    out = j.withColumn("code", code).withColumn("branch", branch).withColumn("match_tier", tier)
    return out.drop("_c", "_n", "_t", "_name1", "_name2", "_name3", "_code3", "_name4")


def attempted_code(raw_code: str = "raw_code", raw_branch: str = "raw_branch") -> Column:
    """The code tried for an unmapped row: stripped upper code, else the first token, else ``N/A``."""
    c = F.upper(ustrip(F.coalesce(F.col(raw_code), F.lit(""))))
    t = code_token(F.upper(ustrip(F.coalesce(F.col(raw_branch), F.lit("")))))
    return F.when(c != "", c).when(t != "", t).otherwise(F.lit("N/A"))


def unmapped_branches(resolved: DataFrame) -> DataFrame:
    """Distinct raw spellings no rule could map, with the code tried and their row count."""
    unmapped = resolved.where(F.col("match_tier").isNull())
    return unmapped.groupBy(F.col("raw_branch"), attempted_code().alias("attempted_code")).agg(
        F.count(F.lit(1)).alias("n_rows"))
