"""Upkeep of the incident store: purge orphans, retire resent workbooks, correct branches, upgrade older tables.

Each job imports the folder's tables into a store, changes that store and returns what it did. The ``*_in`` functions
do the same to a store that exists already.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.text import collapse_spaces, ustrip
from branchwise.plans.sql_common import WS_CLASS, strip
from branchwise.plans.store import DUPLICATE_STORED_BATCHES_SQL, import_store, repeated_batches
from branchwise.sources.store import ISSUE_COLUMNS, IncidentStore, join_batches
from branchwise.sources.tables import Tables
from branchwise.sources.workspace import ensure_checkpoint_dir

CORRECTIONS = {"food truck 3": "EV01", "Pop-Up  Stall": "DEPOT-07", "BR99 Westgate": "BR05", "فرعBR12": "BR12",
               "New Branch": "XX77"}


def purge_orphan_rows(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Remove the fact rows of batches without a manifest row; returns their number and dates per batch id."""
    return import_store(spark, root, store_root).purge_orphans()


# ---------------------------------------------------------------- resent workbooks


def _same_content(issues: DataFrame, groups: DataFrame) -> DataFrame:
    """For each batch (``id``, ``first_id`` of its group), the smallest batch of its group with the same rows.

    Batches are matched by row count and two sums of row hashes, then compared with their match row by row. If two
    different batches ever had equal sums, the later one would be kept, never removed.
    """
    content = [c for c in ISSUE_COLUMNS if c not in ("id", "upload_id")]
    # Hashes skip NULLs, so where they stand is hashed too.
    values = [*content, *[F.isnull(c) for c in content]]
    sums = ["sum_1", "sum_2"]
    digests = (join_batches(issues, groups.select(F.col("id").alias("upload_id")))
               .groupBy(F.col("upload_id").alias("id")).agg(
                   F.count(F.lit(1)).alias("n_rows"),
                   *[F.sum(F.xxhash64(F.lit(s), *values).cast("decimal(20,0)")).alias(s) for s in sums]))
    batches = groups.join(digests, "id", "left").fillna(0, ["n_rows", *sums]).checkpoint()
    alike = ["first_id", "n_rows", *sums]
    matched = batches.join(batches.groupBy(*alike).agg(F.min("id").alias("kept_id")), alike)

    pairs = matched.where("id <> kept_id").select("id", "kept_id")
    own = join_batches(issues, pairs.select(F.col("id").alias("batch"), F.col("id").alias("upload_id")), "inner")
    kept = join_batches(issues, pairs.select(F.col("id").alias("batch"), F.col("kept_id").alias("upload_id")), "inner")
    differing = (own.select("batch", *content, F.lit(1).alias("sign"))
                 .unionByName(kept.select("batch", *content, F.lit(-1).alias("sign")))
                 .groupBy("batch", *content).agg(F.sum("sign").alias("excess")).where("excess <> 0")
                 .select(F.col("batch").alias("id"), F.lit(True).alias("differs")).distinct())
    kept_id = F.when(F.col("differs"), F.col("id")).otherwise(F.col("kept_id"))
    return matched.join(differing, "id", "left").select("id", kept_id.alias("kept_id"), "n_rows")


def retire_resent_batches_in(store: IncidentStore) -> DataFrame:
    """Remove batches that repeat an earlier batch of the same workbook row for row.

    Returns each batch that shares its workbook's details with another: the batch that stays for it, whether it was
    retired, and its number of rows.
    """
    ensure_checkpoint_dir(store.spark)
    groups = repeated_batches(store.uploads()).select("id", "first_id")
    found = (_same_content(store.issues(), groups)
             .select("id", "kept_id", (F.col("id") != F.col("kept_id")).alias("retired"), "n_rows").checkpoint())
    store.remove_batches(found.where("retired").select(F.col("id").alias("upload_id"), F.localtimestamp().alias("requested_at")))
    return found


def retire_resent_batches(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Remove batches that were sent twice, so that no incident counts twice."""
    return retire_resent_batches_in(import_store(spark, root, store_root))


# ---------------------------------------------------------------- branch corrections


def _spelling_key(text: Column) -> Column:
    return collapse_spaces(F.upper(ustrip(text)))


def correct_branch_mappings_in(store: IncidentStore, corrections: Mapping[str, str], branches: DataFrame) -> DataFrame:
    """Give stored rows with a corrected branch spelling the branch of that correction's code.

    Case and spacing of a spelling don't matter; of two corrections of one spelling the first counts. Rows that carry
    a listed branch name stay. Only batches with a corrected row are written again. Corrections whose code is not on
    the branch list are written to ``unknown_codes`` beside the facts. Returns the changed rows.
    """
    ensure_checkpoint_dir(store.spark)
    asked = store.spark.createDataFrame([(i, *c) for i, c in enumerate(corrections.items())],
                                        "position int, spelling string, new_code string")
    listed = branches.select(F.col("code").alias("new_code"), F.col("name").alias("new_branch"))
    asked.join(listed, "new_code", "left_anti").select("spelling", F.col("new_code").alias("code")).write.parquet(
        f"{store.root}/unknown_codes/run={uuid.uuid4().hex}")
    fixes = (asked.join(listed, "new_code").groupBy(_spelling_key(F.col("spelling")).alias("key"))
             .agg(F.min_by(F.struct("new_code", "new_branch"), "position").alias("fix")))
    names = branches.select(F.col("name").alias("branch")).distinct().withColumn("is_listed", F.lit(True))

    def with_fix(facts: DataFrame) -> DataFrame:
        # At most one row per correction, and corrections are a list that the caller holds.
        return (facts.join(names, "branch", "left")
                .withColumn("key", F.when(F.col("is_listed").isNull(), _spelling_key(F.col("branch"))))
                .join(F.broadcast(fixes), "key", "left"))

    changed = (with_fix(store.raw_facts()).where("fix is not null")
               .select("upload_id", "id", F.col("branch").alias("old_branch"), F.col("fix.new_code").alias("code"),
                       F.col("fix.new_branch").alias("branch")).checkpoint())
    touched = join_batches(store.raw_facts(), changed.select("upload_id").distinct())
    if not changed.isEmpty():
        store.rewrite_facts(with_fix(touched).withColumn("code", F.coalesce("fix.new_code", "code"))
                            .withColumn("branch", F.coalesce("fix.new_branch", "branch")))
    return changed.drop("upload_id")


def correct_branch_mappings(spark: SparkSession, root: str, corrections: Mapping[str, str] = CORRECTIONS,
                            store_root: str | None = None) -> DataFrame:
    """Apply curated branch corrections to stored rows whose branch was never mapped."""
    return correct_branch_mappings_in(import_store(spark, root, store_root), corrections, Tables(spark, root).branch_list)


# ---------------------------------------------------------------- older tables


def upgrade_older_store(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Store tables whose older files lack columns in today's layout; missing values are NULL.

    Returns the analysis view of the new store with each batch's submission date. The older tables stay as they are.
    """
    store = import_store(spark, root, store_root)
    dates = store.uploads().select(F.col("id").alias("upload_id"), "submission_date")
    return store.view().join(dates, "upload_id").select(*ISSUE_COLUMNS, "upload_category", "submission_date")


# ---------------------------------------------------------------- reference SQL (DuckDB)

PURGE_ORPHAN_ROWS_SQL = """
SELECT upload_id, count(*) AS n_removed, min(date) AS min_date, max(date) AS max_date
FROM issues i WHERE NOT EXISTS (SELECT 1 FROM uploads u WHERE u.id = i.upload_id) GROUP BY upload_id"""

RETIRE_RESENT_BATCHES_SQL = f"""
WITH r AS (SELECT upload_id, {{'a': code, 'b': issues, 'c': branch, 'd': area_manager, 'e': date, 'f': report_type,
                              'g': shift}}::VARCHAR AS content FROM issues),
c AS (SELECT upload_id, count(*) AS n_rows, list(content ORDER BY content) AS contents FROM r GROUP BY upload_id),
g AS (SELECT d.id, coalesce(n_rows, 0) AS n_rows, min(d.id) OVER (PARTITION BY first_id, contents) AS kept_id
      FROM ({DUPLICATE_STORED_BATCHES_SQL}) d LEFT JOIN c ON c.upload_id = d.id)
SELECT id, kept_id, id <> kept_id AS retired, n_rows FROM g"""


def _spelling_sql(x: str) -> str:
    return f"regexp_replace(upper({strip(x)}), '{WS_CLASS}+', ' ', 'g')"


CORRECT_BRANCH_MAPPINGS_SQL = f"""
WITH c(spelling, code) AS (VALUES {', '.join(f"('{s}', '{c}')" for s, c in CORRECTIONS.items())})
SELECT i.id, i.branch AS old_branch, c.code, b.name AS branch
FROM issues i JOIN c ON {_spelling_sql('i.branch')} = {_spelling_sql('c.spelling')} JOIN branch_list b ON b.code = c.code
WHERE i.branch NOT IN (SELECT name FROM branch_list)"""
