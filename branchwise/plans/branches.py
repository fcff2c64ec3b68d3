"""Branch-curation jobs: alias groups of raw spellings, suggestions for unmapped spellings, scorecard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise.catalogue import CLOSURE_STATUSES, COMPLETED_STATUS
from branchwise.functions.numbers import pct, round_tenths
from branchwise.functions.text import collapse_spaces, ustrip
from branchwise.operators import compliance, scope
from branchwise.operators.graph import connected_components
from branchwise.plans.feeds import FeedBatch
from branchwise.plans.compliance import TASK_COMPLIANCE_SQL
from branchwise.plans import sql_common as sql
from branchwise.sources.tables import Tables
from branchwise.sources.workspace import ensure_checkpoint_dir


def _node_id(kind, text):
    return F.concat(kind, F.lit("\u0001"), text)


def alias_groups(rows: DataFrame) -> DataFrame:
    """Connected groups of normalized codes and branch texts tied together by rows.

    ``rows`` has ``raw_code`` and ``raw_branch``. A code node and a name node with the same text are
    different nodes; each row with both joins them. The group id is the smallest text in the group.
    """
    code = F.upper(ustrip(F.col("raw_code")))
    name = collapse_spaces(ustrip(F.upper(F.col("raw_branch"))))
    sides = rows.select(F.when(code != "", code).alias("c"), F.when(name != "", name).alias("n"))
    node_rows = sides.select(F.explode(F.array(
        F.struct(F.lit("code").alias("kind"), F.col("c").alias("text")),
        F.struct(F.lit("name").alias("kind"), F.col("n").alias("text")))).alias("x")).select("x.*")
    node_counts = node_rows.where(F.col("text").isNotNull()).groupBy("kind", "text").agg(F.count(F.lit(1)).alias("n_rows"))
    nodes = node_counts.select(_node_id(F.col("kind"), F.col("text")).alias("node"), F.col("text").alias("label"))
    edges = (sides.where(F.col("c").isNotNull() & F.col("n").isNotNull())
             .select(_node_id(F.lit("code"), F.col("c")).alias("src"), _node_id(F.lit("name"), F.col("n")).alias("dst"))
             .distinct())
    comps = connected_components(nodes, edges)
    return (node_counts.withColumn("node", _node_id(F.col("kind"), F.col("text")))
            .join(comps, "node").select("kind", "text", F.col("component").alias("group_id"), "n_rows"))


def branch_alias_groups(spark: SparkSession, root: str) -> DataFrame:
    """Alias groups of the raw codes and branch texts of the folder's incoming workbooks."""
    return alias_groups(FeedBatch.from_tables(spark, root).resolved_rows())


def _features(text_col: str):
    """Features of a spelling: character trigrams of the padded, upper-cased, space-collapsed text,
    plus each whole word (so a code such as ``BR12`` counts as one strong feature)."""
    norm = collapse_spaces(ustrip(F.upper(F.col(text_col))))
    padded = F.concat(F.lit("  "), norm, F.lit("  "))
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - F.lit(2), F.lit(1))),
                        lambda i: F.concat(F.lit("g:"), F.substring(padded, i, 3)))
    words = F.transform(F.filter(F.split(norm, " "), lambda w: w != ""), lambda w: F.concat(F.lit("w:"), w))
    return F.concat(grams, words)


def suggest_branches(resolved: DataFrame, unmapped: DataFrame, branch_list: DataFrame) -> DataFrame:
    """Suggest a standard branch for each unmapped spelling from spellings that did resolve.

    Each standard branch gets a feature profile (character trigrams and whole words) from its
    canonical name, its code and every raw spelling that resolved to it, weighted by rows. Features
    are weighted by inverse branch frequency, so text shared by many branches counts little. Each
    unmapped spelling is scored against every branch by cosine similarity: an equi-join on feature,
    then an aggregation per (spelling, branch). Every branch is a candidate; the best score wins,
    ties by branch name.

    ``resolved`` has ``(raw_branch, branch)`` of mapped rows, or each such pair with its number of rows ``n_rows``;
    ``unmapped`` has ``(raw_branch, n_rows)``.
    """
    if "n_rows" not in resolved.columns:
        resolved = resolved.withColumn("n_rows", F.lit(1).cast("long"))
    names = branch_list.select(F.col("name").alias("raw_branch"), F.col("name").alias("branch"))
    codes = branch_list.select(F.col("code").alias("raw_branch"), F.col("name").alias("branch"))
    # Rows are far more than spellings, so they are counted before spellings are cut into features.
    learned = (resolved.select("raw_branch", "branch", "n_rows").where(F.col("raw_branch").isNotNull())
               .unionByName(names.unionByName(codes).withColumn("n_rows", F.lit(1).cast("long")))
               .groupBy("raw_branch", "branch").agg(F.sum("n_rows").alias("n_rows")))
    tf = (learned.select("branch", "n_rows", F.explode(_features("raw_branch")).alias("g"))
          .groupBy("branch", "g").agg(F.sum("n_rows").cast("double").alias("tf")))
    # The standard branch list is a small fixed dimension; its size is one number.
    n_branches = branch_list.select(F.countDistinct("name")).first()[0]
    idf = (tf.groupBy("g").agg(F.count(F.lit(1)).alias("df"))
           .select("g", F.log(F.lit(1.0) + F.lit(float(n_branches)) / F.col("df")).alias("idf")))
    profile = tf.join(idf, "g").select("branch", "g", (F.col("tf") * F.col("idf")).alias("w"), "idf")
    profile_norm = profile.groupBy("branch").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("pn"))
    query = (unmapped.where(F.col("raw_branch").isNotNull())
             .select("raw_branch", "n_rows", F.explode(_features("raw_branch")).alias("g"))
             .groupBy("raw_branch", "n_rows", "g").agg(F.count(F.lit(1)).cast("double").alias("qtf"))
             .join(idf, "g").select("raw_branch", "n_rows", "g", (F.col("qtf") * F.col("idf")).alias("q")))
    query_norm = query.groupBy("raw_branch").agg(F.sqrt(F.sum(F.col("q") * F.col("q"))).alias("qn"))
    dots = (query.join(profile.select("branch", "g", "w"), "g")
            .groupBy("raw_branch", "n_rows", "branch").agg(F.sum(F.col("q") * F.col("w")).alias("dot")))
    scored = (dots.join(profile_norm, "branch").join(query_norm, "raw_branch")
              .withColumn("score", F.col("dot") / (F.col("pn") * F.col("qn"))))
    w = Window.partitionBy("raw_branch").orderBy(F.col("score").desc(), F.col("branch").asc())
    best = scored.withColumn("rk", F.row_number().over(w)).where(F.col("rk") == 1)
    # A spelling that shares no feature with any branch is returned without a suggestion.
    return (unmapped.where(F.col("raw_branch").isNotNull()).select("raw_branch", "n_rows")
            .join(best.select("raw_branch", F.col("branch").alias("suggested_branch"), "score"), "raw_branch", "left"))


def suggest_branch_for_unmapped(spark: SparkSession, root: str) -> DataFrame:
    """Suggestions for unmapped spellings of incoming workbooks and of stored rows.

    Learns from workbook rows that resolved by a rule. Unmapped spellings are those no rule could map
    in the workbooks, plus stored branch texts that are not standard names.
    """
    t = Tables(spark, root)
    ensure_checkpoint_dir(spark)
    is_mapped, n_rows = F.col("match_tier").isNotNull().alias("mapped"), F.count(F.lit(1)).alias("n_rows")
    incoming = FeedBatch.from_tables(spark, root).resolved_rows().groupBy("raw_branch", "branch", is_mapped).agg(n_rows)
    standard = t.branch_list.select(F.col("name").alias("branch")).distinct().withColumn("listed", F.lit(True))
    stored = (t.issues.groupBy("branch").agg(n_rows).join(standard, "branch", "left")
              .select(F.col("branch").alias("raw_branch"), "branch", F.col("listed").isNotNull().alias("mapped"), "n_rows"))
    # One row per spelling and branch, kept because both sides read it several times.
    spellings = incoming.unionByName(stored).checkpoint()
    unmapped = spellings.where(~F.col("mapped")).groupBy("raw_branch").agg(F.sum("n_rows").alias("n_rows"))
    return suggest_branches(spellings.where("mapped"), unmapped, t.branch_list)


def branch_scorecard(spark: SparkSession, root: str, start=dt.date(2024, 1, 1), end=dt.date(2024, 12, 31)) -> DataFrame:
    """One line per standard branch: general incidents, complaints, closure completion, task done rate.

    The incident, complaint and closure figures come from one aggregation of the view per branch; the
    done rate from the compliance job. Both are joined to the branch list after aggregation.
    """
    t = Tables(spark, root)
    view = t.view
    closure = scope.is_closure(require_category=True)
    known = [value for _, value in CLOSURE_STATUSES]
    per_branch = view.groupBy("branch").agg(
        F.count_if(scope.in_primary_scope()).alias("general_n"),
        F.count_if(scope.is_complaint()).alias("complaints_n"),
        F.count_if(closure).alias("closure_rows"),
        F.count_if(closure & F.col("issues").isin(*known)).alias("closure_known"),
        F.count_if(closure & (F.col("issues") == COMPLETED_STATUS)).alias("closure_completed"))
    done = compliance.task_compliance(view.where(scope.is_missed_task()), t.branch_list, t.task_schedule, start, end)
    names = t.branch_list.select(F.col("name").alias("branch")).distinct()
    completion = F.when(F.col("closure_rows") > 0, round_tenths(pct(F.col("closure_completed"), F.col("closure_known"))))
    return (names.join(per_branch, "branch", "left").join(done.select("branch", "done_rate"), "branch", "left")
            .select("branch", F.coalesce("general_n", F.lit(0)).cast("long").alias("general_n"),
                    F.coalesce("complaints_n", F.lit(0)).cast("long").alias("complaints_n"),
                    completion.alias("closure_completion_pct"), "done_rate"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

BRANCH_SCORECARD_SQL = f"""
WITH v AS ({sql.VIEW}),
g AS (SELECT branch, count(*) FILTER (WHERE {sql.PRIMARY}) AS general_n, count(*) FILTER (WHERE {sql.IS_COMPLAINT}) AS complaints_n,
             count(*) FILTER (WHERE {sql.IS_CLOSURE}) AS closure_rows,
             count(*) FILTER (WHERE {sql.IS_CLOSURE} AND issues IN ({", ".join(f"'{v}'" for _, v in CLOSURE_STATUSES)})) AS known,
             count(*) FILTER (WHERE {sql.IS_CLOSURE} AND issues = '{COMPLETED_STATUS}') AS completed
      FROM v GROUP BY branch),
t AS ({TASK_COMPLIANCE_SQL}),
b AS (SELECT DISTINCT name AS branch FROM branch_list)
SELECT b.branch, coalesce(general_n, 0) AS general_n, coalesce(complaints_n, 0) AS complaints_n,
       CASE WHEN closure_rows > 0 THEN {sql.round1(sql.pct('completed', 'known'))} END AS closure_completion_pct, t.done_rate
FROM b LEFT JOIN g USING (branch) LEFT JOIN t USING (branch)"""
