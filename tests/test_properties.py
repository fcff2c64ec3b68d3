"""Properties checked on generated input (all values made up for the test)."""

from __future__ import annotations

import re
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from branchwise.functions.text import normalize_task, ustrip
from branchwise.operators import branches as br
from branchwise.operators.graph import _large_star, _small_star
from branchwise.plans.feeds import FeedBatch
from branchwise.plans import store
from branchwise.sources.tables import Tables
from tests.conftest import data_dir

# Text mixing letters, Arabic, digits and every kind of white space Python knows.
SPACES = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
TEXT = st.text(alphabet=st.sampled_from(list("aB1 _-ةكو") + list(SPACES)), max_size=12)


@settings(max_examples=30, deadline=None)
@given(values=st.lists(TEXT, min_size=1, max_size=20))
def test_strip_and_task_key_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: (r.s, r.k) for r in df.select("i", ustrip("v").alias("s"), normalize_task("v").alias("k")).collect()}
    for i, v in enumerate(values):
        assert got[i] == (v.strip(), re.sub(r"\s+", " ", v.lower().strip()))


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT)), min_size=1, max_size=30))
def test_branch_resolution_keeps_every_row(spark, rows):
    branch_list = spark.createDataFrame([("B1", "North B1"), ("b1 ", "Dup B1"), ("K2", "Kiosk K2")], "code string, name string")
    df = spark.createDataFrame([(i, c, b) for i, (c, b) in enumerate(rows)], "id int, raw_code string, raw_branch string")
    out = br.resolve_branches(df, branch_list)
    assert sorted(r.id for r in out.collect()) == list(range(len(rows)))


def _reports(view):
    from branchwise.operators import closures, general, scope

    primary = view.where(scope.in_primary_scope())
    parts = {
        "dims": general.issue_counts_by_dimension(primary),
        "closures": closures.closure_summary(view.where(scope.is_closure()), "branch"),
        "daily": general.daily_counts(primary),
    }
    return {k: sorted((tuple(r) for r in v.collect()), key=repr) for k, v in parts.items()}


def test_append_then_remove_restores_every_report(spark):
    root = data_dir("odd")
    t = Tables(spark, root)
    s = store.import_store(spark, root, tempfile.mkdtemp(prefix="store-") + "/s")
    before = _reports(s.view())
    job = store.IngestJob(spark, s.root)
    job.run(FeedBatch(t.feed_files, t.feed_cells, t.branch_list), stored_uploads=t.uploads)
    added = job.store.uploads().join(t.uploads.select("id"), "id", "left_anti")
    assert added.count() > 0
    assert _reports(s.view()) != before
    s.remove_batches(added.select(F.col("id").alias("upload_id"), F.current_timestamp().cast("timestamp_ntz").alias("requested_at")))
    assert _reports(s.view()) == before


PACKED = st.lists(st.sampled_from(["Type", "type", "TYPE", "Product", ":", ";", ",", " ", "\n", "\t", "\u00a0",
                                   "a", "b", "\u0628"]), max_size=14).map("".join)


@settings(max_examples=30, deadline=None)
@given(texts=st.lists(PACKED, min_size=1, max_size=20))
def test_complaint_parsing_matches_python_regex(spark, texts):
    from branchwise.operators.complaints import parse_complaints

    def expected(s, key):
        m = re.search(key + r":\s*(.*?)(?:;|$)", s, re.IGNORECASE)
        value = m.group(1).strip() if m else ""
        return [x.strip() for x in value.split(",") if x.strip()], (value or None)

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, issues string")
    got = {r.id: (r.types, r.product) for r in parse_complaints(df).collect()}
    for i, t in enumerate(texts):
        assert got[i] == (expected(t, "Type")[0], expected(t, "Product")[1]), repr(t)


@settings(max_examples=20, deadline=None)
@given(values=st.lists(st.one_of(st.none(), st.sampled_from(["x", " x", "X", "nan", " NaN ", "<NA>", "None", "", "  ",
                                                                "N/A", "\u00a0y"])), min_size=1, max_size=40))
def test_label_counts_match_a_naive_count(spark, values):
    from branchwise.operators.general import count_by

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.n for r in count_by(df, "v").collect()}
    want: dict = {}
    for v in values:
        label = None if v is None else v.strip()
        if label is None or label == "" or label.lower() in ("nan", "none", "<na>"):
            continue
        want[label] = want.get(label, 0) + 1
    assert got == want


@settings(max_examples=25, deadline=None)
@given(counts=st.lists(st.integers(1, 50), min_size=1, max_size=20), gaps=st.integers(1, 4))
def test_moving_average_matches_brute_force(spark, counts, gaps):
    import datetime as dt

    from branchwise.operators.general import daily_moving_average

    days = [dt.date(2024, 1, 1) + dt.timedelta(days=gaps * i) for i in range(len(counts))]
    daily = spark.createDataFrame(list(zip(days, counts)), "date date, n long")
    got = [(r.window_size, r.moving_avg) for r in daily_moving_average(daily).orderBy("date").collect()]
    w = max(2, min(7, len(counts)))
    want = []
    for i in range(len(counts)):
        frame = counts[max(0, i - w // 2): i + (w - 1) // 2 + 1]
        want.append((w, round(sum(frame) / len(frame) * 10) / 10))
    assert got == want


DATE_PARTS = st.tuples(st.integers(0, 3), st.integers(1999, 20245), st.integers(0, 13), st.integers(0, 32),
                       st.integers(0, 25), st.sampled_from(["", " ", "\t"]))


def _date_text(form, y, m, d, h, pad):
    texts = [f"{y:04d}-{m:02d}-{d:02d}", f"{y:04d}-{m:02d}-{d:02d} {h:02d}:30:00",
             f"{y:04d}-{m:02d}-{d:02d}T{h:02d}:30:00", f"{m}/{d}/{y}"]
    return pad + texts[form] + pad


def _python_date(text):
    import datetime as dt

    s = text.strip()
    forms = [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
             (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "%Y-%m-%dT%H:%M:%S"), (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y")]
    for pattern, fmt in forms:
        if re.fullmatch(pattern, s):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                continue
    return None


@settings(max_examples=25, deadline=None)
@given(parts=st.lists(DATE_PARTS, min_size=1, max_size=30))
def test_feed_dates_match_a_strict_reading(spark, parts):
    from branchwise.functions.dates import parse_feed_date

    texts = [_date_text(*p) for p in parts] + ["junk", "", "2024-02-30"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", parse_feed_date(F.col("t")).alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _python_date(t), repr(t)


def test_a_component_round_moves_its_edges_few_times(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = spark.range(1, 200).selectExpr("id as src", "id div 3 as dst").checkpoint()
        found = _small_star(_large_star(edges))
        assert found.count() and found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "ReusedExchange" not in line]
    assert len(moves) <= 4, plan
