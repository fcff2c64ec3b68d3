"""Hand-worked cases for the subtle rules, on small rows built here (all values are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from branchwise.operators import branches as br
from branchwise.operators import closures, complaints, compliance, general, periods, ranking, scope
from branchwise.operators.scores import check_score_sheet, trailing_window

D = dt.date


def test_branch_resolution_tiers(spark):
    branch_list = spark.createDataFrame(
        [("B01", "NORTH B01"), ("B02", "HARBOUR B02"), ("K01", "Kiosque B01 K01"), ("DEPOT-0007", "Central Depot")],
        "code string, name string")
    rows = spark.createDataFrame([
        (1, "b02", "NORTH B01"), (2, "north b01", "Somewhere"), (3, None, "harbour b02"),
        (4, None, "Kiosque B01 K01"), (5, None, "North B01"), (6, None, "depot-0007"),
        (7, None, "North B01 extra"), (8, "z9", "Somewhere"), (9, None, None), (10, "  ", "  "),
    ], "id int, raw_code string, raw_branch string")
    out = {r.id: (r.branch, r.code, r.match_tier)
           for r in br.resolve_branches(rows, branch_list).collect()}
    assert out[1] == ("HARBOUR B02", "B02", 1)
    assert out[2] == ("NORTH B01", "NORTH B01", 1)
    assert out[3] == ("HARBOUR B02", "B02", 2)
    assert out[4] == ("NORTH B01", "B01", 2)
    assert out[5] == ("NORTH B01", "B01", 3)
    assert out[6] == ("Central Depot", "DEPOT-0007", 4)
    assert out[7] == ("North B01 extra", "NORTH", None)
    assert out[8] == ("Somewhere", "Z9", None)
    assert out[9] == (None, "", None)
    assert out[10] == ("  ", "", None)
    assert len(out) == rows.count()


def test_first_token_only_and_arabic_glue(spark):
    branch_list = spark.createDataFrame([("AB1", "Alpha AB1"), ("CD2", "Gamma CD2")], "code string, name string")
    rows = spark.createDataFrame([
        (1, None, "ABCDEF CD2"),        # the first run is too long, so the first token is CD2
        (2, None, "xx AB1 CD2"),        # XX comes first: no key, later tokens are not tried
        (3, None, "فرعAB1"),           # glued to an Arabic letter: not a token
    ], "id int, raw_code string, raw_branch string")
    out = {r.id: (r.branch, r.match_tier) for r in br.resolve_branches(rows, branch_list).collect()}
    assert out[1] == ("Gamma CD2", 2)
    assert out[2] == ("xx AB1 CD2", None)
    assert out[3] == ("فرعAB1", None)


def test_complaint_parsing(spark):
    rows = spark.createDataFrame([
        (1, "Type: a, b,, a; Product: x, y"), (2, "type: a;b"), (3, "Type: ; Product: x"),
        (4, "Type: a\nb; Product: x"), (5, None), (6, "No specific complaint details"),
        (7, "Type: q\n"), (8, "TYPE:  z ; Order Error: e1, e2"),
    ], "id int, issues string")
    out = {r.id: (r.types, r.product, r.order_errors) for r in complaints.parse_complaints(rows).collect()}
    assert out[1][:2] == (["a", "b", "a"], "x, y")
    assert out[2][:2] == (["a"], None)
    assert out[3][:2] == ([], "x")
    assert out[4][:2] == ([], "x")
    assert out[5][:2] == ([], None)
    assert out[6][:2] == ([], None)
    assert out[7][:2] == (["q"], None)
    assert out[8] == (["z"], None, ["e1", "e2"])


def test_pack_then_parse_round_trip(spark):
    cells = spark.createDataFrame([
        (1, "a, b", "x", None, "e"), (2, None, None, None, None), (3, " t ", None, "q1,q2", None),
    ], "id int, t string, p string, q string, o string")
    packed = cells.select("id", complaints.pack_complaint(F.col("t"), F.col("p"), F.col("q"), F.col("o")).alias("issues"))
    texts = {r.id: r.issues for r in packed.collect()}
    assert texts[1] == "Type: a, b; Product: x; Order Error: e"
    assert texts[2] == "No specific complaint details"
    assert texts[3] == "Type: t; Quality Detail: q1,q2"
    parsed = {r.id: r for r in complaints.parse_complaints(packed).collect()}
    assert parsed[1].types == ["a", "b"] and parsed[1].product == "x" and parsed[1].order_errors == ["e"]
    assert parsed[3].quality_details == ["q1", "q2"]


def _schedule(spark, rows):
    return spark.createDataFrame(rows, "task string, frequency string, weekday int")


def test_compliance_hand_worked(spark):
    schedule = _schedule(spark, [("a", "daily", None), ("w", "weekly", 0)])
    names = ["P", "Q", "R", "S", "T"]
    branch_list = spark.createDataFrame([(n, n) for n in names], "code string, name string")
    missed = [("Q", "a"), ("R", "w"), ("S", "a"), ("S", "a"), ("S", "w"), ("S", "unscheduled")] + [("T", "a")] * 10
    rows = spark.createDataFrame([(b, t, D(2024, 1, 1)) for b, t in missed], "branch string, issues string, date date")
    out = {r.branch: r for r in compliance.task_compliance(rows, branch_list, schedule, D(2024, 1, 1), D(2024, 1, 7)).collect()}
    assert {r.expected for r in out.values()} == {8}
    assert [out[n].missed for n in names] == [0, 1, 1, 3, 10]
    assert [out[n].done_pct for n in names] == ["100.0%", "87.5%", "87.5%", "62.5%", "-25.0%"]
    assert [out[n].missing_pct for n in names] == ["0%", "12%", "12%", "38%", "125%"]
    table = compliance.task_compliance(rows, branch_list, schedule, D(2024, 1, 1), D(2024, 1, 7))
    bands = {r.branch: r.band for r in compliance.compliance_bands(table).collect()}
    assert bands == {"P": "exactly_100", "Q": "at_least_85", "R": "at_least_85", "S": "below_85", "T": "below_85"}
    ranks = {r.branch: r.rank_no for r in compliance.compliance_ranking(table).collect()}
    assert ranks == {"P": 1, "Q": 2, "R": 2, "S": 4, "T": 5}
    later = {r.branch: r for r in compliance.task_compliance(rows, branch_list, schedule, D(2024, 1, 2), D(2024, 1, 7)).collect()}
    assert later["R"].expected == 6 and later["R"].missed == 0
    empty = compliance.task_compliance(rows, branch_list, _schedule(spark, [("m", "monthly", None)]), D(2024, 1, 1),
                                       D(2024, 1, 7)).collect()
    assert {(r.done_rate, r.missing_rate) for r in empty} == {(100.0, 0.0)}


def test_expected_counts_match_a_day_by_day_count(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=25, deadline=None)
    @given(start=st.dates(D(2023, 12, 1), D(2024, 3, 1)), days=st.integers(-5, 60), weekday=st.integers(-1, 7),
           freq=st.sampled_from(["daily", "weekly", "Weekly", "monthly"]))
    def check(start, days, weekday, freq):
        end = start + dt.timedelta(days=days)
        wd = None if weekday < 0 else weekday
        got = compliance.expected_task_counts(_schedule(spark, [("t", freq, wd)]), start, end).first().expected
        span = [start + dt.timedelta(days=i) for i in range(max(days + 1, 0))]
        if freq == "daily":
            want = len(span)
        elif freq == "weekly" and wd is not None:
            want = sum(1 for d in span if d.weekday() == wd)
        else:
            want = 0
        assert got == want

    check()


def test_closure_denominators(spark):
    done, todo = "مكتمل", "غير مكتمل"
    rows = ([("A", done), ("A", todo), ("A", "pending"), ("A", done + " ")]
            + [("B", "pending")] * 3
            + [("C", done)] + [("C", todo)] * 15
            + [("D", done)] * 1249 + [("D", todo)] * 1251)
    df = spark.createDataFrame(rows, "branch string, issues string")
    summary = {r.branch: r for r in closures.closure_summary(df, "branch").collect()}
    assert (summary["A"].total, summary["A"].completion_pct) == (2, 50.0)
    assert (summary["B"].total, summary["B"].completion_pct) == (0, 0.0)
    assert (summary["C"].total, summary["C"].completion_pct) == (16, 6.2)
    assert (summary["D"].total, summary["D"].completion_pct) == (2500, 50.0)
    low = [r.branch for r in closures.low_completion_branches(closures.closure_summary(df, "branch")).orderBy("position").collect()]
    assert low == ["B", "C"]
    a_only = closures.closure_totals(df.where("branch = 'A'")).first()
    assert (a_only.total, a_only.completed, a_only.completion_pct) == (4, 1, 25.0)
    text = {r.branch: r for r in closures.format_closure_summary(closures.closure_summary(df, "branch")).collect()}
    assert text["B"].completed == "0 (0.0%)" and text["C"].completed == "1 (6.2%)" and text["C"].completion_text == "6.2%"


@pytest.mark.parametrize("counts,width,expected", [
    ([3], 2, [3.0]),
    ([2, 4], 2, [2.0, 3.0]),
    ([1, 2, 3, 10], 4, [1.5, 2.0, 4.0, 5.0]),
    ([1, 2, 3, 4, 5, 6, 7, 20], 7, [2.5, 3.0, 3.5, 4.0, 6.7, 7.5, 8.4, 9.5]),
    ([1, 2, 3], 3, [1.5, 2.0, 2.5]),
    ([1, 2, 3, 4, 5], 5, [2.0, 2.5, 3.0, 3.5, 4.0]),
    ([1, 2, 3, 4, 5, 6], 6, [2.0, 2.5, 3.0, 3.5, 4.0, 4.5]),
])
def test_moving_average_widths(spark, counts, width, expected):
    # Dates with gaps between them: positions count, not calendar days.
    daily = spark.createDataFrame([(D(2024, 1, 1) + dt.timedelta(days=3 * i), n) for i, n in enumerate(counts)],
                                  "date date, n long")
    out = general.daily_moving_average(daily).orderBy("date").collect()
    assert {r.window_size for r in out} == {width}
    assert [r.moving_avg for r in out] == expected


def _view(spark, rows):
    return spark.createDataFrame(rows, "id long, branch string, upload_category string, report_type string, "
                                       "area_manager string, issues string, date date")


def test_scopes_keep_visits_and_drop_feeds(spark):
    view = _view(spark, [
        (1, "b", "visits", None, "m", "x", D(2024, 1, 1)),
        (2, "b", "missing", " Performance ", "m", "t", D(2024, 1, 1)),
        (3, "b", "complaints", "performance", "m", "Type: a", D(2024, 1, 1)),
        (4, "b", "CCTV", "اغلاق الشكاوي", "m", "s", D(2024, 1, 1)),
        (5, "b", "CCTV", "issues", "m", "v", D(2024, 1, 1)),
    ])
    out = {r.id: (r.in_primary_scope, r.in_comparison_scope) for r in scope.general_scope_rows(view).collect()}
    assert out == {1: (True, True), 2: (True, False), 3: (False, False), 4: (False, False), 5: (True, True)}


def test_filters(spark):
    view = _view(spark, [
        (1, "b", "visits", None, "m", "x", D(2024, 1, 1)),
        (2, "b", "CCTV", "Issues", "m", "x", D(2024, 1, 1)),
        (3, "c", "CCTV", " nan ", "m", "x", D(2024, 1, 1)),
        (4, "b", "CCTV", "opening", "m", "x", D(2024, 1, 1)),
    ])
    assert scope.filter_issues(view, branches=[]).count() == 0
    assert scope.filter_issues(view, report_types=["issues"]).select("id").collect() == [(2,)]
    ids = sorted(r.id for r in scope.filter_issues(view, report_types=["ISSUES", "none"]).collect())
    assert ids == [1, 2, 3]
    assert scope.filter_issues(view).count() == 4


def test_null_like_labels(spark):
    df = spark.createDataFrame([("NaN",), ("None",), ("<NA>",), ("  ",), ("N/A",), (None,), (" x ",)], "area_manager string")
    out = {r.area_manager: r.n for r in general.count_by(df, "area_manager").collect()}
    assert out == {"N/A": 1, "x": 1}


def test_default_and_overlapping_periods(spark):
    view = _view(spark, [(i, "b", "visits", None, "m", "x", D(2024, 1, i)) for i in range(1, 6)])
    p = {r.period: (r.start_date, r.end_date) for r in periods.default_periods(view).collect()}
    assert p == {1: (D(2024, 1, 1), D(2024, 1, 5)), 2: (D(2024, 1, 5), D(2024, 1, 5))}
    labelled = periods.label_periods(view, [(D(2024, 1, 1), D(2024, 1, 5)), (D(2024, 1, 5), D(2024, 1, 5))])
    assert labelled.where("id = 5").count() == 2
    with pytest.raises(ValueError):
        periods.label_periods(view, [(D(2024, 1, 5), D(2024, 1, 1))])


def test_best_and_worst_needs_two_rows(spark):
    one = spark.createDataFrame([("a", 1.0)], "branch string, missing_rate double")
    assert ranking.best_and_worst(one, "missing_rate").count() == 0
    many = spark.createDataFrame([(f"b{i:02d}", float(i % 4)) for i in range(12)], "branch string, missing_rate double")
    out = ranking.best_and_worst(many, "missing_rate").collect()
    best = [r.branch for r in sorted(out, key=lambda r: r.position) if r.side == "best"]
    worst = [r.branch for r in sorted(out, key=lambda r: r.position) if r.side == "worst"]
    assert len(best) == len(worst) == 10
    assert best[0] == "b00" and worst[0] == "b11"


def test_order_by_text_rate(spark):
    df = spark.createDataFrame([("a", "97.5%"), ("b", "100.0%%"), ("c", "n/a"), ("d", "97.5%")], "branch string, done_pct string")
    out = ranking.order_by_text_rate(df, "done_pct").orderBy("position").collect()
    assert [r.branch for r in out] == ["b", "a", "d", "c"]
    assert out[-1].done_value is None


def test_trailing_window_and_sheet_check(spark):
    # Made-up score rows at the window edges.
    as_of = dt.datetime(2024, 12, 31, 12, 0, 0)
    rows = spark.createDataFrame([
        (dt.datetime(2024, 12, 24, 12, 0, 0), "CCTV", 1.0), (as_of, "complaints", 2.0),
        (dt.datetime(2024, 12, 24, 11, 59, 0), "CCTV", 3.0), (as_of, "Complaints", 4.0), (None, "CCTV", 5.0),
    ], "date timestamp_ntz, category string, performance double")
    kept = sorted(r.performance for r in trailing_window(rows, "Weekly", ["CCTV", "complaints"], as_of).collect())
    assert kept == [1.0, 2.0]
    with pytest.raises(ValueError):
        check_score_sheet(rows.drop("performance"))


def test_number_rows_matches_a_global_row_number(spark):
    from pyspark.sql import Window

    rows = [(i, None if i % 7 == 0 else D(2024, 1, 1) + dt.timedelta(days=i % 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, d date")
    order = [F.col("d").desc_nulls_last(), F.col("id").desc()]
    got = {r.id: r.position for r in ranking.number_rows(df, order, partitions=7).collect()}
    want = {r.id: r.p for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want


def test_older_files_read_missing_columns_as_null(spark, tmp_path):
    from branchwise.sources.tables import read_table

    path = str(tmp_path / "issues.parquet")
    spark.sql("select 1L id, 'a' issues").write.parquet(path)
    spark.sql("select 'night' shift, 2L id, 'b' issues").write.mode("append").parquet(path)
    rows = sorted(tuple(r) for r in read_table(spark, str(tmp_path), "issues").select("id", "issues", "shift").collect())
    assert rows == [(1, "a", None), (2, "b", "night")]
