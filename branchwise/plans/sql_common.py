"""Shared fragments of the DuckDB reference SQL that tests compare the jobs with.

The statements run over the stored tables registered as views under their own names. They restate
each report's definition in plain SQL, independently of the DataFrame code.
"""

from __future__ import annotations

from branchwise.catalogue import CLOSURE_REPORT_TYPE, CLOSURE_STATUSES, COMPLETED_STATUS
from branchwise.functions.text import WHITE_SPACE_CHARS

WS = "||".join(f"chr({ord(c)})" for c in WHITE_SPACE_CHARS)
# RE2 class of the same white space, for patterns.
WS_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\pZ]"


def strip(x: str) -> str:
    """SQL: strip Unicode white space."""
    return f"trim({x}, {WS})"


def norm(x: str) -> str:
    """SQL: strip and lower-case."""
    return f"lower({strip(x)})"


def clean(x: str) -> str:
    """SQL: a grouping label, NULL for missing-value forms."""
    s = strip(x)
    return f"(CASE WHEN {s} IS NULL OR {s} = '' OR lower({s}) IN ('nan', 'none', '<na>') THEN NULL ELSE {s} END)"


def round1(x: str) -> str:
    """SQL: round to one decimal, ties to even."""
    return f"(round_even(({x}) * 10, 0) / 10)"


def pct(a: str, b: str, zero: str = "0") -> str:
    """SQL: a / b * 100, or ``zero`` when b is 0."""
    return f"coalesce(CAST({a} AS DOUBLE) / nullif(CAST({b} AS DOUBLE), 0) * 100, {zero})"


def norm_task(x: str) -> str:
    """SQL: the task key of a task name."""
    return f"regexp_replace({strip(f'lower(coalesce({x}, {chr(39)}{chr(39)}))')}, '{WS_CLASS}+', ' ', 'g')"


VIEW = "SELECT i.*, u.category AS upload_category FROM issues i JOIN uploads u ON i.upload_id = u.id"
IS_CLOSURE_ANY = f"coalesce({norm('report_type')} = '{CLOSURE_REPORT_TYPE}', false)"
IS_CLOSURE = (f"coalesce({norm('upload_category')} = 'complaints' AND {norm('report_type')} = "
              f"'{CLOSURE_REPORT_TYPE}', false)")
IS_COMPLAINT = f"coalesce({norm('upload_category')} = 'complaints' AND {norm('report_type')} = 'performance', false)"
IS_MISSING = f"coalesce({norm('upload_category')} = 'missing' AND {norm('report_type')} = 'performance', false)"
PRIMARY = f"(NOT ({IS_CLOSURE_ANY} OR {IS_COMPLAINT}))"
COMPARISON = f"({PRIMARY} AND NOT {IS_MISSING})"
STATUS_COUNTS = ", ".join(f"count(*) FILTER (WHERE issues = '{v}') AS {n}" for n, v in CLOSURE_STATUSES)
STATUS_TOTAL = " + ".join(n for n, _ in CLOSURE_STATUSES)
COMPLETED = COMPLETED_STATUS


def closure_summary_sql(by: str, view: str = VIEW) -> str:
    """SQL: the closure status cross-tab grouped by one column."""
    return f"""
WITH v AS ({view}), c AS (SELECT * FROM v WHERE {IS_CLOSURE}),
g AS (SELECT {by}, {STATUS_COUNTS} FROM c GROUP BY {by})
SELECT {by}, {', '.join(n for n, _ in CLOSURE_STATUSES)}, {STATUS_TOTAL} AS total,
       {round1(pct('completed', STATUS_TOTAL))} AS completion_pct
FROM g"""


def key_value(text: str, key: str) -> str:
    """First case-blind ``key:`` value up to ``;`` or the end (a final line feed may follow), stripped."""
    pattern = f"(?i){key}:{WS_CLASS}*(.*?)(?:;|\\n?$)"
    return strip(f"regexp_extract({text}, '{pattern}', 1)")


def split_list(value: str) -> str:
    """SQL: split on commas, strip pieces, drop empty ones."""
    return (f"list_filter(list_transform(string_split(coalesce({value}, ''), ','), lambda x: {strip('x')}), "
            f"lambda x: x <> '')")
