"""Text expressions with Unicode-aware white space.

Spark's one-argument ``trim`` removes only the plain space and its ``\\s`` is ASCII-only, while the
workbooks carry tabs, no-break spaces and other Unicode spaces. White space here is the full Unicode
set: tab, line feed, vertical tab, form feed, carriage return, the information separators U+001C to
U+001F, space, next line U+0085, no-break space U+00A0, ogham space U+1680, the spaces U+2000 to
U+200A, line and paragraph separators U+2028 and U+2029, narrow no-break space U+202F, medium
mathematical space U+205F and ideographic space U+3000. Stripping uses ``btrim`` with that set
(a plain character scan); collapsing runs uses the same set as a regular-expression class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from branchwise.catalogue import NULL_LIKE_WORDS

WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def collapse_spaces(c: Column | str) -> Column:
    """Replace each run of Unicode white space by one plain space."""
    return F.regexp_replace(_col(c), rf"{WHITE_SPACE_CLASS}+", " ")


def normalize_task(c: Column | str) -> Column:
    """Task-name key: NULL becomes empty, then lower-case, strip, and collapse white space runs."""
    return collapse_spaces(ustrip(F.lower(F.coalesce(_col(c), F.lit("")))))


def normalize_header(c: Column | str) -> Column:
    """Workbook header key: strip, lower-case, line feed to space, carriage return removed, in that order."""
    stripped = F.lower(ustrip(_col(c)))
    return F.replace(F.replace(stripped, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(""))


def is_null_like(label: Column | str) -> Column:
    """True when an already stripped label is NULL, empty, or a text form of a missing value."""
    lab = _col(label)
    return lab.isNull() | (lab == "") | F.lower(lab).isin(*NULL_LIKE_WORDS)


def clean_label(c: Column | str) -> Column:
    """Grouping label: the value stripped, or NULL when it is a missing-value form (``N/A`` is kept)."""
    stripped = ustrip(c)
    return F.when(is_null_like(stripped), F.lit(None).cast("string")).otherwise(stripped)
