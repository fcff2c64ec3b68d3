"""Date expressions: workbook date parsing and calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from branchwise.catalogue import FEED_DATE_FORMATS
from branchwise.functions.text import ustrip


def parse_feed_date(text: Column) -> Column:
    """Calendar day of a workbook date cell, or NULL when no accepted form reads it.

    The cell is stripped, then each accepted form is tried in order and the first that parses wins.
    Impossible days such as 2024-02-30 do not parse. Time of day is dropped.
    """
    stripped = ustrip(text)
    # The parser takes more digits than a month or day can have, so the slashed form is checked first.
    stripped = F.when(~F.contains(stripped, F.lit("/")) | stripped.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), stripped)
    parsed = F.coalesce(*[F.try_to_timestamp(stripped, F.lit(fmt)) for fmt in FEED_DATE_FORMATS])
    return F.to_date(parsed)


def week_start(d: Column) -> Column:
    """Monday on or before the date."""
    return F.date_sub(d, F.weekday(d))


def month_start(d: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(d, "month")
