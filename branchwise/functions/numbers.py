"""Numeric expressions: guarded ratios and the two rounding rules of the reports.

Reports round ratios in two ways. Table values round to one decimal with ties to even on the scaled
double (``rint(x * 10) / 10``), so 6.25 gives 6.2. Display text rounds the exact binary value of the
double, which ``format_number`` with a ``0.0`` pattern does. Spark's ``round`` rounds half up and
matches neither.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(part: Column, whole: Column, when_zero: float | None = 0.0) -> Column:
    """``part / whole * 100`` in doubles; ``when_zero`` (or NULL) when ``whole`` is 0."""
    ratio = F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)
    return ratio if when_zero is None else F.coalesce(ratio, F.lit(float(when_zero)))


def round_tenths(x: Column) -> Column:
    """Round to one decimal, ties to even on the tenths of the double."""
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def _format(x: Column, pattern: str) -> Column:
    return F.call_function("format_number", x, F.lit(pattern))


def pct_text(x: Column, decimals: int = 1) -> Column:
    """Percent text such as ``87.5%``; rounds the exact binary value, ties to even."""
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.concat(_format(x, pattern), F.lit("%"))


def fixed_text(x: Column, decimals: int = 1) -> Column:
    """Number text with a fixed count of decimals, rounding the exact binary value."""
    return _format(x, "0." + "0" * decimals if decimals > 0 else "0")


def signed_int_text(x: Column) -> Column:
    """Integer with an explicit sign: ``+5``, ``-3``, ``+0``."""
    return F.format_string("%+d", x)
