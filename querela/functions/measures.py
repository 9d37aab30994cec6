"""Report measures: percentages and rounded means.

Rounding is half away from zero, as Spark's ``round`` does.  Percentages are
computed in DOUBLE from exact integer counts; the quotient is the double
nearest to the exact ratio, so exact halves (6.25) still round up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(part: Column | str, whole: Column | str, digits: int = 1) -> Column:
    """round(100 * part / whole, digits); NULL when whole is 0 or NULL."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.round(F.lit(100.0) * part / F.nullif(whole, F.lit(0)), digits)


def rounded_ratio(total: Column, count: Column, digits: int = 1) -> Column:
    """Mean from a pre-aggregated (sum, count) pair, rounded; NULL when count is 0."""
    return F.round(total / F.nullif(count, F.lit(0)), digits)
