"""Lenient parsing of the text that arrives in complaint records.

Each rule is kept as one SQL expression template so that DataFrame jobs and
the SQL of published views apply exactly the same rule.  ``{c}`` stands for
the column (or any SQL expression) the rule is applied to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts: ISO or day-first, each optionally followed by a time
# of day.  The layout is chosen from the text's shape so that every value is
# parsed at most once; impossible dates (31/02/2024, 0000-00-00) give NULL.
DAY_SQL = (
    "CAST(CASE"
    " WHEN length(trim({c})) = 10 AND substr(trim({c}), 5, 1) = '-'"
    " THEN try_to_timestamp(trim({c}), 'yyyy-MM-dd')"
    " WHEN length(trim({c})) = 19 AND substr(trim({c}), 5, 1) = '-'"
    " THEN try_to_timestamp(trim({c}), 'yyyy-MM-dd HH:mm:ss')"
    " WHEN length(trim({c})) = 16 AND substr(trim({c}), 5, 1) = '-'"
    " THEN try_to_timestamp(trim({c}), 'yyyy-MM-dd HH:mm')"
    " WHEN length(trim({c})) = 10 AND substr(trim({c}), 3, 1) = '/'"
    " THEN try_to_timestamp(trim({c}), 'dd/MM/yyyy')"
    " WHEN length(trim({c})) = 19 AND substr(trim({c}), 3, 1) = '/'"
    " THEN try_to_timestamp(trim({c}), 'dd/MM/yyyy HH:mm:ss')"
    " WHEN length(trim({c})) = 16 AND substr(trim({c}), 3, 1) = '/'"
    " THEN try_to_timestamp(trim({c}), 'dd/MM/yyyy HH:mm')"
    " END AS DATE)"
)

# Response days: a plain dot-decimal number after trimming; anything else
# ('-', '', '7,5') is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
NUMBER_SQL = "CASE WHEN trim({c}) RLIKE '" + NUMBER_PATTERN.replace("\\", "\\\\") + "' THEN CAST(trim({c}) AS DOUBLE) END"

# The answered flag counts only when it is exactly 'S'.
ANSWERED_SQL = "({c} <=> 'S')"

# yyyyMMdd integer key of a date; -1 stands for "no date" in the fact table.
DATE_KEY_SQL = "CAST(year({c}) * 10000 + month({c}) * 100 + day({c}) AS BIGINT)"


def _sql(template: str, column: str | Column) -> Column:
    if isinstance(column, Column):
        raise TypeError("pass a column name or SQL expression text")
    return F.expr(template.format(c=column))


def parse_day(column: str) -> Column:
    """Parse mixed-format date text to a DATE (time of day dropped)."""
    return _sql(DAY_SQL, column)


def lenient_number(column: str) -> Column:
    """Read trimmed text as a dot-decimal DOUBLE, NULL when it is not one."""
    return _sql(NUMBER_SQL, column)


def answered_flag(column: str = "answered") -> Column:
    """True only for the exact text 'S'; NULL and variants are false."""
    return _sql(ANSWERED_SQL, column)


def yes_no_flag(column: str) -> Column:
    """Trimmed, case-insensitive 'S' -> true, 'N' -> false, else NULL."""
    t = F.upper(F.trim(F.col(column)))
    return F.when(t == "S", F.lit(True)).when(t == "N", F.lit(False))


def date_key(day: Column) -> Column:
    """yyyyMMdd as BIGINT (NULL for a NULL date)."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("long")


def date_key_or_missing(day: Column) -> Column:
    """yyyyMMdd, or -1 when there is no date."""
    return F.coalesce(date_key(day), F.lit(-1).cast("long"))


def iso_date(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by 1."""
    return (year * 12 + month - 1).cast("long")
