"""Integrity checks run before anything is published.

Each check yields one report row ``(table_name, column_name, rule,
violations)``.  All checks of one table run in a single aggregate pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "column_name", "rule", "violations"]


class CheckFailed(RuntimeError):
    """Raised when a check reports violations; nothing has been written."""

    def __init__(self, failures: list[tuple[str, str, str, int]]):
        self.failures = failures
        detail = "; ".join(f"{t}.{c} {r}: {v} violations" for t, c, r, v in failures)
        super().__init__(f"integrity checks failed: {detail}")


def unique_check(df: DataFrame, table: str, column: str) -> DataFrame:
    """Number of key values occurring more than once (NULL counts as a value)."""
    per_key = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.count_if(F.col("_n") > 1).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit("unique").alias("rule"), "violations")


def not_null_checks(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """NULL counts of several columns from one aggregate pass, one row per column."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stacked}) AS (column_name, violations)").select(
        F.lit(table).alias("table_name"), "column_name", F.lit("not_null").alias("rule"), "violations")


def star_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Key uniqueness in the five dimensions, non-NULL keys in the fact (12 rows)."""
    parts = [
        unique_check(tables["dim_company"], "dim_company", "company_id"),
        unique_check(tables["dim_status"], "dim_status", "status_id"),
        unique_check(tables["dim_location"], "dim_location", "location_id"),
        unique_check(tables["dim_problem"], "dim_problem", "problem_id"),
        unique_check(tables["dim_calendar"], "dim_calendar", "date_key"),
        not_null_checks(tables["fact_complaints"], "fact_complaints",
                        ["complaint_id", "company_id", "status_id", "location_id", "problem_id",
                         "opened_key", "closed_key"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def require_clean(report: DataFrame) -> list[tuple[str, str, str, int]]:
    """Collect the (small) report and raise :class:`CheckFailed` on any violation."""
    rows = [(r["table_name"], r["column_name"], r["rule"], int(r["violations"])) for r in report.collect()]
    failures = [r for r in rows if r[3] != 0]
    if failures:
        raise CheckFailed(failures)
    return rows
