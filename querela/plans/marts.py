"""The three published marts, defined once as SQL over the star.

The same text serves two purposes: ``CREATE VIEW`` in a catalog namespace
(views recompute on every read) and direct evaluation over star DataFrames
through ``spark.sql(text, fact=..., dim_company=...)``.

Only the opening date counts; facts without one (key -1) drop out, exactly
as an inner join with the observed-day calendar would drop them.  Year and
month come from the yyyyMMdd key by arithmetic instead of that join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from querela.functions.parsing import ANSWERED_SQL, NUMBER_SQL

_RESPONSE_DAYS = NUMBER_SQL.format(c="f.response_days")
_ANSWERED = ANSWERED_SQL.format(c="s.answered")

# Complaints, mean response days and response rate per company and opening month.
COMPANY_SCORECARD_SQL = f"""
SELECT c.company,
       f.opened_key DIV 10000 AS opened_year,
       f.opened_key DIV 100 % 100 AS opened_month,
       COUNT(*) AS complaints,
       ROUND(AVG({_RESPONSE_DAYS}), 1) AS avg_response_days,
       ROUND(100.0D * COUNT_IF({_ANSWERED}) / COUNT(*), 1) AS response_rate_pct
FROM {{fact}} f
JOIN {{dim_company}} c ON f.company_id = c.company_id
JOIN {{dim_status}} s ON f.status_id = s.status_id
WHERE f.opened_key <> -1
GROUP BY ALL
"""

# The same measures per opening month and problem label; dimension rows that
# share a label (different subject or code) merge into one group.
ROOT_CAUSE_SQL = f"""
SELECT f.opened_key DIV 10000 AS opened_year,
       f.opened_key DIV 100 % 100 AS opened_month,
       p.problem,
       COUNT(*) AS complaints,
       ROUND(AVG({_RESPONSE_DAYS}), 1) AS avg_response_days,
       ROUND(100.0D * COUNT_IF({_ANSWERED}) / COUNT(*), 1) AS response_rate_pct
FROM {{fact}} f
JOIN {{dim_problem}} p ON f.problem_id = p.problem_id
JOIN {{dim_status}} s ON f.status_id = s.status_id
WHERE f.opened_key <> -1
GROUP BY ALL
"""

# Every problem label ranked within its opening month by complaints (no cut-off);
# ties go to the label in ascending byte order, NULL last.  Counting happens
# before ranking, so the window runs over one row per (month, label).
PROBLEM_RANKING_SQL = """
WITH monthly AS (
  SELECT f.opened_key DIV 10000 AS opened_year,
         f.opened_key DIV 100 % 100 AS opened_month,
         p.problem,
         COUNT(*) AS complaints
  FROM {fact} f
  JOIN {dim_problem} p ON f.problem_id = p.problem_id
  WHERE f.opened_key <> -1
  GROUP BY ALL
)
SELECT opened_year, opened_month, problem, complaints,
       CAST(ROW_NUMBER() OVER (PARTITION BY opened_year, opened_month
                               ORDER BY complaints DESC, problem ASC NULLS LAST) AS BIGINT) AS rank_in_month
FROM monthly
"""

MART_SQL = {
    "company_scorecard": COMPANY_SCORECARD_SQL,
    "root_cause": ROOT_CAUSE_SQL,
    "problem_ranking": PROBLEM_RANKING_SQL,
}
MART_INPUTS = {
    "company_scorecard": ("fact", "dim_company", "dim_status"),
    "root_cause": ("fact", "dim_problem", "dim_status"),
    "problem_ranking": ("fact", "dim_problem"),
}
# Report order of each mart.
MART_ORDER = {
    "company_scorecard": "opened_year DESC, opened_month ASC, complaints DESC, company ASC NULLS LAST",
    "root_cause": "opened_year DESC, opened_month ASC, complaints DESC, problem ASC NULLS LAST",
    "problem_ranking": "opened_year DESC, opened_month ASC, rank_in_month ASC",
}


def mart(spark: SparkSession, name: str, fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Evaluate one mart over star DataFrames (fact with keys, dimensions)."""
    inputs = {"fact": fact, **{k: dims[k] for k in MART_INPUTS[name] if k != "fact"}}
    return spark.sql(MART_SQL[name], **inputs)


def view_sql(name: str, tables: dict[str, str]) -> str:
    """The mart's SELECT with catalog table names filled in and its report order, for ``CREATE VIEW``."""
    select = MART_SQL[name].format(**{k: tables[k] for k in MART_INPUTS[name]})
    return f"{select.rstrip()}\nORDER BY {MART_ORDER[name]}"


def preview(mart: DataFrame, name: str = "company_scorecard", n: int = 15) -> DataFrame:
    """The first ``n`` rows of a mart in its report order, numbered from 1.

    A distributed top-k (``TakeOrderedAndProject``) picks the rows; only
    those ``n`` rows are then numbered.
    """
    order = [F.expr(key.strip().split()[0]).desc() if " DESC" in key else F.expr(key.strip().split()[0]).asc_nulls_last()
             for key in MART_ORDER[name].split(",")]
    top = mart.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), *mart.columns)


def problem_previews(root_cause: DataFrame, problem_ranking: DataFrame, n: int = 15) -> DataFrame:
    """The previews of both problem marts in one table; a measure that a mart lacks is NULL."""
    first = preview(root_cause, "root_cause", n).withColumn("mart_name", F.lit("root_cause"))
    second = preview(problem_ranking, "problem_ranking", n).withColumn("mart_name", F.lit("problem_ranking"))
    return first.unionByName(second, allowMissingColumns=True).select(
        "mart_name", "position", "opened_year", "opened_month", "problem", "complaints", "avg_response_days",
        "response_rate_pct", "rank_in_month")
