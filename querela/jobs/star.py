"""Jobs that build and publish the star schema, the wide table and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querela.operators.quality import star_checks
from querela.plans import marts as mart_plans
from querela.plans.star import DIMENSIONS, StarBuilder, wide_table
from querela.plans.warehouse import publish_marts, publish_star, replace_wide_table, view_row_counts
from querela.session import fresh_dir, shared_work_dir
from querela.sources.tables import complaint_rows


def _star(spark: SparkSession, source_dir: str) -> StarBuilder:
    return StarBuilder(complaint_rows(spark, source_dir))


def dim_company(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dimension("dim_company")


def dim_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dimension("dim_status")


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dimension("dim_location")


def dim_problem(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dimension("dim_problem")


def dim_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).dim_calendar


def fact_complaints(spark: SparkSession, source_dir: str) -> DataFrame:
    return _star(spark, source_dir).fact


def star_integrity_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve pre-publication checks of a star built from the rows."""
    return star_checks(_star(spark, source_dir).tables())


def wide_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star, replace the wide table in a mart namespace, return it by name."""
    star = _star(spark, source_dir)
    work = fresh_dir(shared_work_dir(spark), "wide")
    tables = star.tables()
    rows = {n: star.dimension_rows(n) for n in [*DIMENSIONS, "dim_calendar"]}
    wide = wide_table(tables["fact_complaints"], tables, rows)
    name = replace_wide_table(spark, wide, _namespace("mart"), f"{work}/wide_table")
    star.release()
    return spark.table(name)


def _mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    star = _star(spark, source_dir)
    needed = tuple(n for n in mart_plans.MART_INPUTS[name] if n != "fact")
    dims = {n: star.dimension(n) for n in needed}
    dim_names = tuple(n for n in ("dim_company", "dim_status", "dim_problem") if n in needed)
    facts = star.fact_keys(dim_names)
    return mart_plans.mart(spark, name, facts, dims)


def company_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, "company_scorecard")


def root_cause(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, "root_cause")


def problem_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return _mart(spark, source_dir, "problem_ranking")


def scorecard_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return mart_plans.preview(company_scorecard(spark, source_dir))


def problem_mart_previews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first rows of the root-cause and problem-ranking marts, as report readers see them."""
    return mart_plans.problem_previews(root_cause(spark, source_dir), problem_ranking(spark, source_dir))


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, check and publish the six star tables; report their row counts."""
    work = fresh_dir(shared_work_dir(spark), "gold")
    star = _star(spark, source_dir)
    published = publish_star(spark, star, work)
    star.release()
    return published.row_counts()


def publish_marts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star, reset the mart namespace and publish the three views."""
    work = fresh_dir(shared_work_dir(spark), "marts")
    star = _star(spark, source_dir)
    published = publish_star(spark, star, work)
    star.release()
    views = publish_marts(spark, published, namespace=_namespace("mart"))
    return view_row_counts(spark, views)


def _namespace(prefix: str) -> str:
    import uuid
    return f"{prefix}_{uuid.uuid4().hex[:10]}"

