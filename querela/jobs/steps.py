"""Individual pipeline steps as jobs, so each can be run and inspected on its own.

Each reads the whole ``complaint_rows`` table (or data Spark derives from it)
and returns the step's output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querela.functions import answered_flag, date_key_or_missing, parse_day
from querela.operators.numbering import number_integers
from querela.plans.star import DIMENSIONS, StarBuilder, lookup_key, observed_days
from querela.plans.warehouse import publish_marts, publish_star, write_silver
from querela.session import fresh_dir, shared_work_dir
from querela.sources.tables import complaint_rows


def source_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name the raw scan for the session (a temporary view, nothing stored) and read it by name."""
    name = f"complaints_raw_{uuid.uuid4().hex[:8]}"
    complaint_rows(spark, source_dir).createOrReplaceTempView(name)
    return spark.table(name)


def parquet_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every record to a silver Parquet table and read it back."""
    path = fresh_dir(shared_work_dir(spark), "silver") + "/complaints"
    write_silver(complaint_rows(spark, source_dir), path)
    return spark.read.parquet(path)


def parquet_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read silver (columnar scan; later steps prune columns and push filters into it)."""
    return complaint_rows(spark, source_dir)


def catalog_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the star and the marts, then read the scorecard view back by its catalog name."""
    star = StarBuilder(complaint_rows(spark, source_dir))
    published = publish_star(spark, star, fresh_dir(shared_work_dir(spark), "gold"))
    star.release()
    views = publish_marts(spark, published, namespace=f"mart_{uuid.uuid4().hex[:10]}")
    return spark.table(views["company_scorecard"])


def case_predicate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per record: 1 when the answered flag is exactly 'S', otherwise NULL."""
    rows = complaint_rows(spark, source_dir)
    return rows.select("src_order", "answered", F.when(answered_flag(), F.lit(1)).alias("answered_one"))


def dense_row_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """complaint_id = 1..N in intake order, computed without a single-task sort."""
    rows = complaint_rows(spark, source_dir).select("src_order")
    return number_integers(rows, "src_order", "complaint_id").select("src_order", "complaint_id")


def lookup_single_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each record's company key, looked up by name with NULL matching NULL."""
    builder = StarBuilder(complaint_rows(spark, source_dir))
    spec = DIMENSIONS["dim_company"]
    facts = builder.rows.select("src_order", "company")
    return lookup_key(facts, builder.dimension("dim_company"), spec, builder.dimension_rows("dim_company"))


def lookup_composite_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each record's status, location and problem keys (5, 3 and 5 natural-key columns)."""
    builder = StarBuilder(complaint_rows(spark, source_dir))
    facts = builder.fact_keys(("dim_status", "dim_location", "dim_problem"))
    return facts.select("src_order", "status_id", "location_id", "problem_id")


def union_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening and closing days stacked into one set: valid days only, each once."""
    return observed_days(complaint_rows(spark, source_dir))


def date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per record: opening and closing day as yyyyMMdd, -1 when there is no valid date."""
    rows = complaint_rows(spark, source_dir)
    return rows.select("src_order", date_key_or_missing(parse_day("opened_at")).alias("opened_key"),
                       date_key_or_missing(parse_day("closed_at")).alias("closed_key"))
