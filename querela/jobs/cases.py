"""Jobs about complaint cases over time: current table, change feed, month ends, deliveries, periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querela.operators import case_feed, case_timeline
from querela.operators.conform import conformed_company_scorecard
from querela.operators.versions import Versions
from querela.plans.warehouse import build_warehouse
from querela.session import fresh_dir, shared_work_dir, stored
from querela.sources.tables import company_registry, complaint_rows, complaint_updates, municipalities, update_deliveries

PERIODS = [("2019-01-01", "2025-12-31"), ("2020-02-10", "2021-07-19"), ("2023-12-20", "2024-01-10")]


def current_case_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one up-to-date row per case, matched to the reference lists, and return the table."""
    return stored(case_feed.current_cases(complaint_rows(spark, source_dir), complaint_updates(spark, source_dir),
                                          company_registry(spark, source_dir), municipalities(spark, source_dir)), "current-cases")


def case_changes_by_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all deliveries into the stored case state, then offer them again, and return what each one changed.

    The second offer finds nothing to change, which is what makes a repeated delivery harmless.
    """
    feed = case_feed.CaseFeed(spark, fresh_dir(shared_work_dir(spark), "case-feed"))
    feed.create(complaint_rows(spark, source_dir))
    for _ in (1, 2):
        feed.offer(complaint_updates(spark, source_dir), update_deliveries(spark, source_dir))
    return feed.changes()


def case_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the whole warehouse with one record per case, and return the scorecard of the registered companies."""
    base = fresh_dir(shared_work_dir(spark), "case-warehouse")
    cases = case_feed.cases_as_records(complaint_rows(spark, source_dir), complaint_updates(spark, source_dir))
    build_warehouse(spark, cases, base, f"cases_{base[-10:]}")
    silver = spark.read.parquet(Versions(spark, f"{base}/silver/complaints").newest())
    return conformed_company_scorecard(silver, company_registry(spark, source_dir)).withColumnRenamed("complaints", "cases")


def monthly_status_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_timeline.monthly_status_snapshot(complaint_rows(spark, source_dir), complaint_updates(spark, source_dir))


def status_at_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return case_timeline.status_at_delivery(complaint_rows(spark, source_dir), complaint_updates(spark, source_dir))


def distinct_cases_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store daily case sketches and answer three periods from them: all years, some months, a turn of the year."""
    sketches = case_timeline.daily_case_sketches(complaint_rows(spark, source_dir), complaint_updates(spark, source_dir))
    return case_timeline.active_cases(stored(sketches, "case-sketches"), PERIODS)
