"""Cleaning, profiling, conforming and case-change jobs over the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querela.operators import changes, cleaning, conform
from querela.session import fresh_dir, shared_work_dir
from querela.sources.tables import (
    company_registry, complaint_rows, complaint_updates, municipalities, update_deliveries,
)


def clean_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_strings(complaint_rows(spark, source_dir))


def handle_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.handle_missing(complaint_rows(spark, source_dir))


def standardize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.standardize_dates(complaint_rows(spark, source_dir))


def standardize_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.standardize_types(complaint_rows(spark, source_dir))


def dedup_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.dedup_records(complaint_rows(spark, source_dir))


def clean_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean silver table to a fresh folder and return it read back."""
    path = fresh_dir(shared_work_dir(spark), "clean-silver") + "/complaints"
    cleaning.clean_silver(complaint_rows(spark, source_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.column_profile(complaint_rows(spark, source_dir))


def protocol_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.protocol_conflicts(complaint_rows(spark, source_dir))


def delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.delivery_reconciliation(complaint_rows(spark, source_dir))


def quarantine_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write valid rows and the quarantine side by side; return the quarantine."""
    base = fresh_dir(shared_work_dir(spark), "quarantine")
    valid, bad = cleaning.split_quarantine(complaint_rows(spark, source_dir))
    valid.write.mode("errorifexists").parquet(f"{base}/valid")
    bad.write.mode("errorifexists").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def conform_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform.conform_companies(complaint_rows(spark, source_dir), company_registry(spark, source_dir))


def conform_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform.conform_locations(complaint_rows(spark, source_dir), municipalities(spark, source_dir))


def conformed_company_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform.conformed_company_scorecard(complaint_rows(spark, source_dir), company_registry(spark, source_dir))


def company_segment_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform.company_segment_volume(complaint_rows(spark, source_dir), company_registry(spark, source_dir))


def orphan_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.orphan_updates(complaint_updates(spark, source_dir), complaint_rows(spark, source_dir))


def complaint_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.status_history(complaint_rows(spark, source_dir), complaint_updates(spark, source_dir))


def reopened_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.reopened_cases(complaint_rows(spark, source_dir), complaint_updates(spark, source_dir))


def upsert_complaint_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the stored case state, merge all change messages into it, then merge them again.

    The second merge finds every message already applied and rewrites
    nothing, which is what makes re-running a delivery safe.
    """
    table = changes.CaseStateTable(spark, fresh_dir(shared_work_dir(spark), "case-state"))
    table.create(complaint_rows(spark, source_dir))
    updates = complaint_updates(spark, source_dir)
    for _ in (1, 2):
        table.merge(updates)
    return changes.public_state(table.read())


def case_resolution_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.case_resolution_time(complaint_rows(spark, source_dir), complaint_updates(spark, source_dir))


def update_delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return changes.delivery_reconciliation(update_deliveries(spark, source_dir), complaint_updates(spark, source_dir),
                                           complaint_rows(spark, source_dir))


def complaints_per_capita(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform.complaints_per_capita(complaint_rows(spark, source_dir), municipalities(spark, source_dir))
