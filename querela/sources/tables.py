"""Reading the delivered tables (one Parquet dataset per table name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(source_dir, name))


def complaint_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "complaint_rows")


def complaint_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "complaint_updates")


def update_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "update_deliveries")


def company_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "company_registry")


def municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "municipalities")
