"""Silver layout jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querela.plans.warehouse import partition_row_counts, write_partitioned_silver
from querela.session import fresh_dir, shared_work_dir
from querela.sources.tables import complaint_rows


def partitioned_silver_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write silver partitioned by opening year and month; report rows per partition."""
    path = fresh_dir(shared_work_dir(spark), "silver-by-month") + "/complaints"
    write_partitioned_silver(complaint_rows(spark, source_dir), path)
    return partition_row_counts(spark, path)
