"""Taking faulty deliveries back out of de-duplicated silver and its marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querela.operators.cleaning import keep_first_per_content
from querela.operators.repeated import split_repeated
from querela.operators.versions import Versions
from querela.plans.monthly_marts import MART_SCHEMAS, monthly_marts
from querela.plans.reports import with_opening
from querela.schema import COMPLAINT_COLUMNS, CONTENT_COLUMNS
from querela.streaming.intake import content_fingerprint

CHANGE = ["src_order", "protocol", "source_file", "change"]


class DistinctSilver:
    """Silver with one row per distinct content, and the three marts over it.

    Every change writes silver, the marts and the list of changed records to one folder, which counts once logged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.versions = spark, Versions(spark, path)

    def read(self, part: str = "silver") -> DataFrame:
        """Silver, a mart by its name, or the last ``changes``."""
        return self.spark.read.parquet(f"{self.versions.newest()}/{part}")

    def _publish(self, silver: DataFrame, folder: str) -> None:
        silver.write.parquet(f"{folder}/silver")
        marts = monthly_marts(with_opening(self.spark.read.parquet(f"{folder}/silver")))
        for name in MART_SCHEMAS:
            marts[name].write.parquet(f"{folder}/{name}")
        self.versions.record(self.versions.next_number(), folder)

    def create(self, delivered: DataFrame) -> None:
        """Begin with the earliest record of each content."""
        self._publish(keep_first_per_content(delivered, CONTENT_COLUMNS).select(*COMPLAINT_COLUMNS), self.versions.new_folder())

    def withdraw(self, delivered: DataFrame, files: DataFrame) -> DataFrame:
        """Make silver stand as if ``files`` (``source_file``) had never come, and return which records entered or left.

        A re-sent copy takes the place of a withdrawn original; only contents that lose their record are looked for
        among all ``delivered`` records.  Files withdrawn earlier must be in the list again, or their copies may return.
        """
        silver, folder, files = self.read(), self.versions.new_folder(), F.broadcast(files)
        removed = silver.join(files, "source_file", "left_semi")
        lost = removed.select(content_fingerprint().alias("content")).distinct()
        _, copies = split_repeated(delivered, CONTENT_COLUMNS)  # other records have nothing to take their place
        others = copies.join(files, "source_file", "left_anti").withColumn("content", content_fingerprint()).join(lost, "content", "left_semi")
        restored = keep_first_per_content(others, CONTENT_COLUMNS).withColumn("change", F.lit("restored"))
        columns = [*COMPLAINT_COLUMNS, "change"]
        restored.select(*columns).union(removed.withColumn("change", F.lit("removed")).select(*columns)).write.parquet(f"{folder}/changes")
        changes = self.spark.read.parquet(f"{folder}/changes")
        kept = silver.join(files, "source_file", "left_anti").select(*COMPLAINT_COLUMNS)
        self._publish(kept.union(changes.where("change = 'restored'").select(*COMPLAINT_COLUMNS)), folder)
        return changes.select(*CHANGE)
