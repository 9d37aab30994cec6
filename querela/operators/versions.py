"""Data that is replaced as a whole: each write gets a folder of its own and counts once it is logged.

A writer may stop at any point.  What it leaves without a log entry is never
read, and a retry writes a new folder, so readers always see complete data.
Nothing is deleted; folders that no current entry names can be removed at leisure.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

LOG_SCHEMA = "number bigint, attempt bigint, folder string"
FAN_IN = 16  # folders that are joined into one


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


class Versions:
    """Numbered versions of some data under one folder.  One writer at a time is assumed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _entries(self) -> list:
        log = f"{self.root}/log"
        return self.spark.read.schema(LOG_SCHEMA).parquet(log).collect() if path_exists(self.spark, log) else []

    def folders(self, before: int | None = None) -> dict[int, str]:
        """The valid folder of each number, oldest number first; optionally only of lower numbers."""
        last = {e.number: e for e in sorted(self._entries(), key=lambda e: (e.number, e.attempt))}
        return {n: f"{self.root}/data/{e.folder}" for n, e in last.items() if before is None or n < before}

    def newest(self) -> str | None:
        return next(reversed(self.folders().values()), None)

    def next_number(self) -> int:
        return max(self.folders(), default=-1) + 1

    def new_folder(self) -> str:
        return f"{self.root}/data/{uuid.uuid4().hex}"

    def record(self, number: int, folder: str) -> None:
        """Make a completely written folder the valid one of ``number``."""
        self._log([number], folder)

    def _log(self, numbers: list[int], folder: str) -> None:
        attempt = len(self._entries())
        entries = [(n, attempt, folder.rsplit("/", 1)[1]) for n in numbers]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def write(self, df: DataFrame, number: int) -> None:
        folder = self.new_folder()
        df.write.parquet(folder)
        self.record(number, folder)

    def read(self, schema, before: int | None = None) -> DataFrame:
        """The rows of all valid folders."""
        folders = list(dict.fromkeys(self.folders(before).values()))
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def combine(self, before: int, schema: str, arrange: Callable[[DataFrame], DataFrame]) -> None:
        """Gather the rows of past numbers in fewer folders, laid out by ``arrange``.

        Called ahead of each number, it joins the last ``FAN_IN`` folders whenever so many have come together, then
        as many joined ones, and so on.  So a reader meets few folders, and a row is rewritten a few times in all.
        """
        span = 1
        while before and before % (span * FAN_IN) == 0:
            span *= FAN_IN
        recent = {n: f for n, f in self.folders(before).items() if n >= before - span}
        if len(folders := list(dict.fromkeys(recent.values()))) > 1:
            folder = self.new_folder()
            arrange(self.spark.read.schema(schema).parquet(*folders)).write.parquet(folder)
            self._log(list(recent), folder)
