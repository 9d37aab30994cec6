"""The three marts stored by opening month, so that a delivery only renews the months it touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from querela.operators.versions import Versions
from querela.plans.reports import scorecard_measures, with_opening
from querela.schema import COMPLAINT_COLUMNS, COMPLAINT_SCHEMA

MONTH = ["opened_year", "opened_month"]
SCORES = "complaints long, avg_response_days double, response_rate_pct double"
MART_SCHEMAS = {
    "company_scorecard": f"company string, opened_year long, opened_month long, {SCORES}",
    "root_cause": f"opened_year long, opened_month long, problem string, {SCORES}",
    "problem_ranking": "opened_year long, opened_month long, problem string, complaints long, rank_in_month long",
}


MEASURES = {"complaints": "long", "avg_response_days": "double", "response_rate_pct": "double", "rank_in_month": "long"}


def monthly_marts(opened: DataFrame) -> dict[str, DataFrame]:
    """The marts of whole months of silver rows; equal to those over the star."""
    causes = opened.groupBy(*MONTH, "problem").agg(*scorecard_measures())
    rank = F.row_number().over(Window.partitionBy(*MONTH).orderBy(F.desc("complaints"), F.asc_nulls_last("problem")))
    return {"company_scorecard": opened.groupBy("company", *MONTH).agg(*scorecard_measures()), "root_cause": causes,
            "problem_ranking": causes.select(*MONTH, "problem", "complaints", rank.cast("long").alias("rank_in_month"))}


def mart_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Mart rows that are new, gone or changed from one build of the marts to another, with the values of both.

    Both builds are grouped by label and month, so labels without a name meet as well.
    """
    changes = None
    for name in MART_SCHEMAS:
        label = "company" if name == "company_scorecard" else "problem"
        values = F.struct(*[(F.col(c) if c in after[name].columns else F.lit(None)).cast(t).alias(c) for c, t in MEASURES.items()])
        both = [marts[name].select(F.col(label).alias("label"), *MONTH, F.lit(k).alias("build"), values.alias("own")) for k, marts in enumerate((before, after))]
        rows = both[0].union(both[1]).groupBy("label", *MONTH).agg(
            *[F.max(F.when(F.col("build") == k, F.col("own"))).alias(side) for k, side in enumerate(("before", "after"))])
        rows = rows.where("not before <=> after").withColumn("mart_name", F.lit(name))
        changes = rows if changes is None else changes.union(rows)
    change = F.when(F.col("before").isNull(), "new").when(F.col("after").isNull(), "gone").otherwise("changed")
    return changes.select("mart_name", "label", *MONTH, change.alias("change"), *[F.col(f"{side}.{c}").alias(f"{c}_{side}") for c in MEASURES for side in ("before", "after")])


class MonthlyMarts:
    """Silver and marts under one folder, both in one sub-folder per opening month.

    Each delivery writes its records, the renewed months of every mart and a list of all current month
    folders; it counts once that is logged.  Months it does not touch are neither read nor written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.versions = spark, Versions(spark, path)

    def months(self) -> DataFrame:
        """``mart_name``, ``month`` (yyyymm), the ``folder`` that holds it, and the ``delivery`` that wrote it."""
        return self.spark.read.parquet(f"{self.versions.newest()}/months")

    def _write(self, df: DataFrame, path: str) -> None:
        month = (F.col("opened_year") * 100 + F.col("opened_month")).cast("int")
        df.withColumn("month", month).hint("rebalance", "month").write.partitionBy("month").parquet(path)

    def deliver(self, rows: DataFrame) -> None:
        """Store delivered records and renew the marts of their opening months; undated records are in no mart."""
        earlier, number, folder = self.versions.folders().values(), self.versions.next_number(), self.versions.new_folder()
        known = [] if number == 0 else [tuple(r) for r in self.months().collect()]
        self._write(with_opening(rows).select(*COMPLAINT_COLUMNS, *MONTH), f"{folder}/silver")
        schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in COMPLAINT_SCHEMA)}, opened_year long, opened_month long, month int"
        touched = [r.month for r in self.spark.read.schema(schema).parquet(f"{folder}/silver").select("month").distinct().collect()]
        silver = [self.spark.read.schema(schema).parquet(f"{f}/silver") for f in [*earlier, folder]]
        opened = silver[0]
        for part in silver[1:]:
            opened = opened.unionByName(part)
        for name, mart in monthly_marts(opened.where(F.col("month").isin(touched)).drop("month")).items():
            self._write(mart, f"{folder}/{name}")
        current = {(name, month): (path, writer) for name, month, path, writer in known}
        current |= {(name, month): (f"{folder}/{name}/month={month}", number) for name in MART_SCHEMAS for month in touched}
        entries = [(*key, *value) for key, value in current.items()]
        (self.spark.createDataFrame(entries, "mart_name string, month int, folder string, delivery long").coalesce(1)
             .write.parquet(f"{folder}/months"))
        self.versions.record(number, folder)

    def mart(self, name: str) -> DataFrame:
        """A whole mart, each month from its current folder."""
        folders = [r.folder for r in self.months().where(F.col("mart_name") == name).collect()]
        return self.spark.read.schema(MART_SCHEMAS[name]).parquet(*folders) if folders else self.spark.createDataFrame([], MART_SCHEMAS[name])

    def summary(self) -> DataFrame:
        """Rows and complaints per mart and month, and whether the newest delivery has ``rewritten`` the month."""
        newest = self.versions.next_number() - 1
        written = self.months().select("mart_name", F.expr("month div 100").alias("opened_year"), (F.col("month") % 100).cast("long").alias("opened_month"),
                                       (F.col("delivery") == newest).alias("rewritten"))
        counts = None
        for name in MART_SCHEMAS:
            own = self.mart(name).groupBy(*MONTH).agg(F.count("*").alias("row_count"), F.sum("complaints").alias("complaints")).withColumn("mart_name", F.lit(name))
            counts = own if counts is None else counts.unionByName(own)
        return counts.join(written, ["mart_name", *MONTH]).select("mart_name", *MONTH, "row_count", "complaints", "rewritten")
