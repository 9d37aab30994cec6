"""What was known about cases at a point in time: month ends, deliveries, any period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querela.functions import month_index
from querela.operators.changes import first_records, status_events
from querela.operators.numbering import number_rows

BLOCK_BITS = 16


def carry_forward(df: DataFrame, order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` at or before each row in the order of the given columns.

    Rows are numbered across tasks and looked at in blocks; what a block begins with comes from a small table with
    one row per block.  So rows that belong together may be any number.
    """
    rows = number_rows(df.withColumn(name, value), order, "_place").withColumn("_block", F.shiftright("_place", BLOCK_BITS))
    ends = rows.where(F.col(name).isNotNull()).groupBy("_block").agg(F.max(F.struct("_place", name))[name].alias("_end"))
    starts = rows.select("_block").distinct().join(ends, "_block", "left").select(
        "_block", F.last("_end", ignorenulls=True).over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_start"))
    within = F.last(name, ignorenulls=True).over(Window.partitionBy("_block").orderBy("_place"))
    return rows.withColumn(name, within).join(starts, "_block").withColumn(name, F.coalesce(name, "_start")).select(*df.columns, name)


def status_at_delivery(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """Each record with the status that its case had when the record was delivered.

    Records and status events are put in one order by case and time; the last event is carried to the records.
    """
    events = status_events(rows, updates).select(
        "protocol", "at", F.lit(0).alias("is_record"), F.coalesce("update_id", F.lit(-(1 << 62))).alias("number"), "status")
    records = rows.select("protocol", F.col("loaded_at").alias("at"), F.lit(1).alias("is_record"), F.col("src_order").alias("number"), "status")
    event = F.when(F.col("is_record") == 0, F.struct("protocol", "at", "status"))
    known = carry_forward(events.unionByName(records), ["protocol", "at", "is_record", "number"], event, "event")
    own = F.col("event.protocol") == F.col("protocol")
    return known.where("is_record = 1").select(
        F.col("number").alias("src_order"), "protocol", F.col("status").alias("delivered_status"),
        F.when(own, F.col("event.status")).alias("case_status"), F.when(own, F.col("event.at")).alias("status_since"))


def monthly_status_snapshot(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """How many cases stood in each status at the end of each month, per company.

    A case's last event of a month adds one to its status, and takes one away in the month of the next.  These
    changes are summed per company and status, then carried over the months without changes.
    """
    events = status_events(rows, updates).withColumn("month", month_index(F.year("at"), F.month("at")))
    last_month = events.agg(F.max("month")).first()[0]
    last = events.groupBy("protocol", "month").agg(F.max(F.struct("at", "kind", "update_id", "status"))["status"].alias("status"))
    until = F.lead("month").over(Window.partitionBy("protocol").orderBy("month"))
    steps = F.explode(F.array(F.struct("month", F.lit(1).alias("n")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("n"))))
    steps = last.withColumn("until", until).join(first_records(rows, ["company"]), "protocol").select("company", "status", steps.alias("step"))
    changes = steps.where("step.month is not null").groupBy("company", "status", F.col("step.month").alias("month")).agg(F.sum("step.n").alias("n"))
    by_status = Window.partitionBy("company", "status").orderBy("month")
    levels = changes.select("company", "status", "month", F.sum("n").over(by_status).alias("cases"),
                            F.coalesce(F.lead("month").over(by_status), F.lit(last_month) + 1).alias("until")).where("cases > 0 and until > month")
    months = levels.withColumn("month", F.explode(F.sequence("month", F.col("until") - 1)))
    return months.select(F.floor(F.col("month") / 12).cast("long").alias("year"), (F.col("month") % 12 + 1).cast("long").alias("month"),
                         "company", "status", F.col("cases").cast("long").alias("cases"))


def daily_case_sketches(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """``company``, ``day`` and a mergeable ``sketch`` of the cases that had a record or message that day."""
    active = rows.select("protocol", F.to_date("loaded_at").alias("day")).union(updates.select("protocol", F.to_date("changed_at")))
    return (active.distinct().join(first_records(rows, ["company"]), "protocol").groupBy("company", "day")
            .agg(F.hll_sketch_agg("protocol").alias("sketch")))


def active_cases(sketches: DataFrame, periods: Sequence[tuple[str, str]]) -> DataFrame:
    """Active days and the estimated number of distinct cases per company in each period (ends included).

    Only the daily sketches are read; the estimate's standard error is below 2 %.
    """
    asked = F.array(*[F.struct(F.lit(a).cast("date").alias("period_start"), F.lit(b).cast("date").alias("period_end")) for a, b in periods])
    asked = F.filter(asked, lambda p: F.col("day").between(p["period_start"], p["period_end"]))
    return sketches.select(F.explode(asked).alias("period"), "company", "day", "sketch").groupBy("period.period_start", "period.period_end", "company").agg(
        F.count_distinct("day").alias("active_days"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_cases"))
