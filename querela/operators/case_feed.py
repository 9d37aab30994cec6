"""The current case table, and a feed of what each delivery of change messages altered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from querela.functions import parse_day
from querela.operators.changes import STATE_FIELDS, latest_records
from querela.operators.conform import company_registry_ids, conform_locations
from querela.operators.versions import Versions
from querela.schema import COMPLAINT_COLUMNS
from querela.session import stored


def current_cases(rows: DataFrame, updates: DataFrame, registry: DataFrame, municipalities: DataFrame) -> DataFrame:
    """One row per case: its latest record, overridden field by field by the newest message that has a value.

    Companies and cities are matched to the reference lists once per distinct name.
    """
    fields = ["status", "evaluation", "answered", "rating", "closed_at"]
    base = rows.groupBy("protocol").agg(
        F.max(F.struct("src_order", "company", "state", "city", "problem", "opened_at", *fields)).alias("base"), F.min("loaded_at").alias("first_loaded_at"))
    newest = updates.groupBy("protocol").agg(*[
        F.max(F.when(F.col(f).isNotNull(), F.struct("changed_at", "update_id", f)))[f].alias(f"new_{f}") for f in fields])
    cases = base.join(newest, "protocol", "left").select(
        "protocol", *[F.col(f"base.{c}").alias(c) for c in ("company", "state", "city", "problem", "opened_at")],
        *[F.coalesce(f"new_{f}", f"base.{f}").alias(f) for f in fields], "first_loaded_at")
    companies = company_registry_ids(rows.select("company").distinct(), registry).where("registry_id is not null")
    cities = conform_locations(rows, municipalities).where("municipality_id is not null").drop("complaints")
    return cases.join(companies, "company", "left").join(cities, ["state", "city"], "left").select(
        "protocol", "registry_id", "municipality_id", "problem", "status", "evaluation", "answered", "rating",
        parse_day("opened_at").alias("opened_date"), parse_day("closed_at").alias("closed_date"), "first_loaded_at")


def cases_as_records(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """One complaint record per case: its latest, with every field that later messages gave a value."""
    latest = latest_records(rows, [c for c in COMPLAINT_COLUMNS if c not in ("src_order", "protocol")])
    newest = updates.groupBy("protocol").agg(*[
        F.max(F.when(F.col(f).isNotNull(), F.struct("changed_at", "update_id", f)))[f].alias(f"new_{f}") for f in STATE_FIELDS])
    merged = {f: F.coalesce(f"new_{f}", f) for f in STATE_FIELDS}
    return latest.join(newest, "protocol", "left").select(*[merged.get(c, F.col(c)).alias(c) for c in COMPLAINT_COLUMNS])


VALUE = "struct<at: timestamp_ntz, id: bigint, value: string>"
CASE = ", ".join(["protocol string", *[f"{f} {VALUE}" for f in STATE_FIELDS]])
CHANGE = "delivery_name string, protocol string, field string, old_value string, new_value string"


class CaseFeed:
    """Stored case state that takes deliveries of change messages and tells what each of them changed.

    The state holds each field's value with the time and id of the message it came from.  An offer of
    deliveries writes the values it renews and the changes it made to one folder, which counts once logged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.versions = spark, Versions(spark, path)

    def _read(self, part: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*[f"{folder}/{part}" for folder in self.versions.folders().values()])

    def create(self, rows: DataFrame) -> None:
        """Begin with the latest record of each case."""
        value = lambda f: F.struct(F.lit(None).cast("timestamp_ntz").alias("at"), F.lit(None).cast("long").alias("id"), F.col(f).cast("string").alias("value"))
        self._publish(latest_records(rows, STATE_FIELDS).select("protocol", *[value(f).alias(f) for f in STATE_FIELDS]), self.spark.createDataFrame([], CHANGE))

    def _publish(self, cases: DataFrame, changes: DataFrame) -> None:
        folder = self.versions.new_folder()
        cases.write.parquet(f"{folder}/state")
        changes.write.parquet(f"{folder}/changes")
        self.versions.record(self.versions.next_number(), folder)

    def state(self) -> DataFrame:
        """``protocol``, ``field`` and its ``newest`` value with time and message id (none: from the record)."""
        cases = self._read("state", CASE).groupBy("protocol").agg(*[F.max(f).alias(f) for f in STATE_FIELDS])
        return cases.select("protocol", F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("newest")) for f in STATE_FIELDS])))

    def changes(self) -> DataFrame:
        """Every value that a delivery changed."""
        return self._read("changes", CHANGE)

    def offer(self, updates: DataFrame, deliveries: DataFrame) -> None:
        """Take any number of deliveries, in the order of their arrival, in one pass.

        Messages are first reduced to the newest values per case and delivery; the newest so far are then
        carried from delivery to delivery.  So a busy case costs no more than its deliveries, late messages
        never replace newer ones, and deliveries offered again change nothing.
        """
        order = F.row_number().over(Window.orderBy("at", "delivery_name"))  # one row per delivery
        named = F.broadcast(deliveries.groupBy("delivery_name").agg(F.min("delivered_at").alias("at")).select("delivery_name", order.alias("number")))
        first = deliveries.join(named, "delivery_name").groupBy("update_id").agg(F.min("number").alias("number"))
        value = lambda f: F.when(F.col(f).isNotNull(), F.struct(F.col("changed_at").alias("at"), F.col("update_id").alias("id"), F.col(f).cast("string").alias("value")))
        messages = updates.select("protocol", "update_id", "changed_at", *STATE_FIELDS).join(first, "update_id")
        offered = messages.groupBy("protocol", "number").agg(*[F.max(value(f)).alias(f) for f in STATE_FIELDS])
        known = self._read("state", CASE).join(updates.select("protocol").distinct(), "protocol", "left_semi")

        by_case = Window.partitionBy("protocol").orderBy("number")
        earlier = by_case.rowsBetween(Window.unboundedPreceding, -1)
        carried = known.withColumn("number", F.lit(0)).unionByName(offered)
        fields = [F.struct(F.lit(f).alias("field"), F.max(f).over(by_case).alias("now"), F.max(f).over(earlier).alias("before")) for f in STATE_FIELDS]
        carried = carried.select("protocol", "number", F.min("number").over(by_case).alias("known"), F.array(*fields).alias("fields"))
        carried = carried.where("known = 0 and number > 0")  # cases without a record are left out
        news = stored(carried.select("protocol", "number", F.inline("fields")).where("not now <=> before"), "news")
        renewed = news.groupBy("protocol").agg(*[F.max(F.when(F.col("field") == f, F.col("now"))).alias(f) for f in STATE_FIELDS])
        changed = news.where("not now.value <=> before.value").join(named, "number").select(
            "delivery_name", "protocol", "field", F.col("before.value").alias("old_value"), F.col("now.value").alias("new_value"))
        self._publish(renewed, changed)
