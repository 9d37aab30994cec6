"""Following complaint cases while their records and change messages stream in.

All functions process what has arrived and stop; called again with the same checkpoint, they go on from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from querela.functions import parse_day
from querela.operators.changes import is_closed
from querela.operators.versions import Versions
from querela.schema import UPDATE_SCHEMA
from querela.streaming.intake import _run, complaint_stream


def update_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.readStream.schema(UPDATE_SCHEMA).parquet(source_dir)


# --------------------------------------------------------------------------- bursts of activity

SESSION = "batch long, protocol string, session_start timestamp_ntz, last_change timestamp_ntz, messages long"
SESSION_GAP = "INTERVAL 7 DAYS"  # so long without a message ends a session


def merge_sessions(parts: DataFrame) -> DataFrame:
    """Join parts of sessions (``protocol``, ``session_start``, ``last_change``, ``messages``) that lie close together."""
    by_time = Window.partitionBy("protocol").orderBy("session_start", "last_change")
    parts = parts.withColumn("reached", F.max("last_change").over(by_time.rowsBetween(Window.unboundedPreceding, -1)))
    apart = F.expr(f"coalesce(session_start >= reached + {SESSION_GAP}, true)").cast("int")
    parts = parts.withColumn("apart", apart).withColumn("session", F.sum("apart").over(by_time))
    return parts.groupBy("protocol", "session").agg(
        F.min("session_start").alias("session_start"), F.max("last_change").alias("last_change"), F.sum("messages").alias("messages")).drop("session")


def _newest(sessions: DataFrame) -> DataFrame:
    """The sessions of each case as its last batch left them."""
    of_case = Window.partitionBy("protocol")
    return sessions.withColumn("newest", F.max("batch").over(of_case)).where("batch = newest").drop("newest", "batch")


def sessions_to_table(spark: SparkSession, source_dir: str, sessions_path: str, checkpoint: str) -> None:
    """Group each case's messages into sessions, however late they arrive.

    Copies of a message are dropped by the stream's state.  A batch first reduces its messages to one row per case
    and day, so a busy case stays small; these join the case's stored sessions, and may join two of them into one.
    Only cases with new messages are written again.
    """
    stored = Versions(spark, sessions_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        days = batch.groupBy("protocol", F.to_date("changed_at").alias("day")).agg(
            F.min("changed_at").alias("session_start"), F.max("changed_at").alias("last_change"), F.count("*").alias("messages")).drop("day")
        known = stored.read(SESSION, before=batch_id).join(days.select("protocol").distinct(), "protocol", "left_semi")
        stored.write(merge_sessions(days.unionByName(_newest(known))).withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

    messages = update_stream(spark, source_dir).select("update_id", "protocol", "changed_at").dropDuplicates(["update_id"])
    _run(messages.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def update_sessions(spark: SparkSession, sessions_path: str) -> DataFrame:
    """All sessions so far: ``protocol``, ``session_start``, ``last_change`` and the number of ``messages``."""
    return _newest(Versions(spark, sessions_path).read(SESSION))


# --------------------------------------------------------------------------- first responses

RESPONSE_WITHIN = "INTERVAL 90 DAYS"
MATCH = "protocol string, src_order long, update_id long, changed_at timestamp"


def responses_to_table(spark: SparkSession, rows_dir: str, updates_dir: str, matches_path: str, checkpoint: str,
                       delay: str | None = None) -> None:
    """Join complaint records to the messages about their case within 90 days, as both streams arrive.

    Whichever comes first waits in the stream's state for the other.  ``delay`` says how late rows may come, such as
    ``"2 days"``; state that no row can need any more then expires, and later rows are left out.  Without it nothing
    is ever left out and the state keeps growing.
    """
    records = complaint_stream(spark, rows_dir).select("protocol", "src_order", F.col("loaded_at").cast("timestamp").alias("loaded_at"))
    messages = update_stream(spark, updates_dir).select(
        F.col("protocol").alias("about"), "update_id", F.col("changed_at").cast("timestamp").alias("changed_at"))
    if delay is not None:
        records, messages = records.withWatermark("loaded_at", delay), messages.withWatermark("changed_at", delay)
    near = F.expr(f"protocol = about AND changed_at >= loaded_at AND changed_at <= loaded_at + {RESPONSE_WITHIN}")
    matches = records.join(messages, near).select("protocol", "src_order", "update_id", "changed_at")
    _run(matches.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(matches_path))


def first_responses(rows: DataFrame, matches_path: str) -> DataFrame:
    """The first record of each case in ``rows`` (silver) with the first message that followed it; others are left out."""
    matches = rows.sparkSession.read.schema(MATCH).parquet(matches_path)
    response = matches.groupBy("protocol", "src_order").agg(F.min(F.struct("changed_at", "update_id")).alias("response"))
    first = rows.groupBy("protocol").agg(F.min(F.struct("src_order", "company", "loaded_at")).alias("first")).select("protocol", "first.*")
    return first.join(response, ["protocol", "src_order"]).select(
        "protocol", "company", "loaded_at", "response.update_id", F.col("response.changed_at").cast("timestamp_ntz").alias("changed_at"))


# --------------------------------------------------------------------------- overdue alerts

ALERT = "protocol string, company string, deadline_date date, alert_at timestamp_ntz"
EVENT = ("protocol string, at timestamp_ntz, id long, is_record boolean, is_closed boolean, company string, deadline_date date, "
         "alert_at timestamp_ntz, decided long, overdue boolean")


def _judge(events: DataFrame, batch_id: int) -> DataFrame:
    """Decide the cases whose deadline has passed at ``now``: was the last status before it a closed one?

    A case's first record gives the deadline and the first status; messages of the same time come after it.  A
    decided case keeps that record only, with the batch that decided it.
    """
    of_case = Window.partitionBy("protocol")
    first = F.min(F.when(F.col("is_record"), F.struct("id", "at", "company", "deadline_date"))).over(of_case)
    events = events.withColumn("decided", F.max("decided").over(of_case)).withColumn("first", first)
    midnight = F.date_add("first.deadline_date", 1).cast("timestamp_ntz")
    events = events.withColumn("alert_at", F.when(midnight.isNotNull(), F.greatest(midnight, "first.at")))
    is_first = F.col("is_record") & (F.col("id") == F.col("first.id"))
    counts = (F.col("at") <= F.col("alert_at")) & (~F.col("is_record") | is_first)
    status = F.struct("at", ~F.col("is_record"), "id", "is_closed")
    last = F.max(F.when(counts, status)).over(of_case)
    due = F.col("decided").isNull() & F.coalesce(F.col("alert_at") <= F.col("now"), F.lit(False))
    events = events.withColumn("last", last).withColumn("due", due)
    return events.where((F.col("decided").isNull() & ~F.col("due")) | is_first).select(
        "protocol", "at", "id", "is_record", "is_closed", "company", "deadline_date", "alert_at",
        F.when(F.col("due"), F.lit(batch_id)).otherwise(F.col("decided")).cast("long").alias("decided"),
        F.when(F.col("due"), ~F.col("last.is_closed")).otherwise(F.col("overdue")).alias("overdue"))


def alerts_to_table(spark: SparkSession, rows_dir: str, updates_dir: str, alerts_path: str, checkpoint: str, delay: str = "0 seconds") -> None:
    """Write one alert for each case that isn't closed when its response deadline has passed.

    The clock is the latest time seen in either stream, less ``delay``: how late rows may come.  A case is decided once
    the clock reaches the midnight after its deadline (or the time its record came, if later); rows that come later
    change nothing.  Each batch joins the stored events of all cases and writes them again, decided ones as one row.
    """
    alerts, followed, clock = (Versions(spark, path) for path in (alerts_path, f"{alerts_path}/cases", f"{alerts_path}/clock"))

    def follow(batch: DataFrame, batch_id: int) -> None:
        clock.write(batch.agg(F.max("at").alias("at")), batch_id)
        now = clock.read("at timestamp_ntz", before=batch_id + 1).agg((F.max("at") - F.expr(f"INTERVAL {delay}")).alias("now"))
        known = [*followed.folders(before=batch_id).values()][-1:]
        known = spark.read.schema(EVENT).parquet(*known) if known else spark.createDataFrame([], EVENT)
        events = known.unionByName(batch.where("is_record or has_status").drop("has_status"), allowMissingColumns=True)
        folder = followed.new_folder()
        _judge(events.crossJoin(F.broadcast(now)), batch_id).write.parquet(folder)
        new = spark.read.schema(EVENT).parquet(folder).where((F.col("decided") == batch_id) & F.col("overdue"))
        alerts.write(new.dropDuplicates(["protocol"]).select("protocol", "company", "deadline_date", "alert_at"), batch_id)
        followed.record(batch_id, folder)

    def status(name: str) -> list[Column]:
        return [F.col(name).isNotNull().alias("has_status"), is_closed(F.col(name)).alias("is_closed")]

    records = complaint_stream(spark, rows_dir).select(
        "protocol", F.col("loaded_at").alias("at"), F.lit(True).alias("is_record"), F.col("src_order").alias("id"), *status("status"),
        "company", parse_day("response_deadline").alias("deadline_date"))
    messages = update_stream(spark, updates_dir).select(
        "protocol", F.col("changed_at").alias("at"), F.lit(False).alias("is_record"), F.col("update_id").alias("id"), *status("status"),
        F.lit(None).cast("string").alias("company"), F.lit(None).cast("date").alias("deadline_date"))
    events = records.unionByName(messages)
    _run(events.writeStream.foreachBatch(follow).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def overdue_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return Versions(spark, alerts_path).read(ALERT)
