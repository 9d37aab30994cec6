"""Structured Streaming over delivered complaint records.

Sources are folders of Parquet files that grow as deliveries arrive; every
query declares its schema and keeps its progress in a checkpoint folder, so
a stopped query resumes where it left off.  Queries run with
``availableNow`` triggers (process what has arrived, then stop), which is
how a scheduled incremental job runs; the same code runs continuously with a
processing-time trigger.

Sinks are exactly-once and never delete: the Parquet file sink records
committed files in its own log, and ``foreachBatch`` sinks always process the
whole batch (only then does Spark keep its state) into a new folder and log
it last; of a retried batch only the last logged folder is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from querela.functions import parse_day
from querela.operators.cleaning import keep_first_per_content
from querela.plans.reports import scorecard_measures, with_opening
from querela.operators.versions import Versions
from querela.schema import COMPLAINT_COLUMNS, COMPLAINT_SCHEMA, CONTENT_COLUMNS


def complaint_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(COMPLAINT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


# --------------------------------------------------------------------------- silver intake

def ingest_to_silver(spark: SparkSession, source_dir: str, silver_path: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every arriving record to silver, exactly once across restarts."""
    stream = complaint_stream(spark, source_dir, max_files_per_trigger)
    query = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start(silver_path))
    return _run(query)


# --------------------------------------------------------------------------- de-duplicated intake

def content_fingerprint() -> F.Column:
    """SHA-256 of the record content (NULL and '' kept apart) as the dedup key."""
    return F.sha2(F.to_json(F.struct(*CONTENT_COLUMNS)), 256)


def dedup_to_silver(spark: SparkSession, source_dir: str, silver_path: str, seen_path: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Drop re-sent records before they reach silver, keeping the first arrival.

    Within a micro-batch the earliest ``src_order`` per content is kept (an
    aggregation, so copies collapse map-side); against earlier batches a
    store of content fingerprints decides.  It is sorted by the
    fingerprints' first digits, so a small batch skips most of it, and the
    folders of past batches are joined as they add up.
    """
    silver, seen = Versions(spark, silver_path), Versions(spark, seen_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        seen.combine(batch_id, SEEN_SCHEMA, _by_prefix)
        firsts = keep_first_per_content(batch, CONTENT_COLUMNS).withColumn("fp", content_fingerprint())
        firsts = firsts.withColumn("prefix", F.substring("fp", 1, PREFIX_DIGITS))
        prefixes = [r.prefix for r in firsts.select("prefix").distinct().collect()]
        earlier = seen.read(SEEN_SCHEMA, before=batch_id).where(F.col("prefix").isin(prefixes))
        folder = silver.new_folder()
        firsts.join(earlier, ["prefix", "fp"], "left_anti").select(*COMPLAINT_COLUMNS).write.parquet(folder)
        fp = spark.read.schema(COMPLAINT_SCHEMA).parquet(folder).select(content_fingerprint().alias("fp"))
        marks = seen.new_folder()
        _by_prefix(fp.withColumn("prefix", F.substring("fp", 1, PREFIX_DIGITS))).write.parquet(marks)
        seen.record(batch_id, marks)
        silver.record(batch_id, folder)

    stream = complaint_stream(spark, source_dir, max_files_per_trigger)
    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    return _run(query)


PREFIX_DIGITS = 2  # 256 prefixes at most
SEEN_SCHEMA = "fp string, prefix string"


def _by_prefix(fingerprints: DataFrame) -> DataFrame:
    return fingerprints.hint("rebalance", "prefix").sortWithinPartitions("prefix")


def read_batched(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return Versions(spark, path).read(COMPLAINT_SCHEMA).select(*columns)


# --------------------------------------------------------------------------- live scorecard

def scorecard_to_table(spark: SparkSession, source_dir: str, result_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain the monthly company scorecard while records stream in.

    No watermark: a record opened long ago still updates its month.  The
    state holds one entry per (company, month), which is bounded by the
    number of companies and months, not by the number of records.  Each
    micro-batch writes the full (small) result as a new version;
    :func:`latest_scorecard` reads the newest.
    """
    stream = with_opening(complaint_stream(spark, source_dir, max_files_per_trigger))
    results = Versions(spark, result_path)
    agg = stream.groupBy("company", "opened_year", "opened_month").agg(*scorecard_measures())

    def publish(batch: DataFrame, batch_id: int) -> None:
        results.write(batch, batch_id)

    query = (agg.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(query)


def latest_scorecard(spark: SparkSession, result_path: str) -> DataFrame:
    """The scorecard as of the newest completed micro-batch."""
    return spark.read.parquet(Versions(spark, result_path).newest())


# --------------------------------------------------------------------------- daily intake

def daily_intake_to_table(spark: SparkSession, source_dir: str, updates_path: str, checkpoint: str,
                          late_after_days: int = 90, watermark: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-day intake counts kept in checkpointed windowed state.

    The stream aggregates per (one-day window on ``loaded_at``, case) in the
    state store, so distinct cases per day stay exact.  In update mode each
    micro-batch writes the changed (window, case) totals;
    :func:`daily_intake` keeps the newest total of each key.  Without a
    watermark no record is ever dropped for arriving late; when arrivals are
    known to be ordered, a ``watermark`` such as ``"2 days"`` lets Spark drop
    closed windows from the state.
    """
    stream = complaint_stream(spark, source_dir, max_files_per_trigger)
    if watermark:
        stream = stream.withWatermark("loaded_at", watermark)
    lag = F.datediff(F.to_date("loaded_at"), parse_day("opened_at"))
    per_case = stream.groupBy(F.window("loaded_at", "1 day").alias("w"), "protocol").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(lag > late_after_days).alias("late"))

    updates = Versions(spark, updates_path)

    def publish(batch: DataFrame, batch_id: int) -> None:
        totals = batch.select(F.lit(batch_id).cast("long").alias("batch"), F.col("w.start").alias("window_start"),
                              "protocol", "records", "late")
        updates.write(totals, batch_id)

    query = (per_case.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _run(query)


def daily_intake(spark: SparkSession, updates_path: str) -> DataFrame:
    """Records, distinct cases and late records per intake day, from the newest totals."""
    updates = Versions(spark, updates_path).read(
        "batch long, window_start timestamp, protocol string, records long, late long")
    latest = updates.groupBy("window_start", "protocol").agg(
        F.max(F.struct("batch", "records", "late")).alias("v"))
    return latest.groupBy("window_start").agg(
        F.sum("v.records").cast("long").alias("records"), F.count(F.lit(1)).alias("protocols"),
        F.sum("v.late").cast("long").alias("late")).select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"), "records", "protocols", "late")
