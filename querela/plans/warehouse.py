"""Publishing: the checked star load, the wide table and the mart views.

Tables are Parquet folders under a warehouse directory; a namespace in the
session catalog can point at them so that views can be defined over them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from querela.operators.numbering import number_integers
from querela.operators.quality import require_clean, star_checks
from querela.operators.versions import Versions, path_exists
from querela.plans import marts as mart_plans
from querela.plans.star import DIMENSIONS, STAR_TABLES, StarBuilder, wide_table
from querela.schema import COMPLAINT_SCHEMA


@dataclass
class PublishedStar:
    """Where the six star tables live."""

    spark: SparkSession
    paths: dict[str, str]

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths[name])

    def row_counts(self) -> DataFrame:
        """(table_name, row_count) of the stored tables, as a lazy DataFrame."""
        parts = [self.table(n).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(n).alias("table_name"), "row_count") for n in STAR_TABLES]
        return reduce(DataFrame.unionByName, parts)


def published_star(spark: SparkSession, target_dir: str) -> PublishedStar | None:
    """The newest complete star under a folder."""
    folder = Versions(spark, target_dir).newest()
    return PublishedStar(spark, {name: f"{folder}/{name}" for name in STAR_TABLES}) if folder else None


def publish_star(spark: SparkSession, star: StarBuilder, target_dir: str, replace: bool = False) -> PublishedStar:
    """Check the star, then write its six tables; nothing is written if a check fails.

    A complete star that is already there is kept, or with ``replace``
    superseded by a new one.  Keys are only consistent within one build, so all
    six tables are written to one folder, which counts once it is complete.
    """
    if not replace and (existing := published_star(spark, target_dir)):
        return existing
    tables = star.tables()
    require_clean(star_checks(tables))
    builds = Versions(spark, target_dir)
    folder = builds.new_folder()
    for name in STAR_TABLES:
        tables[name].write.parquet(f"{folder}/{name}")
    builds.record(builds.next_number(), folder)
    return published_star(spark, target_dir)


def reset_namespace(spark: SparkSession, namespace: str) -> None:
    """Drop the given namespace with everything in it, then create it empty.

    Tables registered in it are external, so their files are not removed.
    """
    spark.sql(f"DROP NAMESPACE IF EXISTS `{namespace}` CASCADE")
    spark.sql(f"CREATE NAMESPACE `{namespace}`")


def register_tables(spark: SparkSession, namespace: str, paths: dict[str, str]) -> dict[str, str]:
    """Point external catalog tables at Parquet folders; returns qualified names.

    A table that pointed elsewhere is replaced; external files stay.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    names = {}
    for name, path in paths.items():
        qualified = f"`{namespace}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
        names[name] = qualified
    return names


def publish_marts(spark: SparkSession, star: PublishedStar, namespace: str,
                  gold_namespace: str | None = None, reset: bool = True) -> dict[str, str]:
    """Reset the mart namespace and publish the three marts as views over the star.

    Views recompute on every read, so they always reflect the stored star.
    Returns the qualified view names.
    """
    gold = gold_namespace or f"{namespace}_gold"
    tables = register_tables(spark, gold, star.paths)
    if reset:
        reset_namespace(spark, namespace)
    refs = {"fact": tables["fact_complaints"], **{n: tables[n] for n in DIMENSIONS}}
    views = {}
    for name in mart_plans.MART_SQL:
        qualified = f"`{namespace}`.`{name}`"
        spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {mart_plans.view_sql(name, refs)}")
        views[name] = qualified
    return views


def view_row_counts(spark: SparkSession, views: dict[str, str]) -> DataFrame:
    parts = [spark.table(q).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("view_name"), "row_count")
             for n, q in views.items()]
    return reduce(DataFrame.unionByName, parts)


def replace_wide_table(spark: SparkSession, wide: DataFrame, namespace: str, path: str) -> str:
    """Replace ``namespace.wide_table`` with a new version written under ``path``.

    Each call writes a new version folder and re-points the catalog table at
    it; earlier versions are left in place (nothing is deleted).
    """
    import uuid

    version = f"{path.rstrip('/')}/version={uuid.uuid4().hex}"
    wide.write.mode("errorifexists").parquet(version)
    path = version
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
    qualified = f"`{namespace}`.`wide_table`"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    return qualified


def wide_from_published(star: PublishedStar) -> DataFrame:
    """The wide table over stored star tables (dimension sizes read from the stored files)."""
    tables = {name: star.table(name) for name in STAR_TABLES}
    return wide_table(tables["fact_complaints"], tables, _dimension_sizes(tables))


def _dimension_sizes(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of the stored dimensions (Parquet footers make this cheap)."""
    names = [*DIMENSIONS, "dim_calendar"]
    counts = reduce(DataFrame.unionByName, [
        tables[n].agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("t"), "n") for n in names])
    return {r["t"]: int(r["n"]) for r in counts.collect()}


# --------------------------------------------------------------------------- silver loads

def write_silver(rows: DataFrame, path: str) -> None:
    """Write every record to a new silver Parquet table (an existing one is an error)."""
    rows.write.mode("errorifexists").parquet(path)


def write_partitioned_silver(rows: DataFrame, path: str) -> None:
    """Write silver partitioned by opening year and month (undated rows in a NULL partition).

    A rebalance on the partition columns lets adaptive execution split a
    busy month over several tasks and merge quiet months, so files stay
    reasonably sized without one task writing a whole hot month.
    """
    from querela.functions import parse_day

    day = parse_day("opened_at")
    tagged = rows.withColumns({"opened_year": F.year(day).cast("long"), "opened_month": F.month(day).cast("long")})
    (tagged.hint("rebalance", "opened_year", "opened_month")
           .write.mode("errorifexists").partitionBy("opened_year", "opened_month").parquet(path))


def partition_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows stored per (opened_year, opened_month) partition of a partitioned silver."""
    stored = spark.read.parquet(path)
    return stored.groupBy("opened_year", "opened_month").agg(F.count(F.lit(1)).alias("row_count")).select(
        F.col("opened_year").cast("long").alias("opened_year"), F.col("opened_month").cast("long").alias("opened_month"),
        "row_count")


LOAD_LOG_SCHEMA = "source_file string, load_id string, appended bigint, skipped_reloads bigint, offer bigint"


def append_new_deliveries(spark: SparkSession, offered: DataFrame, silver_path: str, log_path: str,
                          offer: int) -> None:
    """Append offered deliveries to silver once; repeats are logged and skipped.

    Rows are appended (never overwritten) under ``source_file=<name>`` with
    the offer's ``load_id``; the load log is written last and is the commit:
    :func:`read_appended_silver` keeps only logged loads, so a run that stops
    between the data and the log leaves rows that nobody reads, and the
    delivery is loaded again by the next offer without duplicates.
    """
    import uuid

    load_id = uuid.uuid4().hex
    log = spark.read.schema(LOAD_LOG_SCHEMA).parquet(log_path) if path_exists(spark, log_path) else \
        spark.createDataFrame([], LOAD_LOG_SCHEMA)
    loaded = log.where(F.col("appended") > 0).select("source_file").distinct()
    per_file = (offered.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
                .join(loaded.select("source_file", F.lit(False).alias("_loaded")), "source_file", "left")
                .select("source_file", "n", F.col("_loaded").isNull().alias("_new"))
                .persist())
    fresh = F.broadcast(per_file.where("_new").select("source_file"))  # one row per file
    new_rows = offered.join(fresh, "source_file", "left_semi")
    (new_rows.select(*[c for c in offered.columns if c != "source_file"], F.lit(load_id).alias("load_id"),
                     "source_file")
             .hint("rebalance", "source_file")
             .write.mode("append").partitionBy("source_file").parquet(silver_path))
    entries = per_file.select(
        "source_file", F.lit(load_id).alias("load_id"),
        F.when(F.col("_new"), F.col("n")).otherwise(0).cast("long").alias("appended"),
        F.when(F.col("_new"), 0).otherwise(1).cast("long").alias("skipped_reloads"),
        F.lit(offer).cast("long").alias("offer"))
    entries.write.mode("append").parquet(log_path)
    per_file.unpersist()


def load_log_summary(spark: SparkSession, log_path: str) -> DataFrame:
    log = spark.read.schema(LOAD_LOG_SCHEMA).parquet(log_path)
    return log.groupBy("source_file").agg(F.sum("appended").cast("long").alias("appended"),
                                          F.sum("skipped_reloads").cast("long").alias("skipped_reloads"))


def read_appended_silver(spark: SparkSession, silver_path: str, log_path: str, columns: list[str]) -> DataFrame:
    """Silver rows of committed (logged) loads only, in the given column order."""
    committed = (spark.read.schema(LOAD_LOG_SCHEMA).parquet(log_path).where(F.col("appended") > 0)
                 .select("source_file", "load_id"))
    schema = T.StructType([f if f.name != "source_file" else T.StructField("source_file", T.StringType())
                           for f in COMPLAINT_SCHEMA if f.name in columns]).add("load_id", "string")
    return (spark.read.schema(schema).parquet(silver_path)
            .join(committed, ["source_file", "load_id"], "left_semi").select(*columns))


# --------------------------------------------------------------------------- stable keys

def extend_dimension(spark: SparkSession, dim_path: str, batch_rows: DataFrame, natural_key: list[str],
                     key_col: str, load_id: int, order_col: str = "src_order") -> None:
    """Append values first seen in this batch with keys after the current maximum.

    Existing rows are never rewritten, so no key is ever renumbered.  New
    values are numbered by their first ``order_col`` within the batch.  They
    count once all are written; a batch that stopped halfway, or is offered
    again, can simply be loaded again.
    """
    versions = Versions(spark, dim_path)
    firsts = batch_rows.groupBy(*natural_key).agg(F.min(order_col).alias("first_seen"))
    offset = 0
    if versions.newest():
        existing = extended_dimension(spark, dim_path)
        cond = None
        for k in natural_key:
            c = firsts[k].eqNullSafe(existing[k])
            cond = c if cond is None else cond & c
        firsts = firsts.join(existing, cond, "left_anti")
        offset = existing.agg(F.max(key_col)).collect()[0][0] or 0
    new_rows = number_integers(firsts, "first_seen", key_col).select((F.col(key_col) + F.lit(offset)).cast("long").alias(key_col), *natural_key,
                                     F.lit(load_id).cast("long").alias("first_load"))
    versions.write(new_rows, versions.next_number())


def extended_dimension(spark: SparkSession, dim_path: str) -> DataFrame:
    """All values that :func:`extend_dimension` has stored under a folder."""
    return spark.read.parquet(*Versions(spark, dim_path).folders().values())


# --------------------------------------------------------------------------- full refresh

def refresh_warehouse(spark: SparkSession, csv_paths: str | list[str], warehouse_dir: str, mart_namespace: str,
                      sep: str = ";", encoding: str = "UTF-8", null_value: str | None = None) -> DataFrame:
    """Delivered CSV -> silver -> checked star -> wide table -> mart views.

    Each stage reads the previous stage's stored output, so a failure stops
    the run before anything later is written.  A further refresh into the same
    warehouse and namespace supersedes every object.  Returns the row count of
    every produced object.
    """
    from querela.sources.csv_intake import read_delivered_csv

    rows = read_delivered_csv(spark, csv_paths, COMPLAINT_SCHEMA, sep=sep, encoding=encoding, null_value=null_value)
    return build_warehouse(spark, rows, warehouse_dir, mart_namespace)


def build_warehouse(spark: SparkSession, rows: DataFrame, warehouse_dir: str, mart_namespace: str) -> DataFrame:
    """The same from rows in the layout of complaint records, such as one row per case."""
    base = warehouse_dir.rstrip("/")
    versions = Versions(spark, f"{base}/silver/complaints")
    versions.write(rows, versions.next_number())
    silver_path = versions.newest()
    silver = spark.read.parquet(silver_path)
    star = StarBuilder(silver)
    published = publish_star(spark, star, f"{base}/gold", replace=True)
    star.release()
    reset_namespace(spark, mart_namespace)
    wide_name = replace_wide_table(spark, wide_from_published(published), mart_namespace, f"{base}/mart/wide_table")
    views = publish_marts(spark, published, mart_namespace, reset=False)
    objects = {"silver": None, **{n: None for n in STAR_TABLES}, "wide_table": wide_name, **views}
    parts = []
    for name, ref in objects.items():
        if name == "silver":
            df = spark.read.parquet(silver_path)
        elif ref is None:
            df = published.table(name)
        else:
            df = spark.table(ref)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("object_name"), "row_count"))
    return reduce(DataFrame.unionByName, parts)
