"""Conforming free-text names to reference lists (company registry, municipalities).

Names are compared in normalized form: NFC, trimmed, white-space runs as
one space, case-folded; accents still matter.  The normalization is Python
(Unicode normalization has no built-in Spark function), so it is only ever
applied to *distinct* names: complaint rows are first aggregated per raw
name on the JVM, and only that short list crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querela.functions import normalize_name


def registry_keys(registry: DataFrame) -> DataFrame:
    """Normalized trade name -> smallest registry_id carrying it."""
    return (registry.select(normalize_name(F.col("trade_name")).alias("_key"), "registry_id")
                    .where(F.col("_key").isNotNull())
                    .groupBy("_key").agg(F.min("registry_id").alias("registry_id")))


def company_registry_ids(company_values: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach ``registry_id`` to a frame of distinct raw ``company`` values."""
    keyed = company_values.withColumn("_key", normalize_name(F.col("company")))
    return keyed.join(registry_keys(registry), "_key", "left").drop("_key")


def conform_companies(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per raw company value (NULL included): its complaints and registry match."""
    counts = rows.groupBy("company").agg(F.count("*").alias("complaints"))
    return company_registry_ids(counts, registry).select("company", "complaints", "registry_id")


def conform_locations(rows: DataFrame, municipalities: DataFrame) -> DataFrame:
    """One row per raw (state, city) pair: its complaints and municipality match."""
    counts = rows.groupBy("state", "city").agg(F.count("*").alias("complaints"))
    keyed = counts.withColumns({"_s": normalize_name(F.col("state")), "_c": normalize_name(F.col("city"))})
    ref = (municipalities.select(normalize_name(F.col("state")).alias("_s"), normalize_name(F.col("city")).alias("_c"),
                                 "municipality_id")
                         .where(F.col("_s").isNotNull() & F.col("_c").isNotNull())
                         .groupBy("_s", "_c").agg(F.min("municipality_id").alias("municipality_id")))
    return keyed.join(ref, ["_s", "_c"], "left").select("state", "city", "complaints", "municipality_id")


def _company_mapping(rows: DataFrame, registry: DataFrame) -> DataFrame:
    return company_registry_ids(rows.select("company").distinct(), registry)


def conformed_company_scorecard(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Monthly scorecard per registered company, spelling variants merged.

    Rows are pre-aggregated per (raw company, month) with additive measures
    (count, sum and count of response days, answered), mapped to the
    registry, and only then re-aggregated per registry id.
    """
    from querela.functions import answered_flag, lenient_number
    from querela.plans.reports import with_opening

    rd = lenient_number("response_days")
    monthly = with_opening(rows).groupBy("company", "opened_year", "opened_month").agg(
        F.count("*").alias("n"), F.sum(rd).alias("rd_sum"), F.count(rd).alias("rd_n"),
        F.count_if(answered_flag()).alias("answered"))
    mapping = _company_mapping(rows, registry)
    mapped = monthly.join(mapping, monthly["company"].eqNullSafe(mapping["company"]), "left").drop(mapping["company"])
    per_reg = mapped.groupBy("registry_id", "opened_year", "opened_month").agg(
        F.sum("n").cast("long").alias("complaints"),
        F.round(F.sum("rd_sum") / F.nullif(F.sum("rd_n"), F.lit(0)), 1).alias("avg_response_days"),
        F.round(F.lit(100.0) * F.sum("answered") / F.sum("n"), 1).alias("response_rate_pct"))
    names = registry.select("registry_id", "trade_name")
    return per_reg.join(names, "registry_id", "left").select(
        "registry_id", "trade_name", "opened_year", "opened_month", "complaints",
        "avg_response_days", "response_rate_pct")


def company_segment_volume(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Yearly complaints per registry segment (NULL for unmatched or missing companies)."""
    from querela.plans.reports import with_opening

    yearly = with_opening(rows).groupBy("company", "opened_year").agg(F.count("*").alias("n"))
    mapping = _company_mapping(rows, registry)
    mapped = yearly.join(mapping, yearly["company"].eqNullSafe(mapping["company"]), "left").drop(mapping["company"])
    with_segment = mapped.join(registry.select("registry_id", "segment"), "registry_id", "left")
    return with_segment.groupBy("segment", "opened_year").agg(F.sum("n").cast("long").alias("complaints"))


def complaints_per_capita(rows: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Complaints per 100,000 inhabitants for each matched municipality.

    Complaint rows are first reduced to (state, city) counts and conformed
    to the municipality list; only municipalities with a known population
    appear.  The rate is rounded to 2 decimals, halves away from zero.
    """
    matched = conform_locations(rows, municipalities).where(F.col("municipality_id").isNotNull())
    per_city = matched.groupBy("municipality_id").agg(F.sum("complaints").cast("long").alias("complaints"))
    ref = municipalities.select("municipality_id", "state", "city", "population").where(F.col("population") > 0)
    return per_city.join(ref, "municipality_id").select(
        "municipality_id", "state", "city", "population", "complaints",
        F.round(F.lit(100_000.0) * F.col("complaints") / F.col("population"), 2).alias("per_100k"))


# --------------------------------------------------------------------------- misspelled names

MAX_EDITS = 2


def _segments(length: Column) -> list[tuple[Column, Column]]:
    """Start (from 1) and length of the segments of a name with so many letters, one more than edits allowed."""
    n = MAX_EDITS + 1
    cuts = [F.floor(length * k / n).cast("int") for k in range(n + 1)]
    return [(a + 1, b - a) for a, b in zip(cuts, cuts[1:])]


def misspelled_names(names: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry matches within two edits for each ``typed_name`` (already normalized, with its ``complaints``).

    Adds ``candidates``, the number of registry rows that near, and the nearest one's ``registry_id`` and ``distance``
    (ties: smallest id).  Two edits leave one of a name's three segments whole, at most two letters from its
    place; names meet through these segments, and only those that share one are compared.
    """
    reference = registry.select("registry_id", normalize_name(F.col("trade_name")).alias("name")).where("name is not null")
    size = F.length("name")
    segments = [F.struct(F.lit(k).alias("part"), size.alias("length"), F.substr("name", start, length).alias("text"))
                for k, (start, length) in enumerate(_segments(size))]
    index = reference.select("registry_id", "name", F.explode(F.array(*segments)).alias("key"))

    keys = []
    for more in range(-MAX_EDITS, MAX_EDITS + 1):
        length = F.length("typed_name") + more
        for k, (start, size) in enumerate(_segments(length)):
            for shift in range(-MAX_EDITS, MAX_EDITS + 1):
                text = F.substr("typed_name", F.greatest(start + shift, F.lit(1)), size)
                keys.append(F.when((length > 0) & ((start + shift > 0) | (size == 0)), F.struct(F.lit(k).alias("part"), length.alias("length"), text.alias("text"))))
    typed = names.select("typed_name", F.explode(F.array_distinct(F.array_compact(F.array(*keys)))).alias("key"))
    distance = F.levenshtein("typed_name", "name")
    near = typed.join(index, "key").select("typed_name", "registry_id", distance.alias("distance")).where(F.col("distance") <= MAX_EDITS).distinct()
    best = near.groupBy("typed_name").agg(F.count("*").alias("candidates"), F.min(F.struct("distance", "registry_id")).alias("best"))
    return names.join(best, "typed_name", "left").select(
        "typed_name", "complaints", F.coalesce("candidates", F.lit(0).cast("long")).alias("candidates"),
        F.col("best.registry_id").alias("registry_id"), F.col("best.distance").cast("long").alias("distance"))
