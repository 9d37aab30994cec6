"""Invariants of the star and the reports on the delivered tables."""

from pyspark.sql import functions as F

from querela.operators import changes
from querela.operators.numbering import number_integers, number_rows
from querela.plans import reports
from querela.plans.star import DIMENSIONS, StarBuilder
from querela.sources.tables import complaint_rows, complaint_updates


def test_fact_has_one_row_per_record_and_dense_ids(spark, small_source):
    rows = complaint_rows(spark, small_source)
    builder = StarBuilder(rows)
    fact = builder.fact
    n = rows.count()
    stats = fact.agg(F.count("*"), F.min("complaint_id"), F.max("complaint_id"), F.count_distinct("complaint_id")).collect()[0]
    assert tuple(stats) == (n, 1, n, n)
    for name, spec in DIMENSIONS.items():
        dim = builder.dimension(name)
        k = dim.count()
        assert tuple(dim.agg(F.min(spec.key), F.max(spec.key), F.count_distinct(spec.key)).collect()[0]) == (1, k, k)
    builder.release()


def test_repartitioning_changes_no_key(spark, small_source):
    rows = complaint_rows(spark, small_source)
    a, b = StarBuilder(rows), StarBuilder(rows.repartition(7, "company"))
    for name in DIMENSIONS:
        assert sorted(a.dimension(name).collect()) == sorted(b.dimension(name).collect())
    assert sorted(a.fact.collect()) == sorted(b.fact.collect())
    a.release()
    b.release()


def test_monthly_counts_add_up_to_dated_rows(spark, small_source):
    rows = complaint_rows(spark, small_source)
    dated = reports.with_opening(rows).count()
    assert reports.monthly_trend(rows).agg(F.sum("complaints")).collect()[0][0] == dated
    rollup = reports.company_month_rollup(rows)
    for level in ("month", "year", "company", "all"):
        assert rollup.where(F.col("level") == level).agg(F.sum("complaints")).collect()[0][0] == dated


def test_number_rows_with_more_ranges_than_rows_and_empty_input(spark):
    df = spark.createDataFrame([(x,) for x in (50, 10, 40, 20, 30)], "v long")
    for numbered in (number_rows(df, "v", "id", ranges=16), number_integers(df, "v", "id", range_bits=4)):
        assert sorted((r["v"], r["id"]) for r in numbered.collect()) == [(10, 1), (20, 2), (30, 3), (40, 4), (50, 5)]
    assert number_rows(df.where("v < 0"), "v", "id").count() == number_integers(df.where("v < 0"), "v", "id").count() == 0


def test_numbers_are_the_same_without_caches(spark, small_source, monkeypatch):
    monkeypatch.setattr(number_integers, "__defaults__", (None, 7))  # so that there are several ranges
    rows, updates = complaint_rows(spark, small_source), complaint_updates(spark, small_source)
    star = StarBuilder(rows)
    frames = [star.fact, star.dimension("dim_problem"), changes.status_history(rows, updates), changes.reopened_cases(rows, updates)]
    before = [sorted(map(str, df.collect())) for df in frames]
    spark.catalog.clearCache()
    assert [sorted(map(str, df.collect())) for df in frames] == before
    assert [r[0] for r in frames[0].select("complaint_id").orderBy("complaint_id").collect()] == list(range(1, rows.count() + 1))


def test_lookup_without_broadcast_gives_the_same_keys(spark, small_source):
    rows = complaint_rows(spark, small_source)
    shipped, shuffled = StarBuilder(rows), StarBuilder(rows, broadcast_rows=0)
    assert sorted(map(str, shipped.fact_keys().collect())) == sorted(map(str, shuffled.fact_keys().collect()))


def test_approximate_distinct_and_quantiles_are_close(spark, small_source):
    rows = complaint_rows(spark, small_source)
    approx = reports.approx_distinct_protocols(rows)
    exact = reports.with_opening(rows).groupBy("company", "opened_year", "opened_month").agg(
        F.count_distinct("protocol").alias("exact"))
    joined = approx.join(exact, approx["company"].eqNullSafe(exact["company"]) &
                         (approx["opened_year"] == exact["opened_year"]) &
                         (approx["opened_month"] == exact["opened_month"]))
    within = joined.agg(F.avg((F.abs(F.col("distinct_protocols") - F.col("exact")) <= 0.05 * F.col("exact"))
                              .cast("double"))).collect()[0][0]
    assert within >= 0.95
    quant = reports.response_days_quantiles(rows).collect()
    assert quant and all(r["p50"] <= r["p90"] for r in quant)
