"""Edge cases: empty input, and dirty text that must clean to the same rows."""

from pyspark.sql import functions as F

from querela.operators.cleaning import ATTRIBUTE_TEXT, clean_silver
from querela.operators.quality import require_clean, star_checks
from querela.plans import reports
from querela.plans.star import StarBuilder
from querela.schema import COMPLAINT_COLUMNS, COMPLAINT_SCHEMA
from querela.sources.tables import complaint_rows


def test_empty_input_gives_empty_tables_and_passing_checks(spark):
    rows = spark.createDataFrame([], COMPLAINT_SCHEMA)
    builder = StarBuilder(rows)
    tables = builder.tables()
    assert all(df.count() == 0 for df in tables.values())
    assert tables["fact_complaints"].columns[:2] == ["complaint_id", "company_id"]
    assert [r[3] for r in require_clean(star_checks(tables))] == [0] * 12
    assert reports.total_volume(rows).collect()[0][0] == 0
    builder.release()


def test_dirty_copies_clean_to_the_same_rows(spark, small_source):
    rows = complaint_rows(spark, small_source)
    # Made-up damage for the test: padded and doubled spaces in every text
    # attribute, ISO dates rewritten day-first, and every tenth record re-sent later.
    padded = {c: F.concat(F.lit("  "), F.regexp_replace(c, " ", "  "), F.lit(" ")) for c in ATTRIBUTE_TEXT}
    iso = F.col("opened_at").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    day_first = F.concat_ws("/", F.substring("opened_at", 9, 2), F.substring("opened_at", 6, 2),
                            F.substring("opened_at", 1, 4))
    dirty = rows.withColumns(padded).withColumn("opened_at", F.when(iso, day_first).otherwise(F.col("opened_at")))
    resent = dirty.where(F.col("src_order") % 10 == 0).withColumn("src_order", F.col("src_order") + 10_000_000)
    dirty = dirty.unionByName(resent).select(*COMPLAINT_COLUMNS)
    assert sorted(clean_silver(dirty).collect()) == sorted(clean_silver(rows).collect())
