"""Loads and refreshes: checks before publishing, create-if-absent, CSV intake,
incremental append, case-state merge and a restarted stream."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from querela.operators import changes
from querela.operators.quality import CheckFailed
from querela.plans import warehouse
from querela.plans.star import StarBuilder
from querela.schema import COMPLAINT_COLUMNS, COMPLAINT_SCHEMA
from querela.sources.csv_intake import read_delivered_csv, write_delivered_csv
from querela.streaming import intake
from tests.helpers import complaints


def _rows(spark, n, company="Zeta"):
    return complaints(spark, [{"company": company if i % 2 else "Alfa", "opened_at": f"2024-01-{i + 1:02d}",
                               "answered": "S"} for i in range(n)])


def test_failed_check_publishes_nothing(spark, workdir):
    builder = StarBuilder(_rows(spark, 3))
    tables = builder.tables()
    broken = tables["dim_company"].unionByName(tables["dim_company"])

    class Broken:
        def tables(self):
            return {**tables, "dim_company": broken}

    with pytest.raises(CheckFailed, match="dim_company.company_id"):
        warehouse.publish_star(spark, Broken(), f"{workdir}/gold")
    assert not os.path.exists(f"{workdir}/gold")
    builder.release()


def test_second_load_keeps_existing_star_unless_it_replaces(spark, workdir):
    first, second = StarBuilder(_rows(spark, 3)), StarBuilder(_rows(spark, 8, company="Beta"))
    facts = lambda published: published.table("fact_complaints").count()
    assert facts(warehouse.publish_star(spark, first, f"{workdir}/gold")) == 3
    assert facts(warehouse.publish_star(spark, second, f"{workdir}/gold")) == 3
    assert facts(warehouse.publish_star(spark, second, f"{workdir}/gold", replace=True)) == 8
    first.release()
    second.release()


def test_interrupted_load_leaves_no_mixed_star(spark, workdir):
    class Stops:
        def tables(self):
            tables = StarBuilder(_rows(spark, 5, company="Beta")).tables()
            failing = tables["dim_status"].withColumn("status", F.raise_error(F.lit("stopped")).cast("string"))
            return {**tables, "dim_status": failing}

    with pytest.raises(Exception, match="stopped"):
        warehouse.publish_star(spark, Stops(), f"{workdir}/gold")
    assert warehouse.published_star(spark, f"{workdir}/gold") is None
    published = warehouse.publish_star(spark, StarBuilder(_rows(spark, 8)), f"{workdir}/gold")
    wide = warehouse.wide_from_published(published)
    assert {r.company for r in wide.select("company").collect()} == {"Alfa", "Zeta"} and wide.count() == 8


def test_second_refresh_replaces_everything(spark, workdir):
    for run, n in enumerate((3, 9)):
        write_delivered_csv(_rows(spark, n), f"{workdir}/in{run}", COMPLAINT_COLUMNS)
        made = warehouse.refresh_warehouse(spark, f"{workdir}/in{run}", f"{workdir}/warehouse", "mart_refreshed")
        counts = {r.object_name: r.row_count for r in made.collect()}
        assert counts["silver"] == counts["fact_complaints"] == counts["wide_table"] == n
        marts = spark.table("mart_refreshed.company_scorecard").agg(F.sum("complaints")).first()[0]
        assert marts == n
    spark.sql("CREATE VIEW mart_refreshed.stale AS SELECT 1 AS x")
    warehouse.reset_namespace(spark, "mart_refreshed")
    assert not spark.catalog.tableExists("mart_refreshed.stale")


def test_files_are_read_by_their_own_header(spark, workdir):
    rows = complaints(spark, [{"company": "A", "manager": "M", "source_file": f"f{k}", "city": 'x;"y"'} for k in range(3)])
    layouts = [(COMPLAINT_COLUMNS, "csv", None), (COMPLAINT_COLUMNS[::-1], "TXT", None), (COMPLAINT_COLUMNS[:20], "csv", "gzip")]
    for k, (columns, extension, codec) in enumerate(layouts):
        part = rows.where(f"source_file = 'f{k}'").select(*columns)
        write_delivered_csv(part, f"{workdir}/in/{k}", columns, extension=extension, compression=codec)
    found = read_delivered_csv(spark, f"{workdir}/in", COMPLAINT_SCHEMA, same_columns=False)
    assert sorted(found.collect()) == sorted(rows.collect())
    with pytest.raises(ValueError, match="missing"):
        read_delivered_csv(spark, f"{workdir}/in", COMPLAINT_SCHEMA)


def test_records_move_to_their_file_as_one_text_each(spark, workdir, monkeypatch):
    odd = ["", None, " a ", '"', 'x;"y"', "a\\", "\\\"", "#a", "a\nb"]  # made up for the test
    rows = complaints(spark, [{"city": text, "source_file": f"f{k % 2}", "rating": k} for k, text in enumerate(odd)])
    moved, kind = [], type(rows)
    repartition = kind.repartition
    monkeypatch.setattr(kind, "repartition", lambda df, *to: moved.append(len(df.columns)) or repartition(df, *to))
    write_delivered_csv(rows, f"{workdir}/in", COMPLAINT_COLUMNS, null_value="\\N")
    assert moved == [2]  # the file and the record
    found = read_delivered_csv(spark, f"{workdir}/in", COMPLAINT_SCHEMA, multi_line=True, null_value="\\N")
    assert sorted(found.collect()) == sorted(rows.collect())


def test_csv_dialect_and_declared_types(spark, workdir):
    header = ";".join(" " + c.replace("_", " ").title() + " " for c in COMPLAINT_COLUMNS)
    values = {c: "" for c in COMPLAINT_COLUMNS}
    values.update({"src_order": "1", "protocol": "0042", "loaded_at": "2024-03-01 10:00:00.000000",
                   "source_file": "a.csv", "company": " São Air ", "classifier_code": "007", "review_days": "3",
                   "rating": "5", "opened_at": "02/03/2024"})
    os.makedirs(f"{workdir}/in")
    with open(f"{workdir}/in/a.csv", "w", encoding="iso-8859-1") as fh:
        fh.write(header + "\n" + ";".join(values[c] for c in COMPLAINT_COLUMNS) + "\n")
    df = read_delivered_csv(spark, f"{workdir}/in", COMPLAINT_SCHEMA, sep=";", encoding="ISO-8859-1")
    row = df.collect()[0]
    assert df.schema == COMPLAINT_SCHEMA
    assert (row["company"], row["classifier_code"], row["protocol"], row["opened_at"]) == (" São Air ", "007", "0042", "02/03/2024")
    assert row["loaded_at"] == dt.datetime(2024, 3, 1, 10, 0) and row["rating"] == 5


def test_incremental_append_skips_repeated_deliveries(spark, workdir):
    rows = complaints(spark, [{"company": "A", "source_file": f"d{i % 3}.csv"} for i in range(9)])
    silver, log = f"{workdir}/silver", f"{workdir}/log"
    warehouse.append_new_deliveries(spark, rows.where("source_file = 'd0.csv'"), silver, log, 1)
    warehouse.append_new_deliveries(spark, rows, silver, log, 2)
    warehouse.append_new_deliveries(spark, rows, silver, log, 3)
    stored = warehouse.read_appended_silver(spark, silver, log, COMPLAINT_COLUMNS)
    assert sorted(stored.collect()) == sorted(rows.collect())
    summary = {r["source_file"]: (r["appended"], r["skipped_reloads"]) for r in warehouse.load_log_summary(spark, log).collect()}
    assert summary == {"d0.csv": (3, 2), "d1.csv": (3, 1), "d2.csv": (3, 1)}


def test_merge_changes_is_idempotent_and_order_free(spark):
    rows = complaints(spark, [{"protocol": "P1", "company": "A", "status": "Open"},
                              {"protocol": "P2", "company": "B", "status": "Open"}])
    schema = "update_id long, protocol string, changed_at timestamp_ntz, status string, evaluation string, " \
             "answered string, closed_at string, rating long, response_days string, note string"
    t = dt.datetime
    msgs = spark.createDataFrame([
        (2, "P1", t(2024, 1, 3), "Closed", None, "S", None, None, None, None),
        (1, "P1", t(2024, 1, 2), "Review", "Resolved", None, None, 3, None, None),
        (1, "P1", t(2024, 1, 2), "Review", "Resolved", None, None, 3, None, None),
        (3, "P9", t(2024, 1, 1), "Closed", None, None, None, None, None, None),
    ], schema)
    state, applied = changes.merge_changes(changes.base_state(rows), msgs)
    again, _ = changes.merge_changes(state, msgs, applied)
    got = {r["protocol"]: r for r in changes.public_state(again).collect()}
    assert (got["P1"]["status"], got["P1"]["evaluation"], got["P1"]["answered"], got["P1"]["rating"]) == ("Closed", "Resolved", "S", 3)
    assert got["P1"]["updates_applied"] == 2 and got["P2"]["updates_applied"] == 0
    assert "P9" not in got
    late_first, _ = changes.merge_changes(changes.base_state(rows), msgs.where("update_id = 2"))
    late_then, _ = changes.merge_changes(late_first, msgs.where("update_id = 1"))
    assert changes.public_state(late_then).where("protocol = 'P1'").collect()[0]["status"] == "Closed"


def test_stream_restart_loses_and_duplicates_nothing(spark, workdir):
    rows = complaints(spark, [{"company": "A", "opened_at": "2024-01-05"} for _ in range(10)])
    source, silver, ckpt = f"{workdir}/in", f"{workdir}/silver", f"{workdir}/ckpt"
    rows.where("src_order <= 5").write.parquet(f"{source}/p1")
    intake.ingest_to_silver(spark, source + "/*", silver, ckpt)
    rows.where("src_order > 5").write.parquet(f"{source}/p2")
    intake.ingest_to_silver(spark, source + "/*", silver, ckpt)
    intake.ingest_to_silver(spark, source + "/*", silver, ckpt)
    stored = spark.read.schema(COMPLAINT_SCHEMA).parquet(silver)
    assert sorted(stored.collect()) == sorted(rows.collect())
    assert stored.agg(F.count_distinct("src_order")).collect()[0][0] == 10


MESSAGES = "update_id long, protocol string, changed_at timestamp_ntz, status string, evaluation string, " \
           "answered string, closed_at string, rating long, response_days string, note string"


def test_stored_state_merges_once_even_if_a_run_stops(spark, workdir, monkeypatch):
    rows = complaints(spark, [{"protocol": f"P{i}", "company": "A", "status": "Open"} for i in range(40)])
    message = lambda k, case: (k, case, dt.datetime(2024, 1, 2), "Closed", None, None, None, None, None, None)
    updates = spark.createDataFrame([message(1, "P1"), message(2, "NOPE")], MESSAGES)
    table = changes.CaseStateTable(spark, f"{workdir}/state")
    table.create(rows, cases_per_bucket=10)
    before = table._buckets()
    with monkeypatch.context() as patch:  # the run stops after writing, before its work counts
        patch.setattr(table.versions, "record", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            table.merge(updates)
    assert changes.public_state(table.read()).agg(F.sum("updates_applied")).first()[0] == 0
    assert [table.merge(updates) for _ in range(2)] == [1, 0]
    final = {r["protocol"]: r for r in changes.public_state(table.read()).collect()}
    assert len(final) == 40 and final["P1"]["status"] == "Closed" and final["P1"]["updates_applied"] == 1
    assert [r["protocol"] for r in table.orphans().collect()] == ["NOPE"]
    changed = {b for b, (state, _) in table._buckets().items() if state != before[b][0]}
    assert len(before) == 5 and len(changed) == 1


def test_small_delivery_opens_only_its_own_buckets(spark, workdir, monkeypatch):
    rows = complaints(spark, [{"protocol": f"P{i}", "company": "A", "status": "Open"} for i in range(40)])
    message = lambda k, case: (k, case, dt.datetime(2024, 1, k), "Closed", None, None, None, None, None, None)
    table = changes.CaseStateTable(spark, f"{workdir}/state")
    table.create(rows, cases_per_bucket=10)
    every = [message(k + 1, f"P{k}") for k in range(20)] + [message(21, None), message(22, "NOPE")]
    assert table.merge(spark.createDataFrame(every, MESSAGES)) == 20
    opened, read = set(), table._read
    monkeypatch.setattr(table, "_read", lambda paths, schema: read(opened.update(paths := [*paths]) or paths, schema))
    assert table.merge(spark.createDataFrame([every[3], message(23, "P3"), message(24, "P3")], MESSAGES)) == 2
    assert len({path.rsplit("=", 1)[1] for path in opened}) == 1
    final = {r["protocol"]: r["updates_applied"] for r in table.read().collect()}
    assert final == {f"P{i}": 3 if i == 3 else int(i < 20) for i in range(40)}
    assert sorted(r["update_id"] for r in table.orphans().collect()) == [21, 22]


def test_interrupted_delivery_is_not_read_and_loads_again(spark, workdir):
    rows = complaints(spark, [{"company": "A", "source_file": "d0.csv"} for _ in range(4)])
    silver, log = f"{workdir}/silver", f"{workdir}/log"
    # Rows written without their log entry, as when a run stops in between.
    rows.withColumn("load_id", F.lit("stopped")).select(*[c for c in rows.columns if c != "source_file"],
                                                        "load_id", "source_file") \
        .write.partitionBy("source_file").parquet(silver)
    warehouse.append_new_deliveries(spark, rows, silver, log, 1)
    stored = warehouse.read_appended_silver(spark, silver, log, COMPLAINT_COLUMNS)
    assert sorted(stored.collect()) == sorted(rows.collect())


def test_dimension_keys_outlive_a_stopped_and_a_repeated_load(spark, workdir, monkeypatch):
    batch = lambda *names: complaints(spark, [{"company": n} for n in names])
    extend = lambda rows, load: warehouse.extend_dimension(spark, f"{workdir}/dim", rows, ["company"], "company_id", load)
    extend(batch("B", None, "B"), 1)
    with monkeypatch.context() as patch:  # stops once its rows are written, before they count
        patch.setattr(warehouse.Versions, "record", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            extend(batch("C", "A"), 2)
    for load in (2, 3):
        extend(batch("A", "B", "C", None), load)
    found = warehouse.extended_dimension(spark, f"{workdir}/dim").collect()
    assert {tuple(r) for r in found} == {(1, "B", 1), (2, None, 1), (3, "A", 2), (4, "C", 2)} and len(found) == 4
