"""Reports against results worked out by hand on small made-up complaints."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from querela.operators import changes, cleaning
from querela.plans import reports
from tests.helpers import complaints


def _values(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(v) for v in r))


def test_backlog_at_month_ends(spark):
    # Opened in January: one closed in February, one never. Opened and closed in March: never in a backlog.
    rows = complaints(spark, [{"opened_at": "2024-01-10", "closed_at": "2024-02-03"}, {"opened_at": "2024-01-31"},
                              {"opened_at": "2024-03-02", "closed_at": "05/03/2024"}])
    assert _values(reports.open_backlog_by_month(rows)) == [(2024, 1, 2, 0, 2), (2024, 2, 0, 1, 1), (2024, 3, 1, 1, 1)]


def test_problem_rank_movement(spark):
    month = lambda m, **counts: [{"opened_at": f"2024-{m:02d}-01", "problem": p} for p, n in counts.items() for _ in range(n)]
    rows = complaints(spark, month(1, a=3, b=2, c=1) + month(2, a=1, b=4) + month(4, a=1))
    found = {(r.opened_month, r.problem): (r.rank_in_month, r.prev_rank, r.movement) for r in reports.problem_rank_movement(rows).collect()}
    assert found == {(1, "a"): (1, None, None), (1, "b"): (2, None, None), (1, "c"): (3, None, None),
                     (2, "b"): (1, 2, 1), (2, "a"): (2, 1, -1), (4, "a"): (1, None, None)}


def test_pareto_stops_at_the_first_label_that_reaches_the_share(spark):
    counts = {"a": 5, "b": 2, "d": 1, "c": 1, None: 1}
    rows = complaints(spark, [{"problem": p} for p, n in counts.items() for _ in range(n)])
    assert [tuple(r) for r in reports.pareto_problems(rows).orderBy("position").collect()] == [
        (1, "a", 5, 50.0), (2, "b", 2, 70.0), (3, "c", 1, 80.0)]
    assert reports.pareto_problems(rows, 95).count() == 5


def test_days_and_deadlines(spark):
    rows = complaints(spark, [
        {"company": "A", "opened_at": "2024-01-01", "closed_at": "2024-01-04", "response_deadline": "2024-01-04"},
        {"company": "A", "opened_at": "2024-01-01", "closed_at": "2024-01-11", "response_deadline": "2024-01-10"},
        {"company": "A", "opened_at": "2024-01-01"}])
    assert reports.days_to_close(rows).first().avg_days_to_close == 6.5  # (3 + 10) / 2
    assert 50.0 in tuple(reports.deadline_compliance(rows).first())


def test_quantiles_are_close_in_rank(spark):
    rows = complaints(spark, [{"company": "A", "response_days": str(n)} for n in range(1, 1001)])
    found = reports.response_days_quantiles(rows).first()
    assert found.p50 == pytest.approx(500, abs=10) and found.p90 == pytest.approx(900, abs=10)


def test_rollup_of_nothing_has_a_grand_total(spark):
    assert [tuple(r) for r in reports.company_month_rollup(complaints(spark, [])).collect()] == [("all", None, None, None, 0)]


def test_first_contact_looks_at_first_records_only(spark):
    rows = complaints(spark, [{"protocol": "1", "company": "A", "opened_at": "2024-01-01", "answered": "N"},
                              {"protocol": "1", "company": "B", "opened_at": "2024-01-01", "answered": "S"},
                              {"protocol": "2", "company": "A", "opened_at": "2024-01-09", "answered": "S"},
                              {"protocol": "3", "company": "A", "opened_at": "2024-01-09", "answered": "s"},
                              {"protocol": "4", "company": "A", "answered": "S"}])
    cases = changes.first_records(rows, ["company", "opened_at", "answered"])
    assert _values(reports.first_contact_success(cases)) == [("A", 2024, 1, 3, 1, 33.3)]


def test_resolution_time(spark):
    at = dt.datetime
    rows = complaints(spark, [{"protocol": p, "company": "A", "opened_at": "2024-03-01", "status": s, "loaded_at": at(2024, 3, 1, 12)}
                              for p, s in (("1", "Open"), ("2", "Open"), ("3", " closed - rated"), ("4", None))])
    updates = spark.createDataFrame([
        ("1", at(2024, 2, 1), "Closed"), ("1", at(2024, 3, 4, 1), "CLOSED"), ("1", at(2024, 3, 9), "Closed"),
        ("2", at(2024, 3, 8), "Closed"), ("3", at(2024, 3, 9), "Closed"), ("4", at(2024, 3, 9), "Under review")],
        "protocol string, changed_at timestamp_ntz, status string")
    assert _values(changes.case_resolution_time(rows, updates)) == [("A", 2024, 3, 4, 1, 2, 5.0)]


def test_messages_by_delivery(spark):
    at = dt.datetime
    rows = complaints(spark, [{"protocol": "1"}])
    updates = spark.createDataFrame([(1, "1"), (1, "1"), (2, "X"), (4, "1"), (5, "X")], "update_id long, protocol string")
    listed = [(1, 1, "a", at(2024, 1, 1)), (2, 2, "a", at(2024, 1, 1)), (3, 1, "b", at(2024, 2, 1)), (4, 3, "b", at(2024, 2, 1)), (5, 2, "b", at(2024, 2, 1))]
    deliveries = spark.createDataFrame(listed, "delivery_row_id long, update_id long, delivery_name string, delivered_at timestamp_ntz")
    found = {r.delivery_name: tuple(r)[2:] for r in changes.delivery_reconciliation(deliveries, updates, rows).collect()}
    assert found == {"a": (2, 0, 0, 1), "b": (3, 2, 1, 1), None: (2, 0, 0, 1)}


def test_resent_records_by_file(spark):
    rows = complaints(spark, [{"protocol": "1", "source_file": "a"}, {"protocol": "1", "source_file": "a"},
                              {"protocol": "1", "source_file": "b"}, {"protocol": "2", "source_file": "b"}])
    found = {r.source_file: (r.records, r.resent) for r in cleaning.delivery_reconciliation(rows).collect()}
    assert found == {"a": (2, 1), "b": (2, 1)}
