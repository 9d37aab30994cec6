"""What refreshes and withdrawn deliveries change, worked out by hand on made-up records."""

import datetime as dt

from querela.operators.case_feed import cases_as_records
from querela.plans.monthly_marts import mart_changes, monthly_marts
from querela.plans.reports import expected_final_volume, with_opening
from querela.plans.withdrawal import DistinctSilver
from querela.schema import UPDATE_SCHEMA
from tests.helpers import complaints

DAY = dt.datetime(2024, 5, 2)


def test_mart_changes_name_new_gone_and_changed_months(spark):
    record = lambda company, opened: {"company": company, "problem": "Delay", "opened_at": opened, "answered": "S", "response_days": "2"}
    before = complaints(spark, [record("A", "2024-01-05"), record(None, "2024-01-06"), record("B", "2024-02-01"), record("C", "2024-03-01")])
    after = complaints(spark, [record("A", "2024-01-05"), record(None, "2024-01-06"), record(None, "2024-01-07"), record("C", "2024-03-01"), record("C", "2024-04-01")])
    changes = mart_changes(*(monthly_marts(with_opening(rows)) for rows in (before, after))).collect()
    found = {(r.label, r.opened_month, r.change, r.complaints_before, r.complaints_after) for r in changes if r.mart_name == "company_scorecard"}
    assert found == {(None, 1, "changed", 1, 2), ("B", 2, "gone", 1, None), ("C", 4, "new", None, 1)}
    assert {(r.opened_month, r.rank_in_month_before, r.rank_in_month_after) for r in changes if r.mart_name == "problem_ranking"} == {(1, 1, 1), (2, 1, None), (4, None, 1)}


def test_withdrawn_files_leave_silver_and_copies_take_their_place(spark, workdir):
    rows = complaints(spark, [
        {"protocol": "1", "source_file": "bad", "opened_at": "2024-01-01"}, {"protocol": "1", "source_file": "good", "opened_at": "2024-01-01"},
        {"protocol": "2", "source_file": "bad", "opened_at": "2024-01-01"}, {"protocol": "3", "source_file": "good", "opened_at": "2024-01-01"},
        {"protocol": "3", "source_file": "bad", "opened_at": "2024-01-01"}])
    silver, bad = DistinctSilver(spark, workdir), spark.createDataFrame([("bad",), ("unknown",)], "source_file string")
    silver.create(rows)
    assert silver.read("company_scorecard").first().complaints == 3
    changes = {(r.protocol, r.source_file, r.change) for r in silver.withdraw(rows, bad).collect()}
    assert changes == {("1", "bad", "removed"), ("2", "bad", "removed"), ("1", "good", "restored")}
    assert {(r.protocol, r.source_file) for r in silver.read().collect()} == {("1", "good"), ("3", "good")}
    assert silver.read("company_scorecard").first().complaints == 2
    assert silver.withdraw(rows, bad).count() == 0 and silver.read().count() == 2


def test_expected_volume_grows_like_older_months(spark):
    # January: 2 cases at once, 2 a month later.  February: 3 at once, 1 a month later.  March: 5 so far.
    arrivals = [(1, 1)] * 2 + [(1, 2)] * 2 + [(2, 2)] * 3 + [(2, 3)] + [(3, 3)] * 5
    rows = complaints(spark, [{"opened_at": f"2024-0{m}-01", "loaded_at": dt.datetime(2024, a, 9)} for m, a in arrivals])
    found = {r.opened_month: (r.cases, round(r.expected_cases, 6)) for r in expected_final_volume(rows).collect()}
    assert found == {1: (4, 4.0), 2: (4, 4.0), 3: (5, 8.0)}
    assert expected_final_volume(rows.where("false")).collect() == []


def test_a_case_is_its_latest_record_with_newer_values(spark):
    rows = complaints(spark, [{"protocol": "1", "company": "A", "answered": "N", "city": "X"}, {"protocol": "1", "company": "B", "answered": "N", "city": None}])
    changes = [{"update_id": 1, "protocol": "1", "changed_at": DAY, "answered": "S"}, {"update_id": 2, "protocol": "1", "changed_at": DAY, "status": "Closed"}]
    updates = spark.createDataFrame([tuple(c.get(f.name) for f in UPDATE_SCHEMA) for c in changes], UPDATE_SCHEMA)
    case, = cases_as_records(rows, updates).collect()
    assert (case.company, case.city, case.answered, case.status) == ("B", None, "S", "Closed")
