"""Eight hand-checked complaints through dimensions, fact, wide table and marts."""

import pytest

from querela.plans import marts
from querela.plans.star import DIMENSIONS, StarBuilder, wide_table
from tests.helpers import complaints

# Made-up complaints for the test; unlisted columns hold one constant value.
CONSTANT = {"status": "Closed", "evaluation": "Resolved", "channel": "web", "contacted_company": "S",
            "region_name": "NE", "state": "PE", "area": "transport", "subject": "flight", "problem_group": "g1",
            "classifier_code": "0031", "review_days": 10, "response_deadline": "2024-02-10", "rating": 4}
GOLDEN = [
    ("Zeta", None, "S", "Recife", "delay", "2024-01-05", "2024-01-09", "4"),
    ("Alfa", "M1", "S", None, "bag", "2024-01-05", "2024-02-01", "7"),
    ("Zeta", "M2", "N", "Recife", "bag", "2024-01-20", None, None),
    ("Zeta", "M2", "S", None, "delay", "2024-01-20", "2024-02-01", "5"),
    (None, "M1", "S", "Natal", "refund", "2024-02-01", "2024-02-03", "2,5"),
    ("Alfa", "M3", None, "Natal", "delay", "2023-12-31", "2024-01-05", "-"),
    ("Alfa", "M1", "S", "Recife", "delay", "not-a-date", "2024-02-03", "9"),
    ("Alfa", "M1", "S", "Recife", None, "2024-01-09", "2024-01-20", "2"),
]
FIELDS = ["company", "manager", "answered", "city", "problem", "opened_at", "closed_at", "response_days"]


@pytest.fixture(scope="module")
def star(spark):
    rows = complaints(spark, [{**CONSTANT, **dict(zip(FIELDS, g))} for g in GOLDEN])
    builder = StarBuilder(rows)
    yield builder
    builder.release()


def test_dimensions(star):
    assert [tuple(r) for r in star.dimension("dim_company").orderBy("company_id").collect()] == [
        (1, "Zeta", None), (2, "Alfa", "M1"), (3, None, "M1")]
    status = star.dimension("dim_status").orderBy("status_id").select("status_id", "answered").collect()
    assert [tuple(r) for r in status] == [(1, "S"), (2, "N"), (3, None)]
    loc = star.dimension("dim_location").orderBy("location_id").select("location_id", "city").collect()
    assert [tuple(r) for r in loc] == [(1, "Recife"), (2, None), (3, "Natal")]
    prob = star.dimension("dim_problem").orderBy("problem_id").select("problem_id", "problem").collect()
    assert [tuple(r) for r in prob] == [(1, "delay"), (2, "bag"), (3, "refund"), (4, None)]
    assert [r[0] for r in star.dim_calendar.collect()] == [20231231, 20240105, 20240109, 20240120, 20240201, 20240203]


def test_fact(star):
    got = [tuple(r) for r in star.fact.orderBy("complaint_id").select(
        "complaint_id", "company_id", "status_id", "location_id", "problem_id", "opened_key", "closed_key").collect()]
    assert got == [
        (1, 1, 1, 1, 1, 20240105, 20240109), (2, 2, 1, 2, 2, 20240105, 20240201), (3, 1, 2, 1, 2, 20240120, -1),
        (4, 1, 1, 2, 1, 20240120, 20240201), (5, 3, 1, 3, 3, 20240201, 20240203), (6, 2, 3, 3, 1, 20231231, 20240105),
        (7, 2, 1, 1, 1, -1, 20240203), (8, 2, 1, 1, 4, 20240109, 20240120)]


def test_wide_table(star):
    tables = star.tables()
    wide = wide_table(tables["fact_complaints"], tables, {n: star.dimension_rows(n) for n in [*DIMENSIONS, "dim_calendar"]})
    assert len(wide.columns) == 34
    rows = {r["complaint_id"]: r for r in wide.collect()}
    assert len(rows) == 8
    assert rows[3]["closed_date"] is None and rows[3]["closed_year"] is None
    assert rows[7]["opened_date"] is None and rows[7]["closed_date"] == "2024-02-03"
    assert [rows[i]["manager"] for i in (3, 4, 6)] == [None, None, "M1"]


def _mart(spark, star, name):
    needed = tuple(n for n in marts.MART_INPUTS[name] if n != "fact")
    dims = {n: star.dimension(n) for n in needed}
    facts = star.fact_keys(tuple(n for n in ("dim_company", "dim_status", "dim_problem") if n in needed))
    return {tuple(r) for r in marts.mart(spark, name, facts, dims).collect()}


def test_company_scorecard(spark, star):
    assert _mart(spark, star, "company_scorecard") == {
        ("Zeta", 2024, 1, 3, 4.5, 66.7), ("Alfa", 2024, 1, 2, 4.5, 100.0),
        (None, 2024, 2, 1, None, 100.0), ("Alfa", 2023, 12, 1, None, 0.0)}


def test_root_cause_and_ranking(spark, star):
    assert _mart(spark, star, "root_cause") == {
        (2024, 1, "bag", 2, 7.0, 50.0), (2024, 1, "delay", 2, 4.5, 100.0), (2024, 1, None, 1, 2.0, 100.0),
        (2024, 2, "refund", 1, None, 100.0), (2023, 12, "delay", 1, None, 0.0)}
    assert _mart(spark, star, "problem_ranking") == {
        (2024, 1, "bag", 2, 1), (2024, 1, "delay", 2, 2), (2024, 1, None, 1, 3), (2024, 2, "refund", 1, 1),
        (2023, 12, "delay", 1, 1)}


def test_times_within_one_day_make_one_calendar_row(spark):
    rows = complaints(spark, [{"company": "A", "opened_at": "2024-01-05 08:00:00"},
                              {"company": "A", "opened_at": "2024-01-05 17:00:00"}])
    builder = StarBuilder(rows)
    assert builder.dim_calendar.count() == 1
    tables = builder.tables()
    wide = wide_table(tables["fact_complaints"], tables, {n: builder.dimension_rows(n) for n in DIMENSIONS})
    assert wide.count() == 2
    builder.release()
