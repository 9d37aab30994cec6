"""Only records that come again are grouped; the results are those of grouping all.  All rows are made up."""

from querela.operators import changes, cleaning
from querela.operators.repeated import split_repeated
from tests.helpers import complaints


def test_values_of_their_own_are_set_apart(spark):
    rows = [(1, "a", None), (2, None, "b"), (3, "a", None), (4, "b", "a"), (5, None, None), (6, None, None)]
    frame = spark.createDataFrame(rows, "k long, x string, y string")
    for held in (100, 0):
        once, again = ([tuple(r) for r in part.collect()] for part in split_repeated(frame, ["x", "y"], held))
        assert sorted(once + again) == sorted(rows)
        assert {r[0] for r in again} >= {1, 3, 5, 6}
        assert (4 in {r[0] for r in once}) == bool(held)


def test_only_copies_are_grouped(spark, monkeypatch):
    grouped, group = [], cleaning._first_of_copies
    monkeypatch.setattr(cleaning, "_first_of_copies", lambda rows, *more: grouped.append(rows.count()) or group(rows, *more))
    rows = complaints(spark, [{"protocol": p, "company": c} for p, c in (("A", "x"), ("B", "x"), ("A", "x"), ("A", " x "), ("C", None), ("D", ""))])
    assert sorted(r.src_order for r in cleaning.dedup_records(rows).collect()) == [1, 2, 4, 5, 6]
    assert sorted(r.src_order for r in cleaning.clean_silver(rows).collect()) == [1, 2, 5, 6]
    assert grouped == [2, 3]


def test_conflicts_and_latest_records(spark):
    rows = complaints(spark, [{"protocol": p, "company": c} for p, c in (("A", "x"), ("B", "x"), ("A", "y"), ("C", "z"), ("C", "z"), (None, "n"), (None, "m"))])
    assert {tuple(r) for r in cleaning.protocol_conflicts(rows).collect()} == {("A", 2, 2, 1, 3), (None, 2, 2, 6, 7)}
    assert {tuple(r) for r in changes.latest_records(rows, ["company"]).collect()} == {("A", 3, "y"), ("B", 2, "x"), ("C", 5, "z"), (None, 7, "m")}
    resent, = cleaning.delivery_reconciliation(rows).collect()
    assert (resent.records, resent.resent) == (7, 1)
