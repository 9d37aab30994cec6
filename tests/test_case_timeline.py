"""Case timelines, the change feed, monthly marts and misspelled names, against plain calculations.  All rows are made up."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from querela.operators import case_timeline
from querela.operators.case_feed import CaseFeed
from querela.operators.case_timeline import active_cases, daily_case_sketches, status_at_delivery
from querela.operators.conform import misspelled_names
from querela.plans import marts as mart_plans
from querela.plans.monthly_marts import MART_SCHEMAS, MonthlyMarts
from querela.plans.star import StarBuilder
from querela.session import stored
from tests.helpers import bag, complaints

START = dt.datetime(2024, 1, 1)
UPDATES = ("update_id long, protocol string, changed_at timestamp_ntz, status string, evaluation string, answered string, "
           "closed_at string, rating long, response_days string, note string")


def messages(spark, rows):
    return spark.createDataFrame([(i, p, at, s, None, None, None, None, None, None) for i, p, at, s in rows], UPDATES)


def test_status_of_a_busy_case_is_carried_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(case_timeline, "BLOCK_BITS", 3)
    rng = random.Random(2)
    records = [{"protocol": rng.choice(["HOT"] * 5 + ["B", "C"]), "loaded_at": START + dt.timedelta(hours=rng.randrange(400)), "status": rng.choice("XYZ")} for _ in range(80)]
    updates = [(i, rng.choice(["HOT", "HOT", "B", "none"]), START + dt.timedelta(hours=rng.randrange(400)), rng.choice(["P", "Q", None])) for i in range(150)]
    events = defaultdict(list)
    for k, r in enumerate(records):
        if r["protocol"] not in events:
            events[r["protocol"]].append((r["loaded_at"], 0, 0, r["status"]))
    for i, protocol, at, status in updates:
        if status and protocol in events:
            events[protocol].append((at, 1, i, status))
    expected = set()
    for k, r in enumerate(records, 1):
        last = max((e for e in events[r["protocol"]] if e[0] <= r["loaded_at"]), default=(None,) * 4)
        expected.add((k, r["protocol"], r["status"], last[3], last[0]))
    found = status_at_delivery(complaints(spark, records), messages(spark, updates + updates[:40]))
    assert {tuple(r) for r in found.collect()} == expected


def test_feed_ignores_late_and_repeated_deliveries(spark, workdir):
    feed = CaseFeed(spark, workdir)
    feed.create(complaints(spark, [{"protocol": "A", "status": "open"}, {"protocol": "B", "status": None}]))
    updates = messages(spark, [(1, "A", START, "review"), (2, "A", START + dt.timedelta(1), "closed"), (3, "A", START, "late"),
                               (4, "B", START, "open"), (5, "C", START, "unknown case")])
    deliveries = spark.createDataFrame([(1, 1, "first", START), (2, 2, "first", START), (3, 3, "second", START + dt.timedelta(9)),
                                        (4, 4, "second", START + dt.timedelta(9)), (5, 5, "second", START + dt.timedelta(9)), (6, 1, "second", START + dt.timedelta(9))],
                                       "delivery_row_id long, update_id long, delivery_name string, delivered_at timestamp_ntz")
    expected = {("first", "A", "status", "open", "closed"), ("second", "B", "status", None, "open")}
    feed.offer(updates, deliveries.where("delivery_name = 'first'"))
    for _ in range(2):
        feed.offer(updates, deliveries)
        assert bag(feed.changes().collect()) == bag(expected)
    assert {r.protocol: r.newest.value for r in feed.state().where("field = 'status'").collect()} == {"A": "closed", "B": "open"}


def test_untouched_months_keep_their_files(spark, workdir, small_source):
    rows = spark.read.parquet(f"{small_source}/complaint_rows.parquet")
    late = F.col("loaded_at") >= F.lit("2025-01-01").cast("timestamp_ntz")
    marts = MonthlyMarts(spark, workdir)
    marts.deliver(rows.where(~late))
    before = {(r.mart_name, r.month): r.folder for r in marts.months().collect()}
    marts.deliver(rows.where(late))
    after = {(r.mart_name, r.month): r.folder for r in marts.months().collect()}
    rewritten = {(r.mart_name, r.opened_year * 100 + r.opened_month) for r in marts.summary().where("rewritten").collect()}
    assert 0 < len(rewritten) < len(after)
    assert {k for k in after if before.get(k) != after[k]} == rewritten
    star = StarBuilder(rows)
    tables = star.tables()
    for name, schema in MART_SCHEMAS.items():
        whole = mart_plans.mart(spark, name, tables["fact_complaints"], tables)
        columns = whole.columns
        assert bag(marts.mart(name).select(*columns).collect()) == bag(whole.collect())
    star.release()


def test_periods_are_answered_from_daily_sketches(spark, small_source):
    rows, updates = (spark.read.parquet(f"{small_source}/{t}.parquet") for t in ("complaint_rows", "complaint_updates"))
    found = active_cases(stored(daily_case_sketches(rows, updates), "sketches"), [("2020-02-10", "2021-07-19"), ("1999-01-01", "1999-12-31")]).collect()
    company = {r.protocol: r.company for r in rows.orderBy(F.desc("src_order")).select("protocol", "company").collect()}
    days, cases = defaultdict(set), defaultdict(set)
    for protocol, at in [tuple(r) for r in rows.select("protocol", "loaded_at").union(updates.select("protocol", "changed_at")).collect()]:
        if protocol in company and dt.date(2020, 2, 10) <= at.date() <= dt.date(2021, 7, 19):
            days[company[protocol]].add(at.date())
            cases[company[protocol]].add(protocol)
    assert {r.company: r.active_days for r in found} == {c: len(d) for c, d in days.items()}
    near = [abs(r.active_cases - len(cases[r.company])) <= 0.05 * len(cases[r.company]) for r in found]
    assert sum(near) >= 0.95 * len(near)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


@pytest.mark.parametrize("letters", ["ab", "abcdeé "])
def test_misspelled_names_equal_comparison_of_all_pairs(spark, letters):
    rng = random.Random(4)
    names = ["".join(rng.choices(letters, k=rng.randint(1, 9))).strip() or "a" for _ in range(120)]
    names = [" ".join(n.split()) for n in names]
    typed = sorted({"".join(c for c in n if rng.random() > .15) for n in names} | {"", "zzz"})
    registry = spark.createDataFrame(list(enumerate(names)), "registry_id long, trade_name string")
    found = misspelled_names(spark.createDataFrame([(t, 1) for t in typed], "typed_name string, complaints long"), registry)
    assert "NestedLoop" not in found._jdf.queryExecution().toString() and "Cartesian" not in found._jdf.queryExecution().toString()
    for r in found.collect():
        near = sorted((edits(r.typed_name, n), i) for i, n in enumerate(names) if edits(r.typed_name, n) <= 2)
        assert (r.candidates, r.distance, r.registry_id) == (len(near), *(near[0] if near else (None, None))), r
