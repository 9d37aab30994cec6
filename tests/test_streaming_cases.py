"""Streams about cases, stopped and started again, against plain calculations.  All rows are made up."""

import datetime as dt
import random

import pytest

from querela.schema import UPDATE_SCHEMA
from querela.streaming import cases
from tests.helpers import complaints

START = dt.datetime(2024, 3, 1)
WEEK = dt.timedelta(days=7)


def messages(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f.name) for f in UPDATE_SCHEMA) for r in rows], UPDATE_SCHEMA)


def random_messages(seed: int, n: int) -> list[dict]:
    rng = random.Random(seed)
    statuses = ["Closed - rated", " closed", "Open", "Under review", None]
    return [{"update_id": k, "protocol": f"C{rng.randint(0, 11)}", "status": rng.choice(statuses),
             "changed_at": START + dt.timedelta(hours=rng.randint(0, 150 * 24), microseconds=rng.randint(0, 10**6))} for k in range(n)]


def random_records(seed: int) -> list[dict]:
    rng, rows = random.Random(seed), []
    for k in range(24):  # some cases are sent twice
        at = START + dt.timedelta(hours=k * 40)
        deadline = rng.choice([at + dt.timedelta(days=rng.randint(-5, 40)), None])
        rows.append({"protocol": f"C{k % 14}", "company": f"A{k}", "status": rng.choice(["Open", "Closed", None]), "loaded_at": at,
                     "response_deadline": deadline.strftime("%d/%m/%Y") if deadline else "31/02/2024"})
    return rows


def plain_sessions(rows: list[dict]) -> set[tuple]:
    found, last = [], {}
    for at, _, case in sorted((r["changed_at"], r["update_id"], r["protocol"]) for r in rows):
        if case not in last or at - last[case][2] >= WEEK:
            last[case] = [case, at, at, 0]
            found.append(last[case])
        last[case][2:] = [at, last[case][3] + 1]
    return {tuple(s) for s in found}


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_do_not_depend_on_the_order_of_arrival(spark, workdir, seed):
    rows = random_messages(seed, 120)
    rows += [{"update_id": 900 + k, "protocol": "EDGE", "changed_at": START + k * WEEK} for k in range(3)]  # exactly a gap apart
    rows += [{"update_id": 910 + k, "protocol": "BRIDGED", "changed_at": START + dt.timedelta(days=d)} for k, d in enumerate((0, 12, 6))]
    mixed = rows[:-1]
    random.Random(seed).shuffle(mixed)
    arrivals = [mixed[:60], mixed[50:], [rows[-1], *mixed[:5]]]  # some come again, and the last one joins two sessions
    for k, some in enumerate(arrivals):
        messages(spark, some).write.parquet(f"{workdir}/in/part{k}")
        cases.sessions_to_table(spark, f"{workdir}/in/*", f"{workdir}/out", f"{workdir}/checkpoint")
    assert {tuple(r) for r in cases.update_sessions(spark, f"{workdir}/out").collect()} == plain_sessions(rows)


def in_two_parts(spark, workdir, records, updates, run):
    cut = START + dt.timedelta(days=20)
    rows = complaints(spark, records)
    for part in (0, 1):
        rows.where(f"(loaded_at >= timestamp_ntz'{cut}') = {bool(part)}").write.parquet(f"{workdir}/rows/part{part}")
        messages(spark, [u for u in updates if (u["changed_at"] >= cut) == bool(part)]).write.parquet(f"{workdir}/updates/part{part}")
        run(f"{workdir}/rows/*", f"{workdir}/updates/*")
    first = {}
    for r in sorted(rows.collect(), key=lambda r: r["src_order"]):
        first.setdefault(r["protocol"], r)
    return rows, first


@pytest.mark.parametrize("delay", [None, "1 day"])
def test_first_responses_equal_a_join_of_all_rows(spark, workdir, delay):
    updates = random_messages(3, 60)
    first_at = START  # of case C0: responses exactly at both ends of the time allowed
    updates = [u for u in updates if u["protocol"] not in ("C0", "C1")] + [
        {"update_id": 71, "protocol": "C0", "changed_at": first_at + dt.timedelta(days=90)},
        {"update_id": 72, "protocol": "C1", "changed_at": START + dt.timedelta(hours=40)}]
    rows, first = in_two_parts(spark, workdir, random_records(4), updates, lambda r, u: cases.responses_to_table(
        spark, r, u, f"{workdir}/out", f"{workdir}/checkpoint", delay))
    expected = set()
    for case, r in first.items():
        near = [(u["changed_at"], u["update_id"]) for u in updates
                if u["protocol"] == case and dt.timedelta(0) <= u["changed_at"] - r["loaded_at"] <= dt.timedelta(days=90)]
        if near:
            expected.add((case, r["company"], r["loaded_at"], min(near)[1], min(near)[0]))
    assert {tuple(r) for r in cases.first_responses(rows, f"{workdir}/out").collect()} == expected
    assert {"C0", "C1"} <= {e[0] for e in expected}


def test_one_alert_for_each_case_open_at_its_deadline(spark, workdir):
    updates = random_messages(5, 80)
    _, first = in_two_parts(spark, workdir, random_records(6), updates, lambda r, u: cases.alerts_to_table(
        spark, r, u, f"{workdir}/out", f"{workdir}/checkpoint"))
    expected, now = [], max(u["changed_at"] for u in updates)
    for case, r in first.items():
        if r["response_deadline"] == "31/02/2024":
            continue
        deadline = dt.datetime.strptime(r["response_deadline"], "%d/%m/%Y")
        alert_at = max(deadline + dt.timedelta(days=1), r["loaded_at"])
        events = [(r["loaded_at"], -1, r["status"])] + [(u["changed_at"], u["update_id"], u["status"]) for u in updates if u["protocol"] == case and u["status"]]
        status = max((at, number, status or "") for at, number, status in events if at <= alert_at)[2]
        if alert_at <= now and not status.strip().lower().startswith("closed"):
            expected.append((case, r["company"], deadline.date(), alert_at))
    found = [tuple(r) for r in cases.overdue_alerts(spark, f"{workdir}/out").collect()]
    assert sorted(found) == sorted(expected)
    assert len(expected) >= 3


def test_a_late_message_counts_until_its_case_is_decided(spark, workdir):
    """Case A is closed by a message that comes after later ones of another case; B stays open."""
    day = lambda n: START + dt.timedelta(days=n)
    complaints(spark, [{"protocol": c, "status": "Open", "loaded_at": START, "response_deadline": "20/03/2024"} for c in "AB"]).write.parquet(f"{workdir}/rows/1")
    arrivals = [("B", day(10), "Open"), ("A", day(5), "Closed"), ("B", day(30), "Closed"), ("A", day(6), "Open")]
    for k, (case, at, status) in enumerate(arrivals):
        messages(spark, [{"update_id": k, "protocol": case, "changed_at": at, "status": status}]).write.parquet(f"{workdir}/updates/{k}")
        cases.alerts_to_table(spark, f"{workdir}/rows/*", f"{workdir}/updates/*", f"{workdir}/out", f"{workdir}/checkpoint")
    assert [(r.protocol, r.alert_at) for r in cases.overdue_alerts(spark, f"{workdir}/out").collect()] == [("B", dt.datetime(2024, 3, 21))]
