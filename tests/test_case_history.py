"""Case history and reopenings for a very busy case, checked against a brute-force version."""

import datetime as dt

from querela.operators import changes
from tests.helpers import complaints

UPDATE_SCHEMA = ("update_id long, protocol string, changed_at timestamp_ntz, status string, evaluation string, "
                 "answered string, closed_at string, rating long, response_days string, note string")


def _messages(spark):
    # Made-up change messages: one case gets hundreds of them (with ties in time,
    # repeated statuses and re-sent copies), another case a few.
    statuses = ["Open", "Closed - rated", "Closed - rated", "Under review", None, "closed - not rated", "Open"]
    base = dt.datetime(2024, 1, 1)
    msgs = []
    for i in range(600):
        msgs.append((i + 1, "HOT", base + dt.timedelta(hours=i // 3), statuses[i % len(statuses)],
                     None, None, None, None, None, None))
    msgs += [(1000, "P2", base, "Closed", None, None, None, None, None, None),
             (1001, "P2", base + dt.timedelta(days=1), "Open", None, None, None, None, None, None)]
    msgs += msgs[:50]
    return spark.createDataFrame(msgs, UPDATE_SCHEMA), msgs


def _brute_force(rows, msgs):
    events = {}
    for r in rows:
        events.setdefault(r["protocol"], []).append((r["loaded_at"], 0, -1, r["status"]))
    for uid, protocol, at, status, *_ in set(msgs):
        if status is not None and protocol in events:
            events[protocol].append((at, 1, uid, status))
    history, reopened = set(), {}
    for protocol, evs in events.items():
        evs.sort()
        kept = [e for i, e in enumerate(evs) if i == 0 or e[3] != evs[i - 1][3]]
        for v, e in enumerate(kept, start=1):
            nxt = kept[v][0] if v < len(kept) else None
            history.add((protocol, v, e[3], e[0], nxt, nxt is None))
        closed = [bool(e[3]) and e[3].strip().upper().startswith("CLOSED") for e in evs]
        steps = sum(1 for a, b in zip(closed, closed[1:]) if a and not b)
        if steps:
            reopened[protocol] = (steps, evs[-1][3])
    return history, reopened


def test_busy_case_history_matches_brute_force(spark):
    rows_df = complaints(spark, [{"protocol": "HOT", "status": "Open", "loaded_at": dt.datetime(2024, 1, 1)},
                                 {"protocol": "P2", "status": None, "loaded_at": dt.datetime(2024, 1, 1)}])
    updates, msgs = _messages(spark)
    rows = [r.asDict() for r in rows_df.collect()]
    want_history, want_reopened = _brute_force(rows, msgs)
    got_history = {tuple(r) for r in changes.status_history(rows_df, updates).collect()}
    assert got_history == want_history
    got_reopened = {r["protocol"]: (r["reopenings"], r["last_status"]) for r in changes.reopened_cases(rows_df, updates).collect()}
    assert got_reopened == want_reopened
