"""Conversation repair, against a search over all edits.  All turns here are made up."""

import hashlib
import random
from functools import cache

import pytest

from querela.llm import conversations
from querela.llm.conversations import part_repairs, repair_conversations, repair_report

SCHEMA = "conv_id long, turn int, role string, text string, source string"


def best_repair(turns: str) -> tuple[int, str]:
    """Cheapest edits of a whole conversation, by trying every edit at every turn."""
    @cache
    def best(i: int, state: str) -> tuple[int, str]:
        if i == len(turns):
            missing = {"": 0, "a": 0, "s": 2, "u": 1}[state]
            return 3 * missing, "I" * missing
        following = "a" if state == "u" else "u"
        cost, edits = best(i + 1, state)
        found = [(cost + 4, "D" + edits)]
        if turns[i] != "d":
            # A turn put in is followed by a turn that stays: one put in before a deletion could as well come after it.
            for put_in in (0, 1, 2):
                at, to = state, following
                for _ in range(put_in):
                    at, to = to, "a" if to == "u" else "u"
                own, extra = turns[i].lower(), 3 * turns[i].isupper() + 3 * put_in
                if own == to:
                    cost, edits = best(i + 1, to)
                    found.append((cost + extra, "I" * put_in + "K" + edits))
                else:
                    cost, edits = best(i + 1, to)
                    found.append((cost + extra + 3, "I" * put_in + "R" + edits))
                if own == "s" and at == "" and not put_in:
                    cost, edits = best(i + 1, "s")
                    found.append((cost + extra, "K" + edits))
        return min(found)
    return best(0, "")


def whole_repair(turns: str) -> tuple[int, str]:
    costs, edits = part_repairs(turns)
    return min((costs[e] + conversations.CLOSING[e], edits[e] + "I" * (conversations.CLOSING[e] // 3)) for e in range(4))


def test_alignment_equals_search_over_all_edits():
    rng = random.Random(5)
    for n in range(1, 9):
        for _ in range(150):
            turns = "".join(rng.choice("sssuuuuaaaaxdSUAX") for _ in range(n))
            assert whole_repair(turns) == best_repair(turns), turns
    for turns in ("u" * 40, "s" * 20, "d" * 30, "ua" * 30 + "U" * 9, "sSsSu"):
        assert whole_repair(turns) == best_repair(turns), turns


def damaged(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for turn in range(n):
        text = rng.choice([f"Made-up text {turn}.", f"cut off {turn}", "Again.", "", " \n", None])
        rows.append((seed, turn if rng.random() < .9 else None, rng.choice(["user", "assistant", "user", "assistant", "system", None]), text, "x"))
    return rows


def expected(rows: list[tuple]) -> dict:
    rows = sorted(((t, r or " ", " " if x is None else x) for _, t, r, x, _ in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, code, counts = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        letter = role[0] if role[0] in "sua" else "x"
        if not text.strip(" \t\n\v\f\r"):
            fault, letter = "blank", "d"
        elif (role, text) in seen:
            fault, letter = "duplicate", "d"
        elif text.strip()[-1] not in ".!?":
            fault, letter = "truncated", letter.upper()
        else:
            fault = None
        seen.add((role, text))
        code += letter
        if fault:
            counts[fault] += 1
    letters = [r[1][0] for r in rows]
    turns = {t for t, *_ in rows if t is not None}
    cost, audit = best_repair(code)
    out, k, role = [], 0, "user"
    for edit in audit:
        if edit == "I":
            out.append(f"{role}:")
        else:
            _, own, text = rows[k]
            k += 1
            if edit == "D":
                continue
            own = role if edit == "R" else own
            out.append(f"{own}:{text}")
            role = own
        role = "assistant" if role == "user" else "user"
    return counts | {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, "cost": cost, "audit": audit,
                     "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(letters, letters[1:])),
                     "repaired_sha256": hashlib.sha256("\n".join(out).encode()).hexdigest()}


@pytest.mark.parametrize("part_bits", [8, 2])
def test_report_equals_plain_calculation(spark, monkeypatch, part_bits):
    """Also where conversations are cut into parts of four turns, and two parts at a time are joined."""
    monkeypatch.setattr(conversations, "PART_BITS", part_bits)
    monkeypatch.setattr(conversations, "MEMBER_BITS", 1)
    by_id = {seed: damaged(seed, 1 + seed % 23) for seed in range(60)}
    by_id[None] = [(None, *r[1:]) for r in damaged(99, 7)]
    turns = spark.createDataFrame([r for rows in by_id.values() for r in rows], SCHEMA)
    found = {r.conv_id: r.asDict() for r in repair_report(turns).collect()}
    assert found.keys() == by_id.keys()
    for conv_id, rows in by_id.items():
        assert {k: v for k, v in found[conv_id].items() if k != "conv_id"} == expected(rows), rows


def test_repaired_turns_alternate(spark):
    turns = spark.createDataFrame([r for seed in range(20) for r in damaged(seed, 12)], SCHEMA)
    left = {}
    for r in repair_conversations(turns).collect():
        if r.edit != "D":
            left[r.conv_id] = left.get(r.conv_id, "") + r.role[0]
    for roles in left.values():
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2)


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
