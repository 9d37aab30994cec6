"""Repairing conversations whose turns no longer alternate.

A sound conversation is an optional system turn followed by user and assistant in turn.  Its roles are
aligned with such strings by edit distance: a turn may be kept, given the other role or deleted, and empty turns
may be put in.  All strings of one beginning are prefixes of one endless string, so a single table aligns the
turns with every feasible length; only the band around its diagonal is filled that a known repair leaves open.

A long conversation is cut into parts.  Each part is aligned from every state of the grammar to every other; then
the states at the cuts are chosen for the conversation as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from querela.operators.numbering import number_rows
from querela.session import stored

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3  # costs; a truncated turn that stays costs extra
PART_BITS = 8  # a part has up to 2^8 turns
MEMBER_BITS = 6  # so many parts (as a power of two) are joined at once
NEVER = 1 << 40

# States: nothing kept yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
CLOSING = [0, 2 * INSERT, INSERT, 0]  # what it costs to end in a state

REPAIR = "first long, start long, k long, cost array<long>, rank array<int>"


# --------------------------------------------------------------------------- aligning one part

@lru_cache
def endless(first: str, length: int) -> np.ndarray:
    """The alternating string that begins with ``first``, cut at a length."""
    return np.array([*(first + ("ua" if first in "as" else "au") * length)][:length])


def _aligned(turns: str, target: np.ndarray, deletions: int, insertions: int, parity: int, least: int) -> tuple[int, str]:
    """Cost and edits that turn ``turns`` into the cheapest prefix of ``target`` whose length is at least ``least``
    and has the given parity; of equally cheap ones the first by letter."""
    n, width = len(turns), len(target)
    before = np.cumsum([0, *(t != "d" for t in turns)])  # turns that may stay
    cost = np.full((n + 1, width + 1), NEVER)
    ends = np.arange(max(0, before[n] - deletions), min(width, before[n] + insertions) + 1)
    cost[n, ends[(ends % 2 == parity) & (ends >= least)]] = 0
    for i in range(n - 1, -1, -1):
        low, high = max(0, before[i] - deletions), min(width - 1, before[i] + insertions) + 1
        stay = cost[i + 1, low:high] + DELETE
        if turns[i] != "d":
            own = np.where(target[low:high] == turns[i].lower(), 0, np.where(target[low:high] == "s", NEVER, REROLE))
            stay = np.minimum(stay, cost[i + 1, low + 1:high + 1] + own + TRUNCATED * turns[i].isupper())
            ahead = INSERT * np.arange(low, high)
            filled = np.minimum.accumulate((stay + ahead)[::-1])[::-1] - ahead
            if low == 0 and target[0] == "s":  # a system turn is never made up
                filled[0] = stay[0]
            stay = filled
        cost[i, low:high] = np.minimum(stay, NEVER)
    if cost[0, 0] >= NEVER:
        return NEVER, ""
    edits, i, j = [], 0, 0
    while i < n:
        left = cost[i, j]
        if cost[i + 1, j] + DELETE == left:
            edits.append("D")
            i += 1
        elif target[j] != "s" and cost[i, j + 1] + INSERT == left:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if target[j] == turns[i].lower() else "R")
            i, j = i + 1, j + 1
    return int(cost[0, 0]), "".join(edits)


def _prefixes(turns: str, first: str) -> list[tuple[int, str]]:
    """The cheapest repairs to an even and an odd number of turns (two or more after a system turn)."""
    may_stay = [t for t in turns if t != "d"]
    skipped = next((k for k, t in enumerate(may_stay) if t in "sS"), None) if first == "s" else 0
    if not may_stay or skipped is None:
        return [(NEVER, "")] * 2
    # A known repair: delete what comes before the system turn, then only change roles; another turn deleted
    # or put in gives the other parity.  Deleting a truncated turn costs little more than keeping it.
    wrong = sum(a != b.lower() for a, b in zip(endless(first, len(may_stay)), may_stay[skipped:]))
    spare = DELETE * skipped + REROLE * wrong + DELETE + INSERT
    cheap = sum(t.isupper() for t in may_stay)
    deletions = spare // (DELETE - TRUNCATED) if spare <= cheap else cheap + (spare - cheap) // DELETE
    insertions = spare // INSERT
    target = endless(first, len(may_stay) + insertions + 1)
    return [_aligned(turns, target, deletions, insertions, parity, 2 if first == "s" else 1) for parity in (0, 1)]


@lru_cache(maxsize=50_000)
def part_repairs(turns: str) -> tuple[list[int], list[str]]:
    """For each state before a part and each after it (4 x 4, in one list): cost and edits of the best repair.

    A turn is the first letter of its role (``x`` for unknown ones), upper-case if truncated, or ``d`` if it has to
    be deleted.  No repair ends with a turn put in: those belong to what follows.
    """
    none = (DELETE * len(turns), "D" * len(turns))
    user, assistant, system = (_prefixes(turns, first) for first in "uas")
    found = [[(NEVER, "")] * 4 for _ in range(4)]
    for state in (START, SYSTEM, ASSISTANT):
        found[state][USER], found[state][ASSISTANT] = user[1], user[0]
    found[USER][ASSISTANT], found[USER][USER] = assistant[1], assistant[0]
    found[START][USER] = min(found[START][USER], system[0])
    found[START][ASSISTANT] = min(found[START][ASSISTANT], system[1])
    kept = max(((t == "s", k) for k, t in enumerate(turns) if t in "sS"), default=None)
    if kept:  # only a system turn stays
        gain = DELETE if kept[0] else DELETE - TRUNCATED
        found[START][SYSTEM] = (none[0] - gain, "D" * kept[1] + "K" + "D" * (len(turns) - kept[1] - 1))
    for state in range(4):
        found[state][state] = min(found[state][state], none)
    return [c for row in found for c, _ in row], [e for row in found for _, e in row]


def ranks(edits: list) -> list[int]:
    """For each state before, the order of the repairs by what they do."""
    return [sorted(row).index(e) for k in range(0, 16, 4) for row in [edits[k:k + 4]] for e in row]


def _repair_parts(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        found = [part_repairs(turns) for turns in part["turns"]]
        yield part.drop(columns="turns").assign(cost=[c for c, _ in found], rank=[ranks(e) for _, e in found], edits=[e for _, e in found])


# --------------------------------------------------------------------------- choosing states at the cuts

def best_route(costs: np.ndarray, orders: np.ndarray, start: int, end: int) -> tuple[int, list[int]]:
    """Cost of leading consecutive parts from one state to another, and the states on the way."""
    left = np.full((len(costs) + 1, 4), NEVER)
    left[-1, end] = 0
    for k in range(len(costs) - 1, -1, -1):
        left[k] = np.minimum((costs[k] + left[k + 1]).min(axis=1), NEVER)
    if left[0, start] >= NEVER:
        return NEVER, []
    states = [start]
    for k in range(len(costs)):
        fits = np.flatnonzero(costs[k][states[-1]] + left[k + 1] == left[k][states[-1]])
        states.append(int(fits[orders[k][states[-1]][fits].argmin()]))
    return int(left[0, start]), states


def _members(part: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for members in part["members"]:
        yield tuple(np.array([[*m[c]] for m in members]).reshape(-1, 4, 4) for c in ("cost", "rank"))


def _join_members(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for group in groups:
        cost, rank = [], []
        for costs, orders in _members(group):
            routes = [best_route(costs, orders, a, b) for a in range(4) for b in range(4)]
            cost.append([c for c, _ in routes])
            rank.append(ranks([[int(orders[k, s, t]) for k, (s, t) in enumerate(zip(way, way[1:]))] for _, way in routes]))
        yield group[["first", "start", "k"]].assign(cost=cost, rank=rank)


def _split_members(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for group in groups:
        rows = []
        for (costs, orders), members, before, after in zip(_members(group), group["members"], group["before"], group["after"]):
            way = best_route(costs, orders, before, after)[1]
            rows += [(m["first"], s, t) for m, s, t in zip(members, way, way[1:])]
        yield pd.DataFrame(rows, columns=["first", "before", "after"])


def _chosen_states(parts: DataFrame, most: int) -> DataFrame:
    """``first`` and the states ``before`` and ``after`` each part of the cheapest repair.

    ``k`` numbers the parts of the conversation that begins at ``start``; no conversation has more than ``most``.
    Many parts are joined to fewer, whose states are chosen first.
    """
    if most <= 1:
        ends = [F.struct((F.col("cost")[e] + CLOSING[e]).alias("cost"), F.col("rank")[e].alias("rank"), F.lit(e).alias("end")) for e in range(4)]
        return parts.select("first", F.lit(START).alias("before"), F.array_min(F.array(*ends))["end"].alias("after"))
    groups = stored(parts.groupBy("start", F.shiftright("k", MEMBER_BITS).alias("k")).agg(
        F.min("first").alias("first"), F.sort_array(F.collect_list(F.struct("first", "cost", "rank"))).alias("members")), "groups")
    joined = stored(groups.mapInPandas(_join_members, REPAIR), "parts")
    return groups.join(_chosen_states(joined, -(-most >> MEMBER_BITS)), "first").mapInPandas(_split_members, "first long, before int, after int")


# --------------------------------------------------------------------------- conversations

ORDER = ["turn", "role", "head", "hash"]  # rows of a conversation that are equal in all of these are copies


def _ordered(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.substring(text, 1, 64).alias("head"), F.xxhash64(text).alias("hash"), text.alias("text"))


def find_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong in each part of each conversation, and its repair at the least cost for the whole.

    Returns ``conv_id``; ``first``, the place of the part's first turn, and what orders it; how many turns are
    ``blank``, ``duplicate`` or ``truncated`` (each turn's first fault) and how many neighbours are ``illegal``;
    ``cost`` and ``edits``: K keeps a turn, R changes its role, D deletes it, I puts in an empty one.
    """
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = _ordered(turns).select(
        "conv_id", *ORDER, (last == "").alias("blank"), (~last.isin("", ".", "!", "?")).alias("open"),
        F.xxhash64("conv_id", "role", "text").alias("own"), F.xxhash64("text", "role", "conv_id").alias("own2"))
    rows = number_rows(rows, ["conv_id", *ORDER], "place")
    repeated = rows.groupBy("own", "own2").agg(F.min("place").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    duplicate = ~F.col("blank") & F.coalesce(F.col("place") > F.col("earliest"), F.lit(False))
    rows = rows.join(repeated, ["own", "own2"], "left").withColumn("duplicate", duplicate)
    rows = rows.withColumn("truncated", F.col("open") & ~F.col("duplicate"))
    letter = F.substring("role", 1, 1)
    letter = F.when(letter.isin("s", "u", "a"), letter).otherwise("x")
    code = F.when(F.col("blank") | F.col("duplicate"), "d").when(F.col("truncated"), F.upper(letter)).otherwise(letter)
    parts = rows.groupBy("conv_id", F.shiftright("place", PART_BITS).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("place", code.alias("code"), letter.alias("letter"), *ORDER))).alias("all"),
        *[F.count_if(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    parts = stored(parts.select(
        "conv_id", "part", "blank", "duplicate", "truncated", F.col("all")[0]["place"].alias("first"), *[F.col("all")[0][c].alias(c) for c in ORDER],
        F.array_join("all.code", "").alias("turns"), F.array_join("all.letter", "").alias("letters")), "parts")

    whole = parts.groupBy("conv_id").agg(F.min("part").alias("first_part"), F.min("first").alias("start"), F.count("*").alias("n"))
    whole = stored(whole, "conversations").withColumnRenamed("conv_id", "id")
    most = whole.agg(F.max("n")).first()[0] or 1
    found = parts.join(whole, F.col("conv_id").eqNullSafe(F.col("id"))).select("first", "start", (F.col("part") - F.col("first_part")).alias("k"), "turns")
    found = stored(found.mapInPandas(_repair_parts, f"{REPAIR}, edits array<string>"), "repairs")
    at = F.col("before") * 4 + F.col("after") + 1
    ends = found.groupBy("start").agg(F.max("first").alias("first")).select("first", F.lit(True).alias("ends"))
    closing = F.when(F.col("ends"), F.array(*map(F.lit, CLOSING))[F.col("after")]).otherwise(0)
    chosen = found.join(_chosen_states(found.drop("edits"), most), "first").join(ends, "first", "left").select(
        "first", (F.element_at("cost", at) + closing).alias("cost"),
        F.concat(F.element_at("edits", at), F.repeat(F.lit("I"), (closing / INSERT).cast("int"))).alias("edits"))

    # The place before a part's first turn ends another part, maybe of the same conversation.
    before = parts.select((F.col("first") + F.length("letters")).alias("first"), F.col("conv_id").alias("id"), F.right("letters", F.lit(1)).alias("before"))
    letters = F.concat(F.when(F.col("id").eqNullSafe(F.col("conv_id")), F.coalesce("before", F.lit(""))).otherwise(""), "letters")
    neighbours = F.transform(F.sequence(F.lit(1), F.length("letters")), lambda k: F.substr("letters", k, F.lit(2)))
    illegal = F.size(F.filter(neighbours, lambda two: (F.length(two) == 2) & ~two.isin("su", "ua", "au")))
    return (parts.join(before, "first", "left").withColumn("letters", letters).withColumn("illegal", illegal.cast("long")).join(chosen, "first")
            .select("conv_id", "first", *ORDER, "blank", "duplicate", "truncated", "illegal", "cost", "edits"))


def _apply(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, edits, at, place, role = (), "", 0, 0, "user"
        for batch in batches:
            out = []

            def put_in() -> None:
                nonlocal at, place, role
                while edits[at:at + 1] == "I":
                    out.append((current[0], place, "I", role, ""))
                    at, place, role = at + 1, place + 1, "assistant" if role == "user" else "user"

            for conv_id, own_role, text, more in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "edits"))):
                if (conv_id,) != current:
                    current, edits, at, place, role = (conv_id,), "", 0, 0, "user"
                if more is not None:  # comes before the turns it is for
                    edits, at = edits[at:] + more, 0
                else:
                    edit = edits[at]
                    own_role = role if edit == "R" else own_role
                    out.append((conv_id, place, edit, own_role, text))
                    at, place = at + 1, place + 1
                    if edit != "D":
                        role = "assistant" if own_role[:1] == "u" else "user"
                put_in()
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*out) if out else [()] * len(schema), schema)], schema=schema)
    return run


def repair_conversations(turns: DataFrame, repairs: DataFrame | None = None) -> DataFrame:
    """Every turn with its ``edit``, and turns put in: ``conv_id``, ``place``, ``edit``, ``role``, ``text``.

    Turns are ordered by ``turn`` (nulls first), then role and text; null roles and texts count as one space.
    Blank turns and those whose role and text came before are deleted.  The turns left (all but D) are an
    optional system turn, then user and assistant alternating, or none.  A conversation's rows come together and in
    order, streamed through one task with bounded memory.  Other columns are left out.
    """
    repairs = find_repairs(turns) if repairs is None else repairs
    none = F.lit(None).cast("string")
    rows = _ordered(turns).select("conv_id", *ORDER, "text", none.alias("edits")).union(repairs.select("conv_id", *ORDER, none, "edits"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER, F.desc_nulls_last("edits")).select("conv_id", "role", "text", "edits")
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL("place long, edit string, role string, text string")])
    return rows.mapInArrow(_apply(to_arrow_schema(schema)), schema)


def _digest(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, lead = None, None, b""
        for batch in batches:
            out = []
            for conv_id, edit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edit", "role", "text"))):
                if (conv_id,) != current:
                    out += [(*current, digest.hexdigest())] if current else []
                    current, digest, lead = (conv_id,), hashlib.sha256(), b""
                if edit != "D":
                    digest.update(lead + f"{role}:{text}".encode())
                    lead = b"\n"
            yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*out) if out else [()] * 2, schema)], schema=schema)
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((*current, digest.hexdigest()), schema)], schema=schema)
    return run


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated``, ``illegal``,
    the ``cost`` of its repair, its edits in order (``audit``), and ``repaired_sha256`` of the repaired
    ``role:text`` lines.  An empty table gives an empty one."""
    repairs = stored(find_repairs(turns), "repairs")
    audit = F.array_join(F.sort_array(F.collect_list(F.struct("first", "edits")))["edits"], "")
    totals = repairs.groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")], audit.alias("audit"))
    span = F.max("turn").cast("long") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = turns.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).alias("gaps"))
    schema = T.StructType([turns.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    digests = repair_conversations(turns, repairs).mapInArrow(_digest(to_arrow_schema(schema)), schema)
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [gaps, totals, digests])
    return facts.groupBy("conv_id").agg(*[F.max(c).alias(c) for c in facts.columns if c != "conv_id"])
