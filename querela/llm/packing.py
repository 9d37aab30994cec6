"""Packing documents into training sequences of several permitted lengths, best fit first."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEQUENCE_LENGTHS = (2048, 4096, 8192, 16384)
PIECES_PER_TASK = 50_000  # packed together; enough for nearly full sequences
FIXED_COST = 256.0  # what any sequence costs besides its tokens, in tokens
ATTENTION_SCALE = 65536.0  # length at which attention costs as much as everything else


def sequence_cost(length: int) -> float:
    """Relative cost of training on a sequence, padding included."""
    return FIXED_COST + length + length * length / ATTENTION_SCALE


def best_fit(lengths: np.ndarray, permitted: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put pieces, longest first, into sequences: for each piece its sequence and offset, and each sequence's length.

    A piece goes where it leaves the least room.  If it fits nowhere, a sequence is opened whose length costs
    least for each token that it can still receive.  At last every sequence shrinks to the shortest permitted
    length that holds its contents.
    """
    permitted = sorted(permitted)
    cost = {size: sequence_cost(size) for size in permitted}
    open_by_room: list[list[int]] = [[] for _ in range(permitted[-1] + 1)]
    rooms = 0  # bit r is set if a sequence with room r is open
    used: list[int] = []
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left = int(lengths.sum())
    for k, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((size for size in permitted if size >= length), key=lambda size: (cost[size] / min(size, left), size))
            at = len(used)
            used.append(0)
        place[k], offset[k] = at, used[at]
        used[at] += length
        left -= length
        if room := room - length:
            open_by_room[room].append(at)
            rooms |= 1 << room
    return place, offset, np.array(permitted)[np.searchsorted(permitted, used)]


def _pack(permitted: Sequence[int], schema: T.StructType) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    longest = max(permitted)

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*parts] or [pd.DataFrame(columns=["task", "doc_id", "total"])])
        for task, own in rows.groupby("task"):
            full = (own["total"].to_numpy(np.int64) - 1) // longest
            own = own.assign(start=full * longest, length=own["total"] - full * longest)
            own = own.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
            place, offset, size = best_fit(own["length"].to_numpy(np.int64), permitted)
            first = int(task) << 32
            yield own.assign(sequence_id=first + place, sequence_length=size[place], offset=offset)[schema.names]
            first += len(size)
            for row in own[own["start"] > 0].itertuples():
                starts = np.arange(0, row.start, longest)
                yield pd.DataFrame({"doc_id": row.doc_id, "start": starts, "length": longest, "offset": 0,
                                    "sequence_id": first + np.arange(len(starts)), "sequence_length": longest})[schema.names]
                first += len(starts)
    return run


def pack_sequences(docs: DataFrame, permitted: Sequence[int] = SEQUENCE_LENGTHS, tokens: str = "octet_length(text)") -> DataFrame:
    """Where every token of every document goes: a row per piece of a document.

    ``doc_id``, ``start`` and ``length`` name the piece in tokens; ``sequence_id``, ``sequence_length`` and
    ``offset`` its place.  ``tokens`` is an expression for a document's token count, by default its UTF-8
    bytes; each document ends with one more token that separates it from the next, so null and empty texts
    take one.  A document longer than the longest permitted length fills whole sequences of that length first;
    only the rest is packed.  Rows that share a ``doc_id``, or have none, are packed each for itself.
    """
    sized = docs.select("doc_id", (F.coalesce(F.expr(tokens), F.lit(0)).cast("long") + 1).alias("total"))
    tasks = docs.count() // PIECES_PER_TASK + 1
    sized = sized.withColumn("task", F.pmod(F.xxhash64("doc_id", "total"), F.lit(tasks)))
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(
        "start long, length long, sequence_id long, sequence_length long, offset long")])
    return sized.repartition(tasks, "task").mapInPandas(_pack(permitted, schema), schema)
