"""Exact search for the k highest inner products, by refining score histograms.

Every query is scored against every candidate, block by block.  Instead of moving scores, tasks count them in
histograms; the summed histograms show the range that holds each query's k-th highest score.  The range is
divided again until it is one score.  Only rows at or above it are then returned and ranked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querela.llm.vectors import matrix
from querela.session import stored

BINS = 1024
CANDIDATES_PER_BLOCK = 1024  # at least; queries are sent to every block, so large tables get larger ones
BLOCKS = 64  # so many blocks share the work before they grow
NUMBERS_PER_BLOCK = 1 << 22  # vector components in a block, at most
SCORED_AT_ONCE = 4096  # candidates of a block
QUERIES_PER_BLOCK = 256
HISTOGRAMS_HELD = 64  # query blocks whose counts a task holds before it passes them on

BLOCK = "dims long, block long, ids binary, vectors binary, longest double"


def _to_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    vectors = matrix(rows["vector"], np.int64)
    return pd.DataFrame({"dims": [key[0]], "block": [key[1]], "ids": [rows["id"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()],
                         "longest": [np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1)).max(initial=0)]})


def _blocks(rows: DataFrame, n: int) -> DataFrame:
    """Integer vectors gathered into ``n`` blocks for each length of vector."""
    rows = rows.withColumn("dims", F.size("vector").cast("long")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n)))
    return rows.groupBy("dims", "block").applyInPandas(_to_block, BLOCK)


def _scores(row) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, some candidate ids and their exact inner products; a query's own row scores lowest."""
    ids, own = np.frombuffer(row.ids, np.int64), np.frombuffer(row.query_ids, np.int64)
    a, b = (np.frombuffer(x, np.int64).reshape(len(k), -1) for x, k in ((row.query_vectors, own), (row.vectors, ids)))
    small = np.abs(a).max(initial=0) * float(np.abs(b).max(initial=0)) * row.dims < 2**53
    for start in range(0, len(ids), SCORED_AT_ONCE):
        some, vectors = ids[start:start + SCORED_AT_ONCE], b[start:start + SCORED_AT_ONCE]
        scores = (a.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64) if small else a @ vectors.T
        scores[own[:, None] == some] = np.iinfo(np.int64).min
        yield own, some, scores


def _count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: dict[bytes, np.ndarray] = {}

    def release() -> pd.DataFrame:
        out = []
        for ids, counts in held.items():
            query, bin_ = np.nonzero(counts)
            out.append(pd.DataFrame({"id": np.frombuffer(ids, np.int64)[query], "bin": bin_, "n": counts[query, bin_]}))
        held.clear()
        return pd.concat(out)

    for part in parts:
        for row in part.itertuples():
            low, size = (np.frombuffer(x, np.int64)[:, None] for x in (row.low, row.size))
            width = -(-size // BINS)
            for _, _, scores in _scores(row):
                inside = (scores >= low) & (scores < low + size)
                query = np.nonzero(inside)[0]
                bins = (scores - low)[inside] // np.broadcast_to(width, scores.shape)[inside]
                counts = np.bincount(query * BINS + bins, minlength=len(low) * BINS).reshape(-1, BINS)
                held[row.query_ids] = held.get(row.query_ids, 0) + counts
            if len(held) >= HISTOGRAMS_HELD:
                yield release()
    if held:
        yield release()


def _select(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                low = np.frombuffer(row.low, np.int64)[:, None]
                for own, ids, scores in _scores(row):
                    # Of scores equal to the k-th highest, the k smallest ids among these candidates are enough.
                    order = np.argsort(ids, kind="stable")
                    ids, scores = ids[order], scores[:, order]
                    equal = scores == low
                    query, candidate = np.nonzero((scores > low) | equal & (np.cumsum(equal, axis=1) <= k))
                    yield pd.DataFrame({"query_id": own[query], "vec_id": ids[candidate], "score": scores[query, candidate]})
    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best candidates.

    Both tables have ``id`` (long) and ``vector`` (array of long).  The score is the exact inner product; of
    equal scores the smaller id comes first.  A candidate with the query's own id is left out; fewer
    than ``k`` candidates are all returned.  Rows with a null id, vector or component take no part, a query only
    meets vectors of its own length, and of rows that repeat a query's id the smallest vector is searched.
    """
    usable = F.col("id").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    queries = stored(queries.where(usable).groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    n_queries = queries.count() // QUERIES_PER_BLOCK + 1
    candidates = candidates.where(usable)
    n, dims = candidates.agg(F.count("*"), F.max(F.size("vector"))).first()
    n_blocks = n // max(min(NUMBERS_PER_BLOCK // (dims or 1), max(n // BLOCKS, CANDIDATES_PER_BLOCK)), 1) + 1
    blocks = stored(_blocks(candidates, n_blocks), "candidates")
    longest = blocks.groupBy("dims").agg(F.max("longest").alias("longest"))

    # No score is larger than the product of both vectors' lengths.
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    reach = (F.ceil(length * F.col("longest")) + 1).cast("long")
    state = (queries.withColumn("dims", F.size("vector").cast("long")).join(longest, "dims")
             .select("id", "vector", (-reach).alias("low"), (2 * reach + 1).alias("size"), F.lit(k).cast("long").alias("wanted")))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        columns = {c: [rows[c].to_numpy(np.int64).tobytes()] for c in ("low", "size")}
        return _to_block(key, rows).drop(columns="longest").rename(columns={"ids": "query_ids", "vectors": "query_vectors"}).assign(**columns)

    def meet(state: DataFrame) -> DataFrame:
        own = state.withColumn("dims", F.size("vector").cast("long")).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(n_queries)))
        own = own.groupBy("dims", "part").applyInPandas(pack, "dims long, block long, query_ids binary, query_vectors binary, low binary, size binary")
        own = own.drop("block").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
        return blocks.drop("longest").join(own, ["dims", "block"])

    while True:
        counts = meet(state).mapInPandas(_count, "id long, bin long, n long").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("bin")))
        lowest = F.min("bin").over(Window.partitionBy("id"))
        # The highest bin that brings the count to what is wanted, or the lowest bin if there are fewer.
        found = (counts.withColumn("reached", above).withColumn("lowest", lowest).join(state.select("id", "wanted"), "id")
                 .where("reached >= wanted or bin = lowest").groupBy("id")
                 .agg(F.max_by(F.struct("bin", (F.col("wanted") - F.col("reached") + F.col("n")).alias("wanted")), "bin").alias("at")))
        width = F.ceil(F.col("size") / BINS)
        start = F.col("at.bin") * width
        state = stored(state.join(found, "id").select("id", "vector", (F.col("low") + start).alias("low"),
                                                      F.least(width, F.col("size") - start).alias("size"), "at.wanted"), "ranges")
        if not state.where("size > 1").limit(1).count():
            break
    best = meet(state).mapInPandas(_select(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
