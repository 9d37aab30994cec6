"""Hard negatives for contrastive training, by best-first search in packed R-trees.

Vectors are packed by sorting and tiling: rows are cut into slabs along one coordinate, slabs into runs along
the next, down to leaves of neighbouring vectors.  A bounding box limits every coordinate, and so the inner product of
a query with all vectors inside.  A search opens the box with the highest bound first and skips boxes whose
scores all lie outside the wanted window or below the worst result so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querela.llm.vectors import matrix
from querela.session import stored

LEAF = 128  # vectors in a leaf
FAN_OUT = 16  # boxes in a larger box
TREE = 32_768  # vectors in a tree, at most
QUERIES = 2048  # queries that meet a tree at once
UNBOUNDED = (1 << 63) - 1

FOUND = "anchor_id long, positive_score long, id long, score long"


# --------------------------------------------------------------------------- a tree

def tile(vectors: np.ndarray, coordinates: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Positions of the vectors in tiles of up to ``size``, cut along one coordinate after the other."""
    def cut(rows: np.ndarray, left: list[int]) -> Iterator[np.ndarray]:
        tiles = -(-len(rows) // size)
        if tiles <= 1:
            yield rows
            return
        rows = rows[np.argsort(vectors[rows, left[0]], kind="stable")]
        slabs = tiles if len(left) == 1 else int(np.ceil(tiles ** (1 / len(left))))
        step = -(-tiles // slabs) * size
        for start in range(0, len(rows), step):
            yield from cut(rows[start:start + step], left[1:] or left)
    yield from cut(np.arange(len(vectors)), coordinates.tolist())


def leaves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order in which leaves hold the vectors, and where each leaf starts."""
    spread = np.argsort(-vectors.astype(np.float64).var(axis=0), kind="stable")[:3]
    tiles = [*tile(vectors, spread, LEAF)] if len(spread) else [np.arange(len(vectors))]
    return np.concatenate(tiles), np.cumsum([0, *map(len, tiles[:-1])])


class Tree:
    """Leaves with their bounding boxes, and boxes around those."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, starts: np.ndarray):
        if vectors.shape[1] < 2**12 and np.abs(vectors.astype(np.float64)).max(initial=0) < 2**20:
            vectors = vectors.astype(np.float64)  # exact for such numbers, and faster
        self.ids, self.labels, self.vectors, self.ends = ids, labels, vectors, [*starts, len(ids)]
        self.low, self.high = (f.reduceat(vectors, starts, axis=0) for f in (np.minimum, np.maximum))
        edges = np.arange(0, len(starts), FAN_OUT)
        self.outer = np.minimum.reduceat(self.low, edges, axis=0), np.maximum.reduceat(self.high, edges, axis=0)

    @staticmethod
    def bounds(query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[list, list]:
        """Least and highest inner product of a query with anything in each box."""
        above, below = np.maximum(query, 0), np.minimum(query, 0)
        return (low @ above + high @ below).tolist(), (high @ above + low @ below).tolist()

    def search(self, query_id: int, query: np.ndarray, label: int, same_label: bool, k: int,
               least: int = -UNBOUNDED, most: int = UNBOUNDED) -> list[tuple[int, int]]:
        """The ``k`` highest (score, id) between ``least`` and ``most`` among rows with the query's label, or with
        any other; ties go to the smaller id.  The query's own row is left out."""
        best = np.zeros((0, 2), np.int64)  # negative score and id
        queue: list[tuple] = []

        def add(numbers: range, low: np.ndarray, high: np.ndarray, is_leaf: bool) -> None:
            for n, worst, top in zip(numbers, *self.bounds(query, low, high)):
                if top >= least and worst <= most:
                    heappush(queue, (-min(top, most), is_leaf, n))

        add(range(len(self.outer[0])), *self.outer, False)
        while queue:
            bound, is_leaf, n = heappop(queue)
            if len(best) == k and bound > best[-1, 0]:  # strictly below the k-th
                break
            if not is_leaf:
                own = range(n * FAN_OUT, min((n + 1) * FAN_OUT, len(self.low)))
                add(own, self.low[own.start:own.stop], self.high[own.start:own.stop], True)
                continue
            rows = slice(self.ends[n], self.ends[n + 1])
            scores = self.vectors[rows] @ query
            fits = ((self.labels[rows] == label) == same_label) & (self.ids[rows] != query_id) & (scores >= least) & (scores <= most)
            if len(best) == k:
                fits &= scores >= -best[-1, 0]
            if fits.any():
                best = np.concatenate([best, np.stack([-scores[fits].astype(np.int64), self.ids[rows][fits]], axis=1)])
                best = best[np.lexsort((best[:, 1], best[:, 0]))[:k]]
        return [(-s, i) for s, i in best.tolist()]


# --------------------------------------------------------------------------- trees and queries in Spark

def _trees(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pack consecutive rows of equal length of vector into trees."""
    def pack(rows: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(rows)
        vectors = matrix(rows["vector"], np.int64)
        order, starts = leaves(vectors)
        ids, labels = (rows[c].to_numpy(np.int64)[order] for c in ("id", "label"))
        columns = {"ids": ids, "labels": labels, "vectors": vectors[order], "starts": starts}
        return pd.DataFrame({"dims": [vectors.shape[1]], "tree": [int(ids.min())], **{c: [v.tobytes()] for c, v in columns.items()}})

    held: list[pd.DataFrame] = []
    for part in parts:
        for dims, rows in part.groupby("dims"):
            if held and (held[0]["dims"].iat[0] != dims or sum(map(len, held)) + len(rows) > TREE):
                yield pack(held)
                held = []
            for start in range(0, len(rows), TREE):
                held.append(rows.iloc[start:start + TREE])
                if len(held[-1]) == TREE:
                    yield pack(held)
                    held = []
    if held:
        yield pack(held)


def pack_trees(rows: DataFrame) -> DataFrame:
    """Slabs along the coordinate that varies most, each cut into runs along the next: one tree per run."""
    dims = rows.agg(F.max("dims")).first()[0] or 0
    spread = rows.agg(*[F.variance(F.get("vector", F.lit(d))).alias(str(d)) for d in range(dims)]).first() if dims else []
    widest = sorted(range(dims), key=lambda d: (-(spread[d] or 0), d))[:2]
    by = [F.coalesce(F.get("vector", F.lit(d)), F.lit(0)) for d in widest]
    slabs = max(1, round((rows.count() / TREE) ** .5))
    rows = rows.repartitionByRange(slabs, "dims", *by[:1], "id").sortWithinPartitions("dims", *by[1:], "id")
    return rows.mapInPandas(_trees, "dims long, tree long, ids binary, labels binary, vectors binary, starts binary")


def _search(k: int, same_label: bool) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(key: tuple, trees: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for t in trees.itertuples():
            ids, labels, vectors, starts = (np.frombuffer(b, np.int64) for b in (t.ids, t.labels, t.vectors, t.starts))
            tree = Tree(ids, labels, vectors.reshape(len(ids), -1), starts)
            for q in queries.itertuples():
                vector = np.asarray(q.vector, np.int64)
                if np.abs(vector.astype(np.float64)).max(initial=0) < 2**20:
                    vector = vector.astype(tree.vectors.dtype)
                found = tree.search(q.anchor_id, vector, q.label, same_label, k, q.least, q.most)
                rows += [(q.anchor_id, q.positive_score, i, s) for s, i in found]
        return pd.DataFrame(rows, columns=["anchor_id", "positive_score", "id", "score"], dtype=np.int64)
    return run


def _best(trees: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` rows for each query, numbered by ``rank``.

    Queries meet trees in a grid of tasks: a block of queries is sent to every tree and the trees to every
    block, so each vector sent is compared with thousands of others.
    """
    blocks = queries.count() // QUERIES + 1
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    own = queries.withColumn("block", F.pmod(F.xxhash64("anchor_id", "positive_score"), F.lit(blocks)))
    own = own.join(trees.select("dims", F.col("tree").alias("met_tree")).distinct(), "dims")
    met = (trees.withColumn("block", F.explode(numbers)).groupBy("tree", "dims", "block")
           .cogroup(own.groupBy("met_tree", "dims", "block")).applyInPandas(_search(k, same_label), FOUND))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Negatives that score nearly as high as a positive: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    ``rows`` have ``id`` (long), ``label`` (integer) and ``vector`` (array of long); scores are exact inner
    products, higher ones first, ties by the smaller id.  An anchor's positives are its first ``positives`` other
    rows of the same label.  For each, the first ``negatives`` rows of other labels are returned whose score is
    between the two percentages of the positive's; none if that is negative.  Rows with a null id, label, vector or
    component take no part; an anchor only meets vectors of its own length; of rows that share an anchor's id, that with
    the smallest label and vector is searched for.
    """
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    rows = stored(rows.where(usable).select("id", F.col("label").cast("long").alias("label"), "vector", is_anchor.alias("is_anchor"), F.size("vector").cast("long").alias("dims")), "vectors")
    trees = stored(pack_trees(rows.drop("is_anchor")), "trees")
    anchors = rows.where("is_anchor").groupBy(F.col("id").alias("anchor_id")).agg(F.min(F.struct("label", "vector", "dims")).alias("own")).select("anchor_id", "own.*")

    every = anchors.withColumns({"positive_score": F.lit(0).cast("long"), "least": F.lit(-UNBOUNDED), "most": F.lit(UNBOUNDED)})
    found = stored(_best(trees, every, positives, True).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    low, high = window
    # In whole numbers, as division could round a large score onto the edge of the window.
    wanted = found.where("positive_score >= 0").select("anchor_id", "positive_score").distinct().join(anchors, "anchor_id").withColumns({
        "least": F.expr(f"(cast(positive_score AS decimal(20)) * {low} + 99) div 100"), "most": F.expr(f"cast(positive_score AS decimal(20)) * {high} div 100")})
    hard = _best(trees, wanted, negatives, False)
    return found.join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
