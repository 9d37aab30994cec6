"""Near-duplicate embeddings by cosine, found with random spherical-cap filters.

A filter is a random direction; a vector passes it if it points far enough that way.  Vectors with a high
cosine pass some filter together, others rarely do.  Directions have a product structure (one half from each
of two small random codes), so all filters that a vector passes are listed without trying each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import erfc, exp, log, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from querela.llm.components import connected_components, unite
from querela.llm.vectors import all_finite, matrix
from querela.session import stored

TABLES = 32  # independent pairs of codes; more make misses less dependent
MISSED = 1e-6  # expected share of pairs at the least cosine without a common filter, were filters independent
VECTORS_PER_FILTER = 128  # unrelated vectors expected to pass a filter, at any corpus size
BLOCK = 1024  # vectors compared with as many others at once
PAIRS_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class Filters:
    """Random codes and the threshold that a vector's inner product with a direction must reach."""
    threshold: float
    codes: int  # codewords in each half of each table
    seed: int = 11

    def halves(self, dims: int) -> tuple[np.ndarray, np.ndarray]:
        """For both halves of every table: dims x (tables * codes).  Each table turns the space its own way,
        so its halves are random orthogonal subspaces."""
        rng, first, second = np.random.default_rng([self.seed, dims]), [], []
        for _ in range(TABLES):
            turn = np.linalg.qr(rng.normal(size=(dims, dims)))[0]
            code = rng.normal(size=(dims, self.codes * 2))
            middle = (dims + 1) // 2
            first.append(turn[:, :middle] @ code[:middle, :self.codes])
            second.append(turn[:, middle:] @ code[middle:, self.codes:])
        return np.hstack(first), np.hstack(second)

    def passed(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Numbers of the filters that one vector passes, from its products with both halves of the codes."""
        a, b = first.reshape(TABLES, -1), second.reshape(TABLES, -1)
        table, i = np.nonzero(a + b.max(axis=1, keepdims=True) >= self.threshold)
        k, j = np.nonzero(a[table, i][:, None] + b[table] >= self.threshold)
        return np.sort((table[k] * self.codes + i[k]) * self.codes + j)


def choose_filters(n_vectors: int, min_cosine: float) -> Filters:
    """Filters so selective that few of ``n_vectors`` meet by chance, and so many that near pairs meet."""
    tail = lambda t: erfc(t / sqrt(2)) / 2
    share, low, high = min(0.05, VECTORS_PER_FILTER / max(n_vectors, 1)), 0.0, 40.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if tail(middle) > share else (low, middle)
    step, spread = 1e-3, sqrt(1 - min(min_cosine, 1 - 1e-9) ** 2)
    both = sum(exp(-x * x / 2) / sqrt(2 * pi) * tail((low - min_cosine * x) / spread) * step for x in np.arange(low, low + 8, step))
    return Filters(low, int(np.ceil(sqrt(log(1 / MISSED) / both / TABLES))))


def _pass_filters(filters: Filters, with_vectors: bool) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for part in parts:
            part["dims"] = part["vector"].map(len)
            for dims, same in part.groupby("dims"):
                first, second = codes.setdefault(dims, filters.halves(dims))
                for start in range(0, len(same), BLOCK):
                    own = same.iloc[start:start + BLOCK]
                    unit = matrix(own["vector"])
                    unit /= np.abs(unit).max(axis=1, keepdims=True)
                    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                    passed = [filters.passed(a, b) for a, b in zip(unit @ first, unit @ second)]
                    rows = own.loc[own.index.repeat([len(p) for p in passed])]
                    rows = rows.assign(filter=np.concatenate(passed))
                    if with_vectors:
                        rows["filters"] = [p for p in passed for _ in p]
                        yield rows[["dims", "filter", "id", "copies", "vector", "filters"]]
                    else:
                        yield rows.groupby(["dims", "filter"]).size().reset_index(name="n")
    return run


def _compare(min_cosine: float) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """Compare one block with another (or itself), counting each linked pair at its first common filter only."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, number, low, high = key
        rows = rows.sort_values("id", ignore_index=True)
        unit = matrix(rows["vector"])
        unit /= np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        width = rows["filters"].map(len).max()
        filters = np.array([np.r_[f, np.full(width - len(f), number)] for f in rows["filters"]])
        side, copies = rows["side"].to_numpy(), rows["copies"].to_numpy(np.int64)
        links, parent = np.zeros(len(rows), np.int64), np.arange(len(rows))
        left = np.flatnonzero(side == low)
        right = np.flatnonzero(side == high)
        for start in range(0, len(left), BLOCK):
            i, j = np.nonzero(unit[left[start:start + BLOCK]] @ unit[right].T >= min_cosine)
            i, j = left[start + i], right[j]
            once = i < j if low == high else i != j
            i, j = i[once], j[once]
            parent = unite(parent, i, j)
            for at in range(0, len(i), PAIRS_AT_ONCE):
                a, b = i[at:at + PAIRS_AT_ONCE], j[at:at + PAIRS_AT_ONCE]
                earlier = np.zeros(len(a), bool)
                for column in filters.T:
                    mine = column[a]
                    earlier |= (mine < number) & (filters[b] == mine[:, None]).any(axis=1)
                np.add.at(links, a[~earlier], copies[b[~earlier]])
                np.add.at(links, b[~earlier], copies[a[~earlier]])
        ids = rows["id"].to_numpy()
        found = (links > 0) | (parent != np.arange(len(rows)))
        return pd.DataFrame({"id": ids[found], "links": links[found], "near": ids[parent[found]]})
    return run


def near_vector_groups(vectors: DataFrame, min_cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``n_links`` and ``component_id`` of every vector.

    Vectors are linked if their cosine, in double precision, is ``min_cosine`` (above 0) or more; no pair
    below it is, and of those barely above it fewer than one in a thousand is missed.  ``n_links`` counts the
    other vectors linked directly and ``component_id`` is the smallest id reachable.  Equal vectors are
    compared once, with their number.  Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing, and neither do vectors of different lengths.  Ids are expected to be
    unique; a null id gets no group.

    Vectors that pass a common filter meet in blocks of bounded size, whose pairs are counted where they are
    found; so even a filter that a third of all vectors pass neither meets in one task nor emits its pairs.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    usable = all_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    distinct = stored(rows.where(usable & F.col("id").isNotNull()).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    filters = choose_filters(distinct.count(), min_cosine)
    spread = distinct.repartition("id")
    passing = spread.mapInPandas(_pass_filters(filters, False), "dims long, filter long, n long")
    blocks = passing.groupBy("dims", "filter").agg(F.sum("n").alias("n")).where("n > 1")
    blocks = blocks.select("dims", "filter", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    kind = distinct.schema
    passed = spread.mapInPandas(_pass_filters(filters, True), T.StructType([
        *T.StructType.fromDDL("dims long, filter long"), kind["id"], kind["copies"], kind["vector"], *T.StructType.fromDDL("filters array<long>")]))
    side = F.pmod(F.xxhash64("id"), F.col("blocks"))
    dealt = passed.join(blocks, ["dims", "filter"]).withColumn("side", side)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = dealt.withColumn("other", other).withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
    found = dealt.select("dims", "filter", "low", "high", "side", "id", "copies", "vector", "filters").groupBy(
        "dims", "filter", "low", "high").applyInPandas(_compare(min_cosine), T.StructType([kind["id"], T.StructField("links", T.LongType()), T.StructField("near", kind["id"].dataType)]))
    found = stored(found, "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("id <> near").select("id", "near")).withColumnRenamed("node", "id")
    known = (distinct.join(links, "id", "left").join(groups, "id", "left")
             .select(F.col("vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.join(known, "vector", "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))
