"""Mixing document sources to target weights by Poisson replication, with DataFrame operations only."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querela.session import stored

MAX_MEAN = 16.0  # a larger mean is drawn as a sum of several draws
TABLE_SIZE = 80  # terms of the cumulative distribution; beyond them lies less than 1e-30 for MAX_MEAN
SMALL_TABLE_ROWS = 100_000  # a rate table with more sources is joined by shuffle, not broadcast
BYTES_PER_PARTITION = 128 << 20


def uniform(seed: int, *of: Column) -> Column:
    """A number in [0, 1) from a hash, the same on every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *of), 11) / F.lit(float(1 << 53))


def poisson_table(mean: Column) -> Column:
    """The cumulative Poisson distribution P(count <= k) for k = 0, 1, 2, ... of a mean up to ``MAX_MEAN``."""
    first = F.struct(F.exp(-mean).alias("term"), F.array(F.exp(-mean)).alias("table"))

    def add(state: Column, k: Column) -> Column:
        term = state["term"] * mean / k
        return F.struct(term.alias("term"), F.concat(state["table"], F.array(F.element_at(state["table"], -1) + term)).alias("table"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TABLE_SIZE)), first, add, lambda state: state["table"])


def repetition_rates(docs: DataFrame, source: str, weights: Mapping[str, float] | None, exponent: float) -> tuple[DataFrame, float]:
    """``of`` (a source) and ``rate``, how often each of its documents should appear on average; and the
    corpus size in UTF-8 bytes, which mixing keeps.

    A source's share of the mix is proportional to its weight: the given one, or its size to the power of
    ``exponent``.  A source of empty texts can't have a share; its rate is 1, or 0 if it is given no weight.
    """
    size = F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).cast("double")
    if weights is None:
        weight = F.when(F.col("size") > 0, F.pow("size", F.lit(exponent))).otherwise(1.0)
    else:
        given = [F.when(F.col("of").cast("string") == name, F.lit(float(w))) for name, w in weights.items()]
        weight = F.coalesce(*given, F.lit(0.0))
    sizes = stored(docs.groupBy(F.col(source).alias("of")).agg(size.alias("size")).withColumn("weight", weight), "sources")
    all_size, all_weight = sizes.where("size > 0").agg(F.sum("size"), F.sum("weight")).first()
    rate = F.when(F.col("size") > 0, F.col("weight") / (all_weight or 1.0) * (all_size or 0.0) / F.nullif("size", F.lit(0.0)))
    rate = F.coalesce(rate, (F.col("weight") > 0).cast("double"))
    return sizes.select("of", rate.alias("rate")), all_size or 0.0


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.5,
                seed: int = 1, source: str = "source") -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares, in random order.

    Each document appears a Poisson number of times whose mean is its source's repetition rate, found by
    inverting the distribution at a hash of ``doc_id`` and ``seed``; so a run can be repeated exactly, and
    rows that share an id appear equally often.  Rows without an id are told apart by their text.  Null and empty texts
    have nothing to repeat: they appear once, or not at all if their source has no weight.  Returns the
    columns of ``docs``.  ``weights`` maps sources to weights (others get none); without it a source weighs its size
    to the power of ``exponent``.  Null is a source of its own, which only gets a weight from ``exponent``.
    """
    rates, size = repetition_rates(docs, source, weights, exponent)
    draws = F.greatest(F.ceil(F.col("rate") / MAX_MEAN), F.lit(1))
    rates = rates.select("of", (F.col("rate") > 0).alias("wanted"), draws.alias("draws"), poisson_table(F.col("rate") / draws).alias("table"))
    rates = F.broadcast(rates) if rates.count() <= SMALL_TABLE_ROWS else rates
    rows = docs.select(F.struct("*").alias("doc")).join(rates, F.col(f"doc.{source}").eqNullSafe(F.col("of")))

    text_if_no_id = F.when(F.col("doc.doc_id").isNull(), F.col("doc.text"))  # hashes skip nulls

    def one_draw(total: Column, k: Column) -> Column:
        at = uniform(seed, F.col("doc.doc_id"), text_if_no_id, k)
        return total + F.size(F.filter("table", lambda up_to: up_to <= at))

    copies = F.aggregate(F.sequence(F.lit(1), "draws"), F.lit(0), one_draw)
    is_empty = F.coalesce(F.octet_length("doc.text"), F.lit(0)) == 0
    copies = F.when(is_empty, F.col("wanted").cast("int")).otherwise(copies)
    rows = rows.select("doc", copies.alias("copies")).where("copies > 0")
    rows = rows.select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    rows = rows.select("doc", F.xxhash64(F.lit(seed), F.lit("order"), "doc.doc_id", text_if_no_id, "copy").alias("place"))
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(size / BYTES_PER_PARTITION) + 1)
    return rows.repartition(partitions, "place").sortWithinPartitions("place").select("doc.*")
