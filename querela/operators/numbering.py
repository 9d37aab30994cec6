"""Dense numbering 1..N in the order of unique columns, without a global sort task.

A global ``row_number() OVER (ORDER BY x)`` moves every row into one task.
Here rows are numbered inside ranges, and one small aggregate counts the rows
of each range; running sums of those counts (one value per range) give each
range its offset, joined as a small table.

Positions never depend on a cache: an integer column is cut into ranges by
arithmetic, and ranges that Spark samples are written before they are counted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querela.session import stored

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1

# A range of a unique integer column spans 2^20 values, so it never holds more rows than one task can sort.
RANGE_BITS = 20
# Target size of one sampled range; the range count grows with the input.
RANGE_TARGET_BYTES = 256 * 1024 * 1024
UNKNOWN_BYTES = 1 << 60  # Catalyst's estimate for inputs of unknown size is larger


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of a frame, or None if it gives none.

    Through joins the propagated figure can be far too large; use
    :func:`input_bytes` to size work by what is actually read.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size if 0 < size < UNKNOWN_BYTES else None


def input_bytes(df: DataFrame) -> int:
    """Total size of the plan's leaf inputs (file sizes of the scanned tables, cached data)."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    return sum(size for size in sizes if size < UNKNOWN_BYTES)


def ranges_for(df: DataFrame, target_bytes: int = RANGE_TARGET_BYTES) -> int:
    """Number of ranges: the shuffle-partition setting, or more when the input is larger.

    Each range is sorted and numbered by one task, so the count is chosen to
    keep a range near ``target_bytes`` whatever the table size.
    """
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-input_bytes(df) // target_bytes))


def _with_offsets(df: DataFrame, ranges: DataFrame, range_col: str) -> DataFrame:
    """Add ``_offset``, the number of rows in lower ranges; ``ranges`` has the range of every row."""
    sizes = ranges.groupBy(range_col).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy(range_col).rowsBetween(Window.unboundedPreceding, -1))
    return df.join(sizes.select(range_col, F.coalesce(before, F.lit(0)).alias("_offset")), range_col)


def number_integers(df: DataFrame, order_col: str, id_col: str, count_from: DataFrame | None = None,
                    range_bits: int = RANGE_BITS) -> DataFrame:
    """Add ``id_col`` = 1..N following a unique, non-null integer column.

    Suited to columns that run without large gaps, such as a position in the
    intake: ranges are as many as the column's span needs.  The plan runs no
    job of its own and gives the same numbers whenever it is evaluated.
    ``count_from`` may name a frame with the same values that is cheaper to read.
    """
    ranges = (df if count_from is None else count_from).select(F.shiftright(order_col, range_bits).alias("_range"))
    ranged = _with_offsets(df.withColumn("_range", F.shiftright(order_col, range_bits)), ranges, "_range")
    place = F.row_number().over(Window.partitionBy("_range").orderBy(order_col))
    return ranged.withColumn(id_col, (F.col("_offset") + place).cast("long")).drop("_range", "_offset")


def number_rows(df: DataFrame, order_cols: str | list[str], id_col: str, ranges: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..N following ascending ``order_cols`` (together unique; NULLs sort first).

    Spark samples the bounds of the ranges, so even clustered or skewed values
    give balanced ones.  The ranges are written to the shared work folder
    once: sampling again could move their bounds.
    """
    order = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    ranged = stored(df.repartitionByRange(ranges or ranges_for(df), *order).sortWithinPartitions(*order)
                    .withColumn("_pos", F.monotonically_increasing_id()), "numbered")
    ranged = ranged.withColumn("_range", F.shiftright("_pos", _LOCAL_BITS))
    numbered = _with_offsets(ranged, ranged, "_range")
    place = F.col("_offset") + F.col("_pos").bitwiseAND(F.lit(_LOCAL_MASK)) + 1
    return numbered.withColumn(id_col, place.cast("long")).drop("_pos", "_range", "_offset")


@dataclass
class Numbered:
    """A numbered dimension, how many rows it has, and its cache."""

    frame: DataFrame
    rows: int
    cached: DataFrame

    def release(self) -> None:
        self.cached.unpersist()


def number_by_first_appearance(rows: DataFrame, keys: list[str], id_col: str,
                               order_col: str = "src_order") -> Numbered:
    """One row per distinct key tuple (NULL is a value), numbered 1..N by first appearance.

    Partial (map-side) aggregation collapses hot keys before the shuffle, so a
    tuple holding a large share of the rows costs no more than any other.
    """
    firsts = rows.groupBy(*keys).agg(F.min(order_col).alias("first_seen"))
    return number_aggregated(firsts, "first_seen", id_col)


def number_aggregated(df: DataFrame, order_col: str, id_col: str) -> Numbered:
    """Number an aggregated frame by a unique integer column.

    The frame is cached because lookups and writes read it several times; its
    numbers are the same if the cache is lost.
    """
    cached = number_integers(df, order_col, id_col).persist()
    return Numbered(cached, cached.count(), cached)
