"""Telling records with values of their own from records whose values come again.

Most complaint records are delivered once.  Grouping only the others spares moving and sorting the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querela.session import stored

HELD = 5_000_000  # repeated hashes that every task holds, in some 200 MB; where there are more, all rows are grouped


def split_repeated(rows: DataFrame, columns: list[str], held: int = HELD) -> tuple[DataFrame, DataFrame]:
    """Rows whose values in ``columns`` no other row has, and rows whose values others may have too.

    Together they are all rows.  NULL equals NULL.  One 64-bit hash for each row is counted first; different values
    with equal hashes just land in the second part, so whoever groups that part by the values gets exact results.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*columns))
    again = stored(hashed.groupBy("_hash").agg(F.count("*").alias("n")).where("n > 1").select("_hash"), "repeated")
    if again.count() > held:
        return rows.where(F.lit(False)), rows
    again = F.broadcast(again)
    return tuple(hashed.join(again, "_hash", how).select(*rows.columns) for how in ("left_anti", "left_semi"))
