"""Running a per-text function over a documents table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

ROWS_AT_ONCE = 64  # texts held as Python strings at a time


def for_each_text(docs: DataFrame, new_function: Callable[[], Callable[[str | None], tuple]], columns: str) -> DataFrame:
    """``doc_id`` and ``columns`` (a DDL string), the values that a function gives for each whole text.

    ``new_function`` is called once per task and returns that function, so models and buffers are set
    up once.  Only ``doc_id`` and ``text`` leave the scan; other columns of ``docs`` play no part.
    """
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function, arrow = new_function(), to_arrow_schema(schema)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows = [function(text) for text in part.column(1).to_pylist()]
                values = [pa.array(v, f.type) for v, f in zip(zip(*rows), list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), *values], schema=arrow)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
