"""Helpers shared by the tests: building small complaint frames and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from querela.schema import COMPLAINT_COLUMNS, COMPLAINT_SCHEMA

TABLES = ["complaint_rows", "complaint_updates", "company_registry", "municipalities", "update_deliveries"]


def complaints(spark, records: list[dict]):
    """A complaint_rows frame from partial records; missing columns are NULL."""
    rows = []
    for i, rec in enumerate(records, start=1):
        full = {c: None for c in COMPLAINT_COLUMNS}
        full.update({"src_order": i, "protocol": str(1000 + i), "source_file": "f.csv",
                     "loaded_at": dt.datetime(2024, 3, 1, 12, 0, 0)})
        full.update(rec)
        rows.append(tuple(full[c] for c in COMPLAINT_COLUMNS))
    return spark.createDataFrame(rows, COMPLAINT_SCHEMA)


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm_value(v) for v in r) for r in rows)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def duck_over(spark_frames: dict) -> duckdb.DuckDBPyConnection:
    """DuckDB views over small Spark frames (via Arrow), for reference SQL on test rows."""
    con = duckdb.connect()
    for name, df in spark_frames.items():
        table = df.toArrow()
        con.register(f"_{name}", table)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM _{name}")
    return con
