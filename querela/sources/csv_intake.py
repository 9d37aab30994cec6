"""Delivered CSV files -> typed silver.

Headers are normalized to identifiers and matched by name to a declared
schema, so files are read without type inference (no extra scan, no
guessing: leading zeros and date text stay text).
"""

from __future__ import annotations

import csv
import re
import unicodedata
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def normalize_header(raw: str | None, index: int, reserved: frozenset[str] = frozenset()) -> str:
    """One header cell as an identifier (before collision suffixes).

    Accents are folded (compatibility decomposition, combining marks
    dropped), text is lower-cased and trimmed, white-space runs become '_',
    other punctuation is dropped, repeated '_' collapse, a leading digit or
    a reserved word gets a '_' prefix, an empty cell is named by position.
    """
    text = (raw or "").strip()
    if not text:
        return f"column{index}"
    text = "".join(ch for ch in unicodedata.normalize("NFKD", text) if not unicodedata.combining(ch))
    text = re.sub(r"\s+", "_", text.lower())
    text = re.sub(r"[^a-z0-9_]", "", text)
    text = re.sub(r"_+", "_", text)
    if not text:
        return "_"
    if text[0].isdigit() or text in reserved:
        text = "_" + text
    return text


def normalize_headers(raw: list[str | None], reserved: frozenset[str] = frozenset()) -> list[str]:
    """Normalize a header row; later duplicates get ``_1``, ``_2`` suffixes."""
    used: set[str] = set()
    out = []
    for i, cell in enumerate(raw):
        name = normalize_header(cell, i, reserved)
        candidate, k = name, 1
        while candidate in used:
            candidate, k = f"{name}_{k}", k + 1
        used.add(candidate)
        out.append(candidate)
    return out


def file_headers(spark: SparkSession, paths: str | list[str], sep: str, encoding: str) -> dict[tuple[str, ...], list[str]]:
    """The header rows of all delivered files, each with the files that have it.

    Spark finds every file's first line; the driver receives one line per file.  The lines' positions are compared
    first, so that no text is sorted.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").option("encoding", encoding).text(paths)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"),
                     F.monotonically_increasing_id().alias("line")))
    lines = lines.where("at = 0")
    first = lines.join(F.broadcast(lines.groupBy("file").agg(F.min("line").alias("line"))), ["file", "line"]).withColumnRenamed("value", "header")
    layouts: dict[tuple[str, ...], list[str]] = {}
    for row in first.orderBy("file").collect():
        layouts.setdefault(tuple(next(csv.reader([row.header.lstrip("\ufeff")], delimiter=sep))), []).append(unquote(row.file))
    return layouts


def read_delivered_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType, sep: str = ";",
                       encoding: str = "UTF-8", multi_line: bool = False, reserved: frozenset[str] = frozenset(),
                       null_value: str | None = None, same_columns: bool = True) -> DataFrame:
    """Read all delivered files, whatever their names, against a declared schema.

    Every file has a header row; files are read by layout, and each value lands
    in the column that its own header names.  Values are read as delivered (no
    trimming, no case folding).  Unknown or missing columns are an error;
    without ``same_columns`` unknown ones are left out and missing ones NULL.
    ``null_value`` is the dialect's marker for NULL, which keeps NULL apart from
    empty text.  Compressed files (by ending, as ``.gz``) are read too.
    """
    declared = {f.name: f for f in schema.fields}
    reader = {"sep": sep, "encoding": encoding, "multiLine": str(multi_line).lower(), "quote": '"', "escape": '"',
              "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT, "header": "true", "enforceSchema": "true", "mode": "FAILFAST",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    if null_value is not None:
        reader["nullValue"] = null_value
    parts = [spark.createDataFrame([], schema)]
    for header, files in file_headers(spark, paths, sep, encoding).items():
        names = normalize_headers(list(header), reserved)
        unknown, missing = [n for n in names if n not in declared], [n for n in declared if n not in names]
        if same_columns and (unknown or missing):
            raise ValueError(f"header of {files[0]} does not match the declared schema: unknown={unknown} missing={missing}")
        layout = T.StructType([T.StructField(n, declared[n].dataType if n in declared else T.StringType()) for n in names])
        rows = spark.read.options(**reader).schema(layout).csv(files)
        parts.append(rows.select(*[F.col(n) if n in names else F.lit(None).cast(f.dataType).alias(n) for n, f in declared.items()]))
    return reduce(DataFrame.union, parts[1:] or parts)


def write_delivered_csv(df: DataFrame, path: str, headers: list[str], file_column: str = "source_file",
                        sep: str = ";", null_value: str | None = None, extension: str = "csv",
                        compression: str | None = None) -> None:
    """Write one CSV file per value of ``file_column`` with the given header texts.

    Values are written exactly (no trimming); used to produce deliveries in
    the intake format.
    """
    # Records move to their file as one text each, which takes half the room of a row of many columns.
    as_text = {"sep": ";", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT, "multiLine": "true", "mode": "FAILFAST", "nullValue": uuid.uuid4().hex}
    dealt = df.select(df[file_column].alias("_delivery"), F.to_csv(F.struct("*"), as_text).alias("record")).repartition("_delivery")
    values = ", ".join(f"c{k} string" for k in range(len(headers)))
    renamed = dealt.select(F.from_csv("record", values, as_text).alias("value"), "_delivery").select("value.*", "_delivery").toDF(*headers, "_delivery")
    writer = renamed.write
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    (writer.mode("errorifexists").partitionBy("_delivery")
     .option("header", "true").option("sep", sep).option("encoding", "UTF-8").option("quote", '"')
     .option("escape", '"').option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT).option("extension", extension)
     .option("compression", compression or "none").csv(path))
