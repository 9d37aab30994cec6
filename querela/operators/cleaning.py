"""Cleaning silver: tidy text, placeholders, typed dates and numbers, copies.

All steps are column expressions (narrow, one pass) except de-duplication,
which is an aggregation keyed on the record content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querela.functions import blank_to_null, lenient_number, parse_day, tidy_text, yes_no_flag
from querela.operators.repeated import split_repeated
from querela.schema import CONTENT_COLUMNS, TEXT_COLUMNS, TEXT_FIRST_ORDER

ATTRIBUTE_TEXT = TEXT_COLUMNS[:15]  # company .. classifier_code


def clean_strings(rows: DataFrame, columns: list[str] = TEXT_COLUMNS) -> DataFrame:
    """Trim, collapse inner white space and turn empty text into NULL (idempotent)."""
    return rows.select(*[tidy_text(c).alias(c) if c in columns else F.col(c) for c in TEXT_FIRST_ORDER])


def handle_missing(rows: DataFrame, placeholders: tuple[str, ...] = ("", "-"),
                   required: tuple[str, ...] = ("opened_at",)) -> DataFrame:
    """Placeholder text becomes NULL; rows missing a required field are dropped."""
    out = rows.select(*[blank_to_null(c, placeholders).alias(c) if c in TEXT_COLUMNS else F.col(c)
                        for c in TEXT_FIRST_ORDER])
    return out.na.drop(how="any", subset=list(required))


def standardize_dates(rows: DataFrame) -> DataFrame:
    return rows.select("src_order", parse_day("opened_at").alias("opened_date"),
                       parse_day("closed_at").alias("closed_date"),
                       parse_day("response_deadline").alias("deadline_date"))


def standardize_types(rows: DataFrame) -> DataFrame:
    return rows.select("src_order", lenient_number("response_days").alias("response_days"),
                       yes_no_flag("answered").alias("answered"),
                       yes_no_flag("contacted_company").alias("contacted_company"),
                       "review_days", "rating")


def keep_first_per_content(rows: DataFrame, content: list[str], order_col: str = "src_order",
                           carried: tuple[str, ...] = ("loaded_at", "source_file")) -> DataFrame:
    """One row per distinct content (NULL equals NULL): the one with the smallest order value.

    Only contents that come again are grouped.  That is an aggregation, not a
    window: partial aggregation collapses copies on the map side, so a content
    value repeated millions of times costs one row per task before the shuffle.
    """
    once, copies = split_repeated(rows, content)
    columns = [order_col, *carried, *content]
    return once.select(*columns).union(_first_of_copies(copies, content, order_col, carried).select(*columns))


def _first_of_copies(rows: DataFrame, content: list[str], order_col: str = "src_order",
                     carried: tuple[str, ...] = ("loaded_at", "source_file")) -> DataFrame:
    """The carried columns come from the same row as the minimum (struct ordering compares ``order_col`` first)."""
    kept = rows.groupBy(*content).agg(F.min(F.struct(order_col, *carried)).alias("_first"))
    return kept.select(*[F.col(f"_first.{c}").alias(c) for c in (order_col, *carried)], *content)


def dedup_records(rows: DataFrame) -> DataFrame:
    """Drop re-sent records: for each distinct content keep the earliest delivery."""
    return keep_first_per_content(rows, CONTENT_COLUMNS).select(*TEXT_FIRST_ORDER)


def clean_silver(rows: DataFrame) -> DataFrame:
    """Tidy, typed and de-duplicated silver.

    Text attributes are tidied with '' and '-' as NULL; dates and response
    days are parsed from the raw text; then records equal in every output
    column except the delivery columns collapse to the earliest one.
    """
    once, several = map(_typed, split_repeated(rows, ["protocol"]))  # equal records belong to one case
    content = [c for c in once.columns if c not in ("src_order", "loaded_at", "source_file")]
    return once.union(_first_of_copies(several, content).select(*once.columns))


def _typed(rows: DataFrame) -> DataFrame:
    return rows.select(
        "src_order", "protocol", "loaded_at", "source_file",
        *[blank_to_null_tidy(c).alias(c) for c in ATTRIBUTE_TEXT],
        parse_day("opened_at").alias("opened_date"), parse_day("closed_at").alias("closed_date"),
        parse_day("response_deadline").alias("deadline_date"),
        "review_days", "rating", lenient_number("response_days").alias("response_days"))


def blank_to_null_tidy(column: str) -> Column:
    """Tidy text with both '' and the placeholder '-' as NULL (the regex runs once)."""
    return F.nullif(tidy_text(column), F.lit("-"))


QUARANTINE_REASONS = ("bad_opened_at", "missing_company", "bad_response_days")


def quarantine_reason(rows: DataFrame) -> Column:
    """First failing rule: no opening date, no company, or unreadable response days."""
    rd = F.trim(F.col("response_days"))
    return (F.when(parse_day("opened_at").isNull(), "bad_opened_at")
             .when(F.col("company").isNull() | (F.trim("company") == ""), "missing_company")
             .when(rd.isNotNull() & (rd != "") & lenient_number("response_days").isNull(), "bad_response_days"))


def split_quarantine(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, quarantined rows with their reason)."""
    tagged = rows.withColumn("_reason", quarantine_reason(rows))
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).select("src_order", "protocol", F.col("_reason").alias("reason"))
    return valid, bad


def protocol_conflicts(rows: DataFrame) -> DataFrame:
    """Case numbers delivered with two or more different contents (corrections)."""
    content = [c for c in CONTENT_COLUMNS if c != "protocol"]
    _, several = split_repeated(rows, ["protocol"])
    versions = several.groupBy("protocol", *content).agg(
        F.count("*").alias("n"), F.min("src_order").alias("lo"), F.max("src_order").alias("hi"))
    per_case = versions.groupBy("protocol").agg(
        F.sum("n").cast("long").alias("records"), F.count("*").alias("versions"),
        F.min("lo").alias("first_src_order"), F.max("hi").alias("last_src_order"))
    return per_case.where(F.col("versions") >= 2)


def delivery_reconciliation(rows: DataFrame) -> DataFrame:
    """Per delivered file: records, load time span, and records re-sending earlier content.

    A record is re-sent when an equal content has a smaller ``src_order``
    anywhere in the table; so all records of a file are, but for those that are
    the first of their content.
    """
    per_file = rows.groupBy("source_file").agg(
        F.count("*").alias("records"), F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
    firsts = keep_first_per_content(rows, CONTENT_COLUMNS, carried=("source_file",))
    firsts = firsts.groupBy("source_file").agg(F.count("*").alias("_firsts"))
    return per_file.join(firsts, "source_file", "left").select(
        "source_file", "records", "first_loaded_at", "last_loaded_at",
        (F.col("records") - F.coalesce("_firsts", F.lit(0))).alias("resent"))


def column_profile(rows: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blank text and exact distinct non-NULL values.

    NULL and blank counts come from one aggregate pass.  Distinct values come
    from one unpivot of (column, value) pairs and a two-level aggregation, so
    every column's distinct count shares one shuffle.
    """
    columns = rows.columns
    dtypes = dict(rows.dtypes)
    text = [c for c in columns if dtypes[c] == "string"]
    counts = rows.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(columns)],
        *[F.count_if(F.trim(F.col(c)) == "").alias(f"b_{i}") for i, c in enumerate(columns) if c in text])
    stack_args = ", ".join(
        f"'{c}', `n_{i}`, {f'`b_{i}`' if c in text else 'CAST(0 AS BIGINT)'}" for i, c in enumerate(columns))
    basic = counts.selectExpr("_rows AS rows", f"stack({len(columns)}, {stack_args}) AS (column_name, nulls, blanks)")
    pairs = rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    distinct = (pairs.distinct()
                     .groupBy("column_name").agg(F.count("*").alias("distinct_values")))
    return (basic.join(distinct, "column_name", "left")
                 .select("column_name", F.col("rows").cast("long").alias("rows"),
                         F.col("nulls").cast("long").alias("nulls"), F.col("blanks").cast("long").alias("blanks"),
                         F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")))
