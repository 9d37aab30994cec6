"""Reference SQL (DuckDB) for the cleaning and data-quality jobs."""

from __future__ import annotations

from querela.schema import CONTENT_COLUMNS, TEXT_COLUMNS, TEXT_FIRST_ORDER
from querela.sql_rules import day, number

_WS = r"[ \t\n\r\f\v]+"


def _tidy(c: str) -> str:
    return f"nullif(trim(regexp_replace({c}, '{_WS}', ' ', 'g')), '')"


CLEAN_STRINGS_SQL = "SELECT " + ", ".join(
    f"{_tidy(c)} AS {c}" if c in TEXT_COLUMNS else c for c in TEXT_FIRST_ORDER) + " FROM complaint_rows"

HANDLE_MISSING_SQL = "SELECT * FROM (SELECT " + ", ".join(
    f"CASE WHEN trim({c}) IN ('', '-') THEN NULL ELSE {c} END AS {c}" if c in TEXT_COLUMNS else c
    for c in TEXT_FIRST_ORDER) + " FROM complaint_rows) WHERE opened_at IS NOT NULL"

STANDARDIZE_DATES_SQL = (f"SELECT src_order, {day('opened_at')} AS opened_date, {day('closed_at')} AS closed_date, "
                         f"{day('response_deadline')} AS deadline_date FROM complaint_rows")


def _flag(c: str) -> str:
    return f"CASE upper(trim({c})) WHEN 'S' THEN true WHEN 'N' THEN false END"


STANDARDIZE_TYPES_SQL = (f"SELECT src_order, {number('response_days')} AS response_days, {_flag('answered')} AS answered, "
                         f"{_flag('contacted_company')} AS contacted_company, review_days, rating FROM complaint_rows")

_CONTENT = ", ".join(CONTENT_COLUMNS)
DEDUP_RECORDS_SQL = (
    "SELECT " + ", ".join(TEXT_FIRST_ORDER) + " FROM (SELECT *, row_number() OVER (PARTITION BY " + _CONTENT +
    " ORDER BY src_order) AS k FROM complaint_rows) WHERE k = 1")

_ATTR = TEXT_COLUMNS[:15]


def _tidy_placeholder(c: str) -> str:
    return f"CASE WHEN {_tidy(c)} = '-' THEN NULL ELSE {_tidy(c)} END"


_CLEAN_COLS = (["src_order", "protocol", "loaded_at", "source_file"] + [f"{_tidy_placeholder(c)} AS {c}" for c in _ATTR] +
               [f"{day('opened_at')} AS opened_date", f"{day('closed_at')} AS closed_date",
                f"{day('response_deadline')} AS deadline_date", "review_days", "rating",
                f"{number('response_days')} AS response_days"])
_CLEAN_KEYS = ", ".join(["protocol", *_ATTR, "opened_date", "closed_date", "deadline_date", "review_days", "rating",
                         "response_days"])
CLEAN_SILVER_SQL = (
    "SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY " + _CLEAN_KEYS + " ORDER BY src_order) AS k "
    "FROM (SELECT " + ", ".join(_CLEAN_COLS) + " FROM complaint_rows)) WHERE k = 1")

_ALL = ["src_order", "protocol", "loaded_at", "source_file", *TEXT_COLUMNS[:17], "review_days", "response_deadline",
        "rating", "response_days"]
_TEXTUAL = set(TEXT_COLUMNS) | {"protocol", "source_file"}
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE trim({c}) = '')" if c in _TEXTUAL else "CAST(0 AS BIGINT)")
    + f" AS blanks, count(DISTINCT {c}) AS distinct_values FROM complaint_rows" for c in _ALL)

_CONTENT_NO_PROTOCOL = ", ".join(c for c in CONTENT_COLUMNS if c != "protocol")
PROTOCOL_CONFLICTS_SQL = f"""
WITH v AS (SELECT protocol, {_CONTENT_NO_PROTOCOL}, count(*) AS n, min(src_order) AS lo, max(src_order) AS hi
           FROM complaint_rows GROUP BY protocol, {_CONTENT_NO_PROTOCOL})
SELECT protocol, CAST(sum(n) AS BIGINT) AS records, count(*) AS versions, min(lo) AS first_src_order,
       max(hi) AS last_src_order
FROM v GROUP BY protocol HAVING count(*) >= 2
"""

DELIVERY_RECONCILIATION_SQL = f"""
WITH k AS (SELECT source_file, loaded_at,
                  row_number() OVER (PARTITION BY {_CONTENT} ORDER BY src_order) > 1 AS resent FROM complaint_rows)
SELECT source_file, count(*) AS records, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(*) FILTER (WHERE resent) AS resent
FROM k GROUP BY source_file
"""

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT src_order, protocol,
       CASE WHEN {day('opened_at')} IS NULL THEN 'bad_opened_at'
            WHEN company IS NULL OR trim(company) = '' THEN 'missing_company'
            ELSE 'bad_response_days' END AS reason
FROM complaint_rows
WHERE {day('opened_at')} IS NULL OR company IS NULL OR trim(company) = ''
   OR (response_days IS NOT NULL AND trim(response_days) <> '' AND {number('response_days')} IS NULL)
"""
