"""DuckDB spellings of the column rules, for reference SQL used in tests.

They state the rules independently of the Spark expressions: dates are
recognized by pattern and parsed strictly, and roundings are done with exact
integer arithmetic rather than floating point.
"""

from __future__ import annotations

ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"
DAY_FIRST_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"
NUMBER_SHAPE = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"


def day(c: str) -> str:
    """Date text -> DATE, NULL when it is not a valid ISO or day-first date."""
    t = f"trim({c})"
    return (f"CAST(CASE WHEN regexp_matches({t}, '{ISO_SHAPE}') THEN try_strptime(substr({t}, 1, 10), '%Y-%m-%d')"
            f" WHEN regexp_matches({t}, '{DAY_FIRST_SHAPE}') THEN try_strptime(substr({t}, 1, 10), '%d/%m/%Y')"
            f" END AS DATE)")


def number(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '{NUMBER_SHAPE}') THEN CAST(trim({c}) AS DOUBLE) END"


def answered(c: str = "answered") -> str:
    return f"coalesce({c} = 'S', false)"


def key(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS BIGINT)"


def pct(part: str, whole: str, digits: int = 1) -> str:
    """round(100 * part / whole, digits) half away from zero, exactly; NULL when whole is 0."""
    k = 2 * 100 * 10 ** digits
    p, w = f"CAST({part} AS HUGEINT)", f"CAST({whole} AS HUGEINT)"
    return (f"CASE WHEN {w} = 0 THEN NULL ELSE CAST(sign({p}) * ((abs({p}) * {k} + {w}) // (2 * {w})) AS DOUBLE)"
            f" / {10 ** digits} END")


def ratio(num: str, den: str, scale: int, digits: int) -> str:
    """round(scale * num / den, digits) half away from zero for integer num, den."""
    k = 2 * scale * 10 ** digits
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (f"CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * ((abs({n}) * {k} + {d}) // (2 * {d})) AS DOUBLE)"
            f" / {10 ** digits} END")


def mean(value: str, digits: int = 1) -> str:
    """Aggregate: mean of non-NULL values (at most 3 decimals each), rounded exactly."""
    x = f"CAST(round(sum({value}) * 1000) AS HUGEINT)"
    c = f"CAST(count({value}) AS HUGEINT)"
    return (f"CASE WHEN count({value}) = 0 THEN NULL ELSE CAST(sign({x}) * ((abs({x}) * {2 * 10 ** digits} + 1000 * {c})"
            f" // (2000 * {c})) AS DOUBLE) / {10 ** digits} END")


def opened(table: str = "complaint_rows") -> str:
    """Rows with a valid opening day, as CTE body with od, oy, om."""
    return (f"SELECT *, {day('opened_at')} AS od, CAST(year({day('opened_at')}) AS BIGINT) AS oy,"
            f" CAST(month({day('opened_at')}) AS BIGINT) AS om FROM {table} WHERE {day('opened_at')} IS NOT NULL")
