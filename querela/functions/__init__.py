"""Column rules shared by every job (all JVM-side built-in expressions)."""

from querela.functions.measures import pct, rounded_ratio
from querela.functions.parsing import (
    answered_flag, date_key, date_key_or_missing, iso_date,
    lenient_number, month_index, parse_day, yes_no_flag,
)
from querela.functions.text import blank_to_null, normalize_name, normalize_name_py, tidy_text

__all__ = [
    "answered_flag", "blank_to_null", "date_key", "date_key_or_missing",
    "iso_date", "lenient_number", "month_index", "normalize_name", "normalize_name_py",
    "parse_day", "pct", "rounded_ratio", "tidy_text", "yes_no_flag",
]
