"""Text tidying and name normalization."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITESPACE_RUN = r"\s+"


def tidy_text(column: str | Column) -> Column:
    """Trim, collapse inner white-space runs to one space, '' -> NULL.

    Case, accents and Unicode form are kept.  Applying it twice changes
    nothing.
    """
    c = F.col(column) if isinstance(column, str) else column
    collapsed = F.trim(F.regexp_replace(c, WHITESPACE_RUN, " "))
    return F.nullif(collapsed, F.lit(""))


def blank_to_null(column: str, placeholders: tuple[str, ...] = ("", "-")) -> Column:
    """NULL when the trimmed value is one of the placeholders, else unchanged."""
    c = F.col(column)
    return F.when(F.trim(c).isin(*placeholders), F.lit(None).cast("string")).otherwise(c)


def normalize_name_py(value: str | None) -> str | None:
    """NFC form, trimmed, white-space runs as one space, case-folded.

    Accents matter (they survive); case, spacing and composed/decomposed
    forms do not.  Blank text normalizes to None.
    """
    if value is None:
        return None
    text = re.sub(r"\s+", " ", unicodedata.normalize("NFC", value)).strip().casefold()
    return text or None


@F.pandas_udf(T.StringType())
def normalize_name(values: pd.Series) -> pd.Series:
    """Vectorized :func:`normalize_name_py`.

    Jobs apply it to distinct names only (after an aggregation), never once
    per complaint row, so its cost does not grow with the record count.
    """
    return values.map(normalize_name_py, na_action="ignore")
