"""Shared steps of the embedding operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def all_finite(vector: Column) -> Column:
    """Whether a vector is there and none of its components is null, NaN or infinite."""
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))  # NaN is larger than infinity
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def matrix(vectors: pd.Series, dtype: type = np.float64) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return np.array([*vectors], dtype=dtype).reshape(len(vectors), -1)
