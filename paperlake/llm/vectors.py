"""Vectors held in array columns: which can be used, and their rows as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector has the table's full length and only finite entries.

    Null and empty vectors, vectors with a null, NaN or infinite entry, and
    those shorter than the longest usable one are left out.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    whole = df.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)
    longest = whole.agg(F.max(F.size(vector_col))).first()[0]
    return whole.where(F.size(vector_col) == F.lit(longest))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """One row per vector of an array column without nulls."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0), values.dtype)
