"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Round a double to 2 places as ``round(x * 100) / 100``.

    The scaled value is rounded half away from zero and divided back, giving
    the double nearest to r/100; so 201/200 gives 1.0, where Spark's decimal
    ``round(x, 2)`` of the same double gives 1.01.
    """
    return F.round(x.cast("double") * F.lit(100.0)) / F.lit(100.0)
