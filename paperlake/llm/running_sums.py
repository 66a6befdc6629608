"""Running sums over hash-ordered rows without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 10


def random_key(seed: int, *columns: str) -> Column:
    """A hash of the columns from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def with_sum_before(df: DataFrame, group: str, key: str, value: str, name: str, *ties: str, bits: int = BUCKET_BITS) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come before in ``key`` order.

    ``key`` is a :func:`random_key`. Its top ``bits`` cut each group into ranges
    of about equal size, 1,024 by default; sums per range give each range its offset, and only
    the rows of one range are sorted together. ``group`` may not be null.
    """
    ranged = df.withColumn("key_range", F.shiftright(key, 63 - bits))
    before = Window.partitionBy(group).orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(group, "key_range")
        .agg(F.sum(value).alias("range_sum"))
        .select(group, "key_range", F.coalesce(F.sum("range_sum").over(before), F.lit(0)).alias("range_offset"))
    )
    inside = Window.partitionBy(group, "key_range").orderBy(key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(offsets, [group, "key_range"])
        .withColumn(name, F.col("range_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("key_range", "range_offset")
    )
