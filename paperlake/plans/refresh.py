"""Keep exports and aggregate tables current after a load by redoing only what it touched."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import analytics

KEY = "source_record_key"
MONTH = "publication_month"


# ---- export by month -------------------------------------------------------
def export_by_month(works: DataFrame, path: str) -> None:
    """Write valid works as Parquet files in one folder per month of publication."""
    _by_month(works).write.partitionBy(MONTH).parquet(path)


def _by_month(works: DataFrame) -> DataFrame:
    """Works with their month, gathered by month but with large months split over tasks."""
    return works.withColumn(MONTH, F.trunc("published_date", "month")).hint("rebalance", F.col(MONTH))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", "false").parquet(path).withColumn(MONTH, F.col(MONTH).cast("date"))


def refresh_export(path: str, loaded: DataFrame, keys: DataFrame) -> list[str]:
    """Bring the export at ``path`` up to date with a load; returns the months it touched.

    ``keys`` holds the load's record keys, ``loaded`` the valid works that these
    keys have now. A month is touched when one of the keys has a valid work in
    it before or after. Touched months are rewritten from the export itself and
    ``loaded``; the files of others are not opened beyond their key column, and
    stay. A month left without works keeps an empty file. Repeating a refresh,
    also one that broke off, gives the same export.

    Only the touched months reach the Spark driver, at most twelve a year.
    """
    spark = loaded.sparkSession
    keys = keys.select(KEY).distinct()
    exported = read_export(spark, path)
    month_of_loaded = loaded.select(F.trunc("published_date", "month").alias(MONTH))
    touched = exported.select(KEY, MONTH).join(keys, KEY, "left_semi").select(MONTH).union(month_of_loaded).distinct()
    months = sorted(r[0] for r in touched.collect())
    if not months:
        return []
    kept = exported.where(F.col(MONTH).isin(months)).join(keys, KEY, "left_anti")
    filled = {r[0] for r in kept.select(MONTH).union(month_of_loaded).distinct().collect()}
    rewritten = _by_month(kept.drop(MONTH).unionByName(loaded))
    rewritten.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)
    for month in months:
        if month not in filled:
            loaded.limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{MONTH}={month}")
    return [str(month) for month in months]


# ---- aggregate tables --------------------------------------------------------
@dataclass(frozen=True)
class Aggregate:
    """An aggregate of valid works: its group columns, the rows it counts, and how it sums them up."""

    name: str
    group: list[str]
    rows: Callable[[DataFrame], DataFrame]
    build: Callable[[DataFrame], DataFrame]


def standard_aggregates(topics: DataFrame) -> list[Aggregate]:
    """The monthly, publisher and topic tables."""
    with_month = lambda works: works.withColumn(MONTH, F.trunc("published_date", "month"))
    return [
        Aggregate("papers_by_month", [MONTH], with_month, analytics.papers_by_month),
        Aggregate("publisher_ranking", ["publisher"], lambda works: works, analytics.publisher_ranking),
        Aggregate("topic_trends", [MONTH, "topic"], lambda works: analytics.match_topics(works, topics), analytics.topic_trends),
    ]


def refresh_aggregate(aggregate: Aggregate, table: DataFrame, before: DataFrame, after: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The aggregate's table after a load, and the groups that the load touched.

    ``before`` and ``after`` are the valid works around the load, ``keys`` its
    record keys. A group is touched when it counts a work of the load before or
    after. Only these groups are computed again, from all their works, so that
    distinct counts are right; all other rows are taken from ``table``.
    """
    keys = keys.select(KEY).distinct()
    changed = before.join(keys, KEY, "left_semi").unionByName(after.join(keys, KEY, "left_semi"))
    touched = aggregate.rows(changed).select(aggregate.group).distinct()
    again = aggregate.build(aggregate.rows(after).join(touched, aggregate.group, "left_semi"))
    return table.join(touched, aggregate.group, "left_anti").unionByName(again), touched


def group_changes(name: str, group: list[str], old: DataFrame, new: DataFrame) -> DataFrame:
    """Groups that were added, removed or changed in a count or sum, with their new values."""
    counts = ["paper_count", "total_citations", "venue_count"]

    def side(table: DataFrame, label: str) -> DataFrame:
        values = [F.col(c) if c in table.columns else F.lit(None).cast("bigint").alias(c) for c in counts]
        return table.select(F.concat_ws("|", *group).alias("group_key"), F.struct(*values).alias(label))

    both = side(old, "old").join(side(new, "new"), "group_key", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.select(F.lit(name).alias("table_name"), "group_key", change.alias("change_type"), "new.*")
