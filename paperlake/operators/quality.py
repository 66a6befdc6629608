"""Data-quality checks. A check returns its violating rows; no rows means pass.

``quality_suite`` runs the 29 checks of the built tables and reports the
failure count of each. Row checks of one table are folded into a single
aggregate pass (one ``count_if`` per check), which a job that writes the table
can gather on the way (``row_checks``); key checks are a grouped count.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, columns: list[str], key: str = "source_record_key") -> DataFrame:
    """One row (key, column_name) per row and listed column that is null."""
    stacked = F.explode(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    )
    return df.select(F.col(key), stacked.alias("column_name")).where(F.col("column_name").isNotNull())


def check_unique(df: DataFrame, column: str, count_name: str = "duplicate_count") -> DataFrame:
    """Non-null values held by more than one row, with how often."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, field: str, child_id: str | None = None
) -> DataFrame:
    """Child rows with a non-null key that no parent row holds."""
    parents = parent.select(F.col(field).alias(column)).distinct()
    orphans = child.where(F.col(column).isNotNull()).join(parents, column, "left_anti")
    return orphans.select(*([child_id] if child_id else []), column)


def check_duplicate_dois(bronze: DataFrame) -> DataFrame:
    """DOIs, compared exactly as stored, held by more than one bronze row."""
    return check_unique(bronze, "doi")


MONTHLY_NUMBERS = ("paper_count", "total_citations", "average_citations")


def _negative(columns: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c) < 0 for c in columns])


def _after(as_of: date | str | Column | None, column: str) -> Column:
    limit = F.current_date() if as_of is None else (as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date"))
    return F.col(column) > limit


def check_nonnegative(monthly: DataFrame, columns: tuple[str, ...] = MONTHLY_NUMBERS) -> DataFrame:
    """Monthly rows with a negative count, sum or mean."""
    return monthly.where(_negative(columns))


def check_not_in_future(works: DataFrame, as_of: date | str | Column | None = None, column: str = "published_date") -> DataFrame:
    """Works dated after the as-of day (whole days)."""
    return works.where(_after(as_of, column)).select("source_record_key", column)


# (table, column) pairs of the not-null and unique checks of the built tables.
NOT_NULL_CHECKS = [
    ("raw_works", "source_record_key"),
    ("raw_works", "raw_payload"),
    ("silver_works", "source_record_key"),
    ("silver_works", "doi"),
    ("silver_works", "title"),
    ("silver_works", "published_date"),
    ("silver_authors", "author_record_id"),
    ("silver_authors", "source_record_key"),
    ("silver_venues", "venue_id"),
    ("quarantine_works", "source_record_key"),
    ("quarantine_works", "quarantine_reason"),
    ("gold_papers_by_month", "publication_month"),
    ("gold_papers_by_month", "paper_count"),
    ("gold_top_publishers", "publisher"),
    ("gold_citation_metrics", "paper_count"),
    ("gold_topic_trends", "publication_month"),
    ("gold_topic_trends", "topic"),
]
UNIQUE_CHECKS = [
    ("raw_works", "source_record_key"),
    ("silver_works", "source_record_key"),
    ("silver_works", "doi"),
    ("silver_authors", "author_record_id"),
    ("silver_venues", "venue_id"),
    ("quarantine_works", "source_record_key"),
    ("gold_papers_by_month", "publication_month"),
    ("gold_top_publishers", "publisher"),
]


def _result(table: str, check: str, column: str, failures: Column) -> list[Column]:
    return [
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(column).alias("column_name"),
        failures.cast("bigint").alias("failures"),
    ]


def row_checks(table: str, as_of: date | str | Column | None = None) -> dict[tuple[str, str], Column]:
    """The checks of ``table`` that look at one row at a time: (check name, column) and the count of failing rows."""
    failing = {("not_null", c): F.col(c).isNull() for t, c in NOT_NULL_CHECKS if t == table}
    if table == "gold_papers_by_month":
        failing["nonnegative", "all"] = _negative(MONTHLY_NUMBERS)
    if table == "silver_works":
        failing["not_in_future", "published_date"] = _after(as_of, "published_date")
    return {check: F.count_if(fails) for check, fails in failing.items()}


def quality_suite(
    tables: dict[str, DataFrame],
    as_of: date | str | Column | None = None,
    counted: dict[str, dict[tuple[str, str], int]] | None = None,
) -> DataFrame:
    """All 29 checks as (table_name, check_name, column_name, failures).

    Not-null failures are null rows; unique failures are the values held
    more than once (one per such value, as a grouped
    ``count > 1`` query returns them); the relationship check counts orphan author rows;
    the last three count the rows of the duplicate-DOI, non-negative and
    not-in-future checks. Any failure above 0 blocks the report.

    ``counted`` holds the results of :func:`row_checks` for tables where they
    are known already; these tables are read for their key checks only.
    """
    parts: list[DataFrame] = []
    counted = counted or {}
    for table in dict.fromkeys(t for t, _ in NOT_NULL_CHECKS):
        checks = row_checks(table, as_of)
        if table in counted:
            counts = tables[table].sparkSession.range(1).select(*[F.lit(counted[table][c]).alias("_".join(c)) for c in checks])
        else:
            counts = tables[table].agg(*[count.alias("_".join(c)) for c, count in checks.items()])
        stacked = F.explode(F.array(*[F.struct(*_result(table, *c, F.col("_".join(c)))) for c in checks]))
        parts.append(counts.select(stacked.alias("r")).select("r.*"))
    for table, column in UNIQUE_CHECKS:
        dupes = check_unique(tables[table], column, "n")
        parts.append(dupes.agg(*_result(table, "unique", column, F.count(F.lit(1)))))
    orphans = check_relationship(tables["silver_authors"], "source_record_key", tables["silver_works"], "source_record_key")
    parts.append(orphans.agg(*_result("silver_authors", "relationship", "source_record_key", F.count(F.lit(1)))))
    parts.append(
        check_duplicate_dois(tables["raw_works"]).agg(*_result("raw_works", "no_duplicate_dois", "doi", F.count(F.lit(1))))
    )
    return reduce(DataFrame.unionByName, parts)


def failed_checks(suite: DataFrame) -> DataFrame:
    """The suite's rows with failures above 0."""
    return suite.where(F.col("failures") > 0)
