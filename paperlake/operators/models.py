"""Validation and entity tables derived from the keyed work table.

``valid_works`` and ``quarantine_works`` partition the work table: every row
lands in exactly one. ``as_of`` stands for the day the build treats as
today; validity tests only its year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.schemas import BRONZE_COLUMNS

# Rule names of the quarantine, in the order they are listed.
QUARANTINE_RULES = [
    "missing_doi",
    "missing_title",
    "missing_or_invalid_date",
    "date_out_of_range",
    "negative_citation_count",
    "negative_reference_count",
    "invalid_count",
]
FIRST_VALID_YEAR = 1900


def _as_of(as_of: date | str | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    return as_of if isinstance(as_of, Column) else F.lit(str(as_of)).cast("date")


def rule_failures(as_of: date | str | Column | None = None) -> dict[str, Column]:
    """Each quarantine rule as a boolean column that is true when the row fails it."""
    d = F.col("published_date")
    year = F.year(d)
    last_year = F.year(_as_of(as_of))
    return {
        "missing_doi": F.col("doi").isNull(),
        "missing_title": F.col("title").isNull() | (F.trim(F.col("title")) == ""),
        "missing_or_invalid_date": d.isNull(),
        "date_out_of_range": d.isNotNull() & ~year.between(F.lit(FIRST_VALID_YEAR), last_year),
        "negative_citation_count": F.coalesce(F.col("citation_count") < 0, F.lit(False)),
        "negative_reference_count": F.coalesce(F.col("reference_count") < 0, F.lit(False)),
        "invalid_count": F.col("citation_count").isNull() | F.col("reference_count").isNull(),
    }


def quarantine_reason(as_of: date | str | Column | None = None) -> Column:
    """All failed rule names joined by ';' in rule order; empty when the row is valid."""
    fails = rule_failures(as_of)
    return F.concat_ws(";", *[F.when(fails[name], F.lit(name)) for name in QUARANTINE_RULES])


def valid_works(bronze: DataFrame, as_of: date | str | Column | None = None) -> DataFrame:
    """Works passing every rule, without raw_payload.

    DOI is trimmed and lower-cased, title trimmed, and a blank or null
    publisher or venue becomes 'Unknown'. Trimming removes U+0020 only.
    """
    fails = rule_failures(as_of)
    any_fail = F.lit(False)
    for cond in fails.values():
        any_fail = any_fail | cond
    unknown = F.lit("Unknown")
    out = bronze.where(~any_fail)
    return out.select(
        "source_record_key",
        F.lower(F.trim(F.col("doi"))).alias("doi"),
        F.trim(F.col("title")).alias("title"),
        F.coalesce(F.nullif(F.trim(F.col("publisher")), F.lit("")), unknown).alias("publisher"),
        F.coalesce(F.nullif(F.trim(F.col("venue")), F.lit("")), unknown).alias("venue"),
        "work_type",
        "published_date",
        "citation_count",
        "reference_count",
        "subjects",
        "authors",
        "indexed_at",
        "source_url",
        "ingested_at",
        "batch_id",
    )


def quarantine_works(bronze: DataFrame, as_of: date | str | Column | None = None) -> DataFrame:
    """Works failing any rule, unchanged, with ``quarantine_reason``."""
    return (
        bronze.withColumn("quarantine_reason", quarantine_reason(as_of))
        .where(F.col("quarantine_reason") != "")
        .select(*BRONZE_COLUMNS, "quarantine_reason")
    )


def quarantine_reason_counts(quarantine: DataFrame) -> DataFrame:
    """Rows per failed rule; a row failing three rules counts for each of them."""
    return (
        quarantine.select(F.explode(F.split(F.col("quarantine_reason"), ";")).alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def explode_authors(works: DataFrame) -> DataFrame:
    """One row per named author position of each work.

    Positions are 1-based and fixed before entries with both names null are
    dropped, so gaps remain. The id is md5 of 'key|position'.
    """
    exploded = works.select("source_record_key", F.posexplode("authors").alias("_pos", "_a"))
    given, family = F.col("_a.given"), F.col("_a.family")
    position = (F.col("_pos") + 1).cast("int")
    return exploded.where(given.isNotNull() | family.isNotNull()).select(
        F.md5(F.concat_ws("|", F.col("source_record_key"), position.cast("string"))).alias("author_record_id"),
        "source_record_key",
        position.alias("author_position"),
        F.nullif(F.trim(given), F.lit("")).alias("given_name"),
        F.nullif(F.trim(family), F.lit("")).alias("family_name"),
        F.nullif(F.trim(F.col("_a.orcid")), F.lit("")).alias("orcid"),
        F.trim(F.concat(F.coalesce(given, F.lit("")), F.lit(" "), F.coalesce(family, F.lit("")))).alias("full_name"),
    )


def venues(works: DataFrame) -> DataFrame:
    """One row per exact (venue, publisher) with paper count and date span.

    The id is md5 of lower(venue)|lower(publisher), so case variants of one
    venue are separate rows sharing an id.
    """
    grouped = works.groupBy("venue", "publisher").agg(
        F.count(F.lit(1)).alias("paper_count"),
        F.min("published_date").alias("first_publication_date"),
        F.max("published_date").alias("latest_publication_date"),
    )
    venue_id = F.md5(F.concat(F.lower(F.col("venue")), F.lit("|"), F.lower(F.col("publisher"))))
    return grouped.select(
        venue_id.alias("venue_id"),
        "venue",
        "publisher",
        "paper_count",
        "first_publication_date",
        "latest_publication_date",
    )
