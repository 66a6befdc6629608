"""Normalisation of source records into flat work rows.

Every function takes a DataFrame holding the parsed record in a variant
column (``record`` by default) and adds columns; all are narrow projections,
so a whole landed table normalises in one pipelined stage with no shuffle.
The only Python step is HTML reference decoding, for values holding '&'.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.functions import jsonfields as J
from paperlake.functions.dates import date_from_parts, parse_utc_instant
from paperlake.functions.text import clean_after_decoding, clean_text, html_unescape_array, strip_ws

NORMALIZED_COLUMNS = [
    "source_record_key",
    "doi",
    "title",
    "publisher",
    "venue",
    "work_type",
    "published_date",
    "citation_count",
    "reference_count",
    "subjects",
    "authors",
    "indexed_at",
    "source_url",
    "raw_payload",
]

DATE_FIELDS = ("published-print", "published-online", "published")


def normalize_doi(df: DataFrame, record: str = "record", out: str = "doi") -> DataFrame:
    """DOI stripped of white space and lower-cased; absent, null or blank is null.

    A non-string DOI is taken as its JSON text. No syntax check and no
    removal of URL prefixes.
    """
    raw = J.as_text(J.member(F.col(record), "DOI"))
    return df.withColumn(out, F.nullif(F.lower(strip_ws(raw)), F.lit("")))


def _first_element(v: Column, name: str) -> Column:
    head = F.get(J.as_array(J.member(v, name)), 0)
    return strip_ws(J.as_text(head))


def first_value(df: DataFrame, record: str = "record") -> DataFrame:
    """Element 0 of title and container-title, stripped; later elements never used."""
    v = F.col(record)
    return df.withColumn("title_first", _first_element(v, "title")).withColumn(
        "venue_first", _first_element(v, "container-title")
    )


def clean_fields(df: DataFrame, record: str = "record") -> DataFrame:
    """Cleaned title, venue and publisher (see ``functions.text.clean_text``)."""
    if "title_first" not in df.columns:
        df = first_value(df, record)
    publisher = J.as_string(J.member(F.col(record), "publisher"))
    return (
        df.withColumn("title", clean_text(F.col("title_first")))
        .withColumn("venue", clean_text(F.col("venue_first")))
        .withColumn("publisher", clean_text(publisher))
    )


def resolve_publication_date(df: DataFrame, record: str = "record", out: str = "published_date") -> DataFrame:
    """The first non-empty ``date-parts[0]`` of print, online and published dates.

    Missing month or day is 1. The first field with parts alone decides: an
    unreadable part or impossible date gives null without trying later
    fields.
    """
    v = F.col(record)
    candidates = [J.integer_parts(J.member(v, name)) for name in DATE_FIELDS]
    chosen = F.when(F.size(candidates[0]) > 0, candidates[0])
    for parts in candidates[1:]:
        chosen = chosen.when(F.size(parts) > 0, parts)
    df = df.withColumn("_date_parts", chosen)
    p = F.col("_date_parts")
    year = F.get(p, 0)
    month = F.when(F.size(p) > 1, F.get(p, 1)).otherwise(F.lit(1))
    day = F.when(F.size(p) > 2, F.get(p, 2)).otherwise(F.lit(1))
    return df.withColumn(out, date_from_parts(year, month, day)).drop("_date_parts")


def normalize_authors(df: DataFrame, record: str = "record", out: str = "authors") -> DataFrame:
    """Authors as ordered (given, family, orcid); names cleaned, ORCID as is.

    Entries without names stay; a missing or non-array list becomes empty.
    """
    v = F.col(record)
    raw = J.as_array(J.member(v, "author"))
    df = df.withColumn(
        "_authors_raw",
        F.transform(
            raw,
            lambda a: F.struct(
                J.as_string(J.member(a, "given")).alias("given"),
                J.as_string(J.member(a, "family")).alias("family"),
                J.as_string(J.member(a, "ORCID")).alias("orcid"),
            ),
        ),
    )
    a = F.col("_authors_raw")
    # Names are decoded as whole arrays (one Python call per row at most) and
    # zipped back by position; indexing one array from inside a lambda over
    # another would re-evaluate the decoding once per element.
    df = (
        df.withColumn("_given", html_unescape_array(F.transform(a, lambda x: x["given"])))
        .withColumn("_family", html_unescape_array(F.transform(a, lambda x: x["family"])))
        .withColumn("_orcid", F.transform(a, lambda x: x["orcid"]))
    )
    zipped = F.arrays_zip(F.col("_given"), F.col("_family"), F.col("_orcid"))
    merged = F.transform(
        zipped,
        lambda z: F.struct(
            clean_after_decoding(z["_given"]).alias("given"),
            clean_after_decoding(z["_family"]).alias("family"),
            z["_orcid"].alias("orcid"),
        ),
    )
    empty = F.array().cast("array<struct<given:string,family:string,orcid:string>>")
    return df.withColumn(out, F.coalesce(merged, empty)).drop("_authors_raw", "_given", "_family", "_orcid")


def fallback_key(title: Column, publisher: Column, published_date: Column) -> Column:
    """'missing-doi-' plus 24 hex digits of SHA-256 of lower(title|publisher|date)."""
    identity = F.concat_ws(
        "|",
        F.coalesce(title, F.lit("")),
        F.coalesce(publisher, F.lit("")),
        F.coalesce(F.date_format(published_date, "yyyy-MM-dd"), F.lit("")),
    )
    return F.concat(F.lit("missing-doi-"), F.substring(F.sha2(F.lower(identity), 256), 1, 24))


def record_key(df: DataFrame) -> DataFrame:
    """The DOI, else a hash of cleaned title, publisher and date.

    DOI-less records with equal title, publisher and date share one key,
    including records with none of the three.
    """
    key = F.coalesce(F.col("doi"), fallback_key(F.col("title"), F.col("publisher"), F.col("published_date")))
    return df.withColumn("source_record_key", key)


def default_counts(df: DataFrame, record: str = "record") -> DataFrame:
    """Citation and reference counts: missing is 0, bad text null, negatives kept."""
    v = F.col(record)
    return df.withColumn("citation_count", J.as_count(J.member(v, "is-referenced-by-count"))).withColumn(
        "reference_count", J.as_count(J.member(v, "references-count"))
    )


def preserve_source_fields(df: DataFrame, record: str = "record", payload: str = "payload") -> DataFrame:
    """Work type, URL, index-time text, string subjects and the record text."""
    v = F.col(record)
    subjects = F.filter(J.as_string_array(J.member(v, "subject")), lambda s: s.isNotNull())
    return (
        df.withColumn("work_type", J.as_string(J.member(v, "type")))
        .withColumn("source_url", J.as_string(J.member(v, "URL")))
        .withColumn("indexed_at", J.as_string(J.member(v, "indexed", "date-time")))
        .withColumn("subjects", F.coalesce(subjects, F.array().cast("array<string>")))
        .withColumn("raw_payload", F.col(payload))
    )


def selection_fields(records: DataFrame, record: str = "record") -> DataFrame:
    """Add only the fields that select a record before its text is cleaned: work type, date and typed index time."""
    v = F.col(record)
    df = resolve_publication_date(records, record)
    df = df.withColumn("work_type", J.as_string(J.member(v, "type")))
    return df.withColumn("indexed_at", parse_utc_instant(J.as_string(J.member(v, "indexed", "date-time"))))


def normalize_works(records: DataFrame, record: str = "record", keep: list[str] | None = None) -> DataFrame:
    """One flat row per record: the fourteen work columns, dropping nothing.

    ``keep`` names input columns to carry along (line id, arrival order).
    Invalid values become nulls for validation to handle.
    """
    keep = keep if keep is not None else [c for c in ("line_id", "file_name", "line_no", "landed_at") if c in records.columns]
    df = normalize_doi(records, record)
    df = clean_fields(df, record)
    df = resolve_publication_date(df, record)
    df = default_counts(df, record)
    df = normalize_authors(df, record)
    df = preserve_source_fields(df, record)
    df = record_key(df)
    return df.select(*keep, *NORMALIZED_COLUMNS)


def stamp_batch(works: DataFrame, batch_id: str, ingested_at: datetime | str | Column) -> DataFrame:
    """Type the index time and add the load time and batch id.

    Index-time text that is not a real ISO UTC instant becomes null.
    """
    loaded = ingested_at if isinstance(ingested_at, Column) else F.lit(ingested_at).cast("timestamp")
    return (
        works.withColumn("indexed_at", parse_utc_instant(F.col("indexed_at")))
        .withColumn("ingested_at", loaded)
        .withColumn("batch_id", F.lit(batch_id))
    )
