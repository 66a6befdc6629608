"""Declared schemas of the tables the library reads and writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AUTHOR = StructType(
    [
        StructField("given", StringType()),
        StructField("family", StringType()),
        StructField("orcid", StringType()),
    ]
)
AUTHORS = ArrayType(AUTHOR)
SUBJECTS = ArrayType(StringType())

# The keyed work table (bronze.raw_works), one row per source_record_key.
BRONZE_WORKS = StructType(
    [
        StructField("source_record_key", StringType()),
        StructField("doi", StringType()),
        StructField("title", StringType()),
        StructField("publisher", StringType()),
        StructField("venue", StringType()),
        StructField("work_type", StringType()),
        StructField("published_date", DateType()),
        StructField("citation_count", LongType()),
        StructField("reference_count", LongType()),
        StructField("subjects", SUBJECTS),
        StructField("authors", AUTHORS),
        StructField("indexed_at", TimestampType()),
        StructField("source_url", StringType()),
        StructField("raw_payload", StringType()),
        StructField("ingested_at", TimestampType()),
        StructField("batch_id", StringType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_WORKS.fields]

# Landed JSON lines: one row per line of a landed file.
LANDED_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("landed_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

# Saved state (ops.pipeline_state).
PIPELINE_STATE = StructType(
    [
        StructField("state_key", StringType()),
        StructField("state_value", StringType()),
        StructField("updated_at", TimestampType()),
    ]
)

# Logged events of load runs; folded into the ledger by run_ledger.
RUN_EVENTS = StructType(
    [
        StructField("event_id", LongType()),
        StructField("batch_id", StringType()),
        StructField("status", StringType()),
        StructField("event_at", TimestampType()),
        StructField("query", StringType()),
        StructField("incremental_from", StringType()),
        StructField("fetched_count", LongType()),
        StructField("inserted_count", LongType()),
        StructField("updated_count", LongType()),
        StructField("error_message", StringType()),
    ]
)

# One ledger row per load run (ops.ingestion_runs).
INGESTION_RUNS = StructType(
    [
        StructField("batch_id", StringType()),
        StructField("started_at", TimestampType()),
        StructField("completed_at", TimestampType()),
        StructField("status", StringType()),
        StructField("query", StringType()),
        StructField("incremental_from", StringType()),
        StructField("fetched_count", LongType()),
        StructField("inserted_count", LongType()),
        StructField("updated_count", LongType()),
        StructField("error_message", StringType()),
    ]
)

EXTRACTION_SPECS = StructType(
    [
        StructField("spec_id", LongType()),
        StructField("query", StringType()),
        StructField("from_pub_date", StringType()),
        StructField("until_pub_date", StringType()),
        StructField("work_type", StringType()),
        StructField("max_records", LongType()),
        StructField("full_refresh", BooleanType()),
    ]
)

TOPIC_DICTIONARY = StructType(
    [StructField("topic", StringType()), StructField("keyword", StringType())]
)

SILVER_AUTHORS = StructType(
    [
        StructField("author_record_id", StringType()),
        StructField("source_record_key", StringType()),
        StructField("author_position", IntegerType()),
        StructField("given_name", StringType()),
        StructField("family_name", StringType()),
        StructField("orcid", StringType()),
        StructField("full_name", StringType()),
    ]
)

CITATION_METRICS = StructType(
    [
        StructField("paper_count", LongType()),
        StructField("total_citations", LongType()),
        StructField("average_citations", DoubleType()),
        StructField("median_citations", DoubleType()),
        StructField("maximum_citations", LongType()),
        StructField("cited_paper_percentage", DoubleType()),
    ]
)

# Layer and name of every table the warehouse holds.
LAYER_TABLES = {
    "raw_works": "bronze",
    "pipeline_state": "ops",
    "ingestion_runs": "ops",
    "run_events": "ops",
    "ai_topics": "reference",
    "silver_works": "silver",
    "silver_authors": "silver",
    "silver_venues": "silver",
    "quarantine_works": "quarantine",
    "gold_papers_by_month": "gold",
    "gold_top_publishers": "gold",
    "gold_citation_metrics": "gold",
    "gold_topic_trends": "gold",
}
