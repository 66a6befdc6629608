"""Rebuilding the work table by replaying every landed file as its own batch.

Replaying files one after another would run one Spark job per file. The
result is the same when computed at once: a line of file f updates when its
key already arrived in a file landed before f, and inserts otherwise; and
the final table is the upsert of all records into an empty table, last
arrival winning. So per-file counts come from each key's first file, found
with partial aggregates and joined on the unique (key, file) pair, and the
ledger gets one run per file in one append.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.operators.incremental import upsert
from paperlake.plans.ingest import stage_batch
from paperlake.schemas import BRONZE_COLUMNS, BRONZE_WORKS, RUN_EVENTS
from paperlake.sources.warehouse import Warehouse, utc_now

ARRIVAL = ["landed_at", "file_name", "line_no"]


def replay_counts(records: DataFrame, rejects: DataFrame) -> DataFrame:
    """Per landed file: records, inserted, updated and rejected lines.

    ``records`` holds (file_name, landed_at, source_record_key) per record
    line; ``rejects`` (file_name, landed_at) per non-record line. A line
    inserts when its file is its key's first file. The lines per (key, file)
    and each key's first file come from partial aggregates; the two meet in
    a join on the unique (key, file) pair, so a key found in many files is
    never one join group.
    """
    per_key_file = records.groupBy("source_record_key", "landed_at", "file_name").agg(F.count(F.lit(1)).alias("n"))
    first_file = per_key_file.groupBy("source_record_key").agg(F.min(F.struct("landed_at", "file_name")).alias("first"))
    firsts = first_file.select("source_record_key", F.col("first.landed_at").alias("landed_at"), F.col("first.file_name").alias("file_name"))
    inserted = (
        per_key_file.join(firsts, ["source_record_key", "landed_at", "file_name"])
        .groupBy("file_name", "landed_at")
        .agg(F.sum("n").cast("bigint").alias("inserted"))
    )
    per_file = per_key_file.groupBy("file_name", "landed_at").agg(F.sum("n").cast("bigint").alias("records"))
    rejected = rejects.groupBy("file_name", "landed_at").agg(F.count(F.lit(1)).alias("rejected"))
    files = per_file.join(inserted, ["file_name", "landed_at"], "left").join(rejected, ["file_name", "landed_at"], "full")
    records_n = F.coalesce("records", F.lit(0)).cast("bigint")
    inserted_n = F.coalesce("inserted", F.lit(0)).cast("bigint")
    return files.select(
        "file_name",
        "landed_at",
        records_n.alias("records"),
        inserted_n.alias("inserted"),
        (records_n - inserted_n).alias("updated"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
    )


def replay_archive(warehouse: Warehouse, lines: DataFrame, ingested_at: datetime | str, run_id: str) -> DataFrame:
    """Rebuild the work table from empty, one batch per landed file in landing order.

    Each record is stamped with its file name as batch id. Writes the final
    work table, the rejects and one ledger run per file; returns the
    per-file counts (file_name, records, inserted, updated, rejected).
    """
    spark = lines.sparkSession
    works, rejects = stage_batch(lines, warehouse.batch_path("lines", run_id), "replay", ingested_at)
    works = works.withColumn("batch_id", F.col("file_name"))
    rejects.write.mode("overwrite").parquet(warehouse.batch_path("rejects", run_id))

    counts = replay_counts(works.select("file_name", "landed_at", "source_record_key"), rejects.select("file_name", "landed_at"))
    counts_path = warehouse.batch_path("replay_counts", run_id)
    counts.write.mode("overwrite").parquet(counts_path)
    counts = spark.read.parquet(counts_path)

    empty = spark.createDataFrame([], BRONZE_WORKS)
    final = upsert(empty, works.select(*BRONZE_COLUMNS, *ARRIVAL, "line_id"), order=ARRIVAL, columns=BRONZE_COLUMNS)
    warehouse.write_version(final, "raw_works", run_id)

    # Events carry the real clock, so they sort before the run's own success event.
    at = F.lit(utc_now())
    base = counts.select("file_name", "landed_at", "records", "inserted", "updated")
    starts = base.select(
        F.lit(None).cast("bigint").alias("event_id"),
        F.col("file_name").alias("batch_id"),
        F.lit("running").alias("status"),
        at.alias("event_at"),
        F.lit(None).cast("string").alias("query"),
        F.lit(None).cast("string").alias("incremental_from"),
        F.lit(None).cast("bigint").alias("fetched_count"),
        F.lit(None).cast("bigint").alias("inserted_count"),
        F.lit(None).cast("bigint").alias("updated_count"),
        F.lit(None).cast("string").alias("error_message"),
    )
    ends = base.select(
        F.lit(None).cast("bigint").alias("event_id"),
        F.col("file_name").alias("batch_id"),
        F.lit("success").alias("status"),
        at.alias("event_at"),
        F.lit(None).cast("string").alias("query"),
        F.lit(None).cast("string").alias("incremental_from"),
        F.col("records").alias("fetched_count"),
        F.col("inserted").alias("inserted_count"),
        F.col("updated").alias("updated_count"),
        F.lit(None).cast("string").alias("error_message"),
    )
    events = starts.unionByName(ends).withColumn("event_id", F.xxhash64("batch_id", "status"))
    events.select(*RUN_EVENTS.fieldNames()).write.mode("errorifexists").parquet(
        f"{warehouse.table_path('run_events')}/{run_id}-replay"
    )
    warehouse.log_event(run_id, "running")
    warehouse.log_event(run_id, "success", fetched_count=None)
    return counts.select("file_name", "records", "inserted", "updated", "rejected")
