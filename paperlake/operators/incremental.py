"""Incremental loading: extraction keys, watermarks, upsert, counts and the ledger.

The keyed work table holds the latest row per ``source_record_key``. A batch
replaces whole rows for known keys and adds new keys; nothing is deleted.
Arrival order alone decides which of several batch rows for a key wins.

Skew: one key (for example the shared fallback key of DOI-less records with
no title) may hold a large share of a batch. Every per-key step therefore
aggregates with map-side partial aggregation first, and wide rows are joined
back on the unique line identity, never shuffled by the hot key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.functions.dates import iso_utc_seconds, parse_instant

# Prefix of the saved-state keys that hold an extraction's index-time watermark.
STATE_PREFIX = "crossref_indexed_at:"


def extraction_key_column(query: Column, from_date: Column, until_date: Column) -> Column:
    """'crossref_indexed_at:' plus 16 hex digits of SHA-256 of lower(query|from|until)."""
    text = F.concat_ws("|", F.coalesce(query, F.lit("")), F.coalesce(from_date, F.lit("")), F.coalesce(until_date, F.lit("")))
    return F.concat(F.lit(STATE_PREFIX), F.substring(F.sha2(F.lower(text), 256), 1, 16))


def extraction_key(specs: DataFrame) -> DataFrame:
    """Each extraction spec with its own ``state_key``.

    A null query or until date hashes as empty text, so specs differing only
    in null versus empty until share a key; spaces in the query are kept.
    """
    return specs.withColumn(
        "state_key", extraction_key_column(F.col("query"), F.col("from_pub_date"), F.col("until_pub_date"))
    )


def lookup_watermark(specs: DataFrame, state: DataFrame, full_refresh: Column | None = None) -> DataFrame:
    """Each spec's saved watermark and load mode.

    The watermark is the saved text for the spec's key, null when absent or
    on full refresh; ``watermark_at`` is that text as a UTC instant, and an
    unreadable text counts as none. Mode is 'incremental' with a watermark,
    else 'full'. The state table is small (one row per extraction) and is
    joined by key.
    """
    refresh = full_refresh if full_refresh is not None else F.coalesce(F.col("full_refresh"), F.lit(False))
    keyed = specs if "state_key" in specs.columns else extraction_key(specs)
    saved = state.select("state_key", F.col("state_value").alias("_saved"))
    joined = keyed.join(saved, "state_key", "left")
    watermark = F.when(~refresh, F.col("_saved"))
    return (
        joined.withColumn("watermark", watermark)
        .withColumn("watermark_at", parse_instant(F.col("watermark")))
        .withColumn("mode", F.when(F.col("watermark_at").isNotNull(), "incremental").otherwise("full"))
        .drop("_saved")
    )


def arrival_struct(order: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def latest_per_key(
    batch: DataFrame, key: str = "source_record_key", order: list[str] | None = None, row_id: str = "line_id"
) -> DataFrame:
    """Per key: the row id of the last arrival and the number of batch rows.

    Narrow (key, id, count) rows only; partial aggregation collapses a hot
    key inside each input partition before the shuffle.
    """
    order = order or ["landed_at", "file_name", "line_no"]
    return batch.groupBy(key).agg(
        F.max_by(F.col(row_id), arrival_struct(order)).alias("_winner"),
        F.count(F.lit(1)).alias("_rows"),
    )


def dedupe_batch(
    batch: DataFrame, key: str = "source_record_key", order: list[str] | None = None, row_id: str = "line_id"
) -> DataFrame:
    """For each key, the batch row that arrived last; its values and nulls kept as they are."""
    winners = latest_per_key(batch, key, order, row_id).select(F.col("_winner").alias(row_id))
    return batch.join(winners, row_id, "left_semi")


def upsert(
    current: DataFrame,
    batch: DataFrame,
    key: str = "source_record_key",
    order: list[str] | None = None,
    row_id: str = "line_id",
    columns: list[str] | None = None,
) -> DataFrame:
    """The keyed table after the batch: whole rows replaced for known keys, new keys added.

    Keys compare exactly. Keys only in ``current`` keep their row unchanged.
    The anti-join side is the batch's distinct keys, which adaptive execution
    broadcasts when small.
    """
    columns = columns or current.columns
    latest = dedupe_batch(batch, key, order, row_id).select(*columns)
    kept = current.join(latest.select(key), key, "left_anti").select(*columns)
    return kept.unionByName(latest)


def upsert_counts(current: DataFrame, batch: DataFrame, key: str = "source_record_key") -> DataFrame:
    """One row (inserted, updated), counted per batch row before removing repeats.

    Updated rows have a key already in ``current``; the rest are inserted, so a
    new key sent twice counts 2 inserted. The batch is reduced to one row per
    key first, so the join never sees a hot key twice.
    """
    per_key = batch.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    known = current.select(key).distinct().withColumn("_known", F.lit(True))
    joined = per_key.join(known, key, "left")
    return joined.agg(
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("inserted"),
        F.coalesce(F.sum(F.when(F.col("_known"), F.col("_rows"))), F.lit(0)).cast("bigint").alias("updated"),
    )


def batch_watermark(batch: DataFrame, column: str = "indexed_at") -> DataFrame:
    """One row: the batch's greatest non-null index time as ISO UTC text (null if none)."""
    return batch.agg(iso_utc_seconds(F.max(column)).alias("new_watermark"))


def advance_watermark(
    state: DataFrame, state_key: str, new_value: str | None, updated_at: datetime | str
) -> DataFrame:
    """The whole state with the extraction's row set to the new watermark.

    The value is stored even when earlier than the saved one. With no new
    value the state is returned unchanged.
    """
    if new_value is None:
        return state
    spark = state.sparkSession
    row = spark.createDataFrame([(state_key, new_value)], "state_key string, state_value string").withColumn(
        "updated_at", F.lit(updated_at).cast("timestamp")
    )
    return state.where(F.col("state_key") != F.lit(state_key)).unionByName(row)


def run_ledger(events: DataFrame) -> DataFrame:
    """One ledger row per batch id from its logged start and finish events.

    Start is the earliest 'running' event (its query and watermark text are
    kept); the finish is the latest 'success' or 'failed' event by time then
    event id. Without a finish the status is 'running' and finish fields are
    null. Duplicate events do not change the result.
    """
    running = F.col("status") == "running"
    finished = F.col("status").isin("success", "failed")
    start_info = F.struct("query", "incremental_from")
    finish_info = F.struct("status", "event_at", "fetched_count", "inserted_count", "updated_count", "error_message")
    finish_order = F.struct("event_at", "event_id")
    folded = events.groupBy("batch_id").agg(
        F.min(F.when(running, F.col("event_at"))).alias("started_at"),
        F.min_by(F.when(running, start_info), F.when(running, F.col("event_at"))).alias("_start"),
        F.max_by(F.when(finished, finish_info), F.when(finished, finish_order)).alias("_finish"),
    )
    return folded.select(
        "batch_id",
        "started_at",
        F.col("_finish.event_at").alias("completed_at"),
        F.coalesce(F.col("_finish.status"), F.lit("running")).alias("status"),
        F.col("_start.query").alias("query"),
        F.col("_start.incremental_from").alias("incremental_from"),
        F.col("_finish.fetched_count").alias("fetched_count"),
        F.col("_finish.inserted_count").alias("inserted_count"),
        F.col("_finish.updated_count").alias("updated_count"),
        F.col("_finish.error_message").alias("error_message"),
    )


def late_redeliveries(
    batch: DataFrame, current: DataFrame, key: str = "source_record_key", order: list[str] | None = None
) -> DataFrame:
    """Keys that a batch leaves with an older copy than the one held before.

    The upsert replaces by arrival, not by index time. Of the batch, only the
    last arrival per key stays, so only that one is listed, when it was indexed
    earlier than the held row (line_id, key and both index times).
    """
    held = current.select(key, F.col("indexed_at").alias("held_indexed_at"))
    last = dedupe_batch(batch.select("line_id", key, "indexed_at", *(order or [])), key, order)
    late = last.join(held, key).where(F.col("indexed_at") < F.col("held_indexed_at"))
    return late.select("line_id", key, "indexed_at", "held_indexed_at")
