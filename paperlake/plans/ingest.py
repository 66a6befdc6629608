"""Loading landed records into the keyed work table.

``ingest_batch`` is one load for one extraction: select the extraction's
records, archive their payloads, upsert them into the work table, advance
the watermark and log the run. Its steps, in order:

1. log ``running``;
2. select the record lines by type, window and watermark, normalise and
   stamp what remains, and select by title words and cap; the selection is
   written once to the batch's staging folder and read back, so later steps
   never re-run the normalisation;
3. archive the selected payloads and write the non-record lines to rejects;
4. count inserts and updates against the current work table;
5. write the upserted work table and the advanced state as new versions;
6. log ``success`` with the counts, which commits the load. Any failure logs
   ``failed`` and re-raises; the versions of a failed load are never read.

Only scalars (the watermark, three counts) reach the Spark driver.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperlake.functions.dates import iso_utc_seconds, parse_instant
from paperlake.functions.jsonfields import parse_record
from paperlake.operators.incremental import advance_watermark, extraction_key_column, upsert, upsert_counts
from paperlake.operators.normalize import normalize_works, selection_fields, stamp_batch
from paperlake.operators.selection import (
    filter_since_watermark,
    since_predicate,
    take_oldest,
    title_query_predicate,
    window_predicate,
)
from paperlake.schemas import BRONZE_COLUMNS
from paperlake.sources.files import archive_raw_batch
from paperlake.sources.landed import parsed_lines
from paperlake.sources.warehouse import Warehouse, utc_now

ARRIVAL = ["landed_at", "file_name", "line_no"]
CHOICE = ["line_id", "source_record_key", "indexed_at", *ARRIVAL]  # what selects, counts and orders a load's works
PLANNING_THREADS = 4


@dataclass(frozen=True)
class ExtractionSpec:
    """One extraction: title query, publication window, work type and cap."""

    query: str | None = None
    from_pub_date: str | None = None
    until_pub_date: str | None = None
    work_type: str | None = "journal-article"
    max_records: int | None = None
    full_refresh: bool = False
    spec_id: int | None = None

    @classmethod
    def from_row(cls, row) -> "ExtractionSpec":
        d = row.asDict()
        return cls(
            query=d.get("query"),
            from_pub_date=d.get("from_pub_date"),
            until_pub_date=d.get("until_pub_date"),
            work_type=d.get("work_type"),
            max_records=d.get("max_records"),
            full_refresh=bool(d.get("full_refresh")),
            spec_id=d.get("spec_id"),
        )


def new_batch_id(now: datetime | None = None) -> str:
    """A load's batch id: UTC 'YYYYMMDDTHHMMSSZ', '_', and 8 random hex digits."""
    at = (now or utc_now()).astimezone(timezone.utc)
    return f"{at.strftime('%Y%m%dT%H%M%SZ')}_{secrets.token_hex(4)}"


def state_key_for(spark, spec: ExtractionSpec) -> str:
    """The spec's state key, computed by the same expression as ``extraction_key``."""
    row = spark.range(1).select(
        extraction_key_column(
            F.lit(spec.query).cast("string"), F.lit(spec.from_pub_date).cast("string"), F.lit(spec.until_pub_date).cast("string")
        ).alias("k")
    )
    return row.first().k


def saved_watermark(state: DataFrame, state_key: str) -> tuple[str | None, datetime | None]:
    """The saved watermark text for a key and its instant (None when absent or unreadable)."""
    row = (
        state.where(F.col("state_key") == state_key)
        .select("state_value", parse_instant(F.col("state_value")).alias("at"))
        .limit(1)
        .collect()
    )
    if not row:
        return None, None
    return row[0].state_value, row[0].at


def select_for_spec(works: DataFrame, spec: ExtractionSpec, watermark_at: datetime | None) -> DataFrame:
    """The stamped works an extraction selects, before its cap.

    Type equal (null spec type: any), date null or inside the window, title
    null or holding every query word, index time null or at or after the
    watermark.
    """
    selected = works.where(window_predicate(spec.work_type, spec.from_pub_date, spec.until_pub_date))
    selected = selected.where(title_query_predicate(spec.query))
    return filter_since_watermark(selected, watermark_at)


@dataclass
class LoadResult:
    batch_id: str
    mode: str
    watermark_used: datetime | None
    fetched: int
    inserted: int
    updated: int
    new_watermark: str | None
    state_key: str | None = None
    spec_id: int | None = None
    indexed_until: str | None = None  # the batch's own greatest index time
    raw_file: str | None = None  # where the batch's payloads are archived


def prepare_batch(lines: DataFrame, batch_id: str, ingested_at, wanted: Column | None = None) -> DataFrame:
    """Every landed line parsed, normalised and stamped, with ``is_record``.

    Non-record lines carry null work columns and ``is_record`` false, so one
    pass over the payloads yields both the records and the rejects. The line
    text is kept once, as ``raw_payload``. With ``wanted``, a condition on
    ``selection_fields``, the text of other records is never cleaned: they are
    left out. The parse is a generator, so that the condition doesn't repeat it.
    """
    if wanted is None:
        parsed = parsed_lines(lines).withColumn("is_record", F.col("record").isNotNull())
    else:
        parsed = lines.select("*", F.explode(F.array(parse_record(F.col("payload")))).alias("record"))
        parsed = selection_fields(parsed.withColumn("is_record", F.col("record").isNotNull())).where(~F.col("is_record") | wanted)
    works = normalize_works(parsed, keep=["line_id", "landed_at", "file_name", "line_no", "is_record"])
    return stamp_batch(works, batch_id, ingested_at)


def stage_batch(lines: DataFrame, path: str, batch_id: str, ingested_at, wanted: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Write ``prepare_batch`` once to ``path``; return its (records, rejects) read back."""
    spark = lines.sparkSession
    prepare_batch(lines, batch_id, ingested_at, wanted).write.mode("overwrite").parquet(path)
    staged = spark.read.parquet(path)
    records = staged.where(F.col("is_record")).drop("is_record")
    rejects = staged.where(~F.col("is_record")).select(
        "line_id", "file_name", "line_no", "landed_at", F.col("raw_payload").alias("payload")
    )
    return records, rejects


def ingest_batch(
    warehouse: Warehouse,
    lines: DataFrame,
    spec: ExtractionSpec,
    batch_id: str,
    ingested_at: datetime | str,
    full_refresh: bool | None = None,
    write_rejects: bool = True,
    stamped: DataFrame | None = None,
    current: DataFrame | None = None,
    state: DataFrame | None = None,
    commit: bool = True,
) -> LoadResult:
    """Load one batch of landed lines for an extraction into the warehouse.

    ``stamped`` may pass in an already normalised and stamped batch, and
    ``current``/``state`` a fixed starting table (for counts alone, its keys)
    and state; by default they come from the warehouse's last successful load. With ``commit`` false the
    selection is staged, archived and counted but no table is written and
    the run stays open, for a caller that commits several loads together. The
    id of a load that is already committed is refused before anything is logged.
    """
    spark = lines.sparkSession
    if warehouse.is_committed(batch_id):
        raise ValueError(f"load {batch_id} is already committed")
    refresh = spec.full_refresh if full_refresh is None else full_refresh
    if state is None or current is None:
        state = state if state is not None else warehouse.current("pipeline_state")
        current = current if current is not None else warehouse.current("raw_works")
    key = state_key_for(spark, spec)
    saved_text, saved_at = saved_watermark(state, key)
    watermark_at = None if refresh else saved_at
    mode = "incremental" if watermark_at is not None else "full"
    warehouse.log_event(batch_id, "running", query=spec.query, incremental_from=None if refresh else saved_text)
    try:
        if stamped is not None:
            batch, rejects = stamped, None
        else:
            wanted = window_predicate(spec.work_type, spec.from_pub_date, spec.until_pub_date) & since_predicate(watermark_at)
            batch, rejects = stage_batch(lines, warehouse.batch_path("lines", batch_id), batch_id, ingested_at, wanted)
        selected = select_for_spec(batch, spec, watermark_at)
        staging = warehouse.batch_path("staging", batch_id)
        if stamped is None:
            take_oldest(selected, spec.max_records, rank=None).write.mode("overwrite").parquet(staging)
            selected = payloads = spark.read.parquet(staging)
        else:  # the batch is written already: only the choice is staged
            take_oldest(selected.select(*CHOICE), spec.max_records, rank=None).write.mode("overwrite").parquet(staging)
            chosen = spark.read.parquet(staging)
            payloads = selected if spec.max_records is None else selected.join(chosen.select("line_id"), "line_id", "left_semi")
            selected = chosen

        # A line break in a payload can only be white space between its tokens.
        archived = payloads.select(*ARRIVAL, "raw_payload").orderBy(*ARRIVAL).select(F.translate("raw_payload", "\n", " ").alias("payload"))
        raw_file = archive_raw_batch(archived, f"{warehouse.root}/archive", batch_id)
        if write_rejects and rejects is not None:
            rejects.drop("landed_at").write.mode("overwrite").parquet(warehouse.batch_path("rejects", batch_id))

        counts = upsert_counts(current, selected).first()
        summary = selected.agg(F.count(F.lit(1)).alias("n"), iso_utc_seconds(F.max("indexed_at")).alias("wm")).first()
        fetched, new_value = int(summary.n), summary.wm

        result = LoadResult(
            batch_id, mode, watermark_at, fetched, int(counts.inserted), int(counts.updated), new_value or saved_text, key, spec.spec_id,
            new_value, raw_file,
        )
        if not commit:
            return result
        new_works = upsert(current, selected.select(*BRONZE_COLUMNS, *ARRIVAL, "line_id"), order=ARRIVAL, columns=BRONZE_COLUMNS)
        warehouse.write_version(new_works, "raw_works", batch_id)
        new_state = advance_watermark(state, key, new_value, utc_now())
        warehouse.write_version(new_state, "pipeline_state", batch_id)
        warehouse.log_event(
            batch_id,
            "success",
            query=spec.query,
            incremental_from=None if refresh else saved_text,
            fetched_count=fetched,
            inserted_count=int(counts.inserted),
            updated_count=int(counts.updated),
        )
    except Exception as exc:
        warehouse.log_event(batch_id, "failed", query=spec.query, fetched_count=0, inserted_count=0, updated_count=0, error_message=f"{type(exc).__name__}: {exc}")
        raise
    return result


def result_frame(spark, results: list[LoadResult], with_spec: bool = False) -> DataFrame:
    """Load results as rows (batch_id or spec_id, mode, watermark_used, counts, new_watermark)."""
    if with_spec:
        rows = [(r.spec_id, r.state_key, r.mode, r.watermark_used, r.fetched, r.inserted, r.updated, r.new_watermark) for r in results]
        schema = "spec_id bigint, state_key string, mode string, watermark_used timestamp, fetched bigint, inserted bigint, updated bigint, new_watermark string"
    else:
        rows = [(r.batch_id, r.mode, r.watermark_used, r.fetched, r.inserted, r.updated, r.new_watermark) for r in results]
        schema = "batch_id string, mode string, watermark_used timestamp, fetched bigint, inserted bigint, updated bigint, new_watermark string"
    return spark.createDataFrame(rows, schema)


def ingest_all_specs(
    warehouse: Warehouse,
    lines: DataFrame,
    specs: list[ExtractionSpec],
    batch_prefix: str,
    ingested_at: datetime | str,
) -> list[LoadResult]:
    """Plan and load every extraction against the same starting table and state.

    The record lines that any spec's type and window take are normalised
    once; each spec then selects from that batch with its own key, watermark
    and cap and logs its own run. Counts of every spec are taken against the
    starting work table, whose keys are read once for all. The final work
    table is the start with all specs' selections upserted, and the state
    holds one row per distinct key.
    """
    spark = lines.sparkSession
    start = warehouse.current("raw_works")
    state0 = warehouse.current("pipeline_state")
    windows = [window_predicate(spec.work_type, spec.from_pub_date, spec.until_pub_date) for spec in specs]
    wanted = reduce(or_, windows, F.lit(False))
    stamped, rejects = stage_batch(lines, warehouse.batch_path("lines", f"{batch_prefix}-all"), batch_prefix, ingested_at, wanted)
    known = start.select("source_record_key").join(stamped.select("source_record_key").distinct(), "source_record_key", "left_semi")
    known.write.mode("overwrite").parquet(warehouse.batch_path("known", f"{batch_prefix}-all"))
    known = spark.read.parquet(warehouse.batch_path("known", f"{batch_prefix}-all"))
    rejects.drop("landed_at").write.mode("overwrite").parquet(warehouse.batch_path("rejects", f"{batch_prefix}-all"))

    def plan(spec: ExtractionSpec) -> LoadResult:
        batch_id = f"{batch_prefix}-spec-{spec.spec_id}"
        return ingest_batch(
            warehouse, lines, spec, batch_id, ingested_at, stamped=stamped, current=known, state=state0, write_rejects=False, commit=False
        )

    final_id = f"{batch_prefix}-all"
    warehouse.log_event(final_id, "running")
    try:
        results = _load_together(warehouse, specs, plan, stamped, start, state0, final_id)
    except Exception as exc:
        own = [final_id, *(f"{batch_prefix}-spec-{spec.spec_id}" for spec in specs)]
        left_open = warehouse.ledger().where(F.col("batch_id").isin(own) & (F.col("status") == "running")).select("batch_id").collect()
        warehouse.log_events([(r.batch_id, "failed", dict(error_message=f"{type(exc).__name__}: {exc}")) for r in left_open])
        raise
    return results


def _load_together(
    warehouse: Warehouse,
    specs: list[ExtractionSpec],
    plan: Callable[[ExtractionSpec], LoadResult],
    stamped: DataFrame,
    start: DataFrame,
    state0: DataFrame,
    final_id: str,
) -> list[LoadResult]:
    """Stage every spec's choice of the ``stamped`` works with ``plan``, then commit them as one load."""
    spark = warehouse.spark
    # The specs' selections are independent small jobs over the staged batch;
    # submitting them from a few threads lets Spark run them side by side.
    with ThreadPoolExecutor(max_workers=max(1, min(PLANNING_THREADS, len(specs)))) as pool:
        results = list(pool.map(plan, specs))
    lines = spark.read.parquet(*[warehouse.batch_path("staging", r.batch_id) for r in results]).select("line_id").distinct() if results else None
    union = stamped.join(lines, "line_id", "left_semi").dropDuplicates(["line_id"]) if results else stamped.limit(0)
    final = upsert(start, union.select(*BRONZE_COLUMNS, *ARRIVAL, "line_id"), order=ARRIVAL, columns=BRONZE_COLUMNS)
    warehouse.write_version(final, "raw_works", final_id)
    state = state0
    for r in results:
        state = advance_watermark(state, r.state_key, r.indexed_until, utc_now())
    warehouse.write_version(state, "pipeline_state", final_id)
    finished = [
        (r.batch_id, "success", dict(query=spec.query, fetched_count=r.fetched, inserted_count=r.inserted, updated_count=r.updated))
        for spec, r in zip(specs, results)
    ]
    warehouse.log_events(finished + [(final_id, "success", dict(fetched_count=sum(r.fetched for r in results)))])
    return results
