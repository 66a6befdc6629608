"""Ready-made jobs over a folder of the standard input tables.

Each function takes a session and a folder holding ``work_lines``,
``raw_works``, ``run_events``, ``load_state``, ``extraction_specs`` and
``topic_keywords`` as Parquet (``<root>/<name>.parquet``) and returns one
result DataFrame. Together they cover every operator of the library on the
same inputs. The standard run loads the landed lines as batch
``b-2026-07-01`` at 2026-07-01T00:00:00Z for extraction 6, and builds the
tables as of 2026-06-30, the last landing day. Jobs that write (archives,
tables, state, the run log) write under a fresh folder inside the cluster's
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperlake.operators import analytics, changes, field_profile, incremental, models, normalize, quality, repairs, report, selection, topic_model
from paperlake.operators.ordering import with_global_rank
from paperlake.plans import build as build_jobs
from paperlake.plans import ingest as ingest_jobs
from paperlake.plans import replay as replay_jobs
from paperlake.plans import refresh, upkeep
from paperlake.schemas import BRONZE_COLUMNS, BRONZE_WORKS, EXTRACTION_SPECS, PIPELINE_STATE, RUN_EVENTS, TOPIC_DICTIONARY
from paperlake.session import new_work_root
from paperlake.sources import files
from paperlake.sources import landed
from paperlake.sources.warehouse import Warehouse

AS_OF = "2026-06-30"
BATCH_ID = "b-2026-07-01"
INGESTED_AT = "2026-07-01T00:00:00Z"
RERUN_BATCH_ID = "b-2026-07-01-r"
RERUN_INGESTED_AT = "2026-07-01T01:00:00Z"
FULL_REFRESH_BATCH_ID = "b-2026-07-01-full"
STATE_UPDATED_AT = "2026-07-01T00:05:00Z"
GENERATED_AT = "2026-07-01T01:00:00Z"
REFRESHED_AT = "2026-07-01T02:00:00Z"
STANDARD_SPEC = 6
FULL_REFRESH_SPEC = 9
WINDOW = ("journal-article", "2020-01-01", "2025-12-31")
TITLE_QUERY = "Federated  Learning"
OLDEST_N = 100
NOT_NULL_COLUMNS = ["doi", "title", "published_date", "citation_count"]


# ---- inputs ----------------------------------------------------------
def table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def lines_of(spark, root) -> DataFrame:
    return landed.read_landed_lines(spark, f"{root.rstrip('/')}/work_lines.parquet")


def bronze_of(spark, root) -> DataFrame:
    return table(spark, root, "raw_works", BRONZE_WORKS)


def specs_of(spark, root) -> DataFrame:
    return table(spark, root, "extraction_specs", EXTRACTION_SPECS)


def state_of(spark, root) -> DataFrame:
    return table(spark, root, "load_state", PIPELINE_STATE)


def topics_of(spark, root) -> DataFrame:
    return table(spark, root, "topic_keywords", TOPIC_DICTIONARY)


def events_of(spark, root) -> DataFrame:
    return table(spark, root, "run_events", RUN_EVENTS)


def records(spark, root) -> DataFrame:
    """Record lines with their parsed ``record`` variant."""
    return landed.record_lines(lines_of(spark, root))


def works(spark, root) -> DataFrame:
    """``normalize_works`` over all record lines, with arrival columns."""
    return normalize.normalize_works(records(spark, root), keep=["line_id", "landed_at", "file_name", "line_no"])


def stamped(spark, root) -> DataFrame:
    return normalize.stamp_batch(works(spark, root), BATCH_ID, INGESTED_AT)


def spec_of(spark, root, spec_id: int) -> ingest_jobs.ExtractionSpec:
    row = specs_of(spark, root).where(F.col("spec_id") == spec_id).first()
    return ingest_jobs.ExtractionSpec.from_row(row)


def silver(spark, root) -> DataFrame:
    return models.valid_works(bronze_of(spark, root), AS_OF)


def quarantine(spark, root) -> DataFrame:
    return models.quarantine_works(bronze_of(spark, root), AS_OF)


def derived(spark, root, bronze: DataFrame | None = None) -> dict[str, DataFrame]:
    """The layer tables over a work table; the valid works are written once, for all that read them."""
    bronze = bronze_of(spark, root) if bronze is None else bronze
    path = new_work_root(spark, "silver")
    models.valid_works(bronze, AS_OF).write.parquet(path)
    tables = build_jobs.derive_tables(bronze, topics_of(spark, root), AS_OF, spark.read.parquet(path))
    tables["raw_works"] = bronze
    return tables


def warehouse_for(spark, root, purpose: str) -> Warehouse:
    """A fresh warehouse whose work table and state start as the given tables."""
    return Warehouse(
        spark,
        new_work_root(spark, purpose),
        initial={"raw_works": bronze_of(spark, root), "pipeline_state": state_of(spark, root)},
    )


# ---- records and rejects ----------------------------------------------
def read_records(spark: SparkSession, root: str) -> DataFrame:
    """Record lines in arrival order with ``arrival_seq``."""
    return landed.read_records(lines_of(spark, root))


def reject_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that are not JSON records."""
    return landed.reject_lines(lines_of(spark, root))


def select_source_fields(spark: SparkSession, root: str) -> DataFrame:
    """The fourteen requested source fields of each record, typed."""
    return landed.select_source_fields(records(spark, root))


def profile_source_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every member path and value type of the landed records, with counts and landing period."""
    return field_profile.profile_source_fields(records(spark, root))


# ---- normalisation ------------------------------------------------------
def normalize_doi(spark: SparkSession, root: str) -> DataFrame:
    """Each record's DOI stripped and lower-cased; null when absent, null or blank."""
    return normalize.normalize_doi(records(spark, root)).select("line_id", "doi")


def first_value(spark: SparkSession, root: str) -> DataFrame:
    """Element 0 of each record's title and container-title lists, stripped."""
    return normalize.first_value(records(spark, root)).select("line_id", "title_first", "venue_first")


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    """Each record's title, venue and publisher after reference decoding and tag and space clean-up."""
    return normalize.clean_fields(records(spark, root)).select("line_id", "title", "venue", "publisher")


def resolve_publication_date(spark: SparkSession, root: str) -> DataFrame:
    """Each record's publication date from the first date field that has parts."""
    return normalize.resolve_publication_date(records(spark, root)).select("line_id", "published_date")


def normalize_authors(spark: SparkSession, root: str) -> DataFrame:
    """Each record's authors as ordered (given, family, orcid) with cleaned names."""
    return normalize.normalize_authors(records(spark, root)).select("line_id", "authors")


def record_key(spark: SparkSession, root: str) -> DataFrame:
    """Each record's stable key: its DOI, else a hash of title, publisher and date."""
    return works(spark, root).select("line_id", "source_record_key")


def default_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each record's citation and reference counts as integers (missing is 0, bad text null)."""
    return normalize.default_counts(records(spark, root)).select("line_id", "citation_count", "reference_count")


def preserve_source_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each record's work type, URL, index-time text, subjects and payload."""
    return normalize.preserve_source_fields(records(spark, root)).select(
        "line_id", "work_type", "source_url", "indexed_at", "subjects", "raw_payload"
    )


def normalize_works(spark: SparkSession, root: str) -> DataFrame:
    """Every record flattened into the fourteen work columns."""
    return works(spark, root).select("line_id", *normalize.NORMALIZED_COLUMNS)


def stamp_batch(spark: SparkSession, root: str) -> DataFrame:
    """Every normalised record with typed index time, batch id and load time."""
    return stamped(spark, root).select("line_id", "published_date", "indexed_at", "ingested_at", "batch_id")


# ---- selection --------------------------------------------------------------
def filter_publication_window(spark: SparkSession, root: str) -> DataFrame:
    """Journal articles published 2020 to 2025, undated ones passed on."""
    work_type, start, end = WINDOW
    kept = selection.filter_publication_window(works(spark, root), start, end, work_type)
    return kept.select("line_id", "source_record_key", "work_type", "published_date")


def search_titles(spark: SparkSession, root: str) -> DataFrame:
    """Records whose title holds every word of the query 'Federated  Learning'."""
    return selection.search_titles(works(spark, root), TITLE_QUERY).select("line_id", "source_record_key", "title")


def _watermark_at(spark, root, spec_id: int) -> DataFrame:
    looked = incremental.lookup_watermark(specs_of(spark, root), state_of(spark, root))
    return looked.where(F.col("spec_id") == spec_id).select("watermark_at")


def filter_since_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Stamped records indexed at or after extraction 6's watermark (joined, not collected)."""
    mark = _watermark_at(spark, root, STANDARD_SPEC)
    joined = stamped(spark, root).join(F.broadcast(mark), how="left")
    kept = selection.filter_since_watermark(joined, F.col("watermark_at"))
    return kept.select("line_id", "source_record_key", "indexed_at")


def take_oldest(spark: SparkSession, root: str) -> DataFrame:
    """The 100 oldest-indexed records, ties broken by key then arrival."""
    top = selection.take_oldest(stamped(spark, root), OLDEST_N)
    return top.select(F.col("rank").cast("int"), "line_id", "source_record_key", "indexed_at")


# ---- incremental ----------------------------------------------------------
def extraction_key(spark: SparkSession, root: str) -> DataFrame:
    """Each extraction spec's state key."""
    return incremental.extraction_key(specs_of(spark, root)).select("spec_id", "state_key")


def lookup_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Each extraction spec's saved watermark and load mode."""
    looked = incremental.lookup_watermark(specs_of(spark, root), state_of(spark, root))
    return looked.select("spec_id", "state_key", "watermark", "watermark_at", "mode")


def staged_batch(spark, root, purpose: str, columns: list[str] | None = None) -> DataFrame:
    """The stamped batch written once to a fresh folder and read back.

    Several steps read the batch; writing it once keeps them from each
    re-running the parsing and cleaning.
    """
    path = new_work_root(spark, purpose)
    stamped(spark, root).select(*(columns or ["*"])).write.parquet(path)
    return spark.read.parquet(path)


def dedupe_batch(spark: SparkSession, root: str) -> DataFrame:
    """The last-arriving record line per key, with its arrival rank."""
    batch = staged_batch(spark, root, "dedupe", ["source_record_key", "line_id", *landed.ARRIVAL_ORDER])
    latest = incremental.dedupe_batch(batch, order=landed.ARRIVAL_ORDER)
    ranked = with_global_rank(
        batch.select("line_id", "landed_at", "file_name", "line_no"), landed.arrival_order(), "arrival_seq"
    ).select("line_id", "arrival_seq")
    return latest.join(ranked, "line_id").select("source_record_key", "line_id", "arrival_seq")


def _upserted(spark, root, purpose: str) -> tuple[DataFrame, DataFrame]:
    """The work table after upserting every record line, written and read back, and the batch."""
    batch = staged_batch(spark, root, f"{purpose}-batch")
    merged = incremental.upsert(bronze_of(spark, root), batch, order=landed.ARRIVAL_ORDER, columns=BRONZE_COLUMNS)
    wh = warehouse_for(spark, root, purpose)
    wh.write_version(merged, "raw_works", BATCH_ID)
    wh.log_event(BATCH_ID, "success")
    return wh.current("raw_works"), batch


def upsert_works(spark: SparkSession, root: str) -> DataFrame:
    """raw_works after upserting every record line as one batch, written and read back."""
    return _upserted(spark, root, "upsert")[0]


def upsert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Inserted and updated line counts of loading every record line into raw_works."""
    return incremental.upsert_counts(bronze_of(spark, root), stamped(spark, root))


def advance_watermark(spark: SparkSession, root: str) -> DataFrame:
    """State after a good load of all record lines for extraction 6."""
    key = ingest_jobs.state_key_for(spark, spec_of(spark, root, STANDARD_SPEC))
    new_value = incremental.batch_watermark(stamped(spark, root)).first().new_watermark
    wh = warehouse_for(spark, root, "state")
    wh.write_version(incremental.advance_watermark(wh.current("pipeline_state"), key, new_value, STATE_UPDATED_AT), "pipeline_state", BATCH_ID)
    wh.log_event(BATCH_ID, "success")
    return wh.current("pipeline_state")


def run_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One ledger row per load run of the run log."""
    return incremental.run_ledger(events_of(spark, root))


# ---- load jobs ----------------------------------------------------------------
def ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    """One load of extraction 6 into a fresh warehouse; its summary row."""
    wh = warehouse_for(spark, root, "ingest")
    result = ingest_jobs.ingest_batch(wh, lines_of(spark, root), spec_of(spark, root, STANDARD_SPEC), BATCH_ID, INGESTED_AT)
    return ingest_jobs.result_frame(spark, [result])


def full_refresh_ingest(spark: SparkSession, root: str) -> DataFrame:
    """A full-refresh load of extraction 9, ignoring its saved watermark."""
    wh = warehouse_for(spark, root, "full-refresh")
    spec = spec_of(spark, root, FULL_REFRESH_SPEC)
    result = ingest_jobs.ingest_batch(wh, lines_of(spark, root), spec, FULL_REFRESH_BATCH_ID, INGESTED_AT, full_refresh=True)
    return ingest_jobs.result_frame(spark, [result])


def ingest_all_specs(spark: SparkSession, root: str) -> DataFrame:
    """Every extraction planned and loaded against the same starting tables."""
    wh = warehouse_for(spark, root, "all-specs")
    specs = [ingest_jobs.ExtractionSpec.from_row(r) for r in specs_of(spark, root).orderBy("spec_id").collect()]
    results = ingest_jobs.ingest_all_specs(wh, lines_of(spark, root), specs, BATCH_ID, INGESTED_AT)
    return ingest_jobs.result_frame(spark, results, with_spec=True)


def rerun_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The standard load, then the same lines again reading what the first left."""
    wh = warehouse_for(spark, root, "rerun")
    lines = lines_of(spark, root)
    spec = spec_of(spark, root, STANDARD_SPEC)
    first = ingest_jobs.ingest_batch(wh, lines, spec, BATCH_ID, INGESTED_AT)
    second = ingest_jobs.ingest_batch(wh, lines, spec, RERUN_BATCH_ID, RERUN_INGESTED_AT)
    return ingest_jobs.result_frame(spark, [first, second])


def replay_archive(spark: SparkSession, root: str) -> DataFrame:
    """Per-file counts of rebuilding the work table from empty, file by file."""
    wh = Warehouse(spark, new_work_root(spark, "replay"))
    return replay_jobs.replay_archive(wh, lines_of(spark, root), INGESTED_AT, "replay")


def build_tables(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the eight tables rebuilt from raw_works and the dictionary."""
    wh = Warehouse(spark, new_work_root(spark, "build"))
    result = build_jobs.build_tables(wh, bronze_of(spark, root), topics_of(spark, root), AS_OF)
    return build_jobs.row_counts_frame(spark, result)


def run_full_load(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, build, check and report; one summary row."""
    wh = warehouse_for(spark, root, "full-load")
    wh.initial["run_events"] = events_of(spark, root)
    result = build_jobs.run_full_load(
        wh,
        lines_of(spark, root),
        spec_of(spark, root, STANDARD_SPEC),
        BATCH_ID,
        INGESTED_AT,
        topics_of(spark, root),
        AS_OF,
        GENERATED_AT,
    )
    load = result.load
    row = (load.batch_id, load.fetched, load.inserted, load.updated, result.failed_checks, result.report_written)
    return spark.createDataFrame(
        [row], "batch_id string, fetched bigint, inserted bigint, updated bigint, failed_checks bigint, report_written boolean"
    )


def recover_from_archive(spark: SparkSession, root: str) -> DataFrame:
    """The work table after a load, rebuilt from the given one and the load's archive alone."""
    wh = warehouse_for(spark, root, "recover")
    load = ingest_jobs.ingest_batch(wh, lines_of(spark, root), spec_of(spark, root, STANDARD_SPEC), BATCH_ID, INGESTED_AT)
    return upkeep.recover_from_archive(bronze_of(spark, root), load.raw_file, BATCH_ID, INGESTED_AT)


def renormalize_works(spark: SparkSession, root: str) -> DataFrame:
    """raw_works normalised again from the payloads it keeps."""
    return upkeep.renormalize_works(warehouse_for(spark, root, "renormalize"), "renormalize")


def load_changes(spark: SparkSession, root: str) -> DataFrame:
    """Works that loading every record line adds to raw_works or really changes."""
    return changes.load_changes(bronze_of(spark, root), staged_batch(spark, root, "changes"), order=landed.ARRIVAL_ORDER)


def citation_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each work's citation count held, written as a table."""
    history = changes.citation_history(bronze_of(spark, root), stamped(spark, root), order=landed.ARRIVAL_ORDER)
    return files.materialize_table(history, new_work_root(spark, "history"), "gold", "citation_history")


def restore_lost_values(spark: SparkSession, root: str) -> DataFrame:
    """Values that loading every record line loses from works, found in earlier deliveries; the repaired table is written."""
    current, batch = _upserted(spark, root, "repair-load")
    out = new_work_root(spark, "repair")
    lost = repairs.lost_values(bronze_of(spark, root), batch, landed.ARRIVAL_ORDER, AS_OF)
    found = files.materialize_table(lost, out, "bronze", "repairs")
    files.materialize_table(repairs.repair_works(current, found), out, "bronze", "raw_works")
    return found


def export_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Valid works exported by month, kept current over a load; papers, citations and whether the load rewrote the month."""
    path = new_work_root(spark, "export")
    refresh.export_by_month(silver(spark, root), path)
    current, batch = _upserted(spark, root, "export-load")
    keys = batch.select("source_record_key").distinct()
    loaded = models.valid_works(current.join(keys, "source_record_key", "left_semi"), AS_OF)
    months = refresh.refresh_export(path, loaded, keys)
    by_month = refresh.read_export(spark, path).groupBy("publication_month")
    totals = by_month.agg(F.count(F.lit(1)).alias("paper_count"), F.sum("citation_count").alias("total_citations"))
    return totals.withColumn("rewritten", F.col("publication_month").cast("string").isin(months))


def refresh_aggregates(spark: SparkSession, root: str) -> DataFrame:
    """The groups of the monthly, publisher and topic tables that a load changes, after refreshing only these."""
    out = new_work_root(spark, "aggregates")
    files.materialize_table(silver(spark, root), out, "silver", "before")
    current, batch = _upserted(spark, root, "aggregates-load")
    files.materialize_table(models.valid_works(current, AS_OF), out, "silver", "after")
    before, after = (spark.read.parquet(f"{out}/silver/{name}") for name in ("before", "after"))
    changed = None
    for aggregate in refresh.standard_aggregates(topics_of(spark, root)):
        old = files.materialize_table(aggregate.build(aggregate.rows(before)), out, "gold", aggregate.name)
        new, touched = refresh.refresh_aggregate(aggregate, old, before, after, batch)
        new = files.materialize_table(new, out, "gold_refreshed", aggregate.name)
        sides = (table.join(touched, aggregate.group, "left_semi") for table in (old, new))
        part = refresh.group_changes(aggregate.name, aggregate.group, *sides)
        changed = part if changed is None else changed.unionByName(part)
    return changed


# ---- models ---------------------------------------------------------------------
def valid_works(spark: SparkSession, root: str) -> DataFrame:
    """raw_works rows that pass validation, normalised."""
    return silver(spark, root)


def quarantine_works(spark: SparkSession, root: str) -> DataFrame:
    """raw_works rows that fail validation, with every failed rule."""
    return quarantine(spark, root)


def quarantine_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per failed rule."""
    return models.quarantine_reason_counts(quarantine(spark, root))


def explode_authors(spark: SparkSession, root: str) -> DataFrame:
    """One row per named author position of the valid works."""
    return models.explode_authors(silver(spark, root))


def venues(spark: SparkSession, root: str) -> DataFrame:
    """One row per exact venue and publisher of the valid works."""
    return models.venues(silver(spark, root))


# ---- analytics ----------------------------------------------------------------
def papers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Valid works, citations and mean citations per month."""
    return analytics.papers_by_month(silver(spark, root))


def publisher_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every publisher of valid works, ranked."""
    return analytics.publisher_ranking(silver(spark, root))


def citation_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One row of citation statistics over the valid works."""
    return analytics.citation_metrics(silver(spark, root))


def match_topics(spark: SparkSession, root: str) -> DataFrame:
    """Valid works paired with the dictionary keywords their titles contain."""
    return analytics.match_topics(silver(spark, root), topics_of(spark, root))


def topic_trends(spark: SparkSession, root: str) -> DataFrame:
    """Matching papers and citations per month and topic."""
    return analytics.topic_trends(analytics.match_topics(silver(spark, root), topics_of(spark, root)))


def unmatched_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Two-word title phrases of valid works that no topic keyword matches."""
    works_ = silver(spark, root)
    return analytics.unmatched_phrases(works_, analytics.match_topics(works_, topics_of(spark, root)))


def semantic_topics(spark: SparkSession, root: str) -> DataFrame:
    """A learned topic for every valid work; the model and its share of held-out works tagged right are saved."""
    out = new_work_root(spark, "topic-model")
    works_ = files.materialize_table(silver(spark, root), out, "silver", "works")
    matches = files.materialize_table(analytics.match_topics(works_, topics_of(spark, root)), out, "gold", "matches")
    model = topic_model.learn_topics(works_, matches)
    if model is not None:
        model.write().save(f"{out}/model")
    suggested = files.materialize_table(topic_model.suggest_topics(works_, matches, model), out, "gold", "semantic_topics")
    files.materialize_table(topic_model.topic_accuracy(suggested, matches), out, "gold", "topic_accuracy")
    return suggested


def coauthor_network(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of researchers who published together, over the valid works of researcher_works."""
    return analytics.coauthor_network(models.valid_works(table(spark, root, "researcher_works", BRONZE_WORKS), AS_OF))


def author_productivity(spark: SparkSession, root: str) -> DataFrame:
    """Valid works and citations per ORCID."""
    works_ = silver(spark, root)
    return analytics.author_productivity(models.explode_authors(works_), works_)


def venue_trends(spark: SparkSession, root: str) -> DataFrame:
    """Valid works and citations per venue, publisher and month."""
    return analytics.venue_trends(silver(spark, root))


def late_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Works that the landed lines leave with an older copy than raw_works holds."""
    return incremental.late_redeliveries(stamped(spark, root), bronze_of(spark, root), order=["landed_at", "file_name", "line_no"])


# ---- checks ---------------------------------------------------------------------
def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """raw_works rows with a null DOI, title, date or citation count."""
    return quality.check_not_null(bronze_of(spark, root), NOT_NULL_COLUMNS)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Normalised DOIs held by more than one valid work."""
    return quality.check_unique(silver(spark, root), "doi")


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    """Author rows without a valid parent work."""
    works_ = silver(spark, root)
    return quality.check_relationship(
        models.explode_authors(works_), "source_record_key", works_, "source_record_key", child_id="author_record_id"
    )


def check_duplicate_dois(spark: SparkSession, root: str) -> DataFrame:
    """Stored DOIs held by more than one raw_works row."""
    return quality.check_duplicate_dois(bronze_of(spark, root))


def check_nonnegative(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rows with a negative count, sum or mean."""
    return quality.check_nonnegative(analytics.papers_by_month(silver(spark, root)))


def check_not_in_future(spark: SparkSession, root: str) -> DataFrame:
    """Valid works dated after the build day."""
    return quality.check_not_in_future(silver(spark, root), AS_OF)


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """The 29 data checks over the tables built from raw_works."""
    return quality.quality_suite(derived(spark, root), AS_OF)


# ---- report -------------------------------------------------------------------
def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the layer tables built from raw_works."""
    return report.layer_counts(derived(spark, root))


def publication_window(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest valid publication date."""
    return report.publication_window(silver(spark, root))


def top_publishers(spark: SparkSession, root: str) -> DataFrame:
    """The first five publishers of the ranking."""
    return report.top_publishers(analytics.publisher_ranking(silver(spark, root)))


def topic_totals(spark: SparkSession, root: str) -> DataFrame:
    """Distinct matching papers per topic."""
    return report.topic_totals(topic_trends(spark, root))


def latest_ingestion(spark: SparkSession, root: str) -> DataFrame:
    """The most recently started run of the run log."""
    return report.latest_ingestion(incremental.run_ledger(events_of(spark, root)))


def metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """The one-row metrics report over raw_works, the dictionary and the run log."""
    return report.metrics_report(derived(spark, root), incremental.run_ledger(events_of(spark, root)), GENERATED_AT)


def refresh_latest_report(spark: SparkSession, root: str) -> DataFrame:
    """The report published before and after a load at one location; what stands there in the end."""
    location = new_work_root(spark, "latest-report")
    ledger = incremental.run_ledger(events_of(spark, root))
    first = report.metrics_report(derived(spark, root), ledger, GENERATED_AT)
    files.publish_report(first, location)
    second = report.metrics_report(derived(spark, root, upsert_works(spark, root)), ledger, REFRESHED_AT)
    return files.read_report(spark, files.publish_report(second, location), second.schema)


def inspect_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined works as a person reviews them."""
    return report.inspect_quarantine(quarantine(spark, root))


# ---- sinks ----------------------------------------------------------------------
def archive_raw_batch(spark: SparkSession, root: str) -> DataFrame:
    """Archive every record line's payload under the batch id and read it back."""
    out = new_work_root(spark, "archive")
    path = files.archive_raw_batch(landed.record_lines(lines_of(spark, root)), out, BATCH_ID)
    return files.read_archive(spark, path)


def materialize_table(spark: SparkSession, root: str) -> DataFrame:
    """raw_works written as bronze.raw_works and scanned back with its schema."""
    out = new_work_root(spark, "warehouse")
    return files.materialize_table(bronze_of(spark, root), out, "bronze", "raw_works", BRONZE_WORKS)


def write_report(spark: SparkSession, root: str) -> DataFrame:
    """The metrics report written as one JSON document, read back as text."""
    path = files.write_report(metrics_report(spark, root), new_work_root(spark, "report"))
    return files.read_report_text(spark, path)
