"""Rebuilding the checked tables, and the whole load.

``build_tables`` replaces the silver, quarantine and gold tables from the
work table and dictionary and runs the 29 checks over what it wrote. Silver
works is written once and read back by its six consumers, so validation
runs once per build. ``run_full_load`` chains ingest, build, checks and the
report, stopping at the first failing stage.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from paperlake.operators import analytics, models, quality
from paperlake.operators.report import metrics_report
from paperlake.plans.ingest import ExtractionSpec, LoadResult, ingest_batch
from paperlake.sources.files import publish_report
from paperlake.sources.warehouse import Warehouse

BUILT_TABLES = [
    "silver_works",
    "silver_authors",
    "silver_venues",
    "quarantine_works",
    "gold_papers_by_month",
    "gold_top_publishers",
    "gold_citation_metrics",
    "gold_topic_trends",
]


def derive_tables(
    bronze: DataFrame, topics: DataFrame, as_of: date | str | None, silver: DataFrame | None = None
) -> dict[str, DataFrame]:
    """The eight derived tables as lazy DataFrames; ``silver`` may pass in the valid works as written before."""
    silver = models.valid_works(bronze, as_of) if silver is None else silver
    return {
        "silver_works": silver,
        "silver_authors": models.explode_authors(silver),
        "silver_venues": models.venues(silver),
        "quarantine_works": models.quarantine_works(bronze, as_of),
        "gold_papers_by_month": analytics.papers_by_month(silver),
        "gold_top_publishers": analytics.publisher_ranking(silver),
        "gold_citation_metrics": analytics.citation_metrics(silver),
        "gold_topic_trends": analytics.topic_trends(analytics.match_topics(silver, topics)),
    }


@dataclass
class BuildResult:
    tables: dict[str, DataFrame]
    row_counts: dict[str, int]
    suite: DataFrame
    failed_checks: int


def build_tables(
    warehouse: Warehouse, bronze: DataFrame, topics: DataFrame, as_of: date | str | None = None
) -> BuildResult:
    """Replace the eight tables whole, read them back, and run the checks.

    Silver works is written first and the other seven are derived from the
    written copy. Rows, nulls, signs and dates are counted while the tables are
    written; only keys need another look. Rebuilding from the same input gives
    the same tables.
    """
    written, counts, row_checks = {}, {}, {}

    def write(df: DataFrame, name: str) -> DataFrame:
        counts[name], row_checks[name] = warehouse.write_counted(df, name, quality.row_checks(name, as_of))
        written[name] = warehouse.read_table(name)
        return written[name]

    silver = write(models.valid_works(bronze, as_of), "silver_works")
    warehouse.write_table(topics, "ai_topics")
    derived = derive_tables(bronze, warehouse.read_table("ai_topics"), as_of, silver)
    for name in BUILT_TABLES[1:]:
        write(derived[name], name)
    checked = dict(written)
    checked["raw_works"] = bronze
    suite = quality.quality_suite(checked, as_of, row_checks)
    warehouse.write_table(suite, "quality_results", layer="ops")
    suite = warehouse.read_table("quality_results", layer="ops")
    failures = quality.failed_checks(suite).count()
    return BuildResult(written, counts, suite, failures)


def row_counts_frame(spark, result: BuildResult) -> DataFrame:
    rows = [(name, int(result.row_counts[name])) for name in BUILT_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


@dataclass
class FullLoadResult:
    load: LoadResult | None
    failed_checks: int | None
    report_written: bool
    report_path: str | None


def run_full_load(
    warehouse: Warehouse,
    lines: DataFrame,
    spec: ExtractionSpec,
    batch_id: str,
    ingested_at: datetime | str,
    topics: DataFrame,
    as_of: date | str | None,
    generated_at: datetime | str,
) -> FullLoadResult:
    """Ingest, rebuild, check, and write the report only when every check passes.

    A failed load raises before anything is built; failing checks leave any
    earlier report in place.
    """
    load = ingest_batch(warehouse, lines, spec, batch_id, ingested_at)
    bronze = warehouse.current("raw_works")
    built = build_tables(warehouse, bronze, topics, as_of)
    if built.failed_checks:
        return FullLoadResult(load, built.failed_checks, False, None)
    tables = dict(built.tables)
    tables["raw_works"] = bronze
    report = metrics_report(tables, warehouse.ledger(), generated_at)
    path = publish_report(report, f"{warehouse.root}/report")
    return FullLoadResult(load, 0, True, path)
