"""Plan shape and invariants over the standard tables."""

from __future__ import annotations

from paperlake.operators import analytics, incremental, models
from paperlake.plans import catalog
from paperlake.sources import landed


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_and_quarantine_partition_bronze(spark, odd):
    bronze = catalog.bronze_of(spark, odd)
    valid = {r.source_record_key for r in models.valid_works(bronze, catalog.AS_OF).select("source_record_key").collect()}
    bad = {r.source_record_key for r in models.quarantine_works(bronze, catalog.AS_OF).select("source_record_key").collect()}
    keys = [r.source_record_key for r in bronze.select("source_record_key").collect()]
    assert not (valid & bad)
    assert valid | bad == set(keys)
    assert models.valid_works(bronze, catalog.AS_OF).count() + models.quarantine_works(bronze, catalog.AS_OF).count() == len(keys)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    def run():
        rows = catalog.dedupe_batch(spark, sf001).collect()
        counts = catalog.upsert_counts(spark, sf001).collect()
        trends = catalog.topic_trends(spark, sf001).collect()
        return sorted(map(tuple, rows)), list(map(tuple, counts)), list(map(tuple, trends))

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        small = run()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        large = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert small == large


def test_topic_matching_inlines_a_small_dictionary(spark, sf001):
    works, topics = catalog.silver(spark, sf001), catalog.topics_of(spark, sf001)
    inline = analytics.match_topics(works, topics)
    plan = physical(inline)
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    joined = analytics.match_topics(works, topics, max_inline=1)
    plan = physical(joined)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert sorted(map(tuple, inline.collect())) == sorted(map(tuple, joined.collect()))


def test_python_runs_only_for_reference_decoding(spark, sf001):
    plan = physical(catalog.normalize_works(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


def test_key_shuffles_are_pre_aggregated(spark, sf001):
    batch = catalog.stamped(spark, sf001)
    plan = physical(incremental.upsert_counts(catalog.bronze_of(spark, sf001), batch))
    assert "partial_count" in plan
    latest = physical(incremental.latest_per_key(batch))
    assert "partial_max_by" in latest


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = physical(models.valid_works(catalog.bronze_of(spark, sf001), catalog.AS_OF).select("source_record_key", "doi"))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "raw_payload" not in scan and "authors" not in scan
    assert "isnotnull(doi" in scan


def test_records_are_parsed_once(spark, sf001):
    plan = physical(landed.record_lines(catalog.lines_of(spark, sf001)).select("line_id", "record"))
    assert plan.count("parseJson") == 1
