"""Upsert, state, models, analytics, checks and report on small rows built here."""

from __future__ import annotations

import hashlib
from datetime import date, datetime

from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from paperlake.operators import analytics, incremental, models, quality, report
from paperlake.plans.build import derive_tables
from paperlake.schemas import BRONZE_COLUMNS, BRONZE_WORKS, EXTRACTION_SPECS, PIPELINE_STATE, RUN_EVENTS, TOPIC_DICTIONARY

AS_OF = "2025-06-01"


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def work(key, **over):
    base = dict(
        source_record_key=key,
        doi=key,
        title="Soil maps by machine learning",
        publisher="Harbour Press",
        venue="Harbour Notes",
        work_type="journal-article",
        published_date=date(2025, 1, 15),
        citation_count=3,
        reference_count=10,
        subjects=[],
        authors=[("Mara", "Lindqvist", None)],
        indexed_at=datetime(2025, 1, 20),
        source_url=None,
        raw_payload="{}",
        ingested_at=datetime(2025, 1, 21),
        batch_id="load-1",
    )
    base.update(over)
    return tuple(base[c] for c in BRONZE_COLUMNS)


def bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE_WORKS)


def topics(spark, rows):
    return spark.createDataFrame(rows, TOPIC_DICTIONARY)


def batch_of(spark, rows):
    """Bronze rows as one batch: each with a line id and arrival (landed_at, file_name, line_no)."""
    schema = StructType(list(BRONZE_WORKS.fields)).add("line_id", LongType()).add("landed_at", TimestampType())
    schema = schema.add("file_name", StringType()).add("line_no", LongType())
    landed = datetime(2026, 7, 1)
    data = [tuple(r) + (i + 1, landed, "f1", line_no) for i, (r, line_no) in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def test_two_record_fixture(spark):
    valid = work("10.7777/soil")
    invalid = work(
        "10.7777/untitled",
        title=None,
        venue=None,
        published_date=date(2025, 1, 16),
        citation_count=0,
        reference_count=0,
        authors=[],
    )
    tables = derive_tables(bronze(spark, [valid, invalid]), topics(spark, [("Machine Learning", "machine learning")]), "2025-12-31")
    assert [r.source_record_key for r in tables["silver_works"].collect()] == ["10.7777/soil"]
    (q,) = tables["quarantine_works"].collect()
    assert (q.source_record_key, q.quarantine_reason) == ("10.7777/untitled", "missing_title")
    (a,) = tables["silver_authors"].collect()
    assert (a.author_position, a.full_name, a.orcid, a.author_record_id) == (1, "Mara Lindqvist", None, md5("10.7777/soil|1"))
    (v,) = tables["silver_venues"].collect()
    assert (v.venue_id, v.paper_count, v.first_publication_date) == (md5("harbour notes|harbour press"), 1, date(2025, 1, 15))
    assert [tuple(r) for r in tables["gold_papers_by_month"].collect()] == [(date(2025, 1, 1), 1, 3, 3.0)]
    assert [tuple(r) for r in tables["gold_top_publishers"].collect()] == [("Harbour Press", 1, 3, 3.0, 1)]
    assert [tuple(r) for r in tables["gold_citation_metrics"].collect()] == [(1, 3, 3.0, 3.0, 3, 100.0)]
    assert [tuple(r) for r in tables["gold_topic_trends"].collect()] == [(date(2025, 1, 1), "Machine Learning", 1, 3)]
    tables["raw_works"] = bronze(spark, [valid, invalid])
    suite = quality.quality_suite(tables, "2025-12-31").collect()
    assert len(suite) == 29 and all(r.failures == 0 for r in suite)


def test_quarantined_works_are_shown_with_their_reasons(spark):
    b = bronze(spark, [work("k1", doi=" 10.1/X ", title=None, citation_count=-1), work("k2", title=None), work("k3")])
    held = models.quarantine_works(b, AS_OF)
    assert sorted(map(tuple, report.inspect_quarantine(held).collect()), key=str) == sorted(
        [(" 10.1/X ", None, "missing_title;negative_citation_count"), (work("k2")[1], None, "missing_title")], key=str
    )
    assert {tuple(r) for r in models.quarantine_reason_counts(held).collect()} == {("missing_title", 2), ("negative_citation_count", 1)}


def test_validity_years_and_future_days(spark):
    rows = [
        work("k1", published_date=date(1899, 12, 31)),
        work("k2", published_date=date(1900, 1, 1)),
        work("k3", published_date=date(2025, 12, 1)),
        work("k4", published_date=date(2026, 1, 1)),
        work("k5", citation_count=None),
        work("k6", doi=None, title="  ", published_date=None),
        work("k7", citation_count=-1, reference_count=-1),
    ]
    b = bronze(spark, rows)
    assert {r.source_record_key for r in models.valid_works(b, AS_OF).collect()} == {"k2", "k3"}
    reasons = {r.source_record_key: r.quarantine_reason for r in models.quarantine_works(b, AS_OF).collect()}
    assert reasons == {
        "k1": "date_out_of_range",
        "k4": "date_out_of_range",
        "k5": "invalid_count",
        "k6": "missing_doi;missing_title;missing_or_invalid_date",
        "k7": "negative_citation_count;negative_reference_count",
    }
    future = quality.check_not_in_future(models.valid_works(b, AS_OF), AS_OF).collect()
    assert [r.source_record_key for r in future] == ["k3"]
    counts = {r.reason: r.row_count for r in models.quarantine_reason_counts(models.quarantine_works(b, AS_OF)).collect()}
    assert counts["date_out_of_range"] == 2 and counts["missing_doi"] == 1


def test_valid_works_normalises_and_fills_unknown(spark):
    b = bronze(spark, [work("K", doi=" 10.1/AB ", title="  T  ", publisher=" ", venue=None)])
    (r,) = models.valid_works(b, AS_OF).collect()
    assert (r.doi, r.title, r.publisher, r.venue) == ("10.1/ab", "T", "Unknown", "Unknown")


def test_venue_case_variants_share_an_id(spark):
    b = bronze(spark, [work("a", venue="Nature"), work("b", venue="NATURE")])
    v = models.venues(models.valid_works(b, AS_OF))
    rows = v.collect()
    assert len(rows) == 2 and len({r.venue_id for r in rows}) == 1
    assert quality.check_unique(v, "venue_id").count() == 1


def test_author_positions_keep_gaps(spark):
    b = bronze(spark, [work("w", authors=[("A", " B ", " "), (None, None, "x"), ("", "C", None)])])
    rows = models.explode_authors(models.valid_works(b, AS_OF)).orderBy("author_position").collect()
    assert [(r.author_position, r.given_name, r.family_name, r.orcid, r.full_name) for r in rows] == [
        (1, "A", "B", None, "A  B"),
        (3, None, "C", None, "C"),
    ]


def test_citation_statistics_and_rounding(spark):
    b = bronze(spark, [work(f"c{i}", citation_count=c) for i, c in enumerate([0, 1, 2, 10])])
    (m,) = analytics.citation_metrics(models.valid_works(b, AS_OF)).collect()
    assert (m.paper_count, m.total_citations, m.average_citations, m.median_citations, m.cited_paper_percentage) == (4, 13, 3.25, 1.5, 75.0)
    many = bronze(spark, [work(f"m{i}", citation_count=2 if i == 0 else 1) for i in range(200)])
    (month,) = analytics.papers_by_month(models.valid_works(many, AS_OF)).collect()
    assert month.total_citations == 201 and month.average_citations == 1.0
    (empty,) = analytics.citation_metrics(models.valid_works(bronze(spark, []), AS_OF)).collect()
    assert tuple(empty) == (0, None, None, None, None, None)


def test_topic_matching_rules(spark):
    b = bronze(spark, [work("t1", title="axb and Vitamin", citation_count=5), work("t2", title="back\\slash")])
    d = topics(spark, [("AB", "a_b"), ("AB", "vit"), ("Esc", "k\\s"), ("None", None), ("AB", "a_b")])
    matches = analytics.match_topics(models.valid_works(b, AS_OF), d)
    assert sorted((r.source_record_key, r.keyword) for r in matches.collect()) == [
        ("t1", "a_b"), ("t1", "a_b"), ("t1", "vit"), ("t2", "k\\s"),
    ]
    trends = {r.topic: (r.paper_count, r.total_citations) for r in analytics.topic_trends(matches).collect()}
    assert trends == {"AB": (1, 15), "Esc": (1, 3)}


def test_publisher_ranking_order(spark):
    b = bronze(
        spark,
        [work("p1", publisher="B", citation_count=1), work("p2", publisher="A", citation_count=1),
         work("p3", publisher="C", citation_count=5), work("p4", publisher="C", venue="Other", citation_count=0)],
    )
    ranking = analytics.publisher_ranking(models.valid_works(b, AS_OF))
    assert [(r.publisher, r.venue_count) for r in ranking.collect()] == [("C", 2), ("A", 1), ("B", 1)]
    assert [tuple(r) for r in report.top_publishers(ranking, 2).collect()] == [(1, "C", 2, 5), (2, "A", 1, 1)]


def test_upsert_replaces_whole_rows_and_counts_per_line(spark):
    current = bronze(spark, [work("10.7777/kelp", title="Kelp beds", batch_id="monday")])
    second = batch_of(spark, [(work("10.7777/kelp", title="Kelp forests", batch_id="tuesday", citation_count=None), 1)])
    merged = incremental.upsert(current, second, order=["landed_at", "file_name", "line_no"], columns=BRONZE_COLUMNS).collect()
    assert [(r.title, r.batch_id, r.citation_count) for r in merged] == [("Kelp forests", "tuesday", None)]
    assert tuple(incremental.upsert_counts(current, second).first()) == (0, 1)
    new = batch_of(spark, [(work("n1", indexed_at=datetime(2025, 3, 1)), 1), (work("n1", indexed_at=datetime(2024, 1, 1), title="Later"), 2)])
    assert tuple(incremental.upsert_counts(current, new).first()) == (2, 0)
    merged = incremental.upsert(current, new, order=["landed_at", "file_name", "line_no"], columns=BRONZE_COLUMNS)
    assert {r.source_record_key: r.title for r in merged.collect()} == {"10.7777/kelp": "Kelp beds", "n1": "Later"}
    empty = batch_of(spark, [])
    assert tuple(incremental.upsert_counts(current, empty).first()) == (0, 0)


def test_keys_compare_exactly(spark):
    current = bronze(spark, [work("10.1/abc")])
    batch = batch_of(spark, [(work("10.1/ABC"), 1)])
    merged = incremental.upsert(current, batch, order=["landed_at", "file_name", "line_no"], columns=BRONZE_COLUMNS)
    assert merged.count() == 2


def test_extraction_key_and_watermark(spark):
    specs = spark.createDataFrame(
        [
            (1, "artificial intelligence", "2024-01-01", None, "journal-article", None, False),
            (2, "artificial intelligence", "2024-01-01", "", "journal-article", None, False),
            (3, " remote sensing ", "2017-01-01", None, None, None, True),
            (4, "x", "2017-01-01", None, None, None, False),
        ],
        EXTRACTION_SPECS,
    )
    keys = {r.spec_id: r.state_key for r in incremental.extraction_key(specs).collect()}
    assert keys[1] == keys[2] == "crossref_indexed_at:84b93c9d3b02c32a"
    state = spark.createDataFrame(
        [
            (keys[1], "2024-01-18T00:28:44Z", datetime(2024, 1, 18)),
            (keys[3], "2025-06-16T14:06:30.000Z", datetime(2025, 6, 16)),
            (keys[4], "not a time", datetime(2025, 6, 16)),
        ],
        PIPELINE_STATE,
    )
    looked = {r.spec_id: r for r in incremental.lookup_watermark(specs, state).collect()}
    assert looked[1].mode == "incremental" and looked[1].watermark_at == datetime(2024, 1, 18, 0, 28, 44)
    assert looked[3].mode == "full" and looked[3].watermark is None
    assert looked[4].mode == "full" and looked[4].watermark == "not a time"
    advanced = incremental.advance_watermark(state, keys[1], "2023-01-01T00:00:00Z", "2026-07-01T00:05:00Z")
    assert {r.state_key: r.state_value for r in advanced.collect()}[keys[1]] == "2023-01-01T00:00:00Z"
    assert incremental.advance_watermark(state, keys[1], None, "2026-07-01T00:05:00Z").count() == 3


def test_run_ledger_folds_events(spark):
    def at(hour):
        return datetime(2025, 1, 1, hour)

    events = spark.createDataFrame(
        [
            (1, "r1", "running", at(1), "q", None, None, None, None, None),
            (2, "r1", "success", at(2), "q", None, 5, 3, 2, None),
            (3, "r1", "success", at(2), "q", None, 5, 3, 2, None),
            (4, "r2", "running", at(3), "q2", "2024-01-01T00:00:00Z", None, None, None, None),
            (5, "r3", "failed", at(1), "q3", None, 0, 0, 0, "boom\nline 2"),
            (6, "r3", "running", at(4), "q3", None, None, None, None, None),
        ],
        RUN_EVENTS,
    )
    ledger = {r.batch_id: r for r in incremental.run_ledger(events).collect()}
    assert (ledger["r1"].status, ledger["r1"].fetched_count, ledger["r1"].completed_at) == ("success", 5, at(2))
    assert (ledger["r2"].status, ledger["r2"].completed_at, ledger["r2"].incremental_from) == ("running", None, "2024-01-01T00:00:00Z")
    assert (ledger["r3"].status, ledger["r3"].started_at, ledger["r3"].error_message) == ("failed", at(4), "boom\nline 2")
    (latest,) = report.latest_ingestion(incremental.run_ledger(events)).collect()
    assert latest.batch_id == "r3"


def test_checks_fail_on_planted_errors(spark):
    rows = [work("k1", doi="10.1/x"), work("k2", doi="10.1/x"), work("k3", doi="10.1/X"), work("k4", doi=None, title=None)]
    b = bronze(spark, rows)
    assert {(r.source_record_key, r.column_name) for r in quality.check_not_null(b, ["doi", "title"]).collect()} == {("k4", "doi"), ("k4", "title")}
    assert [tuple(r) for r in quality.check_duplicate_dois(b).collect()] == [("10.1/x", 2)]
    assert [tuple(r) for r in quality.check_unique(models.valid_works(b, AS_OF), "doi").collect()] == [("10.1/x", 3)]
    monthly = spark.createDataFrame([(date(2025, 1, 1), 1, -1, 1.0), (date(2025, 2, 1), 1, 1, 1.0)], "publication_month date, paper_count bigint, total_citations bigint, average_citations double")
    assert quality.check_nonnegative(monthly).count() == 1
    authors = spark.createDataFrame([("id1", "k1"), ("id2", "gone"), ("id3", None)], "author_record_id string, source_record_key string")
    orphans = quality.check_relationship(authors, "source_record_key", b, "source_record_key", child_id="author_record_id")
    assert [tuple(r) for r in orphans.collect()] == [("id2", "gone")]
    tables = derive_tables(b, topics(spark, []), AS_OF)
    tables["raw_works"] = b
    suite = {(r.table_name, r.check_name, r.column_name): r.failures for r in quality.quality_suite(tables, AS_OF).collect()}
    assert suite[("raw_works", "no_duplicate_dois", "doi")] == 1
    assert suite[("silver_works", "unique", "doi")] == 1
    assert suite[("raw_works", "unique", "source_record_key")] == 0


def test_report_on_empty_tables(spark):
    tables = derive_tables(bronze(spark, []), topics(spark, []), AS_OF)
    tables["raw_works"] = bronze(spark, [])
    empty_ledger = incremental.run_ledger(spark.createDataFrame([], RUN_EVENTS))
    (row,) = report.metrics_report(tables, empty_ledger, "2026-07-01T01:00:00Z").collect()
    assert row.bronze_records == 0 and row.top_publishers == [] and row.topic_totals == []
    assert row.latest_ingestion is None and row.publication_window["from"] is None
    assert row.citation_metrics["paper_count"] == 0
