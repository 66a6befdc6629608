"""Changes made by loads, citation history, upkeep of the work table, and the published report.

All works, dates and payloads are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from paperlake.operators.analytics import match_topics, unmatched_phrases
from paperlake.plans import ingest as ingest_jobs
from paperlake.plans.ingest import ExtractionSpec, ingest_all_specs, ingest_batch
from paperlake.schemas import BRONZE_COLUMNS, BRONZE_WORKS, LANDED_LINES, TOPIC_DICTIONARY
from paperlake.sources.warehouse import Warehouse

LOADED = datetime(2026, 5, 1)


def work(key, payload="{}", **values):
    row = dict.fromkeys(BRONZE_COLUMNS)
    row |= dict(source_record_key=key, subjects=[], authors=[], raw_payload=payload, ingested_at=LOADED, batch_id="old")
    return tuple((row | values)[c] for c in BRONZE_COLUMNS)


def works(spark, *rows):
    return spark.createDataFrame(list(rows), BRONZE_WORKS)


def landed(spark, *payloads):
    rows = [(i, "f", i, LOADED, p if isinstance(p, str) else json.dumps(p)) for i, p in enumerate(payloads, 1)]
    return spark.createDataFrame(rows, LANDED_LINES)


def paper(doi, title, indexed="2026-01-01T00:00:00Z"):
    return {"DOI": doi, "title": [title], "type": "journal-article", "published": {"date-parts": [[2025, 3]]}, "indexed": {"date-time": indexed}}


def test_phrases_of_works_without_topic(spark):
    titles = ["Sea-Ice mapping, sea ice!", "Sea ice", "Deep learning of sea ice", "Moss", None]
    rows = works(spark, *[work(str(i), title=t, published_date=date(2025, 1, 1)) for i, t in enumerate(titles)])
    topics = spark.createDataFrame([("Learning", "deep LEARNING")], TOPIC_DICTIONARY)
    got = [tuple(r) for r in unmatched_phrases(rows, match_topics(rows, topics)).collect()]
    assert got == [("sea ice", 2), ("ice mapping", 1), ("mapping sea", 1)]


def test_no_run_stays_open_when_a_spec_fails(spark, tmp_path, monkeypatch):
    def failing(selected, n, rank=None):
        if n == 7:
            raise RuntimeError("made up for the test")
        return selected

    monkeypatch.setattr(ingest_jobs, "take_oldest", failing)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    specs = [ExtractionSpec(spec_id=1), ExtractionSpec(spec_id=2, max_records=7)]
    with pytest.raises(RuntimeError):
        ingest_all_specs(wh, landed(spark, paper("10.1/a", "Tides")), specs, "b", "2026-06-01T00:00:00Z")
    assert {r.status for r in wh.ledger().collect()} == {"failed"}
    assert wh.current("raw_works").count() == 0


def test_state_stays_without_index_times(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    spec = ExtractionSpec(spec_id=1)
    key = ingest_jobs.state_key_for(spark, spec)
    wh.initial["pipeline_state"] = spark.createDataFrame([(key, "2025-01-01T00:00:00Z", LOADED)], "state_key string, state_value string, updated_at timestamp")
    result = ingest_all_specs(wh, landed(spark, paper("10.1/a", "Tides", indexed=None)), [spec], "b", "2026-06-01T00:00:00Z")
    assert result[0].fetched == 1
    assert [tuple(r) for r in wh.current("pipeline_state").collect()] == [(key, "2025-01-01T00:00:00Z", LOADED)]


def test_specs_stage_their_choice_without_payloads(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    specs = [ExtractionSpec(spec_id=1), ExtractionSpec(spec_id=2, query="tides", max_records=1)]
    lines = landed(spark, paper("10.1/a", "Tides"), paper("10.1/b", "Tides again"), paper("10.1/c", "Winds"))
    results = ingest_all_specs(wh, lines, specs, "b", "2026-06-01T00:00:00Z")
    assert [r.fetched for r in results] == [spark.read.text(r.raw_file).count() for r in results] == [3, 1]
    assert "raw_payload" not in spark.read.parquet(wh.batch_path("staging", "b-spec-1")).columns
    assert {r.doi for r in wh.current("raw_works").collect()} == {"10.1/a", "10.1/b", "10.1/c"}
