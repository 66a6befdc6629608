"""Loads into a warehouse: commit on success only, idempotent re-delivery, replay."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime
from pathlib import Path

import pytest

from paperlake.plans import ingest as ingest_jobs
from paperlake.plans.ingest import ExtractionSpec, ingest_batch
from paperlake.plans.replay import replay_archive
from paperlake.schemas import BRONZE_COLUMNS, LANDED_LINES
from paperlake.sources.warehouse import Warehouse


def lines_df(spark, files):
    """Landed lines from {file_name: (landed_at, [payload, ...])}."""
    rows, line_id = [], 0
    for name, (landed, payloads) in files.items():
        for n, p in enumerate(payloads, start=1):
            line_id += 1
            rows.append((line_id, name, n, landed, p if isinstance(p, str) else json.dumps(p)))
    return spark.createDataFrame(rows, LANDED_LINES)


def rec(doi, indexed, **more):
    out = {"DOI": doi, "title": [f"Work {doi}"], "type": "journal-article", "published": {"date-parts": [[2025, 1, 2]]},
           "indexed": {"date-time": indexed}}
    out.update(more)
    return out


@pytest.fixture()
def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="paperlake-wh-"))


def snapshot(df):
    cols = [c for c in BRONZE_COLUMNS if c not in ("ingested_at", "batch_id")]
    return sorted(tuple(map(repr, r)) for r in df.select(*cols).collect())


def test_failed_load_leaves_table_and_watermark(spark, warehouse, monkeypatch):
    spec = ExtractionSpec(from_pub_date="2020-01-01")
    first = lines_df(spark, {"f1": (datetime(2026, 6, 1), [rec("10.1/a", "2025-01-01T00:00:00Z")])})
    r1 = ingest_batch(warehouse, first, spec, "b1", "2026-06-01T00:00:00Z")
    assert (r1.fetched, r1.inserted, r1.updated, r1.mode) == (1, 1, 0, "full")
    before_works = snapshot(warehouse.current("raw_works"))
    before_state = sorted(map(tuple, warehouse.current("pipeline_state").select("state_key", "state_value").collect()))

    def broken(*args, **kwargs):
        raise RuntimeError("disk full (made up for the test)")

    monkeypatch.setattr(ingest_jobs, "advance_watermark", broken)
    second = lines_df(spark, {"f2": (datetime(2026, 6, 2), [rec("10.1/b", "2025-02-01T00:00:00Z")])})
    with pytest.raises(RuntimeError):
        ingest_batch(warehouse, second, spec, "b2", "2026-06-02T00:00:00Z")
    assert snapshot(warehouse.current("raw_works")) == before_works
    assert sorted(map(tuple, warehouse.current("pipeline_state").select("state_key", "state_value").collect())) == before_state
    statuses = {r.batch_id: r.status for r in warehouse.ledger().collect()}
    assert statuses == {"b1": "success", "b2": "failed"}


def test_loading_twice_changes_only_load_columns(spark, warehouse):
    spec = ExtractionSpec(from_pub_date="2020-01-01")
    lines = lines_df(spark, {"f1": (datetime(2026, 6, 1), [rec("10.1/a", "2025-01-01T00:00:00Z"), rec("10.1/b", "2025-01-01T00:00:00Z")])})
    r1 = ingest_batch(warehouse, lines, spec, "b1", "2026-06-01T00:00:00Z")
    once = snapshot(warehouse.current("raw_works"))
    r2 = ingest_batch(warehouse, lines, spec, "b2", "2026-06-01T01:00:00Z")
    assert snapshot(warehouse.current("raw_works")) == once
    assert (r2.mode, r2.inserted, r2.updated, r2.new_watermark) == ("incremental", 0, 2, r1.new_watermark)
    assert {r.batch_id for r in warehouse.current("raw_works").collect()} == {"b2"}


def test_archive_is_never_overwritten(spark, warehouse):
    spec = ExtractionSpec(from_pub_date="2020-01-01")
    lines = lines_df(spark, {"f1": (datetime(2026, 6, 1), [rec("10.1/a", "2025-01-01T00:00:00Z")])})
    ingest_batch(warehouse, lines, spec, "b1", "2026-06-01T00:00:00Z")
    with pytest.raises(ValueError, match="already committed"):
        ingest_batch(warehouse, lines, spec, "b1", "2026-06-01T00:00:00Z")
    assert [r.status for r in warehouse.ledger().collect()] == ["success"]
    assert spark.read.text(f"{warehouse.root}/archive/b1").count() == 1
    assert warehouse.current("raw_works").count() == 1


def test_replay_counts_per_file(spark, warehouse):
    # Files, DOIs and the broken lines are made up for the test.
    files = {
        "f1": (datetime(2026, 6, 1), [rec("10.1/a", "2025-01-01T00:00:00Z"), rec("10.1/a", "2025-01-02T00:00:00Z"), "not json"]),
        "f2": (datetime(2026, 6, 2), [rec("10.1/a", "2024-01-01T00:00:00Z"), rec("10.1/b", "2025-01-01T00:00:00Z")]),
        "f0": (datetime(2026, 6, 3), ["", "[]"]),
    }
    counts = {r.file_name: tuple(r)[1:] for r in replay_archive(warehouse, lines_df(spark, files), "2026-07-01T00:00:00Z", "replay").collect()}
    assert counts == {"f1": (2, 2, 0, 1), "f2": (2, 1, 1, 0), "f0": (0, 0, 0, 2)}
    final = {r.source_record_key: (r.indexed_at, r.batch_id) for r in warehouse.current("raw_works").collect()}
    assert final == {"10.1/a": (datetime(2024, 1, 1), "f2"), "10.1/b": (datetime(2025, 1, 1), "f2")}


def test_unreadable_version_is_an_error(spark, warehouse):
    spec = ExtractionSpec(from_pub_date="2020-01-01")
    for n, batch in enumerate(["b1", "b2"], start=1):
        lines = lines_df(spark, {f"f{n}": (datetime(2026, 6, n), [rec(f"10.1/{batch}", "2025-01-01T00:00:00Z")])})
        ingest_batch(warehouse, lines, spec, batch, "2026-06-01T00:00:00Z")
    for part in Path(warehouse.version_path("raw_works", "b2")).glob("*.parquet"):
        part.write_bytes(b"damaged for the test")
        (part.parent / f".{part.name}.crc").unlink(missing_ok=True)
    with pytest.raises(Exception, match="FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|footer"):
        warehouse.current("raw_works").collect()
