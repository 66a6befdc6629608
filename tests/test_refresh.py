"""Exports and aggregate tables after a load equal a full rebuild, and untouched parts stay as they were."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from pyspark.sql import functions as F

from paperlake.operators.models import valid_works
from paperlake.plans import catalog, refresh
from paperlake.schemas import BRONZE_COLUMNS, BRONZE_WORKS


def works(spark, *rows):
    """Work rows from (key, date, citations, publisher, venue, title)."""
    made = []
    for key, day, citations, publisher, venue, title in rows:
        row = dict.fromkeys(BRONZE_COLUMNS) | dict(
            source_record_key=key, doi=key, title=title, publisher=publisher, venue=venue, published_date=dt.date.fromisoformat(day),
            citation_count=citations, reference_count=0, subjects=[], authors=[], raw_payload="{}", batch_id="b", ingested_at=dt.datetime(2026, 1, 1),
        )
        made.append(tuple(row[c] for c in BRONZE_COLUMNS))
    return spark.createDataFrame(made, BRONZE_WORKS)


BEFORE = [
    ("a", "2020-01-05", 1, "P", "V", "deep sea"), ("b", "2020-01-09", 2, "P", "W", "sea"),
    ("c", "2020-02-01", 3, "Q", "V", "deep"), ("d", "2020-03-01", 4, "R", "V", "sand"),
]
# c moves from February, which is left empty, to March; e is new.
LOADED = [("c", "2020-03-02", 5, "Q", "V", "deep sea"), ("e", "2020-04-01", 7, "P", "X", "sea")]


def files_of(path):
    return {p.relative_to(path): (os.stat(p).st_mtime_ns, p.stat().st_size) for p in Path(path).rglob("*.parquet")}


def test_export_rewrites_only_touched_months(spark, tmp_path):
    path = str(tmp_path / "export")
    refresh.export_by_month(valid_works(works(spark, *BEFORE), "2026-06-30"), path)
    before = files_of(path)
    loaded = valid_works(works(spark, *LOADED), "2026-06-30")
    for _ in range(2):  # a repeated refresh changes nothing
        months = refresh.refresh_export(path, loaded, loaded)
        assert set(months) >= {"2020-03-01", "2020-04-01"} and "2020-01-01" not in months
        rows = refresh.read_export(spark, path).select("source_record_key", "publication_month", "citation_count").collect()
        assert sorted((k, str(m), n) for k, m, n in rows) == [
            ("a", "2020-01-01", 1), ("b", "2020-01-01", 2), ("c", "2020-03-01", 5), ("d", "2020-03-01", 4), ("e", "2020-04-01", 7)
        ]
    january = {p: v for p, v in before.items() if "2020-01-01" in str(p)}
    assert january and january.items() <= files_of(path).items()


def test_export_without_valid_works_in_the_load_stays(spark, tmp_path):
    path = str(tmp_path / "export")
    refresh.export_by_month(valid_works(works(spark, *BEFORE), "2026-06-30"), path)
    before = files_of(path)
    none = valid_works(works(spark, *LOADED), "2026-06-30").limit(0)
    assert refresh.refresh_export(path, none, spark.createDataFrame([("new",)], "source_record_key string")) == []
    assert files_of(path) == before


def rows_of(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_refreshed_aggregates_equal_a_rebuild(spark):
    topics = spark.createDataFrame([("Sea", "sea"), ("Deep", "deep"), ("Deep", "deep sea")], "topic string, keyword string")
    before = valid_works(works(spark, *BEFORE), "2026-06-30")
    after = valid_works(works(spark, *[r for r in BEFORE if r[0] != "c"], *LOADED), "2026-06-30")
    keys = spark.createDataFrame([("c",), ("e",)], "source_record_key string")
    found = {}
    for aggregate in refresh.standard_aggregates(topics):
        old, rebuilt = (aggregate.build(aggregate.rows(side)) for side in (before, after))
        new, touched = refresh.refresh_aggregate(aggregate, old, before, after, keys)
        assert rows_of(new, rebuilt.columns) == rows_of(rebuilt, rebuilt.columns)
        found[aggregate.name] = {tuple(map(str, r)) for r in touched.collect()}
        changes = refresh.group_changes(aggregate.name, aggregate.group, old, new).collect()
        found[aggregate.name + " changes"] = {(r.group_key, r.change_type, r.paper_count, r.total_citations, r.venue_count) for r in changes}
    assert found["publisher_ranking"] == {("P",), ("Q",)}
    assert found["publisher_ranking changes"] == {("P", "update", 3, 10, 3), ("Q", "update", 1, 5, 1)}
    assert found["papers_by_month changes"] == {
        ("2020-02-01", "delete", None, None, None), ("2020-03-01", "update", 2, 9, None), ("2020-04-01", "insert", 1, 7, None)
    }
    assert found["topic_trends changes"] == {
        ("2020-02-01|Deep", "delete", None, None, None), ("2020-03-01|Deep", "insert", 1, 10, None),
        ("2020-03-01|Sea", "insert", 1, 5, None), ("2020-04-01|Sea", "insert", 1, 7, None),
    }


def test_jobs_over_the_standard_tables(spark, odd):
    current = valid_works(catalog.upsert_works(spark, odd), catalog.AS_OF)
    want = current.groupBy(F.trunc("published_date", "month")).agg(F.count(F.lit(1)), F.sum("citation_count")).collect()
    got = catalog.export_by_month(spark, odd).collect()
    assert sorted(tuple(r)[:3] for r in got) == sorted(map(tuple, want))
    assert {r.rewritten for r in got} == {True, False}
    assert {r.change_type for r in catalog.refresh_aggregates(spark, odd).collect()} >= {"insert", "update"}
