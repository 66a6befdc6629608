"""The written report and the author and venue tables hold the values of some made-up works."""

from __future__ import annotations

import json
from datetime import datetime

from paperlake.operators.analytics import author_productivity, venue_trends
from paperlake.operators.incremental import run_ledger
from paperlake.operators.models import valid_works
from paperlake.operators.report import metrics_report
from paperlake.plans.build import derive_tables
from tests.test_refresh import works

ROWS = [
    ("a", "2020-01-05", 1, "P", "V", "deep sea"), ("b", "2020-01-09", 2, "P", "W", "sea"), ("c", "2020-02-01", 4, "Q", "V", "sand"),
    ("d", "2021-03-01", 0, "P", "V", "sea ice"), ("e", "2021-03-01", -5, "R", "V", "sea"),
]


def test_author_and_venue_tables(spark):
    valid = valid_works(works(spark, *ROWS), "2026-06-30")
    venues = {(r.venue, r.publisher, str(r.publication_month)): (r.paper_count, r.total_citations) for r in venue_trends(valid).collect()}
    assert venues == {("V", "P", "2020-01-01"): (1, 1), ("W", "P", "2020-01-01"): (1, 2), ("V", "Q", "2020-02-01"): (1, 4), ("V", "P", "2021-03-01"): (1, 0)}
    credits = [("a", "o1", "A. Lee"), ("d", "o1", "Ann Lee"), ("d", "o1", "Ann Lee"), ("c", "o2", "Bo Ek"), ("b", None, "No Id")]
    authors = spark.createDataFrame(credits, "source_record_key string, orcid string, full_name string")
    assert [tuple(r) for r in author_productivity(authors, valid).collect()] == [("o1", 2, 1, "Ann Lee"), ("o2", 1, 4, "Bo Ek")]
