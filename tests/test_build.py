"""Building the tables counts rows and failing checks while it writes them."""

from __future__ import annotations

import pytest

from paperlake.operators.quality import quality_suite, row_checks
from paperlake.plans.build import BUILT_TABLES, build_tables
from paperlake.sources.warehouse import Warehouse
from tests.test_refresh import works
from tests.test_report_values import ROWS

AS_OF = "2026-06-30"


@pytest.mark.parametrize("rows", [ROWS, []])
def test_counts_gathered_while_writing_equal_those_of_another_scan(spark, tmp_path, rows):
    topics = spark.createDataFrame([("Sea", "sea")], "topic string, keyword string")
    bronze = works(spark, *ROWS).limit(len(rows))
    built = build_tables(Warehouse(spark, str(tmp_path)), bronze, topics, AS_OF)
    assert built.row_counts == {name: built.tables[name].count() for name in BUILT_TABLES}
    again = quality_suite(built.tables | {"raw_works": bronze}, AS_OF)
    assert sorted(map(tuple, built.suite.collect())) == sorted(map(tuple, again.collect()))
    assert built.suite.count() == 29
    assert built.row_counts["silver_works"] == (4 if rows else 0)


def test_failing_rows_are_counted_while_a_table_is_written(spark, tmp_path):
    values = "(date'2020-01-01', 1L, -2L, 0.5D), (null, null, 1L, 0.1D), (null, 3L, 1L, -1D)"
    months = spark.sql(f"select * from values {values} as t(publication_month, paper_count, total_citations, average_citations)")
    rows, failing = Warehouse(spark, str(tmp_path)).write_counted(months, "gold_papers_by_month", row_checks("gold_papers_by_month"))
    assert rows == 3
    assert failing == {("not_null", "publication_month"): 2, ("not_null", "paper_count"): 1, ("nonnegative", "all"): 2}
