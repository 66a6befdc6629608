"""Every query with a DuckDB statement returns the same rows as the statement."""

from __future__ import annotations

import pytest

from paperlake.plans import catalog
from paperlake.plans.oracle import oracle_statements
from tests.oracle import canonical_rows, duckdb_rows

STATEMENTS = oracle_statements()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, data_dir, scale, name):
    root = str(data_dir / scale)
    got = getattr(catalog, name)(spark, root).collect()
    want = duckdb_rows(root, STATEMENTS[name])
    assert len(got) == len(want)
    assert canonical_rows(got) == canonical_rows(want)
