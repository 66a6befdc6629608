"""DuckDB statements stating the expected result of queries SQL can express.

Each statement lives in its own ``.sql`` file beside the operators it
checks and reads the standard input tables as views named after them
(``raw_works``, ``topic_keywords``, ``run_events``, ``load_state``,
``extraction_specs``). Tests compare each query with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = [Path(__file__).resolve().parent.parent / "operators" / "sql"]


def oracle_statements() -> dict[str, str]:
    """Query name to DuckDB SQL, one entry per ``.sql`` file."""
    out = {}
    for folder in SQL_DIRS:
        for path in sorted(folder.glob("*.sql")):
            out[path.stem] = path.read_text(encoding="utf-8")
    return out
