"""DuckDB statements that state, from the raw tables, what a query returns.

Each ``<query>.sql`` file sits in a ``sql`` folder beside the module that
implements the query and reads the raw tables as views named after them
(``libsvm_lines``, ``rating_log`` ...).  They use the queries' default
parameters; the test suite runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = ("sources/sql", "operators/sql", "streaming/sql")


def reference_sql() -> dict[str, str]:
    """Query name to SQL text for every query that has a reference statement."""
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted((_ROOT / folder).glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
