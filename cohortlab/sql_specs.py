"""SQL statements of what the jobs return, kept beside the jobs.

Each ``sql/<name>.sql`` file states, in plain SQL over the raw tables
(registered as views under their table names), what job ``<name>`` returns.
The test suite runs them on DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent


def sql_specs() -> dict[str, str]:
    """Job name -> SQL text, for every ``sql/<name>.sql`` file in the package."""
    out = {}
    for path in sorted(_PACKAGE.rglob("sql/*.sql")):
        out[path.stem] = path.read_text()
    return out
