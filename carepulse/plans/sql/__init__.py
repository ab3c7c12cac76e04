"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named after the query it checks and reads the workload's tables
registered as views under their own names.  Tests run the query and the SQL
over the same tables and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    out = {}
    for f in resources.files(__name__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
