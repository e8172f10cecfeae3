"""Table-level jobs: each takes a session and the folder of input tables.

Reference SQL (DuckDB dialect) states what some of them return: each
``<query>.sql`` file beside these modules recomputes one query from the raw tables,
registered as views under their own names.  Tests compare the Spark jobs
with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every query that has a reference statement."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
