"""Reference SQL for queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file is DuckDB SQL over the landing tables
registered as views under their own names. The test suite runs the Spark
plan and the SQL on the same tables and compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """All reference SQL texts, keyed by query name."""
    folder = resources.files("quai.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
