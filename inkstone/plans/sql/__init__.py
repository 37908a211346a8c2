"""Plain SQL statements of what some reports compute, for checking the
Spark jobs against an independent engine (DuckDB) over the same tables,
registered as views under their source-table names.

``model.sql`` holds the shared common table expressions (current articles,
intermediate layers, kept articles, fact rows); a report's own file holds
its final SELECT over them.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The full SQL text for report ``name``."""
    body = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    if body.lstrip().upper().startswith("--STANDALONE"):
        return body
    prelude = resources.files(__package__).joinpath("model.sql").read_text()
    return f"WITH {prelude}\n{body}"


def available() -> list[str]:
    """Reports that have a SQL statement."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "model.sql"
    )
