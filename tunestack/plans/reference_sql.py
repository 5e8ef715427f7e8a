"""Reference SQL (DuckDB dialect) that states what a job returns.

Each ``sql/<job>.sql`` file computes the job's result with its default
parameters directly from the landed tables, registered as views under their
table names.  The test suite runs them with DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("tunestack.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("tunestack.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
