"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` reads the stored tables as views under their own names
and returns the rows the query of the same name must return.  The tests
compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
