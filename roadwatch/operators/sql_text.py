"""Plain-SQL statements of what several reports compute, kept beside the operators.

Each ``sql/NAME.sql`` file states one report over the tables registered as
views under their own names (``vehicle_reports``, ``vehicles``, ...), in SQL
that DuckDB runs.  The tests compare every such report with its statement.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    """Names of the reports that have a SQL statement."""
    folder = resources.files("roadwatch.operators").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql_text(name: str) -> str:
    """The SQL statement of report ``name``."""
    return resources.files("roadwatch.operators").joinpath("sql", f"{name}.sql").read_text()
