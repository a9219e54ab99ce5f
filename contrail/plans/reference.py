"""Reference SQL of the reports, used to test them against a second engine.

Each ``sql/<name>.sql`` file states in plain SQL (DuckDB dialect) what the
report of the same name returns, over views named like the tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL text of report ``name``, or None when there is none."""
    res = resources.files("contrail.plans").joinpath("sql", f"{name}.sql")
    return res.read_text(encoding="utf-8") if res.is_file() else None


def reference_names() -> list[str]:
    """Names of all reports with reference SQL."""
    folder = resources.files("contrail.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
