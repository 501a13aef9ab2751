"""Expected results of the jobs, stated as DuckDB SQL.

Each ``sql/<job>.sql`` file states in DuckDB SQL what the job of the same
name returns, over views named after the input tables.  Jobs whose result is
approximate, or that parse file bytes, have no such SQL.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    return resources.files("feedloom.plans").joinpath("sql", f"{name}.sql").read_text()


def expected_names() -> list[str]:
    folder = resources.files("feedloom.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
