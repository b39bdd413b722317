"""Reference SQL for the report jobs, for checking them against DuckDB.

Each ``sql/{name}.sql`` file states in plain SQL what the job of that name
returns, over the shop tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("strata.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files("strata.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
