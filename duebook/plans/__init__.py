"""Runnable reports and jobs: each takes a Spark session and the folder of raw extracts.

Every function here reads the extracts it needs from ``source_dir``, builds one
lazy plan from the operators, and returns a DataFrame (jobs that publish data
write it first and return what they wrote, read back).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the report ``name`` returns, over views named like the extracts."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
