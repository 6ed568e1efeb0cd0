"""Reference DuckDB SQL queries that define each job's expected output from the source tables.

The queries favour readability over performance and share no code with the jobs.
"""

from __future__ import annotations

from importlib.resources import files


def load_reference_queries() -> dict[str, str]:
    """Return the reference SQL for each job that has an exact result, keyed by job name."""
    sql_files = sorted(
        (file for file in files(__name__).iterdir() if file.name.endswith(".sql")),
        key=str,
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
