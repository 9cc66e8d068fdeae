"""Registry of all jobs by name, and their equivalent SQL queries."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from epispark.plans import (
    analyses,
    cleaning,
    incremental,
    loading,
    operations,
    outbreaks,
    quality,
    runs,
    statistics,
    streams,
    surveillance,
    tracing,
)

_SQL = files("epispark.plans") / "sql"

_MODULES = (
    runs,
    analyses,
    loading,
    quality,
    cleaning,
    surveillance,
    operations,
    tracing,
    outbreaks,
    statistics,
    incremental,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def equivalent_sql(job_name: str) -> str | None:
    """Return the DuckDB query that reproduces the job's default output from the input tables, if there is one."""
    sql_file = _SQL / f"{job_name}.sql"
    return (
        with_cleaned_table_ctes(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def with_cleaned_table_ctes(query: str) -> str:
    """Prepend the CTEs for the deduplicated and cleaned tables to a DuckDB query."""
    ctes = (_SQL / "cleaned_tables.sql").read_text("utf-8")
    return f"WITH\n{ctes}SELECT * FROM (\n{query})"
