"""Discovery of jobs and the reference SQL for their expected results."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from backspool import jobs

JobFunction = Callable[..., DataFrame]


def all_jobs() -> dict[str, JobFunction]:
    """Return all public functions defined in the job packages, keyed by name."""
    packages = (
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
        if module.ispkg
    )
    return {
        name: function
        for package in packages
        for name, function in inspect.getmembers(package, inspect.isfunction)
        if function.__module__ == package.__name__ and not name.startswith("_")
    }


def expected_sql(job: JobFunction) -> str | None:
    """Return the DuckDB query, if any, for the job's default result. It reads views named after the tables."""
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_sql = (resources.files(jobs) / "shared_tables.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
