"""Registry of jobs and the reference SQL that defines their expected results."""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from stockwatt import (
    dashboard,
    demand,
    loading,
    models,
    orders,
    plans,
    quality,
    reports,
    stock,
    streaming,
)

JOB_MODULES = (
    plans,
    loading,
    reports,
    dashboard,
    stock,
    orders,
    demand,
    quality,
    models,
    streaming,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Each takes a session and a source and returns a DataFrame."""
    return {
        name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
    }


def get_sql_statements() -> dict[str, str]:
    """Return independent DuckDB reference queries over the input tables, keyed by job name.

    Jobs that use model fitting, approximation or random sampling have no reference query.
    """
    paths = {
        name: files(module) / "sql" / f"{name}.sql"
        for module in JOB_MODULES
        for name in module.__all__
    }
    return {
        name: path.read_text("utf-8") for name, path in paths.items() if path.is_file()
    }
