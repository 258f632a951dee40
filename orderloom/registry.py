"""Discovery of runnable jobs, and reference SQL for the jobs with exact results."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "jobs",
    "reports",
    "recommend",
    "graph",
    "sketches",
    "models",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Find all public functions in the job packages whose parameters start with ``spark, data``."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"orderloom.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(get_module_jobs(importlib.import_module(module_info.name)))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in a module, keyed by name."""
    members = inspect.getmembers(module, _is_job)
    return {name: job for name, job in members if job.__module__ == module.__name__}


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query equivalent to the job with default options, or None if it has none.

    The query refers to the input datasets by name. The tests compare each job's output against it.
    """
    package = job.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    if not sql_file.is_file():
        return None
    return f"{parsed_inputs_sql()}SELECT * FROM (\n{sql_file.read_text('utf-8')})"


def parsed_inputs_sql() -> str:
    """Return a DuckDB ``WITH`` clause that defines the parsed inputs as CTEs."""
    return (
        resources.files("orderloom.sources") / "sql" / "parsed_inputs.sql"
    ).read_text("utf-8")


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data"]
