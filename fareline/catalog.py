"""Job registry. A job takes a SparkSession and a data folder, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "ingest",
    "plans",
    "quality",
    "incremental",
    "reports",
    "streaming",
    "planning",
)

Job = Callable[..., DataFrame]


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return the public functions defined in a package's `jobs` module, in definition order."""
    module = import_module(f"fareline.{package}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all packages, keyed by name."""
    return {
        name: job
        for package in JOB_PACKAGES
        for name, job in get_package_jobs(package).items()
    }
