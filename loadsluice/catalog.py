"""Discover the batch jobs that run on an input folder."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "sources",
    "validation",
    "plans",
    "reports",
    "quality",
    "vendors",
    "models",
)


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the batch jobs in `JOB_PACKAGES`, keyed by name.

    A job is a public function that requires only `(spark, folder)` and returns a DataFrame.
    """
    jobs = {}
    for package in (
        importlib.import_module(f"loadsluice.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            jobs.update(
                (name, function) for name, function in functions if _is_job(function)
            )
    return dict(sorted(jobs.items()))


def get_job_summary(job: Callable) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(function: Callable) -> bool:
    if not function.__module__.startswith(
        "loadsluice."
    ) or function.__name__.startswith("_"):
        return False
    signature = inspect.signature(function)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "folder"]
        and signature.return_annotation == "DataFrame"
    )
