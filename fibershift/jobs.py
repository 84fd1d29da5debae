"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

PACKAGES = "audits learning loads monitoring planning reconciliation reports sinks sources streaming views".split()


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


def discover_jobs() -> dict[str, Job]:
    """Return all migration jobs keyed by name, in definition order within each module.

    A job is a function whose only required parameters are ``spark`` and ``data_dir``.
    """
    jobs = {}
    for package in (importlib.import_module(f"fibershift.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            functions = filter(
                inspect.isfunction,
                vars(importlib.import_module(module_info.name)).values(),
            )
            jobs |= {
                job.__name__: job
                for job in functions
                if job.__module__ == module_info.name and _is_job(job)
            }
    return jobs


def get_job_package(job: Job) -> str:
    """Return the name of the subpackage that defines a job, such as ``audits``."""
    return job.__module__.split(".")[1]
