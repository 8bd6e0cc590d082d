"""The jobs: functions that need only a session and a folder of tables, and return a DataFrame."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from sitesync import models, plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Every job by name. A module offers its jobs by listing them in ``JOBS``."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs |= {
                job.__name__: job
                for job in getattr(import_module(module.name), "JOBS", ())
            }
    return jobs


def get_job_summary(job: Job) -> str:
    """The first paragraph of a job's documentation, on one line."""
    return " ".join(inspect.getdoc(job).split("\n\n")[0].split())
