"""Runnable jobs and job discovery.

A job is a function that takes a SparkSession and an input directory and returns a DataFrame; its options are
keyword arguments. Jobs that accept ``output_dir`` also write tables to ``output_dir/JOB`` or, if it is omitted,
to a new directory under ``spark.checkpoint.dir``.
"""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

JOB_MODULES = (
    "loads",
    "registry",
    "filings",
    "facts",
    "quality",
    "documents",
    "disclosures",
    "reports",
    "batch",
    "statements",
    "audits",
    "research",
    "incremental",
    "streams",
)

JobRegistry = dict[str, Callable[..., DataFrame]]


def get_all_jobs() -> JobRegistry:
    """Return all company filing jobs, keyed by name."""
    return discover_jobs(
        *(importlib.import_module(f"{__name__}.{name}") for name in JOB_MODULES)
    )


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }
