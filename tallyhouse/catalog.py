"""Job discovery by group and name. A job takes a SparkSession and an input directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

GROUPS = ("bank", "retail", "hospital", "inventory", "quality", "plans", "streaming")


def get_jobs(group: str) -> dict[str, Job]:
    """Return the functions defined in a group's ``jobs`` module, keyed by name."""
    module = import_module(f"tallyhouse.{group}.jobs")
    functions = inspect.getmembers(module, inspect.isfunction)
    return {name: job for name, job in functions if job.__module__ == module.__name__}
