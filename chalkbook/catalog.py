"""Discovery of the ``(spark, data_dir)`` query entry points."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "plans",
    "models",
    "reports",
    "quality",
    "analytics",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"chalkbook.{package}.queries") for package in PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
