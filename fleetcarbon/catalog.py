"""Registry of named queries: functions that take a session and a raw table directory and return a DataFrame."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]
Function = TypeVar("Function", bound=Query)

QUERY_PACKAGES = (
    "geography",
    "learning",
    "plans",
    "quality",
    "reports",
    "steps",
    "streaming",
)

_QUERIES: dict[str, Query] = {}


def query(function: Function) -> Function:
    """Register a function as a CLI query under its own name."""
    _QUERIES[function.__name__] = function
    return function


def get_named_queries() -> dict[str, Query]:
    """Import the query modules and return all registered trip queries, keyed by name and sorted by module."""
    for package_name in QUERY_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items(), key=lambda item: item[1].__module__))
