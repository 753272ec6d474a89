"""Catalog of named queries: the package's public functions whose first parameters are ``spark`` and ``data_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapeline import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def get_queries() -> dict[str, Query]:
    """Discover all queries and return them keyed by name, in alphabetical order."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                has_query_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]
                if (
                    has_query_signature
                    and function.__module__ == module.name
                    and not name.startswith("_")
                ):
                    queries[name] = function
    return dict(sorted(queries.items()))


def get_description(function: Callable) -> str:
    """Return the first line of a query's or command's docstring."""
    return inspect.getdoc(function).splitlines()[0]
