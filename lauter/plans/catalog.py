"""Discover the predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lauter import plans

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def discover_queries() -> dict[str, Query]:
    """Return all public functions under `lauter.plans` with the query signature, keyed by name."""
    modules = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in vars(importlib.import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and function.__annotations__ == _QUERY_SIGNATURE
        and not name.startswith("_")
    }
