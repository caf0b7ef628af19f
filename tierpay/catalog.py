"""Catalog of built-in queries: every public function that takes ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from tierpay import audits, jobs, models, plans, reports


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the built-in queries and return them keyed by name, in package order."""
    modules = [
        import_module(module_info.name)
        for package in (plans, jobs, audits, reports, models)
        for module_info in iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
