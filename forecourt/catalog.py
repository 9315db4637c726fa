"""Query registry. Each query takes a session and a raw data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "warehouse",
    "plans",
    "quality",
    "identity",
    "analytics",
    "models",
    "streaming",
)


def queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"{__package__}.{package}.queries") for package in PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }


def get_public_functions(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
