"""Discovery of query entry points, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "plans.billing",
    "plans.loading",
    "plans.membership",
    "plans.timetable",
    "plans.changes",
    "plans.revenue",
    "plans.planning",
    "plans.affinity",
    "plans.sketches",
    "plans.models",
    "streaming",
)

Queries = dict[str, Callable[..., DataFrame]]


def discover_queries() -> Queries:
    """Return the entry points from the `queries` module of each package in `QUERY_PACKAGES`."""
    modules = (
        import_module(f"clubtally.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> Queries:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
