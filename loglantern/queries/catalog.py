"""Registry of ready-to-run queries, for the CLI and other callers that look them up by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from loglantern.queries import (
    alerting,
    dashboard,
    intake,
    investigation,
    learning,
    metrics,
    serving,
    streams,
    upkeep,
)

MODULES = (
    serving,
    streams,
    intake,
    dashboard,
    metrics,
    upkeep,
    alerting,
    investigation,
    learning,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all query modules, keyed by name."""
    return {
        name: query
        for module in MODULES
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
