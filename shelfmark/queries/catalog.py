"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shelfmark.queries import (
    authors,
    deliveries,
    estimates,
    journals,
    keywords,
    metadata_quality,
    phrases,
    publications,
    tables,
)


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name and excluding imported functions."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(
    tables,
    deliveries,
    publications,
    journals,
    authors,
    metadata_quality,
    keywords,
    phrases,
    estimates,
)


def sql_definition(name: str) -> str | None:
    """Return the query's reference DuckDB SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
