"""Registry of the built-in queries available from the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tamiz.plans import (
    baselines,
    classes,
    encoding,
    evaluation,
    loading,
    networks,
    runs,
    sampling,
    scoring,
    text,
)

_QUERY_MODULES = (
    loading,
    classes,
    text,
    sampling,
    encoding,
    scoring,
    evaluation,
    baselines,
    networks,
    runs,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def describe_queries() -> str:
    """Return one line per query with its name and the first line of its docstring."""
    return "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}"
        for name, query in discover_queries().items()
    )
