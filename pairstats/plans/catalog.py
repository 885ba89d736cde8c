"""Registry for looking up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pairstats.plans import (
    battles,
    collocations,
    documents,
    estimates,
    files,
    graphs,
    models,
    neighbors,
    streams,
)

_QUERY_MODULES = (
    collocations,
    neighbors,
    files,
    documents,
    battles,
    streams,
    graphs,
    estimates,
    models,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
