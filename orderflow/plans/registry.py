"""Registry of predefined queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from orderflow.plans import (
    dashboard,
    messages,
    predictions,
    reports,
    sender,
    streams,
    tables,
)

_MODULES = (messages, tables, sender, dashboard, reports, streams, predictions)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
