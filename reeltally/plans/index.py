"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reeltally.plans import (
    charts,
    cleaning,
    estimates,
    insights,
    learning,
    network,
    quality,
    reports,
    silver,
    updates,
)

_QUERY_MODULES = (
    cleaning,
    silver,
    reports,
    charts,
    quality,
    updates,
    insights,
    estimates,
    network,
    learning,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public ``(spark, data_dir)`` functions by name, in module order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and "data_dir" in inspect.signature(member).parameters
    }
