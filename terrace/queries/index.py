"""Query discovery for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from terrace.queries import (
    audits,
    backfills,
    corrections,
    expectations,
    ingestion,
    marts,
    promotion,
    quality,
    streams,
    upkeep,
)

_QUERY_MODULES = (
    ingestion,
    promotion,
    backfills,
    marts,
    quality,
    audits,
    corrections,
    upkeep,
    streams,
    expectations,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
