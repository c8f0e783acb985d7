"""Support for running Python tasks on executors where this package is not installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's helpers with the tasks that call them, so executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
