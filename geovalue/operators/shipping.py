"""Serialisation of UDF code for executors that do not have the library installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the module's functions by value, so executors do not need to import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
