"""Registry of built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from geovalue.plans.comparables import queries as comparables
from geovalue.plans.loading import queries as loading
from geovalue.plans.maps import queries as maps
from geovalue.plans.market import queries as market
from geovalue.plans.places import queries as places
from geovalue.plans.quality import queries as quality
from geovalue.plans.updates import queries as updates
from geovalue.plans.valuation import queries as valuation
from geovalue.streaming import queries as streaming


def collect_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


STREAMS = collect_public_functions(streaming)
QUERIES = collect_public_functions(
    loading, updates, quality, comparables, places, valuation, market, maps, streaming
)
