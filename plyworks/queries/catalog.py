"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from plyworks.queries import (
    analysis,
    curation,
    estimates,
    ingestion,
    learning,
    openings,
    parsing,
    play,
    players,
    positions,
    streams,
)

_QUERY_MODULES = (
    ingestion,
    analysis,
    parsing,
    curation,
    openings,
    positions,
    play,
    players,
    streams,
    estimates,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
