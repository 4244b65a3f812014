"""Query discovery by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bidsift.queries import (
    deliveries,
    encodings,
    enrichment,
    feature_tables,
    keywords,
    labels,
    models,
    profiles,
    score_logs,
    splits,
    steps,
    streams,
)

_MODULES = (
    deliveries,
    profiles,
    labels,
    enrichment,
    splits,
    encodings,
    keywords,
    feature_tables,
    models,
    score_logs,
    streams,
    steps,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions whose first parameters are `(spark, data_dir)`, keyed by name."""
    return {
        name: func
        for module in _MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }
