"""Query discovery for the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import (
    audits,
    cataloging,
    extraction,
    ingestion,
    maintained,
    models,
    repairs,
    reporting,
    scans,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    scans,
    extraction,
    cataloging,
    repairs,
    audits,
    upkeep,
    maintained,
    reporting,
    streams,
    models,
)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
