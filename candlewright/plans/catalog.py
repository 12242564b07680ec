"""Report lookup by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlewright.plans import (
    bar_table,
    feed,
    models,
    panels,
    prices,
    streams,
    tape,
    trading,
)

Report = Callable[[SparkSession, str], DataFrame]


def discover_reports() -> dict[str, Report]:
    """Return the public functions defined in the report modules, keyed by name."""
    return {
        name: function
        for module in (tape, streams, feed, bar_table, panels, prices, trading, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
