"""Query registry: the public functions of each package's `queries` module, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dockside.ingestion import queries as ingestion
from dockside.learning import queries as learning
from dockside.plans import queries as plans
from dockside.quality import queries as quality
from dockside.reports import queries as reports
from dockside.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (ingestion, plans, quality, reports, streaming, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
