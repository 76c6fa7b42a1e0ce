"""Registry of the named queries available to the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nearstay.plans import (
    features,
    ingest,
    pricing,
    reporting,
    searching,
    steps,
    streams,
    surroundings,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: query
    for module in (
        ingest,
        features,
        surroundings,
        training,
        pricing,
        searching,
        reporting,
        streams,
        steps,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
