"""Registry of built-in queries, looked up by name from the CLI."""

import datetime
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lauter.queries import (
    documents,
    estimates,
    fetching,
    geography,
    gold,
    history,
    ingestion,
    quality,
    raw_store,
    silver,
    streams,
)

# A query takes a SparkSession, a data directory and any number of optional parameters.
Query = Callable[..., DataFrame]

MODULES = (
    ingestion,
    fetching,
    raw_store,
    silver,
    gold,
    documents,
    history,
    quality,
    geography,
    estimates,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_default_parameters(query: Query) -> dict[str, object]:
    """Return a query's optional parameters and their default values."""
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def parse_parameters(query: Query, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into query parameters, casting each value to the type of its default."""
    defaults = get_default_parameters(query)
    parsed = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{query.__name__} has no parameter '{name}'; it has {', '.join(defaults) or 'none'}"
            )
        param_type = type(defaults[name])
        parsed[name] = (
            datetime.date.fromisoformat(raw_value)
            if param_type is datetime.date
            else param_type(raw_value)
        )
    return parsed
