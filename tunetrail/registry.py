"""Query discovery. A query is a public function whose only required parameters are ``(spark, data_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tunetrail import jobs, models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_PARSERS = {
    int: int,
    datetime: datetime.fromisoformat,
    timedelta: lambda hours: timedelta(hours=float(hours)),
}


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in alphabetical order."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (jobs, models, plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    functions = (
        function
        for module in modules
        for _, function in inspect.getmembers(module, inspect.isfunction)
    )
    return {
        query.__name__: query
        for query in sorted(
            filter(_is_query, functions), key=lambda query: query.__name__
        )
    }


def parse_parameters(query: Query, settings: Iterable[str]) -> dict[str, object]:
    """Parse a query's optional arguments from ``name=value`` strings. Timestamps are ISO-8601; durations are in hours."""
    _, _, *optional_parameters = inspect.signature(query).parameters.values()
    parsers = {
        parameter.name: _PARSERS.get(type(parameter.default), str)
        for parameter in optional_parameters
    }
    raw_values = dict(setting.partition("=")[::2] for setting in settings)
    if unknown := raw_values.keys() - parsers.keys():
        raise ValueError(
            f"{query.__name__} has no {min(unknown)}; its parameters are: {', '.join(parsers) or 'none'}"
        )
    return {name: parsers[name](value) for name, value in raw_values.items()}


def _is_query(function: Callable[..., object]) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
