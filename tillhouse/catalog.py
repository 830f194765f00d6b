"""Registry of named queries, built from the public functions in each job package's ``queries`` module.

Each query takes a SparkSession and a data directory and returns a DataFrame. Queries that write data accept
an ``output`` path, which defaults to a unique directory under the shared folder.
"""

import importlib
import inspect
from collections.abc import Callable, Mapping
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "reports",
    "generator",
    "landing",
    "layout",
    "corrections",
    "layers",
    "skew",
    "quality",
    "analytics",
    "models",
    "workforce",
    "streaming",
)

_PARSERS_BY_TYPE = {
    str: str,
    int: int,
    float: float,
    bool: lambda text: bool(("false", "true").index(text.lower())),
    date: date.fromisoformat,
}


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Discover all query functions and return them keyed by name."""
    queries = {}
    for package in JOB_PACKAGES:
        module = importlib.import_module(f"tillhouse.{package}.queries")
        for name, member in inspect.getmembers(module, inspect.isfunction):
            if member.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = member
    return queries


def parse_arguments(
    query: Callable[..., DataFrame], raw_args: Mapping[str, str]
) -> dict[str, object]:
    """Parse string values for the optional parameters of ``query`` into their annotated types."""
    parsers = get_parameter_parsers(query)
    unknown_names = ", ".join(name for name in raw_args if name not in parsers)
    if unknown_names:
        raise ValueError(
            f"{query.__name__} takes no {unknown_names}; it takes: {', '.join(parsers) or 'nothing'}"
        )
    return {name: parsers[name](text) for name, text in raw_args.items()}


def get_parameter_parsers(
    query: Callable[..., DataFrame],
) -> dict[str, Callable[[str], object]]:
    """Return a string parser for each optional parameter of ``query`` that has a supported type."""
    return {
        parameter.name: _PARSERS_BY_TYPE[annotated_type]
        for parameter in inspect.signature(query).parameters.values()
        for annotated_type in get_args(parameter.annotation) or [parameter.annotation]
        if parameter.default is not parameter.empty
        and annotated_type in _PARSERS_BY_TYPE
    }
