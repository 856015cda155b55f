"""Registry of all named queries, with helpers to inspect and parse their parameters."""

import inspect
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tidyreel.plans.imports import queries as imports
from tidyreel.plans.integrity import queries as integrity
from tidyreel.plans.models import queries as models
from tidyreel.plans.recovery import queries as recovery
from tidyreel.plans.rentals import queries as rentals

Query = Callable[[SparkSession, str], DataFrame]


class ParameterError(ValueError):
    """Raised when a query is given an unknown parameter or an invalid value."""


def named_queries() -> dict[str, Query]:
    """Return every query that runs on a data folder, keyed by name."""
    return {
        name: function
        for module in (imports, rentals, integrity, recovery, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def default_parameters(query: Query) -> dict[str, object]:
    """Return a query's parameters and their defaults, excluding the session and data folder."""
    _, _, *parameters = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def parse_parameters(query: Query, raw_values: Mapping[str, str]) -> dict[str, object]:
    """Parse each string as its parameter's type. Dates are ISO 8601; lists are comma-separated."""
    defaults = default_parameters(query)
    parsed_values = {}
    for name, text in raw_values.items():
        if name not in defaults:
            raise ParameterError(f"{query.__name__} has no parameter {name}")
        try:
            parsed_values[name] = _parse_as_default_type(defaults[name], text)
        except (ArithmeticError, ValueError) as error:
            raise ParameterError(
                f"{name} must be a value like {defaults[name]}"
            ) from error
    return parsed_values


def _parse_as_default_type(default: object, text: str) -> object:
    if isinstance(default, tuple):
        return [_parse_as_default_type(default[0], item) for item in text.split(",")]
    return (
        default.fromisoformat(text)
        if isinstance(default, date)
        else type(default)(text)
    )
