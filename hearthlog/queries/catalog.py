"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable, Mapping
from datetime import datetime
from typing import Any
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame

from hearthlog.policy import Policy
from hearthlog.queries import (
    estimates,
    ingest,
    learning,
    marts,
    model,
    overtime,
    publishing,
    quality,
    reports,
    streams,
    workforce,
)

Query = Callable[..., DataFrame]

_QUERY_MODULES = (
    ingest,
    model,
    marts,
    reports,
    publishing,
    overtime,
    quality,
    workforce,
    streams,
    estimates,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_sql_statement(query: Query) -> str | None:
    """Return the equivalent DuckDB statement for a query, or ``None`` if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def build_query_arguments(
    query: Query, policy: Policy, options: Mapping[str, str]
) -> dict[str, Any]:
    """Build a query's keyword arguments from string options, adding the policy if it accepts one.

    Naive timestamps are interpreted in the policy's time zone.
    """
    parameters = inspect.signature(query).parameters
    option_types = {
        name: p.annotation for name, p in parameters.items() if p.default is not p.empty
    }
    arguments: dict[str, Any] = (
        {"policy": policy} if option_types.pop("policy", None) else {}
    )
    for name, value in options.items():
        if name not in option_types:
            raise ValueError(
                f"{query.__name__} has the options {list(option_types)}, not {name}"
            )
        arguments[name] = (
            _parse_timestamp(value, policy.time_zone)
            if option_types[name] is datetime
            else value
        )
    return arguments


def _parse_timestamp(value: str, time_zone: str) -> datetime:
    timestamp = datetime.fromisoformat(value)
    return (
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=ZoneInfo(time_zone))
    )
