"""Settings file parsing for the CLI."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from hearthlog.policy import STANDARD, Policy
from hearthlog.schemas import ISO_UTC, Notation


@dataclass(frozen=True)
class Settings:
    """CLI settings: the business ``policy``, source datetime formats (``notation``), additional
    ``spark`` configuration, and the catalog ``namespace`` for the model and marts."""

    policy: Policy = STANDARD
    notation: Notation = ISO_UTC
    spark: Mapping[str, str] = field(default_factory=dict)
    namespace: str | None = None


def read_settings(path: str) -> Settings:
    """Read a TOML file with any of ``namespace``, ``[policy]``, ``[notation]`` and ``[spark]``.

    Unknown tables and fields raise an error, so typos are not silently ignored.
    """
    with open(path, "rb") as file:
        config = tomllib.load(file)
    policy = Policy(**_lists_to_tuples(config.pop("policy", {})))
    notation = Notation(**_lists_to_tuples(config.pop("notation", {})))
    return Settings(policy, notation, **config)


def _lists_to_tuples(table: Mapping[str, Any]) -> dict[str, Any]:
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in table.items()
    }
