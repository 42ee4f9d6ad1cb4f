"""Strict parsers for the string values in an export. Each returns null for invalid input.

Spark's casts are too lenient: they accept ``yes`` as true, ``12d`` as a number and ``09:00:00`` as
a time on the current date. The format is therefore validated before casting.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    length,
    lit,
    lpad,
    overlay,
    regexp_extract,
    trim,
    try_to_date,
    try_to_timestamp,
    when,
)

# Placeholders that source systems use for missing values.
MISSING_TOKENS = ("", "None")

_INT_RANGE = (-(2**31), 2**31 - 1)
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_YEAR_MONTH_DAY_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_SECONDS_PATTERN = r":[0-5]\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = rf"(?:Z|([+-]{_HOUR_MINUTE_PATTERN}))"
_DATE_PATTERN = rf"\A *+{_YEAR_MONTH_DAY_PATTERN} *+\z"
# Group 1 captures the local timestamp, group 2 the offset. A date-only value cannot have an offset.
_TIMESTAMP_PATTERN = rf"\A *+({_YEAR_MONTH_DAY_PATTERN}(?:[ T]{_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?|(?= *+\z))){_UTC_OFFSET_PATTERN}? *+\z"
_TIMESTAMP_TEMPLATE = "0000-00-00 00:00:00"
_ZONE_PATTERN_LETTERS = tuple("OVXZxz")
_UTC_ALIASES = {"UTC", "Etc/UTC", "GMT", "Z", "+00:00"}


def null_if_missing(field: str) -> Column:
    """Replace missing-value placeholders in a field with null."""
    return expr(f"if(`{field}` IN {MISSING_TOKENS}, NULL, `{field}`)")


def parse_flag(text: Column) -> Column:
    """Parse a boolean, accepting only ``true`` or ``false`` (case-insensitive)."""
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), length(text) == len("true"))


def is_number(text: Column) -> Column:
    """Check whether the text is a finite decimal, with optional sign, fraction and exponent."""
    return text.rlike(_NUMBER_PATTERN) & (F.abs(text.try_cast("double")) < math.inf)


def parse_count(text: Column) -> Column:
    """Parse a 32-bit integer via a double, accepting forms like ``12``, ``12.0`` and ``1.2e1``."""
    as_double = text.cast("double")
    as_int = as_double.cast("int")
    return when(text.rlike(r"\A\d{1,9}(?:\.0)?\z"), as_int).when(
        is_number(text),
        when(as_double.between(*_INT_RANGE), when(as_double == as_int, as_int)),
    )


def parse_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date in the years 1 to 9999, falling back to ``formats``."""
    iso = when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
    return coalesce(iso, *[try_to_date(trim(text), pattern) for pattern in formats])


def parse_time(
    text: Column,
    zone: str = "UTC",
    formats: Sequence[str] = (),
    session_zone: str | None = None,
) -> Column:
    """Parse an ISO timestamp, falling back to ``formats``.

    The ISO form is a valid date with an optional ``HH:MM[:SS[.ffffff]][Z|+HH:MM|-HH:MM]``.
    Timestamps without a time zone are interpreted in ``zone``. Parsing is several times faster
    when that matches ``session_zone``.
    """
    trimmed = trim(text)
    zoned = trimmed
    if zone != session_zone and not {zone, session_zone} <= _UTC_ALIASES:
        zoned = when(trimmed.rlike(rf"{_UTC_OFFSET_PATTERN}\z"), trimmed).otherwise(
            _append_time_zone(trimmed, zone)
        )
    # Spark's cast rejects a zone directly after the minutes, and offsets of more than 18 hours.
    offset = lpad(regexp_extract(text, _TIMESTAMP_PATTERN, 2), 6, "+00:00").cast(
        "interval hour to minute"
    )
    fallback = (
        _append_time_zone(regexp_extract(text, _TIMESTAMP_PATTERN, 1), "UTC").try_cast(
            "timestamp"
        )
        - offset
    )
    iso = when(
        text.rlike(_TIMESTAMP_PATTERN), coalesce(zoned.try_cast("timestamp"), fallback)
    )
    return coalesce(
        iso, *[_parse_time_with_format(trimmed, pattern, zone) for pattern in formats]
    )


def _parse_time_with_format(text: Column, pattern: str, zone: str) -> Column:
    if not pattern.endswith(_ZONE_PATTERN_LETTERS):
        text = concat(text, lit(f" {zone}"))
        pattern = f"{pattern} VV"
    return try_to_timestamp(text, lit(pattern))


def _append_time_zone(wall_clock: Column, zone: str) -> Column:
    return concat(overlay(lit(_TIMESTAMP_TEMPLATE), wall_clock, 1), lit(f" {zone}"))
