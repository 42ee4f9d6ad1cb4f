"""Clean raw text fields and cast them to their declared types.

A *missing* value is null, empty or exactly ``None``. A *bad* value cannot be cast to its column
type: an invalid date or timestamp, or a number that is not a 32-bit integer. Unparseable booleans
and non-numeric counts become null without being flagged as bad.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    isnotnull,
    isnull,
    transform,
    when,
)
from pyspark.sql.types import DataType

from hearthlog.functions import parsing
from hearthlog.operators.frames import filter_without_pushdown
from hearthlog.operators.skew import skew_join
from hearthlog.schemas import COUNT, DATE, FLAG, TIME, Feed
from hearthlog.sources.scratch import materialize


def nullify_missing_values(records: DataFrame, feed: Feed) -> DataFrame:
    """Replace missing values with null. Other text is unchanged, including whitespace."""
    return records.withColumns(
        {name: parsing.null_if_missing(name) for name in feed.fields}
    )


def cast_fields(records: DataFrame, feed: Feed) -> DataFrame:
    """Cast every field to its declared type, keeping all rows and any other columns.

    Bad values become null. ``is_bad`` flags the affected rows, and for those rows ``bad_values``
    lists the values as ``(column_name, raw_value)``.
    """
    parsers = _build_parsers(
        feed, records.sparkSession.conf.get("spark.sql.session.timeZone")
    )
    # Parse all fields of the same type as one array. With a copy of the parser per field, the
    # generated method would be too long for the JVM to compile.
    array_cols, typed_cols = {}, {}
    for dtype, parser in parsers.items():
        array_name, names = f"_{dtype.typeName()}s", feed.fields_of_type(dtype)
        array_cols[array_name] = transform(array(*names), parser)
        typed_cols |= {name: col(array_name)[i] for i, name in enumerate(names)}
    parsed = nullify_missing_values(records, feed).withColumns(array_cols)
    return parsed.withColumns(
        typed_cols | _build_validation_columns(feed, typed_cols)
    ).drop(*array_cols)


def get_invalid_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows of ``cast_fields`` that contain a bad value, with or without a key."""
    return filter_without_pushdown(cast_fields(records, feed), col("is_bad"))


def drop_null_keys(records: DataFrame, feed: Feed) -> DataFrame:
    """Drop records whose key is missing."""
    return records.filter(~col(feed.key).isin(*parsing.MISSING_TOKENS))


def clean_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Drop records without a key, cast the fields and add ``is_bad``. Duplicate keys are kept."""
    return cast_fields(drop_null_keys(records, feed), feed).drop("bad_values")


def get_valid_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the cleaned records with no bad values, validated per row as in streaming loads."""
    return filter_without_pushdown(clean_records(records, feed), ~col("is_bad")).drop(
        "is_bad"
    )


def get_loadable_records(
    records: DataFrame, feed: Feed, attributes: Sequence[str] | None = None
) -> DataFrame:
    """Return cleaned records from exports with no bad values, optionally pruned to ``attributes``.

    Loading an export is all-or-nothing, so a bad value rejects it even if a later record for the
    same key would have overwritten that value. The records are parsed once and materialized.
    """
    drop_cols = [] if attributes is None else set(feed.attributes) - set(attributes)
    cleaned = materialize(clean_records(records, feed).drop(*drop_cols))
    rejected = materialize(cleaned.filter("is_bad").select("export_id").distinct())
    return skew_join(
        cleaned.drop("is_bad"), rejected, ["export_id"], "arrival_no", "left_anti"
    )


def _build_parsers(
    feed: Feed, session_tz: str
) -> dict[DataType, Callable[[Column], Column]]:
    """Return a parser for each data type used by the feed. Strings need no parser."""
    feed_tz = feed.notation.time_zone
    time_formats = feed.notation.time_formats
    parsers = {
        FLAG: parsing.parse_flag,
        COUNT: parsing.parse_count,
        DATE: lambda text: parsing.parse_date(text, feed.notation.date_formats),
        TIME: lambda text: parsing.parse_time(text, feed_tz, time_formats, session_tz),
    }
    return {
        dtype: parser for dtype, parser in parsers.items() if feed.fields_of_type(dtype)
    }


def _build_validation_columns(
    feed: Feed, typed_cols: Mapping[str, Column]
) -> dict[str, Column]:
    """Build ``is_bad`` and ``bad_values`` by comparing the raw text with ``typed_cols``."""
    conditions, entries = [], []
    for name, dtype in feed.fields.items():
        if dtype in (COUNT, DATE, TIME):
            cast_failed = isnull(typed_cols[name]) & isnotnull(name)
            if dtype == COUNT:
                cast_failed &= parsing.is_number(col(name))
            entry = expr(f"struct('{name}' AS column_name, {name} AS raw_value)")
            conditions.append(cast_failed)
            entries.append(when(cast_failed, entry))
    is_bad = reduce(or_, conditions)
    return {
        "is_bad": is_bad,
        "bad_values": when(is_bad, array_compact(array(*entries))),
    }
