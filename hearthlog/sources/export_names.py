"""Naming conventions that group files into exports and define their sort order.

An export is a single file or a folder named ``export_id=<n>``. A folder holds the consecutive part
files of a very large export, which share one header, followed by a completion marker: a file or
subfolder whose name starts with ``complete``. The marker must not be empty, because Spark does not
list empty files.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    char,
    coalesce,
    concat,
    conv,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    rpad,
    transform,
    url_decode,
    when,
    xxhash64,
)

_EXPORT_FOLDER_PATTERN = r"^((?:.*/)?export_id=-?\d+)/.*"
_COMPLETION_MARKER_PATTERN = r"(?:^|/)export_id=-?\d+/complete"
_FOLDER_NUMBER_PATTERN = r"(?<=export_id=)-?\d+\z"
_EXTENSIONS_PATTERN = r"(?:\.[A-Za-z]\w*)+\z"
_HEX_DIGITS_PER_NUMBER = 14


def normalize_path(uri: Column | str) -> Column:
    """Normalize a path from Spark's file metadata to the format of ``Folder.uri``."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_replace(decoded, r"^([^/]*:)///", "$1/")


def get_export_path(path: Column | str) -> Column:
    """Return the path of the export that a file belongs to."""
    return regexp_replace(path, _EXPORT_FOLDER_PATTERN, "$1")


def is_completion_marker(path: Column | str) -> Column:
    """Check whether a file is the completion marker of an export folder."""
    return rlike(path, lit(_COMPLETION_MARKER_PATTERN))


def extract_folder_number(path: Column | str) -> Column:
    """Extract ``n`` from an ``export_id=<n>`` folder path, or null for a single-file export."""
    return regexp_extract(path, _FOLDER_NUMBER_PATTERN, 0).try_cast("long")


def by_folder_number(path: str) -> int:
    """Return the folder number as a Python sort key. See ``extract_folder_number``."""
    return int(re.search(r"-?\d+$", path)[0])


def natural_sort_key(path: Column | str) -> Column:
    """Build a numeric array that sorts exports in natural order by path alone.

    Paths are compared token by token, ignoring extensions and comparing numbers by value, so
    ``logs_9.csv`` sorts before ``logs_9_v2.csv``, which sorts before ``logs_10.csv``. Ties are
    broken in an arbitrary but deterministic order.
    """

    def encode_token(token: Column) -> Column:
        digits = ltrim(token, lit("0"))
        length_prefixed = concat(lit("0"), char(length(digits) + 1), digits)
        return when(token.rlike(r"\d"), length_prefixed).otherwise(token)

    def hex_to_long(digits: Column) -> Column:
        return conv(rpad(digits, _HEX_DIGITS_PER_NUMBER, "0"), 16, 10).cast("long")

    stem = regexp_replace(path, f"{_FOLDER_NUMBER_PATTERN}|{_EXTENSIONS_PATTERN}", "")
    key = array_join(
        transform(regexp_extract_all(stem, lit(r"\d+|\D+"), 0), encode_token), ""
    )
    chunks = regexp_extract_all(F.hex(key), lit(f".{{1,{_HEX_DIGITS_PER_NUMBER}}}"), 0)
    tiebreaker = coalesce(extract_folder_number(path), xxhash64(path))
    return concat(transform(chunks, hex_to_long), array(lit(0), tiebreaker))
