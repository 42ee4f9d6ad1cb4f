"""Strict parsing of a single CSV record.

Spark's CSV reader silently repairs malformed quoting and binds columns by position. Loads must
reject such records, and each file has its own header, so records are split with a regex instead.
Repeated groups are possessive, so matching is linear and uses no stack, even for long notes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)

from hearthlog.functions.text import contains_any, occurrences

_PADDING_PATTERN = r"[ \t]*+"
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = (
    rf'{_PADDING_PATTERN}(?:"{_QUOTED_CONTENT_PATTERN}"{_PADDING_PATTERN}|[^,"\r\n]*+)'
)
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_UNQUOTED_VALUE_PATTERN = r"[^,]*[^, \t]"
# Group 1 captures a field's content, without padding or enclosing quotes.
_CELL_PATTERN = rf'\G{_PADDING_PATTERN}"?+((?<="){_QUOTED_CONTENT_PATTERN}|{_UNQUOTED_VALUE_PATTERN}|)"?+{_PADDING_PATTERN},'
# Fast path: a record with none of these and no leading or trailing spaces is split on commas.
_SPECIAL_SEQUENCES = ('"', ", ", " ,", "\t", "\n", "\r")


def split_cells(record: Column) -> Column:
    """Split a record into an array of cell values, or return null if its quoting is malformed.

    Malformed quoting is an unclosed quote, text after a closing quote, or a quote or line break
    in an unquoted field. Leading and trailing spaces and tabs outside quotes are trimmed.
    """
    needs_regex = contains_any(record, _SPECIAL_SEQUENCES) | (trim(record) != record)
    cells = regexp_extract_all(concat(record, lit(",")), lit(_CELL_PATTERN), 1)
    unescaped = transform(cells, lambda cell: replace(cell, lit('""'), lit('"')))
    return when(~needs_regex, split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), unescaped
    )


def has_valid_quoting(record: Column) -> Column:
    """Check whether ``split_cells`` can split a record."""
    return ~contains_any(record, ('"', "\n", "\r")) | record.rlike(_RECORD_PATTERN)


def has_unbalanced_quotes(line: Column) -> Column:
    """Check whether a line leaves a quoted field open or closes one from an earlier line."""
    return occurrences(line, '"') % 2 == 1
