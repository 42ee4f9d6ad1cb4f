"""String helpers for normalising and comparing free text."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings. Much faster than a regex."""
    return reduce(or_, map(text.contains, substrings))


def occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalise_note(note: Column) -> Column:
    """Lowercase a note's ASCII letters, then collapse and trim its whitespace."""
    # Most notes are plain ASCII with single spaces, so they take the fast path in both steps.
    is_ascii = octet_length(note) == length(note)
    lowercased = when(is_ascii, lower(note)).otherwise(ascii_lower(note))
    collapsed = regexp_replace(lowercased, r"[ \t\r\n]++", " ")
    has_irregular_whitespace = contains_any(note, ("  ", "\t", "\r", "\n"))
    return trim(when(has_irregular_whitespace, collapsed).otherwise(lowercased))


def normalise_email(email: Column | str) -> Column:
    """Trim an email address and lowercase its ASCII letters."""
    return ascii_lower(trim(email))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the true conditions, or an empty string."""
    return concat_ws(
        ",", *[when(conditions[name], name) for name in sorted(conditions)]
    )
