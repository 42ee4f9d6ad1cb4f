"""Tests for CSV record splitting against a character-by-character reference parser.

All records are synthetic, and most are deliberately malformed.
"""

from itertools import product

from pyspark.sql.functions import col

from hearthlog.functions.csv_text import split_cells
from tests.support import evaluate_expression


def reference_split_record(record):
    fields, field, state = [], "", "before"
    for char in record + ",":
        if state == "quoted":
            field, state = (field, "quote") if char == '"' else (field + char, state)
        elif char == ",":
            fields.append(field.rstrip(" \t") if state == "bare" else field)
            field, state = "", "before"
        elif char == '"' and state in ("before", "quote"):
            field = field + '"' * (state == "quote")
            state = "quoted"
        elif char in " \t" and state != "bare":
            state = "before" if state == "before" else "after"
        elif char not in '"\r\n' and state in ("before", "bare"):
            field, state = field + char, "bare"
        else:
            return None
    return fields if state == "before" else None


def split(spark, records):
    return evaluate_expression(spark, split_cells(col("x")), records)


def test_all_short_records_match_reference_parser(spark):
    records = ["".join(chars) for n in range(8) for chars in product('a", ', repeat=n)]
    records += ["".join(chars) for chars in product('é", \t\r\n\\', repeat=4)]
    for record, fields in zip(records, split(spark, records), strict=True):
        assert fields == reference_split_record(record), repr(record)


def test_trims_whitespace_only_outside_quotes(spark):
    assert split(spark, [' a b ,\t" c, ""d""\n" ,']) == [["a b", ' c, "d"\n', ""]]


def test_very_long_fields_are_not_truncated(spark):
    note = 'said "hi",\n' * 30_000
    words = " ".join(["word"] * 30_000)
    quoted = '"' + note.replace('"', '""') + '"'
    padding = " " * 200_000
    records = [
        f"{words},{quoted}",
        quoted[:-1],
        f"{padding}𝒳{words}{padding},{padding}",
    ]
    assert split(spark, records) == [[words, note], None, [f"𝒳{words}", ""]]
