"""Map CSV records to a feed's fields using each export's own header.

Senders reorder, add and drop columns. Fields are matched by exact header name, using the last
occurrence of a duplicate name. Extra columns are ignored and missing columns are read as null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_size,
    col,
    count,
    count_if,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    reverse,
    sort_array,
    struct,
    transform,
    when,
)

from hearthlog.functions.csv_text import split_cells
from hearthlog.operators.frames import filter_without_pushdown
from hearthlog.operators.skew import skew_join
from hearthlog.schemas import Feed
from hearthlog.sources.scratch import materialize

# SQL predicate matching the well-formed data records in the output of ``parse_records``.
IS_READABLE = "defect IS NULL AND NOT is_header"


def parse_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse every ``CSV_RECORDS`` row into raw text fields, adding ``is_header`` and ``defect``.

    ``defect`` is the reason a record is malformed, or null if it is well-formed. All fields are
    null for headers and malformed records.
    """
    fields = [
        f"element_at(cells, positions[{i}]) AS {name}"
        for i, name in enumerate(feed.fields)
    ]
    return (
        _split_records(records, feed)
        .withColumn("cells", expr(f"if({IS_READABLE}, cells, NULL)"))
        .selectExpr(
            "export_id", "record_no", "received_at", "is_header", "defect", *fields
        )
    )


def get_well_formed_records(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Return well-formed data rows from ``parse_records``, including duplicate and missing keys.

    Empty fields become null; no other cleaning or casting is applied.
    """
    fields = [f"nullif({name}, '') AS {name}" for name in feed.fields]
    return filter_without_pushdown(parsed, expr(IS_READABLE)).selectExpr(
        "export_id", "record_no", *fields
    )


def get_malformed_records(parsed: DataFrame) -> DataFrame:
    """Return the export, record number and ``defect`` of each malformed ``parse_records`` row."""
    return filter_without_pushdown(parsed, isnotnull("defect")).select(
        "export_id", "record_no", "defect"
    )


def audit_layouts(records: DataFrame, feed: Feed) -> DataFrame:
    """Report malformed record counts and missing or extra header columns for each export.

    Both are worth checking before a load: a missing column would null out that field for every
    key in the file, and a single malformed record causes the file to be rejected.
    """
    is_malformed = expr("defect IS NOT NULL AND NOT is_header")
    per_export = _split_records(records, feed).groupBy(
        "export_id", "missing_columns", "extra_columns"
    )
    return per_export.agg(
        (count("*") - 1).alias("n_records"),
        count_if(is_malformed).alias("n_malformed"),
        F.min(when(is_malformed, col("record_no"))).alias("first_malformed"),
    ).select(
        "export_id",
        "n_records",
        "n_malformed",
        "first_malformed",
        "missing_columns",
        "extra_columns",
    )


def resolve_header_layouts(records: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per export with the position of each field in its header.

    The result is materialized so that Spark knows it is small and avoids shuffling the records.
    """
    # Finding the headers sorts text, so prefilter on record number to exclude nearly all records.
    header_nos = records.groupBy("export_id").agg(F.min("record_no").alias("record_no"))
    candidates = records.filter(
        col("record_no") <= header_nos.agg(F.max("record_no")).scalar()
    )
    first_record = F.min(struct("record_no", "csv_text"))
    headers = candidates.groupBy("export_id").agg(
        first_record["record_no"].alias("header_no"),
        split_cells(first_record["csv_text"]).alias("names"),
    )
    header_names = col("names")
    expected_names = lit(list(feed.fields))

    def find_last_position(name: Column) -> Column:
        from_end = nullifzero(array_position(reverse(header_names), name))
        return (array_size(header_names) - from_end + 1).cast("int")

    def format_difference(names: Column, exclude: Column) -> Column:
        return array_join(sort_array(array_except(names, exclude)), ",")

    return materialize(
        headers.select(
            "export_id",
            "header_no",
            array_size(header_names).alias("n_columns"),
            transform(expected_names, find_last_position).alias("positions"),
            format_difference(expected_names, exclude=header_names).alias(
                "missing_columns"
            ),
            format_difference(header_names, exclude=expected_names).alias(
                "extra_columns"
            ),
        )
    )


def _split_records(records: DataFrame, feed: Feed) -> DataFrame:
    n_cells = array_size("cells")
    defect = (
        when(isnull("n_columns"), "broken quoting in the header")
        .when(isnull("cells"), "broken quoting")
        .when(
            n_cells != col("n_columns"),
            format_string("%d fields where the header has %d", n_cells, "n_columns"),
        )
    )
    return (
        skew_join(
            records, resolve_header_layouts(records, feed), ["export_id"], "record_no"
        )
        .withColumn("cells", split_cells(col("csv_text")))
        .withColumns({"is_header": expr("record_no = header_no"), "defect": defect})
    )
