"""Helpers for adding results to a document table without name collisions or shuffling its text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline

from hearthlog.operators.skew import broadcast_if_small
from hearthlog.sources.scratch import materialize_with_count


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row, regardless of how its fields are later filtered or used.
    """
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    passthrough_cols = [
        _quote_identifier(name)
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*passthrough_cols, fields)


def materialize_ids(ids: DataFrame) -> DataFrame:
    """Materialize and count a narrow DataFrame of ids for joining to a document table.

    It is broadcast if the row count is small enough, which avoids shuffling the text.
    """
    return broadcast_if_small(*materialize_with_count(ids))


def exclude_doc_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop the documents whose ``doc_id`` is in ``ids``, using a null-safe anti join."""
    excluded_ids = materialize_ids(ids.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"].eqNullSafe(excluded_ids["doc_id"]), "left_anti"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
