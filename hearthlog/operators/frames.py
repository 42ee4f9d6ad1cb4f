"""Small helpers for combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, from_json, inline, lit, when
from pyspark.sql.types import ArrayType, StructType


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its mapping key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def add_up(subtotals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns."""
    return subtotals.groupBy(*keys).agg(
        *sum_columns(c for c in subtotals.columns if c not in keys)
    )


def create_summary_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of strings and numbers that can be read without Python workers."""
    rows_json = json.dumps(
        [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    )
    literal = from_json(lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(literal))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a ``label_col`` column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each table."""
    counts = {name: df.selectExpr("count(*) AS n_rows") for name, df in tables.items()}
    return union_with_label(counts, "table_name")


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    Spark pushes a filter down by inlining its column expressions, which are then evaluated once
    per copy. A generator that yields zero or one row is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, lit([True])))).drop("_kept")


def join_null_safe(
    df: DataFrame, group_attrs: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group's attributes using null-safe equality on the join keys.

    Use ``skew.skew_join`` if the keys may be heavily skewed.
    """
    aliases = {key: f"_their_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{left} <=> {right}" for left, right in aliases.items())
    )
    return df.join(group_attrs.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
