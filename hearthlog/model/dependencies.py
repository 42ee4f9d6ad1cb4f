"""Profile exact and approximate functional dependencies to validate normalisation against the data."""

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr

from hearthlog.operators.frames import create_summary_table
from hearthlog.schemas import COUNT, TEXT, schema

# Id and code columns of a visit log. Timestamps, notes and counts depend only on the visit.
CARELOG_CODES = (
    "franchisor_id",
    "agency_id",
    "caregiver_id",
    "parent_id",
    "clock_in_method",
    "clock_out_method",
    "status",
    "split",
)


def column_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Test the functional dependency ``determinant`` -> ``dependent`` for each ordered column pair.

    ``n_rows`` counts the rows where both columns are non-null. Of the determinant's ``n_values``
    distinct values, ``conflicting_values`` map to multiple dependent values. ``rows_to_fix`` is the
    number of rows that must change to resolve them. ``holds`` is true if there are no conflicts,
    and null if the pair has no rows.

    The table is scanned once. Each value pair is counted once for both directions, and every step
    uses partial aggregation before the shuffle, so skewed values add no cost.
    """
    last_index = len(columns) - 1
    value_pairs = (
        df.select(
            array(*[col(name).cast("string") for name in columns]).alias("fields")
        )
        .selectExpr("fields", "posexplode(fields) AS (a, a_value)")
        .filter(f"a_value IS NOT NULL AND a < {last_index}")
        .selectExpr("*", f"explode(sequence(a + 1, {last_index})) AS b")
        .filter("fields[b] IS NOT NULL")
        .groupBy("a", "b", "a_value", expr("fields[b] AS b_value"))
        .agg(count("*").alias("n"))
    )
    dependency_stats = (
        value_pairs.selectExpr(
            "stack(2, a, b, a_value, b, a, b_value) AS (a, b, value)", "n"
        )
        .groupBy("a", "b", "value")
        .agg(F.sum("n").alias("n"), F.max("n").alias("commonest"))
        .groupBy("a", "b")
        .agg(
            F.sum("n").alias("n_rows"),
            count("*").alias("n_values"),
            expr("count_if(n > commonest) AS conflicting_values"),
            expr("sum(n - commonest) AS rows_to_fix"),
        )
    )
    column_pairs = [
        (*left, *right) for left, right in permutations(enumerate(columns), 2)
    ]
    pair_schema = schema(a=COUNT, determinant=TEXT, b=COUNT, dependent=TEXT)
    return (
        create_summary_table(df.sparkSession, column_pairs, pair_schema)
        .join(dependency_stats, ["a", "b"], "left")
        .drop("a", "b")
        .withColumn("holds", col("rows_to_fix") == 0)
        .fillna(0)
    )
