"""Two-stage aggregation with mergeable sketches.

Each input partition produces a sketch of several kilobytes per group. By default, Spark merges all
of a group's sketches in a single task, which is slow with hundreds of thousands of partitions.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    hll_sketch_agg,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    lit,
    spark_partition_id,
    zeroifnull,
)

_PARTIAL_MERGE_BUCKETS = 256


class Summary(NamedTuple):
    """A partial aggregate and a function that merges its results, given their column name."""

    of_rows: Column
    merge: Callable[[str], Column]


def summarise(rows: DataFrame, keys: Sequence[str], **summaries: Summary) -> DataFrame:
    """Compute named summaries per group in two stages. Without keys, always return one row."""
    return (
        rows.withColumn("_merge_no", spark_partition_id() % _PARTIAL_MERGE_BUCKETS)
        .groupBy(*keys, "_merge_no")
        .agg(*[summary.of_rows.alias(name) for name, summary in summaries.items()])
        .groupBy(*keys)
        .agg(*[summary.merge(name).alias(name) for name, summary in summaries.items()])
    )


def count(column: Column | str = "*") -> Summary:
    """Return an exact count of rows, or of non-null values if a column is given."""
    return Summary(F.count(column), lambda name: zeroifnull(F.sum(name)))


def hll_sketch(column: Column | str, precision: int) -> Summary:
    """Build a HyperLogLog sketch with ``2**precision`` registers for ``hll_sketch_estimate``."""
    return Summary(hll_sketch_agg(column, precision), hll_union_agg)


def kll_sketch(column: Column | str, rank_error: float) -> Summary:
    """Build a KLL sketch of an integer column for ``kll_sketch_get_quantile_bigint``.

    The sketch is sized so that ``rank_error`` is about eight standard errors.
    """
    size = round(10 / rank_error)
    return Summary(
        kll_sketch_agg_bigint(column, size),
        lambda name: kll_merge_agg_bigint(name, size),
    )


def top_k_sketch(column: Column | str, n_tracked: int) -> Summary:
    """Build a sketch for ``approx_top_k_estimate`` with count error at most 3.5 N / ``n_tracked``.

    Requires a grouping key, even a constant one, because Spark fails when merging zero sketches.
    """
    size = lit(n_tracked)
    return Summary(
        call_function("approx_top_k_accumulate", column, size),
        lambda name: call_function("approx_top_k_combine", name, size),
    )
