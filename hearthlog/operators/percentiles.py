"""Exact, linearly interpolated percentiles of integer values.

Spark's ``percentile`` keeps all distinct values of a group in the memory of one task. This module
counts the values first and derives percentiles from the cumulative counts. Results are decimals,
so they can be compared with the input values without rounding error.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    isnotnull,
    lit,
    log1p,
    signum,
    when,
)

from hearthlog.functions.exact import safe_divide
from hearthlog.operators.frames import join_null_safe

# Fixed-point scale: fractional ranks are represented as integer multiples of 1 / _STEPS.
_STEPS = 10_000
# Log-scale bins have a relative width of 0.1%, so under 90,000 bins cover all 64-bit integers.
_BINS_PER_LOG_UNIT = 1000


def count_values(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the ``frequency`` of each ``value`` per group, including nulls."""
    return df.groupBy(*keys, value.alias("value")).agg(count("*").alias("frequency"))


def with_ranks(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``n_values`` (the group's non-null count) and ``n_below`` (the count of smaller values).

    A single task processes all distinct values of a group, so use this only for low-cardinality
    data such as text lengths. ``compute_percentiles`` handles any cardinality.
    """
    frequency = when(isnotnull("value"), col("frequency")).otherwise(0)
    group_window = _full_group_window(keys)
    cumulative_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.withColumns(
        {
            "n_below": F.sum(frequency).over(cumulative_window) - frequency,
            "n_values": F.sum(frequency).over(group_window),
        }
    )


def percentile_of_ranked(fraction: float) -> Column:
    """Aggregate ``with_ranks`` output to the value at position ``fraction * (n_values - 1)``."""
    position = _percentile_position(fraction)
    first_position = col("n_below") * _STEPS
    value = col("value").cast("long")
    lower = F.max(when(first_position <= position, value))
    upper = F.max(when(first_position < position + _STEPS, value))
    weight = (F.max(position) % _STEPS).cast("decimal(4,0)") * lit(1 / Decimal(_STEPS))
    return lower + (upper - lower) * weight


def compute_percentiles(
    counts: DataFrame, keys: Sequence[str], fractions: Mapping[str, float]
) -> DataFrame:
    """Compute the ``mean`` and named percentiles per group from ``count_values`` output.

    A bounded-size histogram locates the bins that contain the target positions. Only those bins are
    sorted, i.e. the distinct values within 0.1% of the result. Returns one row if there are no keys.
    """
    magnitude = floor(log1p(F.abs(col("value").cast("double"))) * _BINS_PER_LOG_UNIT)
    binned = counts.filter("value IS NOT NULL").withColumn(
        "bin", magnitude * signum("value").cast("int")
    )
    bins = _find_percentile_bins(binned, keys, list(fractions.values()))
    # Without keys there are at most two target bins per percentile, so broadcasting is safe.
    candidates = join_null_safe(
        binned, bins if keys else broadcast(bins), [*keys, "bin"]
    )
    bin_window = Window.partitionBy(*keys, "bin").orderBy("value")
    ranked = candidates.withColumn(
        "n_below",
        col("n_below") + F.sum("frequency").over(bin_window) - col("frequency"),
    )
    return ranked.groupBy(*keys).agg(
        F.max("mean").alias("mean"),
        *[
            percentile_of_ranked(fraction).alias(name)
            for name, fraction in fractions.items()
        ],
    )


def _find_percentile_bins(
    binned: DataFrame, keys: Sequence[str], fractions: Sequence[float]
) -> DataFrame:
    histogram = binned.groupBy(*keys, "bin").agg(
        F.sum(col("value").cast("decimal(19,0)") * col("frequency")).alias("total"),
        F.sum("frequency").alias("frequency"),
    )
    mean = safe_divide(F.sum("total").over(_full_group_window(keys)), "n_values")
    rank_before = (col("n_below") - 1) * _STEPS
    rank_after = expr("n_below + frequency") * _STEPS
    in_bin = [
        (rank_before < p) & (p < rank_after)
        for p in map(_percentile_position, fractions)
    ]
    return (
        with_ranks(histogram.withColumnRenamed("bin", "value"), keys)
        .withColumn("mean", mean)
        .filter(reduce(or_, in_bin))
        .selectExpr(*keys, "value AS bin", "n_below", "n_values", "mean")
    )


def _full_group_window(keys: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy("value")
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _percentile_position(fraction: float) -> Column:
    steps = Decimal(str(fraction)) * _STEPS
    if steps % 1 or not 0 <= steps <= _STEPS:
        raise ValueError(
            f"a percentile lies from 0 to 1 and has up to four decimals: {fraction}"
        )
    return expr(f"(n_values - 1) * {int(steps)}")
