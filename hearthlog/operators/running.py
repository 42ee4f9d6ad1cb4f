"""Skew-tolerant running sums and maxima per group.

A window function processes each group in one task, which stalls on hot keys such as a shared login
or a very large agency. This module range-partitions skewed groups into slices, applies the window
to each slice, and combines the result with the aggregate of the preceding slices. Non-skewed groups
incur no extra cost.

The input is read more than once, so materialize it first if it is expensive to compute. The sort
key must be unique within a group, because tied rows cannot be split across slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, greatest, spark_partition_id, zeroifnull

from hearthlog.operators.frames import join_null_safe
from hearthlog.operators.skew import find_skewed_groups
from hearthlog.sources.scratch import materialize

_SLICE = "_slice"


def sum_before(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add the sum of each named amount over the group's preceding rows (0 for the first row)."""
    summed = _aggregate_before(
        df, keys, order_by, amounts, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )
    return summed.withColumns({name: zeroifnull(name) for name in amounts})


def max_before(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **values: Column
) -> DataFrame:
    """Add the maximum of each named value over the group's preceding rows (null for the first row).

    For a struct whose leading fields are the ``order_by`` columns, this is equivalent to ``lag``.
    """
    return _aggregate_before(df, keys, order_by, values, F.max, greatest)


def preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    """Return a window over a group's preceding rows. Use only for groups known to be small."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[str, str], Column],
) -> DataFrame:
    def apply_window(input_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        window = preceding_rows_window(partition_by, order_by)
        return input_df.withColumns(
            {n: aggregate(v).over(window) for n, v in values.items()}
        )

    skewed = find_skewed_groups(df, keys)
    if not skewed:
        return apply_window(df, keys)

    # Materialize the slices: range boundaries are sampled, and both reads must see the same ones.
    partitioned = df.filter(skewed.is_member).repartitionByRange(
        skewed.n_slices, *keys, *order_by
    )
    sliced = materialize(partitioned.withColumn(_SLICE, spark_partition_id()))
    slice_keys = [*keys, _SLICE]
    carry_cols = {name: f"_carried_{name}" for name in values}
    preceding_slices = preceding_rows_window(keys, [_SLICE])
    carry = (
        sliced.groupBy(*slice_keys)
        .agg(
            *[
                aggregate(value).alias(carry_cols[name])
                for name, value in values.items()
            ]
        )
        .withColumns(
            {
                name: aggregate(name).over(preceding_slices)
                for name in carry_cols.values()
            }
        )
    )
    all_rows = sliced.unionByName(
        df.filter(~skewed.is_member), allowMissingColumns=True
    )
    # Safe to broadcast: one carry row per slice and skewed group, so a few per shuffle partition.
    return (
        join_null_safe(
            apply_window(all_rows, slice_keys), broadcast(carry), slice_keys, "left"
        )
        .withColumns({name: combine(name, carry_cols[name]) for name in values})
        .drop(_SLICE, *carry_cols.values())
    )
