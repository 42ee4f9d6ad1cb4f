"""Data skew detection and salted joins.

A shared login, a placeholder address or one huge export can account for a third of a table. Skewed
groups are detected by sampling, which affects only how work is distributed, never the results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from hearthlog.operators.frames import join_null_safe

# Session setting: a group of up to about this many rows is never split.
MIN_SLICE_ROWS_SETTING = "spark.hearthlog.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 20_000
_SAMPLES_PER_SLICE = 20
_SLICES_PER_PARTITION = 4
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SALT = "_salt"
# Session setting: maximum row count for broadcasting an ID table. The default is roughly 100 MB.
MAX_BROADCAST_IDS_SETTING = "spark.hearthlog.maxBroadcastIds"
_DEFAULT_MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class SkewedGroups:
    """The groups in a table that each have more rows than an average shuffle partition.

    By definition, their number cannot exceed the number of shuffle partitions.

    Attributes:
        keys: The grouping columns.
        hashes: The ``group_hash`` of each skewed group.
        n_slices: The total number of slices to split the skewed rows into.
    """

    keys: Sequence[str]
    hashes: Sequence[int] = ()
    n_slices: int = 0

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def group_hash(self) -> Column:
        """The hash of a row's grouping columns."""
        return xxhash64(*self.keys)

    @cached_property
    def is_member(self) -> Column:
        """Whether a row belongs to a skewed group."""
        return self.group_hash.isin(list(self.hashes)) if self else lit(False)


def max_source_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest stored table that ``df`` reads, or 0 if none."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    relations = [node for node in nodes if node.nodeName() == "LogicalRelation"]
    return max((relation.stats().sizeInBytes() for relation in relations), default=0)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold.

    Spark uses the actual size for stored data, and tends to overestimate joins and aggregates.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def broadcast_if_small(ids: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a narrow table (e.g. a key or a few numbers) if ``n_rows`` is within the limit."""
    limit = ids.sparkSession.conf.get(
        MAX_BROADCAST_IDS_SETTING, str(_DEFAULT_MAX_BROADCAST_IDS)
    )
    return broadcast(ids) if n_rows <= int(limit) else ids


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> SkewedGroups:
    """Detect skewed groups by sampling the key columns in a single scan."""
    no_skew = SkewedGroups(keys)
    if is_broadcastable(df):
        return no_skew
    conf = df.sparkSession.conf
    n_partitions = int(
        conf.get(_INITIAL_PARTITIONS, None) or conf.get(_SHUFFLE_PARTITIONS)
    )
    min_rows = int(conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))

    fraction = min(1.0, _SAMPLES_PER_SLICE / min_rows)
    sample = df.select(no_skew.group_hash.alias("group")).sample(fraction, seed=1)
    group_sizes = sample.groupBy("group").agg((count("*") / fraction).alias("size"))
    skewed = (
        group_sizes.withColumn(
            "average", group_sizes.agg(F.sum("size") / n_partitions).scalar()
        )
        .filter(col("size") > greatest("average", lit(min_rows)))
        .collect()
    )
    if not skewed:
        return no_skew
    rows_per_slice = max(skewed[0].average / _SLICES_PER_PARTITION, min_rows)
    n_slices = math.ceil(sum(row.size for row in skewed) / rows_per_slice)
    return SkewedGroups(keys, [row.group for row in skewed], n_slices)


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Run a skew-tolerant ``join_null_safe``. ``lookup`` must have one row per join key.

    Spark broadcasts ``lookup`` if it is known to be small, e.g. from its stored size. Otherwise,
    rows in skewed groups are salted by ``row_id``, and only the lookup rows for those groups are
    replicated for each salt value.
    """
    skewed = None if is_broadcastable(lookup) else find_skewed_groups(df, keys)
    if not skewed:
        return join_null_safe(df, lookup, keys, how)
    n_salts = when(skewed.is_member, skewed.n_slices).otherwise(1)
    salted = df.withColumn(_SALT, pmod(F.hash(row_id), n_salts))
    # Align the join key types: equal values hash the same only if their types match.
    aligned = lookup.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in keys}
    )
    replicated = aligned.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
    return join_null_safe(salted, replicated, [*keys, _SALT], how).drop(_SALT)
