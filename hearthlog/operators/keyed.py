"""Look up stored rows by a batch's keys without scanning or shuffling the whole table.

Rows are stored in key order, so each Parquet file, row group and page covers a narrow key range.
The batch's keys are summarised as a bounded number of range predicates, which Spark pushes down
to the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, left, lit

from hearthlog.operators.skew import broadcast_if_small, is_broadcastable

_PUSHED_RANGES = 200
_PREFIX_LENGTHS = (0, *range(1, 17), 20, 24, 32, 1024)


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort rows before writing, so ``filter_by_batch_keys`` can skip data."""
    return df.repartitionByRange(key).sortWithinPartitions(key)


def filter_by_batch_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose string ``key`` appears in ``batch``, which is read several times.

    Data skipping depends on the key distribution. A few keys, or recent keys with some outliers,
    skip nearly everything. A large batch with keys spread across the table requires a full scan.
    """
    keys = batch.select(key).dropna()
    if is_broadcastable(stored):
        return stored.join(keys, key, "left_semi")
    ranges = _key_ranges(keys, key)
    candidates = stored.filter(
        _any_of([col(key).between(low, high) for low, high, _ in ranges])
    )
    return candidates.join(
        broadcast_if_small(keys, sum(n for *_, n in ranges)), key, "left_semi"
    )


def _key_ranges(keys: DataFrame, key: str) -> list[tuple[str, str, int]]:
    """Return (min key, max key, row count) per prefix, using the longest prefix that gives few ranges."""
    prefixes = [left(key, lit(length)) for length in _PREFIX_LENGTHS]
    counts = keys.select(
        [approx_count_distinct(prefix, 0.1) for prefix in prefixes]
    ).first()
    eligible_prefixes = [
        prefix for prefix, count in zip(prefixes, counts) if count <= _PUSHED_RANGES
    ]
    by_prefix = keys.groupBy(eligible_prefixes[-1])
    return [
        row[1:] for row in by_prefix.agg(F.min(key), F.max(key), F.count("*")).collect()
    ]


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced tree, since Spark traverses expressions recursively."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
