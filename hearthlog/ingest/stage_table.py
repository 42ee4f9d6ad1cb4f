"""A feed's persisted stage table, with copy-on-write and merge-on-read upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearthlog.operators.keyed import sort_by_key
from hearthlog.operators.skew import is_broadcastable, max_source_bytes
from hearthlog.operators.upsert import (
    upsert_versions,
    deduplicate_versions,
    requires_large_shuffle,
    get_latest_versions,
    stage_to_versions,
)
from hearthlog.schemas import Feed
from hearthlog.sources.buckets import MAX_BUCKETS, BucketSpec
from hearthlog.sources.scratch import materialize
from hearthlog.sources.table_set import TableSet

# Session config for the number of key buckets in a stage table. Applies from the next rewrite.
BUCKETS_SETTING = "spark.hearthlog.{table}.buckets"
# Target on-disk bucket size when that config is unset. One task reads and writes a whole bucket.
# A table is bucketed once it would fill a few buckets, and rebucketed whenever they are full.
BUCKET_BYTES = 128 << 20
_MIN_FULL_BUCKETS = 4
# Growth factor to allow for when rebucketing. During the shuffle into the new buckets, rows take
# several times their on-disk size.
_GROWTH_PER_REBUCKETING = 8


class StageTable:
    """The stage table of ``feed`` in a table set. Changes are visible once the set is committed.

    ``upsert`` rewrites the table, which suits occasional large loads. ``merge`` appends only the
    changed keys to a change table, which suits frequent small batches; ``read`` applies those
    changes to the base rows.

    A new table starts empty, or is initialized from the Parquet files at ``start_from``.
    Large tables are bucketed so that later loads and reads do not shuffle them.
    """

    def __init__(self, tables: TableSet, feed: Feed, start_from: str | None = None):
        self.tables = tables
        self.feed = feed
        self._rows = feed.stage_name
        self._changes = f"{feed.stage_name}_changes"
        tables.declare(self._rows, feed.stage_schema, start_from)

    def read(self) -> DataFrame:
        """Return one row per key, with pending changes applied."""
        if self._changes not in self.tables:
            return self.tables.read(self._rows)
        return self._rows_with(self._merged_versions(), self.tables.buckets(self._rows))

    def stored_versions(self) -> DataFrame:
        """Return the base rows and pending changes as versions, without deduplicating by key."""
        versions = stage_to_versions(self.tables.read(self._rows))
        if self._changes not in self.tables:
            return versions
        return versions.unionByName(self.tables.read(self._changes))

    def upsert(self, records: DataFrame, order_by: Sequence[str]) -> None:
        """Rewrite the table, upserting the latest incoming record per key over any existing row."""
        versions = get_latest_versions(records, self.feed, order_by)
        added_bytes = max_source_bytes(records)
        if self._changes in self.tables:
            added_bytes += max_source_bytes(self.tables.read(self._changes))
            pending = stage_to_versions(self._merged_versions())
            versions = deduplicate_versions(pending.unionByName(versions), self.feed)
        if requires_large_shuffle(self.tables.read(self._rows), self._is_bucketed):
            versions = materialize(versions)
        self._rewrite(versions, added_bytes)

    def merge(self, records: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Append the latest record per key to the change table. Cost depends only on ``records``.

        ``order_by`` applies across calls: a late-arriving record does not overwrite a newer one.
        Pending changes with a different ordering are not comparable, so they are compacted first.
        Returns the versions that were written.
        """
        order_property = f"{self._changes}.order"
        if self.tables.properties.get(order_property) != list(order_by):
            self.settle()
            self.tables.properties[order_property] = list(order_by)
        feed, key = self.feed, self.feed.key
        versions = get_latest_versions(records, feed, order_by).sortWithinPartitions(
            key
        )
        return self.tables.append(
            self._changes,
            versions,
            lambda df: sort_by_key(deduplicate_versions(df, feed), key),
        )

    def sort(self) -> None:
        """Rewrite a large table in key order, for jobs that make frequent point lookups."""
        if not is_broadcastable(rows := self.tables.read(self._rows)):
            self.tables.replace(self._rows, sort_by_key(rows, self.feed.key))

    def settle(self) -> None:
        """Compact pending changes into the base table. Call once no older records are expected."""
        if self._changes in self.tables:
            self._rewrite(
                self._merged_versions(),
                max_source_bytes(self.tables.read(self._changes)),
            )

    @property
    def _is_bucketed(self) -> bool:
        return self.tables.buckets(self._rows) is not None

    def _merged_versions(self) -> DataFrame:
        changes = self.tables.read(self._changes)
        is_deduplicated = len(self.tables.paths(self._changes)) == 1
        return changes if is_deduplicated else deduplicate_versions(changes, self.feed)

    def _rows_with(self, versions: DataFrame, buckets: BucketSpec | None) -> DataFrame:
        """Apply ``versions`` to the base rows, with one partition per bucket if bucketed."""
        rows = self.tables.read(self._rows)
        if not buckets:
            return upsert_versions(rows, versions, self.feed)
        if buckets != self.tables.buckets(self._rows):
            # This one shuffle serves both the join and the write.
            rows = buckets.gather(rows)
        # Repartition the versions too, or Spark might shuffle the base rows to match them.
        return upsert_versions(
            rows, buckets.gather(versions), self.feed, is_bucketed=True
        )

    def _rewrite(self, versions: DataFrame, added_bytes: int) -> None:
        buckets = self._wanted_buckets(self.tables.buckets(self._rows), added_bytes)
        self.tables.replace(self._rows, self._rows_with(versions, buckets), buckets)
        self.tables.forget(self._changes)

    def _wanted_buckets(
        self, current: BucketSpec | None, added_bytes: int
    ) -> BucketSpec | None:
        if setting := self.tables.spark.conf.get(
            BUCKETS_SETTING.format(table=self._rows), None
        ):
            return BucketSpec(self.feed.key, int(setting))
        total_bytes = max_source_bytes(self.tables.read(self._rows)) + added_bytes
        if total_bytes < BUCKET_BYTES * (
            current.n_buckets if current else _MIN_FULL_BUCKETS
        ):
            return current
        n_buckets = total_bytes * _GROWTH_PER_REBUCKETING // BUCKET_BYTES
        return BucketSpec(self.feed.key, min(n_buckets, MAX_BUCKETS))
