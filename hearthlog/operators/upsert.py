"""Last-write-wins deduplication and upserts by key.

A *version* is the state of one key: the fields of its latest record, the time its first record was
received, and the positions of both records in delivery order. Merging versions is order-independent
and idempotent, so loads are safe to retry and streams tolerate late-arriving data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    lit,
    max_by,
    min_by,
    struct,
)

from hearthlog.operators.skew import is_broadcastable
from hearthlog.schemas import INGESTED_AT, Feed

FIRST_POSITION = "_first_place"
LAST_POSITION = "_last_place"

BY_ARRIVAL = ("arrival_no",)
BY_EXPORT = ("export_id", "arrival_no")
BY_FILE = ("export_id", "record_no")
BY_FILE_NAME = ("name_place", "record_no")


def get_latest_versions(
    records: DataFrame, feed: Feed, order_by: Sequence[str]
) -> DataFrame:
    """Reduce typed records to one version per key, ordered by integer or integer array columns."""
    is_array = {name: dtype.startswith("array") for name, dtype in records.dtypes}
    position = concat(*[name if is_array[name] else array(name) for name in order_by])
    versions = records.select(
        *feed.fields,
        col("received_at").alias(INGESTED_AT),
        position.alias(FIRST_POSITION),
        position.alias(LAST_POSITION),
    )
    return deduplicate_versions(versions, feed)


def stage_to_versions(stage: DataFrame) -> DataFrame:
    """Convert staged rows to versions that sort before every incoming record."""
    min_position = array().cast("array<bigint>")
    return stage.withColumns(
        {FIRST_POSITION: min_position, LAST_POSITION: min_position}
    )


def deduplicate_versions(versions: DataFrame, feed: Feed) -> DataFrame:
    """Reduce versions to one per key. Duplicates are combined map-side, before the shuffle."""
    return (
        versions.groupBy(feed.key)
        .agg(
            max_by(struct(*feed.attributes, LAST_POSITION), LAST_POSITION).alias(
                "last"
            ),
            min_by(struct(INGESTED_AT, FIRST_POSITION), FIRST_POSITION).alias("first"),
        )
        .select(feed.key, "last.*", "first.*")
    )


def requires_large_shuffle(stage: DataFrame, is_bucketed: bool) -> bool:
    """Return whether joining on the key would shuffle a large stage table."""
    return not is_bucketed and not is_broadcastable(stage)


def upsert_versions(
    stage: DataFrame, versions: DataFrame, feed: Feed, is_bucketed: bool = False
) -> DataFrame:
    """Return the stage table with ``versions`` upserted, preserving existing ingestion times.

    A large stage table is not shuffled if it is bucketed by key (in which case the result is too),
    or if the incoming keys are small enough to broadcast.
    """
    if requires_large_shuffle(stage, is_bucketed) and is_broadcastable(
        versions.select(feed.key)
    ):
        return _upsert_small_batch(stage, versions, feed)
    incoming = versions.select(
        feed.key, struct(*feed.attributes, INGESTED_AT).alias("sent")
    )
    merged_fields = {n: expr(f"if(is_sent, sent.{n}, {n})") for n in feed.attributes}
    return (
        stage.join(incoming.withColumn("is_sent", lit(True)), feed.key, "full")
        .withColumns(
            merged_fields | {INGESTED_AT: coalesce(INGESTED_AT, f"sent.{INGESTED_AT}")}
        )
        .select(*feed.fields, INGESTED_AT)
    )


def _upsert_small_batch(stage: DataFrame, versions: DataFrame, feed: Feed) -> DataFrame:
    incoming_keys = versions.select(feed.key)
    unchanged = stage.join(incoming_keys, feed.key, "left_anti")
    # Grouping proves the keys are unique, so Spark drops the next join if ingestion time is unused.
    ingestion_times = (
        stage.join(incoming_keys, feed.key, "left_semi")
        .groupBy(feed.key)
        .agg(F.min(INGESTED_AT).alias("staged_at"))
    )
    upserted = versions.join(ingestion_times, feed.key, "left").select(
        *feed.fields, coalesce("staged_at", INGESTED_AT).alias(INGESTED_AT)
    )
    return upserted.unionByName(unchanged)
