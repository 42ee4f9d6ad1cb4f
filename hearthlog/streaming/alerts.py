"""Streaming alerts for records whose expected follow-up record has not arrived.

Alerts can be retracted: if the expected record was only delivered late, the alert is removed. Each
micro-batch writes only a changelog, with a ``sign`` of 1 for raised alerts and -1 for retracted
ones, and reads stored state only for the keys in that batch.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, isnotnull, lit, unix_micros

from hearthlog.functions.exact import HOUR
from hearthlog.ingest.cleaning import get_valid_records
from hearthlog.model.entities import with_model_names
from hearthlog.operators.frames import add_up
from hearthlog.operators.keyed import sort_by_key, filter_by_batch_keys
from hearthlog.operators.skew import skew_join
from hearthlog.schemas import CAREGIVERS, CARELOGS, NUMBER, TEXT, TIME, schema
from hearthlog.sources.scratch import materialize
from hearthlog.sources.table_set import TableSet
from hearthlog.streaming.job import StreamJob

_PROGRESS_TABLE = "visit_progress"
_WATCHED_TABLE = "watched_visit_changes"
_WATCHED_SCHEMA = schema(
    carelog_id=TEXT,
    caregiver_id=TEXT,
    in_at=TIME,
    opened_at=TIME,
    closed_at=TIME,
    sign=NUMBER,
)
_LATEST_RECEIPT_PROPERTY = "latest_receipt_micros"

_ANNOUNCED_TABLE = "announced_caregivers"
_UNMATCHED_TABLE = "unmatched_visit_changes"
_UNMATCHED_SCHEMA = schema(
    arrival_no=NUMBER, carelog_id=TEXT, caregiver_id=TEXT, received_at=TIME, sign=NUMBER
)


@dataclass(frozen=True)
class UnclosedVisits(StreamJob):
    """Alert on visits whose raw records have a clock-in but no clock-out within ``grace_hours``.

    Elapsed time is measured between receipt timestamps. The latest receipt time is used instead of
    the wall clock, so a paused feed raises no alerts and replays are deterministic. That time is
    committed with each batch, so a watched visit becomes an alert without being rewritten.
    """

    grace_hours: int = 48

    def prepare(self, tables: TableSet) -> None:
        tables.declare(_WATCHED_TABLE, _WATCHED_SCHEMA)

    def apply(self, tables: TableSet, batch_df: DataFrame) -> None:
        opening_expr = (
            "struct(arrival_no, caregiver_id, in_at, received_at AS opened_at)"
        )
        events_df = with_model_names(get_valid_records(batch_df, CARELOGS)).selectExpr(
            "carelog_id",
            f"if(in_at IS NOT NULL AND out_at IS NULL, {opening_expr}, NULL) AS opening",
            "if(out_at IS NOT NULL, received_at, NULL) AS closed_at",
            "received_at",
        )
        tables.declare(_PROGRESS_TABLE, events_df.schema)
        stored_df = tables.read(_PROGRESS_TABLE)
        updates_df = _append_aggregated(
            tables, _PROGRESS_TABLE, events_df, _aggregate_visit_progress, "carelog_id"
        )
        latest_micros = updates_df.agg(F.max(unix_micros("received_at"))).first()[0]
        if latest_micros is None:
            return
        tables.properties[_LATEST_RECEIPT_PROPERTY] = max(
            latest_micros,
            tables.properties.get(_LATEST_RECEIPT_PROPERTY, latest_micros),
        )

        # Stored rows count toward both the old (-1) and new (1) state; updates only toward the new.
        previous_df = filter_by_batch_keys(stored_df, updates_df, "carelog_id")
        states_df = _with_change_signs(previous_df, -1, 1).unionByName(
            _with_change_signs(updates_df, 1)
        )
        is_closed_on_time = (unix_micros("closed_at") <= self._deadline()).eqNullSafe(
            True
        )
        watched_df = (
            _aggregate_visit_progress(states_df, "sign")
            .select("*", "opening.*")
            .filter(isnotnull("opened_at") & ~is_closed_on_time)
        )
        _append_aggregated(
            tables,
            _WATCHED_TABLE,
            watched_df.select(_WATCHED_SCHEMA.fieldNames()),
            _net,
            "carelog_id",
        )

    def result(self, tables: TableSet) -> DataFrame:
        is_overdue = self._deadline() < lit(
            tables.properties.get(_LATEST_RECEIPT_PROPERTY)
        )
        return _net(tables.read(_WATCHED_TABLE).filter(is_overdue)).drop("sign")

    def _deadline(self) -> Column:
        return unix_micros("opened_at") + self.grace_hours * HOUR


def _aggregate_visit_progress(events: DataFrame, *further_keys: str) -> DataFrame:
    """Return each visit's first opening record, earliest close time and latest receipt time."""
    return events.groupBy("carelog_id", *further_keys).agg(
        F.min("opening").alias("opening"),
        F.min("closed_at").alias("closed_at"),
        F.max("received_at").alias("received_at"),
    )


def union_caregiver_events(
    raw_carelogs_df: DataFrame, raw_caregivers_df: DataFrame
) -> DataFrame:
    """Union both raw streams for ``UnknownCaregivers``. Only visit rows have a ``carelog_id``."""
    common_columns = ("caregiver_id", "received_at")
    visits_df = get_valid_records(raw_carelogs_df, CARELOGS).select(
        "arrival_no", "carelog_id", *common_columns
    )
    caregivers_df = get_valid_records(raw_caregivers_df, CAREGIVERS).select(
        *common_columns
    )
    return visits_df.unionByName(caregivers_df, allowMissingColumns=True).dropna(
        subset="caregiver_id"
    )


@dataclass(frozen=True)
class UnknownCaregivers(StreamJob):
    """Alert on visits whose caregiver is neither in ``roster`` nor received within ``grace_hours``.

    These visits would block the next model from being published. A visit record is reported from
    its arrival until the job processes a caregiver record received within the grace period.
    """

    roster: DataFrame
    grace_hours: int = 48

    def prepare(self, tables: TableSet) -> None:
        tables.declare(_UNMATCHED_TABLE, _UNMATCHED_SCHEMA)

    def apply(self, tables: TableSet, batch_df: DataFrame) -> None:
        join_key = "caregiver_id"
        events_df = materialize(batch_df)
        visits_df = events_df.filter("carelog_id IS NOT NULL")
        caregivers_df = events_df.filter("carelog_id IS NULL").withColumnRenamed(
            "received_at", "known_since"
        )
        announced_df = _append_aggregated(
            tables,
            _ANNOUNCED_TABLE,
            caregivers_df,
            _get_earliest_announcements,
            join_key,
        )
        delay_micros = expr("unix_micros(known_since) - unix_micros(received_at)")
        is_on_time = (delay_micros <= self.grace_hours * HOUR).eqNullSafe(True)

        batch_keys_df = materialize(visits_df.select(join_key).distinct())
        first_seen_df = _get_earliest_announcements(
            filter_by_batch_keys(tables.read(_ANNOUNCED_TABLE), batch_keys_df, join_key)
        )
        unmatched_df = batch_keys_df.join(
            filter_by_batch_keys(self.roster.select(join_key), batch_keys_df, join_key),
            join_key,
            "left_anti",
        )
        unmatched_df = materialize(unmatched_df.join(first_seen_df, join_key, "left"))
        raised_df = skew_join(visits_df, unmatched_df, [join_key], "arrival_no").filter(
            ~is_on_time
        )

        open_alerts_df = _net(
            filter_by_batch_keys(tables.read(_UNMATCHED_TABLE), announced_df, join_key)
        )
        retracted_df = skew_join(
            open_alerts_df, announced_df, [join_key], "arrival_no"
        ).filter(is_on_time)
        changes_df = _with_change_signs(raised_df, 1).unionByName(
            _with_change_signs(retracted_df, -1)
        )
        _append_aggregated(
            tables,
            _UNMATCHED_TABLE,
            changes_df.select(_UNMATCHED_SCHEMA.fieldNames()),
            _net,
            join_key,
        )

    def result(self, tables: TableSet) -> DataFrame:
        return _net(tables.read(_UNMATCHED_TABLE)).drop("sign")


def _get_earliest_announcements(announcements: DataFrame) -> DataFrame:
    return announcements.groupBy("caregiver_id").agg(
        F.min("known_since").alias("known_since")
    )


def _with_change_signs(df: DataFrame, *signs: int) -> DataFrame:
    return df.withColumn("sign", explode(lit(list(signs))))


def _net(changes: DataFrame) -> DataFrame:
    return add_up(changes, changes.drop("sign").columns).filter("sign != 0")


def _append_aggregated(
    tables: TableSet,
    table_name: str,
    df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    key: str,
) -> DataFrame:
    """Aggregate, sort by ``key`` and append. Compaction applies the same aggregation and order."""
    aggregated_df = aggregate(df).sortWithinPartitions(key)
    return tables.append(
        table_name,
        aggregated_df,
        lambda parts_df: sort_by_key(aggregate(parts_df), key),
    )
