"""Persisted visit aggregates, updated incrementally as loads and corrections arrive."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, lit, max_by, struct, when

from hearthlog.analytics.marts import is_overtime
from hearthlog.functions import visits as V
from hearthlog.functions.calendar import week_number, week_start
from hearthlog.functions.exact import sum_micros, to_minutes
from hearthlog.ingest.stage_table import StageTable
from hearthlog.model.entities import with_model_names
from hearthlog.operators.frames import add_up, alias_columns
from hearthlog.operators.keyed import sort_by_key, filter_by_batch_keys
from hearthlog.operators.upsert import BY_ARRIVAL, LAST_POSITION
from hearthlog.policy import STANDARD, Policy
from hearthlog.schemas import CARELOGS
from hearthlog.sources.table_set import TableSet

# The columns needed to retract a care log's contribution from the totals.
_TIMED_LOGS = CARELOGS.narrowed(
    "caregiver_id",
    "start_datetime",
    "end_datetime",
    "clock_in_actual_datetime",
    "clock_out_actual_datetime",
)


@dataclass(frozen=True)
class AggregationSpec:
    """Counts and sums per grouping key over the visits that match a filter condition.

    The aggregates include ``total_visits``, which identifies keys with no remaining visits.
    """

    table: str
    condition: Column
    keys: Mapping[str, Column]
    aggregates: Mapping[str, Column]


def weekly_time_spec(policy: Policy = STANDARD) -> AggregationSpec:
    """Return the aggregation spec corresponding to ``marts.aggregate_caregiver_weeks``."""
    return AggregationSpec(
        "weekly_totals",
        V.is_clocked(),
        {
            "caregiver_id": col("caregiver_id"),
            "week_no": week_number("in_at", policy.time_zone),
        },
        {"total_visits": count("*"), "week_micros": sum_micros(V.worked_micros())},
    )


def reliability_spec(policy: Policy = STANDARD) -> AggregationSpec:
    """Return the aggregation spec corresponding to ``marts.reliability_by_caregiver``."""
    keys = {"caregiver_id": col("caregiver_id")}
    return AggregationSpec(
        "reliability_totals", lit(True), keys, V.reliability_counts(policy)
    )


class VisitTotals:
    """An incremental aggregate, stored as deltas that sum to the result of a full rebuild.

    New totals start empty, or from the Parquet stage table at ``start_from``. Changes become
    visible when the table set is committed. Logs and totals are sorted by key, so a batch reads
    only the ranges that contain its keys.
    """

    def __init__(
        self, tables: TableSet, spec: AggregationSpec, start_from: str | None = None
    ):
        self.tables = tables
        self._tally = spec
        self._logs = StageTable(tables, _TIMED_LOGS, start_from)
        if spec.table not in tables:
            self._logs.sort()
            self._add(self._logs.read().withColumn("sign", lit(1)))

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return totals for keys with visits, optionally filtered to the caregivers in ``only``."""
        deltas = self.tables.read(self._tally.table)
        if only is not None:
            deltas = filter_by_batch_keys(deltas, only, "caregiver_id")
        return self._net(deltas)

    def apply(self, records: DataFrame) -> DataFrame:
        """Apply typed visit records to the totals and return the resulting deltas.

        The latest version of each incoming log replaces the previously aggregated version, so
        duplicate and stale records have no effect. Only the deltas are written.
        """
        stored = self._logs.stored_versions()
        incoming = self._logs.merge(records, BY_ARRIVAL)
        existing = filter_by_batch_keys(stored, incoming, "carelog_id").withColumn(
            "counted", lit(True)
        )
        log_struct = struct(*_TIMED_LOGS.attributes)
        changes = (
            existing.unionByName(incoming.withColumn("counted", lit(False)))
            .groupBy("carelog_id")
            .agg(
                max_by(log_struct, when(col("counted"), col(LAST_POSITION))).alias(
                    "before"
                ),
                max_by(log_struct, LAST_POSITION).alias("after"),
            )
        )
        signed_logs = changes.selectExpr(
            "stack(2, -1, before, 1, after) AS (sign, log)"
        )
        return self._add(signed_logs.select("sign", "log.*"))

    def _add(self, signed_logs: DataFrame) -> DataFrame:
        spec = self._tally
        subtotals = (
            with_model_names(signed_logs)
            .filter(isnotnull("caregiver_id") & spec.condition)
            .groupBy(*alias_columns(spec.keys), "sign")
            .agg(
                *alias_columns(
                    {
                        name: total * col("sign")
                        for name, total in spec.aggregates.items()
                    }
                )
            )
        )
        deltas = self._net(subtotals.drop("sign")).sortWithinPartitions("caregiver_id")
        return self.tables.append(
            spec.table, deltas, lambda df: sort_by_key(self._net(df), "caregiver_id")
        )

    def _net(self, deltas: DataFrame) -> DataFrame:
        any_nonzero = " OR ".join(f"{name} != 0" for name in self._tally.aggregates)
        return add_up(deltas, list(self._tally.keys)).filter(any_nonzero)


def refresh_overtime(
    records: DataFrame,
    root: str,
    start_from: str | None = None,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Apply typed visit records to the weekly totals under ``root``, and commit them.

    Returns the overtime weeks that ``entered`` the list, ``left`` it or ``changed`` their minutes.
    """
    totals = VisitTotals(
        TableSet(records.sparkSession, root), weekly_time_spec(policy), start_from
    )
    deltas = totals.apply(records)
    totals.tables.commit()

    join_keys = ["caregiver_id", "week_no"]
    week_deltas = deltas.selectExpr(
        *join_keys, "total_visits AS more_visits", "week_micros AS more"
    )
    weeks = week_deltas.join(totals.read(only=deltas), join_keys, "left").selectExpr(
        *join_keys,
        "if(zeroifnull(total_visits) > more_visits, zeroifnull(week_micros) - more, NULL) AS old",
        "week_micros AS new",
    )
    was_overtime = is_overtime("old", policy)
    now_overtime = is_overtime("new", policy)
    change_kind = (
        when(was_overtime & now_overtime, "changed")
        .when(now_overtime, "entered")
        .otherwise("left")
    )
    return weeks.filter(expr("NOT old <=> new") & (was_overtime | now_overtime)).select(
        "caregiver_id",
        week_start("week_no", policy.time_zone).alias("week_start"),
        to_minutes("old").alias("old_mins"),
        to_minutes("new").alias("new_mins"),
        change_kind.alias("change_kind"),
    )
