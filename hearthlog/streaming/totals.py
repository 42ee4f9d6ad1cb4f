"""Incremental aggregations over a stream of raw visit records."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, isnotnull

from hearthlog.analytics.overtime import get_overtime_weeks
from hearthlog.functions.calendar import local_date, midnight
from hearthlog.functions.exact import HOUR
from hearthlog.functions.visits import issue_rate
from hearthlog.ingest.cleaning import get_valid_records, cast_fields
from hearthlog.ingest.feed_reports import ingest_counts
from hearthlog.operators.frames import add_up, alias_columns
from hearthlog.plans.visit_totals import VisitTotals, reliability_spec, weekly_time_spec
from hearthlog.policy import STANDARD, Policy
from hearthlog.schemas import CARELOGS, NUMBER, TEXT, TIME, schema
from hearthlog.sources.table_set import TableSet
from hearthlog.streaming.job import StreamJob

_INTAKE_TABLE = "intake_counts"
_INTAKE_KEYS = ("window_start", "agency_id")
_INTAKE_SCHEMA = schema(
    window_start=TIME,
    agency_id=TEXT,
    accepted=NUMBER,
    skipped=NUMBER,
    bad_rows=NUMBER,
    late_rows=NUMBER,
)


@dataclass(frozen=True)
class WeeklyOvertime(StreamJob):
    """Track overtime weeks across the stage table at ``start_from`` and all subsequent records.

    A correction retracts the visit from its previous caregiver and week, so a week can drop out of
    the result.
    """

    start_from: str | None = None
    policy: Policy = STANDARD

    def prepare(self, tables: TableSet) -> None:
        self._totals(tables)

    def apply(self, tables: TableSet, batch_df: DataFrame) -> None:
        self._totals(tables).apply(get_valid_records(batch_df, CARELOGS))

    def result(self, tables: TableSet) -> DataFrame:
        return get_overtime_weeks(self._totals(tables).read(), self.policy).drop(
            "local_week"
        )

    def _totals(self, tables: TableSet) -> VisitTotals:
        return VisitTotals(tables, weekly_time_spec(self.policy), self.start_from)


@dataclass(frozen=True)
class CaregiverReliability(StreamJob):
    """Maintain the reliability mart from the latest version of each streamed visit.

    A visit first received without clock times no longer counts as missed once they arrive.
    """

    policy: Policy = STANDARD

    def prepare(self, tables: TableSet) -> None:
        self._totals(tables)

    def apply(self, tables: TableSet, batch_df: DataFrame) -> None:
        self._totals(tables).apply(get_valid_records(batch_df, CARELOGS))

    def result(self, tables: TableSet) -> DataFrame:
        return (
            self._totals(tables)
            .read()
            .withColumn("reliability_issue_rate", issue_rate())
        )

    def _totals(self, tables: TableSet) -> VisitTotals:
        return VisitTotals(tables, reliability_spec(self.policy))


@dataclass(frozen=True)
class LoadMonitor(StreamJob):
    """Count accepted, skipped, invalid and late records by receipt date and agency.

    A record is late if it is received more than ``late_hours`` after its clock-out.
    """

    policy: Policy = STANDARD
    late_hours: int = 48

    def prepare(self, tables: TableSet) -> None:
        tables.declare(_INTAKE_TABLE, _INTAKE_SCHEMA)

    def apply(self, tables: TableSet, batch_df: DataFrame) -> None:
        time_zone = self.policy.time_zone
        delay_micros = expr(
            "unix_micros(received_at) - unix_micros(clock_out_actual_datetime)"
        )
        is_late = isnotnull(CARELOGS.key) & (delay_micros > self.late_hours * HOUR)
        counts_df = (
            cast_fields(batch_df, CARELOGS)
            .withColumn(
                "window_start",
                midnight(local_date("received_at", time_zone), time_zone),
            )
            .groupBy(*_INTAKE_KEYS)
            .agg(
                *alias_columns(ingest_counts(CARELOGS)),
                count_if(is_late).alias("late_rows")
            )
        )
        tables.append(_INTAKE_TABLE, counts_df, fold=partial(add_up, keys=_INTAKE_KEYS))

    def result(self, tables: TableSet) -> DataFrame:
        return add_up(tables.read(_INTAKE_TABLE), _INTAKE_KEYS)
