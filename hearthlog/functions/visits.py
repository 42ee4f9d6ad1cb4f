"""Visit metrics and predicates over the scheduled and clock times in ``model_carevisit``.

A predicate that depends on a missing timestamp is null, which filters and counts treat as false.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, expr, greatest, lit, nullifzero

from hearthlog.functions.exact import HOUR, MINUTE
from hearthlog.policy import Policy


def worked_micros() -> Column:
    """Return the microseconds from clock-in to clock-out; may be zero or negative."""
    return expr("unix_micros(out_at) - unix_micros(in_at)")


def scheduled_micros() -> Column:
    """Return the microseconds from scheduled start to scheduled end; may be zero or negative."""
    return expr("unix_micros(end_at) - unix_micros(start_at)")


def delay_micros() -> Column:
    """Return the microseconds from scheduled start to clock-in; negative for an early arrival."""
    return expr("unix_micros(in_at) - unix_micros(start_at)")


def is_clocked() -> Column:
    """Check whether both clock times are present, regardless of their order."""
    return expr("in_at IS NOT NULL AND out_at IS NOT NULL")


def is_missed() -> Column:
    """Check whether the visit was scheduled but has neither clock time."""
    return expr("start_at IS NOT NULL AND in_at IS NULL AND out_at IS NULL")


def has_invalid_clock() -> Column:
    """Check whether clock-out is at or before clock-in."""
    return expr("out_at <= in_at")


def matches_schedule_exactly() -> Column:
    """Check whether both clock times exactly match the schedule, suggesting they were copied."""
    return expr("in_at = start_at AND out_at = end_at")


def is_completed(policy: Policy) -> Column:
    """Check whether the worked duration meets the minimum for a completed visit."""
    return worked_micros() >= max(policy.completed_mins * MINUTE, 1)


def is_late(policy: Policy) -> Column:
    """Check whether clock-in is after the grace period."""
    return delay_micros() > policy.late_mins * MINUTE


def is_short(policy: Policy) -> Column:
    """Check whether the worked duration is below the required share of the scheduled duration.

    A visit with a scheduled duration of zero is never short.
    """
    return worked_micros() < nullifzero(scheduled_micros()) * policy.short_share


def has_plausible_duration(policy: Policy) -> Column:
    """Check whether the worked duration is within the policy's plausible range.

    The range excludes accidental entries and forgotten clock-outs.
    """
    min_micros = policy.min_plausible_mins * MINUTE
    max_micros = policy.max_plausible_mins * MINUTE
    return worked_micros().between(min_micros, max_micros)


def is_forgotten_clock_out(worked: Column, scheduled: Column, policy: Policy) -> Column:
    """Check whether the visit is implausibly long and over an hour longer than scheduled."""
    return worked > greatest(scheduled + HOUR, lit(policy.max_plausible_mins * MINUTE))


def reliability_counts(policy: Policy) -> dict[str, Column]:
    """Return the named aggregate expressions used to compute the issue rate.

    The counts are not mutually exclusive: a visit can be completed, late and short.
    """
    return {
        "total_visits": count("*"),
        "completed": count_if(is_completed(policy)),
        "missed": count_if(is_missed()),
        "late_arrivals": count_if(is_late(policy)),
        "short_worked": count_if(is_short(policy)),
    }


def issue_points() -> Column:
    """Return the weighted sum of issues in ``reliability_counts``. Missed visits count double."""
    return expr("2 * missed + late_arrivals + short_worked")


def issue_rate() -> Column:
    """Return the issue points per visit, from 0 to 2."""
    return issue_points() / col("total_visits")
