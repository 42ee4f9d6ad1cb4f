"""Interval analysis of visits: overlaps, net worked time, rest periods and peak concurrency.

Each job uses a sweep line instead of a self-join, so a shared login whose visits all overlap costs
no more than the same number of ordinary visits. A visit is the half-open interval
``[in_at, out_at)``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lead,
    least,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from hearthlog.analytics.marts import is_overtime
from hearthlog.functions import visits as V
from hearthlog.functions.calendar import local_date, week_number, week_start
from hearthlog.functions.exact import HOUR, sum_micros, to_minutes
from hearthlog.operators.running import preceding_rows_window, max_before, sum_before
from hearthlog.operators.skew import find_skewed_groups
from hearthlog.policy import STANDARD, Policy
from hearthlog.sources.scratch import materialize

# On equal timestamps, end events sort before start events so back-to-back visits do not overlap.
_EVENT_ORDER = ("instant", "is_start", "carelog_id")


def overlapping_visits(visits: DataFrame) -> DataFrame:
    """Return the visits that overlap another visit by the same caregiver.

    ``n_overlaps`` counts the other visits, and ``n_other_agency`` those known to be for a different
    agency. A visit overlaps those that start before it ends, minus those that end by its start.
    """
    # Put each visit on two timelines: one per caregiver and one per (caregiver, agency).
    timelines = _find_overlap_candidates(visits).selectExpr(
        "* EXCEPT (agency_id)",
        "int(agency_id IS NOT NULL) AS has_agency",
        "stack(2, true, NULL, false, agency_id) AS (is_whole_line, agency_id)",
    )
    timelines = timelines.filter("is_whole_line OR has_agency = 1")
    start = expr("int(is_start)")
    end = expr("int(!is_start)")
    has_agency = col("has_agency")
    running_counts = sum_before(
        _explode_clock_events(timelines, "caregiver_id", "agency_id", "has_agency"),
        ["caregiver_id", "agency_id"],
        _EVENT_ORDER,
        begun=start,
        ended=end,
        begun_for_agency=start * has_agency,
        ended_for_agency=end * has_agency,
    )
    is_caregiver_level = isnull("agency_id")
    overlaps = expr("if(is_start, -ended, begun - 1)")
    agency_overlaps = (
        expr("if(is_start, -ended_for_agency, begun_for_agency)") * has_agency
    )
    cross_agency_overlaps = when(is_caregiver_level, agency_overlaps).otherwise(
        -agency_overlaps
    )
    return (
        running_counts.groupBy("carelog_id", "caregiver_id")
        .agg(
            F.min("instant").alias("in_at"),
            F.max("instant").alias("out_at"),
            F.sum(when(is_caregiver_level, overlaps)).alias("n_overlaps"),
            F.sum(cross_agency_overlaps).alias("n_other_agency"),
        )
        .filter("n_overlaps > 0")
    )


def find_schedule_conflicts(visits: DataFrame) -> DataFrame:
    """Find double bookings, worked or not, using ``overlapping_visits`` on scheduled times."""
    scheduled = visits.withColumns({"in_at": col("start_at"), "out_at": col("end_at")})
    conflicts = overlapping_visits(scheduled)
    return conflicts.withColumnsRenamed({"in_at": "start_at", "out_at": "end_at"})


def _find_overlap_candidates(visits: DataFrame) -> DataFrame:
    """Prefilter to visits of positive duration that may overlap another, which drops most rows."""
    intervals = visits.filter("out_at > in_at").select(
        "carelog_id", "caregiver_id", "agency_id", "in_at", "out_at"
    )
    is_skewed = find_skewed_groups(intervals, ["caregiver_id"]).is_member
    caregiver_window = Window.partitionBy("caregiver_id").orderBy("in_at")
    max_prior_end = F.max("out_at").over(
        preceding_rows_window(["caregiver_id"], ["in_at"])
    )
    overlaps = (max_prior_end > col("in_at")) | (
        lead("in_at").over(caregiver_window) < col("out_at")
    )
    non_skewed = (
        intervals.filter(~is_skewed).withColumn("overlaps", overlaps).filter("overlaps")
    )
    return materialize(
        non_skewed.drop("overlaps").unionByName(intervals.filter(is_skewed))
    )


def net_worked_by_week(visits: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Compute gross and net worked time per caregiver and week. Net time counts overlaps once.

    Unlike in the overtime mart, visits are split at week boundaries.
    """
    zone = policy.time_zone
    last_instant = timestamp_micros(unix_micros("out_at") - 1)
    weeks = sequence(week_number("in_at", zone), week_number(last_instant, zone))
    segments = (
        visits.filter("out_at > in_at")
        .withColumn("week_no", explode(weeks))
        .select(
            "caregiver_id",
            "week_no",
            "carelog_id",
            unix_micros(greatest("in_at", week_start("week_no", zone))).alias("begins"),
            unix_micros(least("out_at", week_start(col("week_no") + 1, zone))).alias(
                "ends"
            ),
        )
    )
    keys = ["caregiver_id", "week_no"]
    coverage = max_before(
        segments, keys, ["begins", "carelog_id"], covered_until=col("ends")
    )
    net_micros = expr("greatest(ends - greatest(begins, covered_until), 0)")
    return (
        coverage.groupBy(*keys)
        .agg(
            sum_micros(expr("ends - begins")).alias("gross"),
            F.sum(net_micros).alias("net"),
        )
        .select(
            "caregiver_id",
            week_start("week_no", zone).alias("week_start"),
            to_minutes("gross").alias("gross_mins"),
            to_minutes("net").alias("net_mins"),
            is_overtime("net", policy).alias("is_overtime"),
        )
    )


def compute_peak_concurrency(visits: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Compute peak concurrent completed visits per agency and day, and when the peak first occurs.

    Concurrency is measured at each clock-in and includes ongoing visits from earlier days.
    """
    events = _explode_clock_events(visits.filter(V.is_completed(policy)), "agency_id")
    running_counts = sum_before(
        events, ["agency_id"], _EVENT_ORDER, under_way=expr("if(is_start, 1, -1)")
    )
    peak = F.min(struct((-1 - col("under_way")).alias("minus_visits"), "instant"))
    return (
        running_counts.filter("is_start")
        .groupBy(
            "agency_id", local_date("instant", policy.time_zone).alias("visit_date")
        )
        .agg(
            count("*").alias("visits_started"),
            (-peak["minus_visits"]).alias("peak_visits"),
            peak["instant"].alias("peak_at"),
        )
    )


def find_short_rests(
    visits: DataFrame,
    policy: Policy = STANDARD,
    min_hours: int = 8,
    break_hours: int = 4,
) -> DataFrame:
    """Find duty periods that start less than ``min_hours`` after the caregiver's previous one ends.

    Visits separated by gaps of at most ``break_hours`` form one duty period, even across days.
    ``carelog_id`` is the period's first visit. Only completed visits count, and visits with a
    forgotten clock-out are excluded.
    """
    is_forgotten = V.is_forgotten_clock_out(
        V.worked_micros(), V.scheduled_micros(), policy
    )
    worked_visits = visits.filter(V.is_completed(policy) & ~is_forgotten)
    intervals = worked_visits.select("caregiver_id", "carelog_id", "in_at", "out_at")
    order_by = ["in_at", "carelog_id"]
    with_prior_end = max_before(
        intervals, ["caregiver_id"], order_by, rested_since=col("out_at")
    )
    gap = expr("unix_micros(in_at) - unix_micros(rested_since)")
    return with_prior_end.filter(
        (gap > break_hours * HOUR) & (gap < min_hours * HOUR)
    ).select(
        "caregiver_id",
        "carelog_id",
        local_date("in_at", policy.time_zone).alias("work_date"),
        "rested_since",
        col("in_at").alias("began_at"),
        to_minutes(gap).alias("rest_mins"),
    )


def _explode_clock_events(visits: DataFrame, *columns: str) -> DataFrame:
    stack_expr = "stack(2, in_at, true, out_at, false) AS (instant, is_start)"
    return visits.selectExpr("carelog_id", *columns, stack_expr)
