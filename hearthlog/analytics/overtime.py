"""Overtime analysis: frequency, causes, and hours split across accounts or agencies.

``weeks`` is the output of ``marts.aggregate_caregiver_weeks``. It contains all weeks worked, not
only overtime weeks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, struct, when

from hearthlog.analytics.marts import filter_clocked_visits, is_overtime
from hearthlog.functions import visits as V
from hearthlog.functions.calendar import monday_of, shift_bucket, week_start
from hearthlog.functions.exact import (
    MINUTE,
    as_column,
    safe_divide,
    sum_micros,
    to_hours,
    to_minutes,
)
from hearthlog.model.identity import with_person_id
from hearthlog.operators.frames import sum_columns
from hearthlog.operators.running import sum_before
from hearthlog.operators.skew import skew_join
from hearthlog.policy import STANDARD, Policy
from hearthlog.sources.scratch import materialize


def get_overtime_weeks(weeks: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return overtime weeks, with the week start as both a local date and a timestamp.

    Weeks start on Monday in the policy's time zone.
    """
    return weeks.filter(is_overtime("week_micros", policy)).select(
        "caregiver_id",
        monday_of("week_no").alias("local_week"),
        week_start("week_no", policy.time_zone).alias("week_start"),
        to_minutes("week_micros").alias("mins"),
    )


def compute_rate_by_caregiver(weeks: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Compute each caregiver's share of worked weeks with overtime and hours above the threshold."""
    return _aggregate_by_caregiver(weeks, policy).select(
        "caregiver_id",
        "weeks_observed",
        "weeks_overtime",
        safe_divide("weeks_overtime", "weeks_observed").alias("ot_rate"),
        to_hours("excess_micros").alias("excess_hours"),
    )


def compute_share_by_agency(
    weeks: DataFrame, caregivers: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Compare each home agency's overtime rate and excess hours with the network-wide figures."""
    metric_columns = ["weeks_observed", "weeks_overtime", "excess_micros"]
    agency_totals = materialize(
        _aggregate_by_caregiver(weeks, policy)
        .join(caregivers.select("caregiver_id", "agency_id"), "caregiver_id")
        .groupBy("agency_id")
        .agg(count("*").alias("caregivers"), *sum_columns(metric_columns))
    )
    agency_rate = safe_divide("weeks_overtime", "weeks_observed")
    network_rate = safe_divide("network.weeks_overtime", "network.weeks_observed")
    return agency_totals.withColumn(
        "network", agency_totals.agg(struct(*sum_columns(metric_columns))).scalar()
    ).select(
        "agency_id",
        "caregivers",
        "weeks_observed",
        "weeks_overtime",
        agency_rate.alias("ot_rate"),
        to_hours("excess_micros").alias("excess_hours"),
        safe_divide("excess_micros", "network.excess_micros").alias("excess_share"),
        safe_divide(agency_rate, network_rate).alias("rate_ratio"),
    )


def summarise_shifts_by_bucket(
    visits: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Aggregate overtime shifts and minutes by shift bucket (day, evening or night).

    A visit is an overtime shift if the weekly running total, including that visit, exceeds the
    threshold. Its overtime minutes are its contribution to the total above the threshold.
    """
    worked_micros = col("worked_micros").cast("decimal(18,0)")
    shifts = filter_clocked_visits(visits, policy).select(
        "caregiver_id", "week_no", "in_at", "carelog_id", "worked_micros"
    )
    partition_keys = ["caregiver_id", "week_no"]
    sort_keys = ["in_at", "carelog_id"]
    running_totals = sum_before(shifts, partition_keys, sort_keys, before=worked_micros)
    cumulative_micros = col("before") + worked_micros
    overtime_delta = (
        _overtime_micros(cumulative_micros, policy) - _overtime_micros("before", policy)
    ).cast("long")
    overtime_shifts = count_if(is_overtime(cumulative_micros, policy))
    return running_totals.groupBy(
        shift_bucket("in_at", policy.time_zone).alias("shift_bucket")
    ).agg(
        count("*").alias("visits"),
        overtime_shifts.alias("overtime_shifts"),
        safe_divide(overtime_shifts, count("*")).alias("overtime_rate"),
        to_minutes(sum_micros(overtime_delta)).alias("overtime_mins"),
    )


def find_streaks(
    weeks: DataFrame, policy: Policy = STANDARD, min_weeks: int = 4
) -> DataFrame:
    """Find each caregiver's streaks of at least ``min_weeks`` consecutive overtime weeks."""
    # Gaps and islands: week number minus row number is constant within a streak.
    # Each caregiver has at most one row per week.
    row_number = F.row_number().over(
        Window.partitionBy("caregiver_id").orderBy("week_no")
    )
    return (
        weeks.filter(is_overtime("week_micros", policy))
        .withColumn("run", col("week_no") - row_number)
        .groupBy("caregiver_id", "run")
        .agg(
            week_start(F.min("week_no"), policy.time_zone).alias("first_week"),
            week_start(F.max("week_no"), policy.time_zone).alias("last_week"),
            count("*").alias("n_weeks"),
            to_minutes(F.sum("week_micros")).alias("total_mins"),
        )
        .filter(col("n_weeks") >= min_weeks)
        .drop("run")
    )


def classify_causes(visits: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Classify the cause of each overtime week as ``logging``, ``schedule`` or ``overrun``.

    ``corrected_mins`` deduplicates visits and uses the scheduled duration for those with a
    forgotten clock-out. The cause is ``logging`` if the corrected total no longer exceeds the
    threshold. A long shift that was worked as scheduled is not a logging error.
    """
    scheduled_micros = F.max(greatest(V.scheduled_micros(), lit(0)))
    worked_micros = col("worked_micros")
    is_forgotten_clock_out = V.is_forgotten_clock_out(
        worked_micros, col("planned"), policy
    )
    corrected_micros = when(is_forgotten_clock_out, col("planned")).otherwise(
        worked_micros
    )
    cause = (
        when(~is_overtime("corrected", policy), "logging")
        .when(is_overtime("planned", policy), "schedule")
        .otherwise("overrun")
    )
    return (
        filter_clocked_visits(visits, policy)
        .groupBy("caregiver_id", "week_no", "agency_id", "in_at", "worked_micros")
        .agg(
            sum_micros(worked_micros).alias("logged"), scheduled_micros.alias("planned")
        )
        .groupBy("caregiver_id", "week_no")
        .agg(
            F.sum("logged").alias("logged"),
            sum_micros("planned").alias("planned"),
            sum_micros(corrected_micros).alias("corrected"),
        )
        .filter(is_overtime("logged", policy))
        .select(
            "caregiver_id",
            week_start("week_no", policy.time_zone).alias("week_start"),
            to_minutes("logged").alias("mins"),
            to_minutes("corrected").alias("corrected_mins"),
            to_minutes("planned").alias("scheduled_mins"),
            cause.alias("cause"),
        )
    )


def compute_overtime_by_person(
    weeks: DataFrame, linked_accounts: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Compute overtime weeks per person across all of their ``identity.linked_accounts``.

    ``is_hidden`` is true if no single account exceeds the overtime threshold.
    """
    return (
        with_person_id(weeks, linked_accounts)
        .groupBy("person_id", "week_no")
        .agg(
            F.sum("week_micros").alias("total_micros"),
            F.max("week_micros").alias("largest_micros"),
            count("*").alias("accounts_worked"),
        )
        .filter(is_overtime("total_micros", policy))
        .select(
            "person_id",
            week_start("week_no", policy.time_zone).alias("week_start"),
            to_minutes("total_micros").alias("mins"),
            "accounts_worked",
            (~is_overtime("largest_micros", policy)).alias("is_hidden"),
        )
    )


def compute_cross_agency_hours(
    visits: DataFrame, caregivers: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Sum the completed hours that caregivers work outside their home agency, per agency pair.

    The agency overtime report attributes these hours to the home agency. ``home_share`` is their
    fraction of all hours completed by that agency's caregivers.
    """
    home_agencies = caregivers.selectExpr(
        "caregiver_id", "agency_id AS home_agency_id"
    ).dropna()
    agency_pairs = materialize(
        visits.filter(V.is_completed(policy))
        .groupBy("caregiver_id", col("agency_id").alias("visit_agency_id"))
        .agg(count("*").alias("visits"), sum_micros(V.worked_micros()).alias("micros"))
        .join(home_agencies, "caregiver_id")
        .groupBy("home_agency_id", "visit_agency_id")
        .agg(count("*").alias("caregivers"), *sum_columns(["visits", "micros"]))
    )
    home_totals = agency_pairs.groupBy("home_agency_id").agg(
        F.sum("micros").alias("home_micros")
    )
    cross_agency_pairs = agency_pairs.filter("home_agency_id != visit_agency_id")
    return skew_join(
        cross_agency_pairs, home_totals, ["home_agency_id"], "visit_agency_id"
    ).select(
        "home_agency_id",
        "visit_agency_id",
        "caregivers",
        "visits",
        to_hours("micros").alias("hours"),
        safe_divide("micros", "home_micros").alias("home_share"),
    )


def _overtime_micros(micros: Column | str, policy: Policy) -> Column:
    return greatest(as_column(micros) - policy.overtime_mins * MINUTE, lit(0))


def _aggregate_by_caregiver(weeks: DataFrame, policy: Policy) -> DataFrame:
    return weeks.groupBy("caregiver_id").agg(
        count("*").alias("weeks_observed"),
        count_if(is_overtime("week_micros", policy)).alias("weeks_overtime"),
        F.sum(_overtime_micros("week_micros", policy)).alias("excess_micros"),
    )
