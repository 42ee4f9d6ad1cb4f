"""Data quality checks for missing, duplicate and suspicious data in the visit logs.

``logs`` is the output of ``entities.with_model_names``: all staged logs, including their notes and
ingestion timestamps.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from hearthlog.analytics.marts import compute_outlier_bounds, filter_positive_durations
from hearthlog.functions import visits as V
from hearthlog.functions.exact import HOUR, MINUTE, to_hours, to_minutes
from hearthlog.functions.text import normalise_note
from hearthlog.operators.frames import join_null_safe, alias_columns, sum_columns
from hearthlog.operators.percentiles import compute_percentiles, count_values
from hearthlog.operators.skew import skew_join
from hearthlog.policy import STANDARD, Policy
from hearthlog.schemas import INGESTED_AT
from hearthlog.sources.scratch import materialize


def double_logged_visits(logs: DataFrame) -> DataFrame:
    """Find duplicate logs of the same visit under different ids, which the reports double-count.

    Duplicates share the caregiver, agency and both clock times. The earliest ingested log is
    treated as the original (``kept_id``), and the others are returned.
    """
    dedup_keys = ["caregiver_id", "agency_id", "in_at", "out_at"]
    clocked_logs = logs.filter(isnotnull("caregiver_id") & V.is_clocked())
    first_ingested = F.min(struct(INGESTED_AT, "carelog_id"))
    duplicate_groups = materialize(
        clocked_logs.groupBy(*dedup_keys)
        .agg(
            first_ingested["carelog_id"].alias("kept_id"), count("*").alias("n_copies")
        )
        .filter("n_copies > 1")
    )
    return (
        skew_join(clocked_logs, duplicate_groups, dedup_keys, "carelog_id")
        .filter("carelog_id != kept_id")
        .withColumn("surplus_mins", to_minutes(V.worked_micros()))
        .select("carelog_id", "caregiver_id", "kept_id", "n_copies", "surplus_mins")
    )


def extract_visit_notes(logs: DataFrame) -> DataFrame:
    """Return ``caregiver_id`` and the normalised ``note`` for each visit with a non-blank note."""
    text = col("documentation")
    logs_with_notes = logs.filter(isnotnull("caregiver_id") & text.rlike(r"[^ \t\r\n]"))
    return logs_with_notes.select("caregiver_id", normalise_note(text).alias("note"))


def summarise_duplicate_notes(logs: DataFrame, min_notes: int = 10) -> DataFrame:
    """Compute the duplicate rate and most frequent note per caregiver with ``min_notes`` or more."""
    note_counts = (
        extract_visit_notes(logs)
        .groupBy("caregiver_id", "note")
        .agg(count("*").alias("uses"))
    )
    most_frequent = F.min(struct((-col("uses")).alias("minus_uses"), "note"))
    n_notes = F.sum("uses")
    distinct_notes = count("*")
    return (
        note_counts.groupBy("caregiver_id")
        .agg(
            n_notes.alias("n_notes"),
            distinct_notes.alias("distinct_notes"),
            ((n_notes - distinct_notes) / n_notes).alias("repeat_rate"),
            most_frequent["note"].alias("top_note"),
            F.max("uses").alias("top_note_count"),
        )
        .filter(col("n_notes") >= min_notes)
    )


def count_quality_issues_by_agency(
    logs: DataFrame, caregivers: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Count the logs per agency that fail each data quality check, and those that fail any check.

    Logs are pre-aggregated by caregiver, so only the counts are joined to the caregiver table.
    """
    issue_conditions = {
        "no_caregiver": isnull("caregiver_id"),
        "bad_schedule": expr("(end_at > start_at) IS NOT TRUE"),
        "one_clock_only": isnull("in_at") != isnull("out_at"),
        "invalid_clock": V.has_invalid_clock(),
        "over_16_hours": V.worked_micros() > policy.max_plausible_mins * MINUTE,
        "no_comment": V.is_clocked() & (zeroifnull("comment_chars") <= 0),
    }
    per_caregiver = logs.groupBy("agency_id", "caregiver_id").agg(
        count("*").alias("n_logs"),
        count_if(reduce(or_, issue_conditions.values())).alias("n_faulty"),
        *[
            count_if(condition).alias(name)
            for name, condition in issue_conditions.items()
        ],
    )
    known_caregivers = caregivers.select("caregiver_id", lit(True).alias("is_known"))
    is_unknown = expr("caregiver_id IS NOT NULL AND is_known IS NULL")
    no_caregiver_count, *other_issue_counts = sum_columns(issue_conditions)
    return (
        per_caregiver.join(known_caregivers, "caregiver_id", "left")
        .withColumn("n_unknown", when(is_unknown, col("n_logs")).otherwise(0))
        .groupBy("agency_id")
        .agg(
            F.sum("n_logs").alias("n_logs"),
            no_caregiver_count,
            F.sum("n_unknown").alias("unknown_caregiver"),
            *other_issue_counts,
            F.sum(greatest("n_faulty", "n_unknown")).alias("any_fault"),
        )
    )


def duration_outliers_by_agency(
    visits: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Return visits whose duration is outside their agency's outlier bounds."""
    durations = filter_positive_durations(visits)
    bounds = materialize(compute_outlier_bounds(durations, ["agency_id"], policy))
    return (
        skew_join(durations, bounds, ["agency_id"], "carelog_id")
        .filter("worked_micros < shortest_micros OR worked_micros > longest_micros")
        .withColumns(
            {
                "actual_mins": to_minutes("worked_micros"),
                "side": expr("if(worked_micros < shortest_micros, 'short', 'long')"),
            }
        )
        .select(
            "carelog_id", "caregiver_id", "agency_id", "actual_mins", "q1", "q3", "side"
        )
    )


def profile_clock_methods(visits: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Profile clocked visits by clock-in and clock-out method.

    Reports the median duration and counts of late arrivals, invalid clock times, and clock times
    that are suspicious because they match the schedule exactly.
    """
    group_keys = ["clock_in_method", "clock_out_method"]
    count_exprs = {
        "visits": count("*"),
        "late_arrivals": count_if(V.is_late(policy)),
        "invalid_clock": count_if(V.has_invalid_clock()),
        "same_as_schedule": count_if(V.matches_schedule_exactly()),
    }
    per_duration = visits.filter(V.is_clocked()).groupBy(
        *group_keys, V.worked_micros().alias("value")
    )
    subtotals = materialize(per_duration.agg(*alias_columns(count_exprs)))
    counts = subtotals.groupBy(*group_keys).agg(*sum_columns(count_exprs))
    duration_counts = subtotals.selectExpr(*group_keys, "value", "visits AS frequency")
    medians = compute_percentiles(duration_counts, group_keys, {"median": 0.5})
    profile = join_null_safe(counts, medians, group_keys)
    return profile.withColumn("median_mins", to_minutes("median")).drop(
        "mean", "median"
    )


def find_erased_clock_times(logs: DataFrame, records: DataFrame) -> DataFrame:
    """Find clock times that upserting ``records`` would overwrite with null.

    ``records`` must be typed and use the model's column names. Loads are last-write-wins, so a
    stale record from before the visit can revert a worked visit to a missed one. ``lost_in_at`` and
    ``lost_out_at`` hold the last non-null values.
    """
    clock_columns = ("in_at", "out_at")
    last_non_null = [
        max_by(c, when(isnotnull(c), col("arrival_no"))).alias(c) for c in clock_columns
    ]
    incomplete_records = materialize(
        records.groupBy("carelog_id")
        .agg(
            F.max(struct("arrival_no", "export_id", *clock_columns)).alias("last"),
            struct(*last_non_null).alias("known"),
        )
        .filter("last.in_at IS NULL OR last.out_at IS NULL")
    )
    staged_logs = logs.select("carelog_id", *clock_columns).join(
        incomplete_records, "carelog_id", "left_semi"
    )
    lost_value_exprs = [
        f"if(last.{c} IS NULL, coalesce(known.{c}, {c}), NULL) AS lost_{c}"
        for c in clock_columns
    ]
    return (
        incomplete_records.join(staged_logs, "carelog_id", "left")
        .selectExpr(
            "carelog_id", "last.export_id", "last.arrival_no", *lost_value_exprs
        )
        .filter("lost_in_at IS NOT NULL OR lost_out_at IS NOT NULL")
    )


def compute_reporting_lag_by_agency(logs: DataFrame, late_hours: int = 48) -> DataFrame:
    """Summarise the lag between each visit's scheduled end and its first ingestion, per agency.

    This indicates how long weekly reports remain provisional. The lag is negative for visits that
    were loaded in advance as schedule entries.
    """
    lag_micros = expr(f"unix_micros({INGESTED_AT}) - unix_micros(end_at)")
    scheduled_logs = logs.filter("caregiver_id IS NOT NULL AND end_at IS NOT NULL")
    lag_counts = materialize(count_values(scheduled_logs, ["agency_id"], lag_micros))
    visit_counts = lag_counts.groupBy("agency_id").agg(
        F.sum("frequency").alias("visits"),
        expr("sum(if(value < 0, frequency, 0)) AS sent_ahead"),
        expr(f"sum(if(value > {late_hours * HOUR}, frequency, 0)) AS sent_late"),
    )
    lag_percentiles = compute_percentiles(
        lag_counts, ["agency_id"], {"p50": 0.5, "p90": 0.9}
    ).select(
        "agency_id",
        to_hours("p50").alias("p50_lag_hours"),
        to_hours("p90").alias("p90_lag_hours"),
    )
    return join_null_safe(visit_counts, lag_percentiles, ["agency_id"])
