"""Spark SQL definitions of the seven marts, since a catalog can only store views as SQL.

A parity test checks that their query plans and results match those of the functions in ``marts``.
"""

from collections.abc import Mapping

from hearthlog.functions.exact import DAY, MINUTE, WEEK
from hearthlog.policy import STANDARD, Policy

_WORKED_MICROS = "(unix_micros(out_at) - unix_micros(in_at))"
_SCHEDULED_MICROS = "(unix_micros(end_at) - unix_micros(start_at))"
_DELAY_MICROS = "(unix_micros(in_at) - unix_micros(start_at))"
_IS_CLOCKED = "(in_at IS NOT NULL AND out_at IS NOT NULL)"


def build_mart_queries(visits_table: str, policy: Policy = STANDARD) -> dict[str, str]:
    """Return the SQL query for each mart over ``visits_table``, keyed by mart name."""
    is_completed = f"{_WORKED_MICROS} >= {max(policy.completed_mins * MINUTE, 1)}"
    visit_base_sql = f"""
        SELECT *, {_to_minutes_sql(_WORKED_MICROS)} AS actual_mins, {_to_minutes_sql(_SCHEDULED_MICROS)} AS scheduled_mins,
            {_to_minutes_sql(f"greatest({_DELAY_MICROS}, 0)")} AS late_by_mins
        FROM {visits_table}"""
    reliability_sql = f"""
        SELECT *,
            (2 * missed + late_arrivals + short_worked) / total_visits AS reliability_issue_rate
        FROM (
            SELECT caregiver_id, count(*) AS total_visits, count_if({is_completed}) AS completed,
                count_if(start_at IS NOT NULL AND in_at IS NULL AND out_at IS NULL) AS missed,
                count_if({_DELAY_MICROS} > {policy.late_mins * MINUTE}) AS late_arrivals,
                count_if({_WORKED_MICROS} < nullifzero({_SCHEDULED_MICROS}) * {policy.short_share}D)
                    AS short_worked
            FROM {visits_table} GROUP BY caregiver_id
        )"""
    return {
        "mart_visit_base": visit_base_sql,
        "mart_completed_visits": f"{visit_base_sql} WHERE {is_completed}",
        "mart_reliability_by_caregiver": reliability_sql,
        "mart_duration_stats": _duration_stats_sql(visits_table, policy),
        "mart_duration_outliers": _duration_outliers_sql(visits_table, policy),
        "mart_documentation_consistency": _documentation_consistency_sql(
            visits_table, policy
        ),
        "mart_overtime_by_week": _overtime_by_week_sql(visits_table, policy),
    }


def _duration_stats_sql(visits_table: str, policy: Policy) -> str:
    min_micros = policy.min_plausible_mins * MINUTE
    max_micros = policy.max_plausible_mins * MINUTE
    from_clause = (
        f"{visits_table} WHERE {_WORKED_MICROS} BETWEEN {min_micros} AND {max_micros}"
    )
    return f"""
        SELECT {_to_minutes_sql("mean")} AS avg_mins, {_to_minutes_sql("p50")} AS p50_mins,
            {_to_minutes_sql("p90")} AS p90_mins
        FROM ({_duration_percentiles_sql(from_clause, {"p50": 0.5, "p90": 0.9})})"""


def _duration_outliers_sql(visits_table: str, policy: Policy) -> str:
    from_clause = f"{visits_table} WHERE {_WORKED_MICROS} > 0"
    percentiles_sql = _duration_percentiles_sql(
        from_clause, dict(zip(("low", "high"), policy.typical_range))
    )
    return f"""
        SELECT carelog_id, caregiver_id, {_to_minutes_sql("worked")} AS actual_mins,
            {_to_minutes_sql("typical.low")} AS q1, {_to_minutes_sql("typical.high")} AS q3,
            {_to_minutes_sql("typical.high - typical.low")} AS iqr
        FROM (
            SELECT *, {_WORKED_MICROS} AS worked, (SELECT struct(low, high) FROM ({percentiles_sql})) AS typical
            FROM {from_clause}
        )
        WHERE greatest(typical.low - worked, worked - typical.high)
            > {policy.outlier_spreads}BD * (typical.high - typical.low)"""


def _documentation_consistency_sql(visits_table: str, policy: Policy) -> str:
    return f"""
        WITH lengths AS (
            SELECT caregiver_id, if({_IS_CLOCKED}, comment_chars, NULL) AS value,
                count_if({_IS_CLOCKED}) AS clocked,
                count_if({_IS_CLOCKED} AND comment_chars IS NOT NULL) AS n
            FROM {visits_table} GROUP BY ALL
        ), ranked AS (
            SELECT *, sum(n) OVER (PARTITION BY caregiver_id ORDER BY value) - n AS n_below,
                sum(n) OVER (PARTITION BY caregiver_id) AS n_values
            FROM lengths
        )
        SELECT *, try_divide(detailed, completed) AS detailed_rate
        FROM (
            SELECT caregiver_id, sum(clocked) AS completed,
                sum(if(value >= {policy.detailed_chars}, n, 0)) AS detailed,
                double({_interpolated_percentile_sql(0.5)}) AS median_chars
            FROM ranked GROUP BY caregiver_id
        )"""


def _overtime_by_week_sql(visits_table: str, policy: Policy) -> str:
    local_micros = f"unix_micros(from_utc_timestamp(in_at, {policy.time_zone!r}))"
    # The Unix epoch (1970-01-01) was a Thursday, so offset by three days to align weeks to Monday.
    week_start_micros = f"{local_micros} - pmod({local_micros} + {3 * DAY}, {WEEK})"
    return f"""
        SELECT caregiver_id,
            to_utc_timestamp(timestamp_micros(monday), {policy.time_zone!r}) AS week_start,
            {_to_minutes_sql("total")} AS mins, true AS is_overtime
        FROM (
            SELECT caregiver_id, {week_start_micros} AS monday, sum({_WORKED_MICROS}::DECIMAL(19, 0)) AS total
            FROM {visits_table} WHERE {_IS_CLOCKED} GROUP BY ALL
        )
        WHERE total > {policy.overtime_mins * MINUTE}"""


def _duration_percentiles_sql(from_clause: str, fractions: Mapping[str, float]) -> str:
    """Build the SQL equivalent of ``operators.percentiles`` for worked time.

    Only the bins that contain a requested percentile are sorted.
    """
    positions = [f"(n_values - 1) * {fraction}BD" for fraction in fractions.values()]
    bin_filter = " OR ".join(
        f"{position} BETWEEN before - 1 AND before + n" for position in positions
    )
    percentile_columns = ", ".join(
        f"{_interpolated_percentile_sql(f)} AS {name}" for name, f in fractions.items()
    )
    return f"""
        WITH lengths AS (
            SELECT {_WORKED_MICROS} AS value, floor(1000 * log1p({_WORKED_MICROS})) AS bin, count(*) AS frequency
            FROM {from_clause} GROUP BY ALL
        ), bins AS (
            SELECT bin, n, sum(n) OVER (ORDER BY bin) - n AS before, sum(n) OVER () AS n_values,
                double(sum(total) OVER ()) / sum(n) OVER () AS mean
            FROM (
                SELECT bin, sum(frequency) AS n, sum(value::DECIMAL(19, 0) * frequency) AS total
                FROM lengths GROUP BY bin
            )
        )
        SELECT max(mean) AS mean, {percentile_columns}
        FROM (
            SELECT *, before + sum(frequency) OVER (PARTITION BY bin ORDER BY value) - frequency
                AS n_below
            FROM lengths JOIN (SELECT /*+ BROADCAST */ * FROM bins WHERE {bin_filter}) USING (bin)
        )"""


def _interpolated_percentile_sql(fraction: float) -> str:
    position = f"(n_values - 1) * {fraction}BD"
    lower = f"bigint(max(if(n_below <= {position}, value, NULL)))"
    upper = f"bigint(max(if(n_below < {position} + 1, value, NULL)))"
    return f"({lower} + ({upper} - {lower}) * (max({position}) % 1))"


def _to_minutes_sql(micros: str) -> str:
    return f"double({micros}) / {MINUTE}"
