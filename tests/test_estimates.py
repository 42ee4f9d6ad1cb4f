"""Tests comparing estimates with exact values on inputs too large for the sketches to be exact."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from hearthlog import CARELOGS
from hearthlog.analytics import estimates
from hearthlog.ingest.feed_reports import profile_fields
from hearthlog.queries import sql_parts as sql
from hearthlog.queries.catalog import all_queries
from tests.support import (
    utc_timestamp,
    create_df,
    collect_rows,
    run_sql,
    sample_folder,
    visit,
    create_visits_df,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def history():
    rng = Random(8)
    visits = [
        visit(
            str(utc_timestamp("2024-12-20", 1440 * rng.randrange(30))),
            rng.choice([rng.lognormvariate(5, 0.8)] * 8 + [60, 0, -30]),
            carelog_id=f"v{n}",
            caregiver_id=f"c{rng.randrange(25_000)}",
            agency_id=rng.choice(["big"] * 6 + [None, f"a{rng.randrange(20)}"]),
        )
        for n in range(60_000)
    ]
    empty_id_visit = visit(
        "2025-01-01", 30, carelog_id="", caregiver_id="", agency_id=""
    )
    return [*visits, empty_id_visit]


def worked_minutes(row):
    return (row["out_at"] - row["in_at"]) / timedelta(minutes=1)


def assert_near_rank(estimate, values, quantile, rank_error):
    lower_bound = np.quantile(values, quantile - rank_error, method="lower")
    assert (
        lower_bound
        <= estimate
        <= np.quantile(values, quantile + rank_error, method="higher")
    )


def test_duration_percentiles_are_within_one_percent_rank_error(spark, history):
    groups = defaultdict(list)
    for row in history:
        if 6 <= worked_minutes(row) <= 960:
            groups["agency", row["agency_id"]].append(worked_minutes(row))
            groups["network", None].append(worked_minutes(row))
    actual = collect_rows(
        estimates.estimate_duration_stats(
            create_visits_df(spark, history).repartition(7)
        )
    )
    assert Counter(row[:2] for row in actual) == Counter(groups.keys())
    for org_level, agency_id, visit_count, mean, p50, p90 in actual:
        durations = groups[org_level, agency_id]
        assert (visit_count, mean) == (
            len(durations),
            pytest.approx(np.mean(durations)),
        )
        assert_near_rank(p50, durations, 0.5, 0.01)
        assert_near_rank(p90, durations, 0.9, 0.01)


def test_outliers_match_visits_outside_estimated_fences(spark, history):
    durations = {
        row["carelog_id"]: worked_minutes(row)
        for row in history
        if worked_minutes(row) > 0
    }
    actual = collect_rows(
        estimates.estimate_duration_outliers(
            create_visits_df(spark, history).repartition(7)
        )
    )
    ((q1, q3, iqr),) = {row[3:] for row in actual}
    assert_near_rank(q1, list(durations.values()), 0.1, 0.001)
    assert_near_rank(q3, list(durations.values()), 0.9, 0.001)
    expected_ids = [
        key
        for key, mins in durations.items()
        if not q1 - 1.5 * iqr <= mins <= q3 + 1.5 * iqr
    ]
    assert sorted(row[0] for row in actual) == sorted(expected_ids)


def test_daily_sketches_merge_into_weeks_months_and_all_time(spark, history):
    groups = defaultdict(list)
    for row in history:
        day = row["in_at"].date()
        periods = {
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
            "all": None,
        }
        for period in periods.items() if worked_minutes(row) >= 5 else ():
            groups[row["agency_id"], *period].append(row["caregiver_id"])
    daily_df = estimates.aggregate_daily_activity(create_visits_df(spark, history))
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(estimates.estimate_active_caregivers(daily_df))
    }
    assert actual == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.05))
        for key, ids in groups.items()
    }


def test_detects_frequent_notes_among_many_rare_notes(spark):
    long_note = "long " * 10_000 + "note"
    counts = {"all ok": 30_000, long_note: 500, "just too rare": 399}
    notes = [note for note, n in counts.items() for _ in range(n)]
    notes[:100] = [" ALL\n ok"] * 100
    notes += [f"note {n}" for n in range(100_000 - len(notes))] + ["", " \n", None]
    Random(9).shuffle(notes)
    logs_df = create_df(
        spark, [("c1", n) for n in notes], "caregiver_id STRING, documentation STRING"
    )
    actual = {
        note: stats
        for note, *stats in collect_rows(
            estimates.estimate_frequent_notes(logs_df.repartition(5))
        )
    }
    frequent_notes = ("all ok", long_note)
    assert actual == {
        note: [pytest.approx(counts[note], abs=100), 100_000] for note in frequent_notes
    }


def test_field_profile(spark):
    statuses = ["", "None", None, "𝒳𝒳", " ", "none"]
    rows = [
        {"carelog_id": f"v{n // 2}", "status": statuses[n % 6]} for n in range(60_000)
    ]
    profile_df = profile_fields(
        create_df(spark, rows, CARELOGS.raw_schema).repartition(3), CARELOGS
    )
    actual = {name: stats for name, *stats in collect_rows(profile_df)}
    assert list(actual) == list(CARELOGS.fields)
    assert actual["carelog_id"] == [60_000, 0, 6, pytest.approx(30_000, rel=0.05)]
    assert actual["status"] == [60_000, 30_000, 4, 3]
    assert actual["split"] == [60_000, 60_000, None, 0]


# Maps each built-in approximate query to its key and estimate columns, and SQL for exact values.
EXACT_VALUES = {
    "approx_duration_stats": (
        ("org_level", "p90_mins"),
        f"""SELECT 'network', quantile_cont(worked, 0.9) / {sql.MINUTE} FROM {sql.VISITS}
        WHERE worked BETWEEN 6 * {sql.MINUTE} AND 960 * {sql.MINUTE}""",
    ),
    "approx_duration_outliers": (
        ("carelog_id", "actual_mins"),
        f"SELECT carelog_id, actual_mins FROM {sql.duration_outliers('true')} WHERE actual_mins > 3 * q3",
    ),
    "approx_active_caregivers": (
        ("grain || agency_id", "caregivers"),
        f"""SELECT 'all' || agency_id, count(DISTINCT caregiver_id) FROM {sql.COMPLETED}
        WHERE agency_id IS NOT NULL GROUP BY ALL""",
    ),
    "approx_frequent_notes": (
        ("note", "est_count"),
        f"""SELECT note, count(*) AS n FROM {sql.NOTES} GROUP BY note
        QUALIFY n >= 0.005 * sum(n) OVER ()""",
    ),
    "approx_feed_profile": (
        ("column_name", "est_distinct"),
        f"SELECT 'carelog_id', count(DISTINCT {sql.null_if_missing('carelog_id')}) FROM carelog_feed",
    ),
}


@pytest.mark.parametrize("name", EXACT_VALUES)
def test_approx_queries_are_within_tolerance_on_sample_data(spark, name):
    (columns, statement), data_dir = EXACT_VALUES[name], sample_folder("sf0.01")
    actual = dict(
        collect_rows(all_queries()[name](spark, data_dir).selectExpr(*columns))
    )
    expected = dict(collect_rows(run_sql(data_dir, statement)))
    assert expected and {key: actual[key] for key in expected} == pytest.approx(
        expected, rel=0.05
    )


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name.startswith("approx_")]
)
def test_approx_queries_handle_empty_tables(spark, empty_folder, name):
    actual = collect_rows(all_queries()[name](spark, empty_folder))
    expected = [(0, 0, None, 0)] * 33 if name == "approx_feed_profile" else []
    assert [row[2:] for row in actual] == expected
