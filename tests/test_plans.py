"""Tests for the scans and shuffles in the physical plans of marts and reports."""

import re

import pytest

from hearthlog.ingest.cleaning import cast_fields
from hearthlog.ingest.csv_records import parse_records
from hearthlog.queries.catalog import all_queries
from hearthlog.schemas import FEEDS
from hearthlog.sources.data_folder import DataFolder
from tests.support import physical_plan, sample_folder, settings

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000
# Expected shuffle count per query when no table is small enough to broadcast.
SHUFFLE_COUNTS = {
    "clean_carelog_feed": 0,
    "model_carevisit": 0,
    "mart_completed_visits": 0,
    "invalid_clock_times": 0,
    "mart_reliability_by_caregiver": 1,
    "mart_overtime_by_week": 1,
    "top_caregivers": 1,
    "reliability_issues": 1,
    "mart_documentation_consistency": 2,
    "overtime_by_caregiver": 2,
    "reliability_trend": 2,
    "shift_overtime_profile": 4,
    "overtime_by_agency": 5,
}


def get_query_plan(spark, name):
    return physical_plan(all_queries()[name](spark, sample_folder("sf0.001")))


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(("name", "shuffles"), SHUFFLE_COUNTS.items())
def test_plan_has_expected_shuffle_count_and_no_python_udfs(spark, name, shuffles):
    operators = re.findall(r"^\(\d+\) (\w+)", get_query_plan(spark, name), re.MULTILINE)
    assert operators.count("Exchange") == shuffles
    assert not re.search("Python|Pandas|Cartesian|Broadcast", " ".join(operators))


def test_overtime_by_week_uses_column_pruning_and_predicate_pushdown(spark):
    plan = get_query_plan(spark, "mart_overtime_by_week")
    columns = ["caregiver_id", "clock_in_actual_datetime", "clock_out_actual_datetime"]
    assert re.findall(r"(\w+):", re.search("ReadSchema: (.*)", plan)[1]) == columns
    assert all(f"IsNotNull({column})" in plan for column in columns)


def test_top_n_queries_apply_limit_before_shuffle(spark):
    assert "TakeOrderedAndProject" in get_query_plan(spark, "top_caregivers")
    assert re.search(
        r"row_number\(\), 20, Partial",
        get_query_plan(spark, "top_caregivers_by_agency"),
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_export_parsing_codegen_stays_within_jit_method_limit(spark, feed):
    records_df = DataFolder(spark, sample_folder("sf0.001")).csv_records(feed)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = physical_plan(
            cast_fields(parse_records(records_df, feed), feed), "codegen"
        )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        <= MAX_JIT_METHOD_BYTES
    )
