"""Approximate queries with documented error bounds, for datasets too large for exact reports."""

from pyspark.sql import DataFrame, SparkSession

from hearthlog.analytics import estimates
from hearthlog.ingest.feed_reports import profile_fields
from hearthlog.operators.frames import union_with_label
from hearthlog.policy import STANDARD, Policy
from hearthlog.queries.inputs import visit_logs, visits
from hearthlog.schemas import FEEDS
from hearthlog.sources.data_folder import DataFolder
from hearthlog.sources.scratch import scratch_path
from hearthlog.sources.table_set import TableSet


def approx_duration_stats(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Estimate typical visit durations per agency and overall from sketches (rank error <= 1%)."""
    return estimates.estimate_duration_stats(visits(spark, data_dir), policy)


def approx_duration_outliers(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Report duration outliers using cheaper, approximate percentiles (rank error <= 0.1%)."""
    return estimates.estimate_duration_outliers(visits(spark, data_dir), policy)


def approx_active_caregivers(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Estimate distinct active caregivers per agency and period from stored daily sketches."""
    summaries = TableSet(spark, scratch_path(spark, "activity"))
    summaries.replace(
        "daily_activity",
        estimates.aggregate_daily_activity(visits(spark, data_dir), policy),
    )
    summaries.commit()
    return estimates.estimate_active_caregivers(summaries.read("daily_activity"))


def approx_frequent_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boilerplate texts that each account for at least 0.5% of all notes."""
    return estimates.estimate_frequent_notes(visit_logs(spark, data_dir))


def approx_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field of both feeds: missing values, max length and approximate cardinality."""
    folder = DataFolder(spark, data_dir)
    return union_with_label(
        {feed.name: profile_fields(folder.raw(feed), feed) for feed in FEEDS}, "feed"
    )
