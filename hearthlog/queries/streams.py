"""Streaming jobs that run until all available records in the data folder are processed."""

from pyspark.sql import DataFrame, SparkSession

from hearthlog.policy import STANDARD, Policy
from hearthlog.queries import sql_parts as sql
from hearthlog.queries.inputs import restore_export_files
from hearthlog.schemas import CAREGIVERS, CARELOGS
from hearthlog.sources.data_folder import DataFolder
from hearthlog.sources.export_files import stream_file_listing, get_receipt_times
from hearthlog.sources.scratch import scratch_path
from hearthlog.streaming import alerts, stage, totals

_SOUND_CARELOGS = sql.valid_records("carelog_feed", CARELOGS)
_STREAMED_STAGE = sql.upserted_stage(_SOUND_CARELOGS, CARELOGS)


def stream_carelog_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each CSV file in the landing directory once and return the carelog staging table."""
    folder = DataFolder(spark, data_dir)
    (landing_dir,) = restore_export_files(folder, [CARELOGS])
    job = stage.ExportLoader(
        spark,
        scratch_path(spark, "stream"),
        CARELOGS,
        start_from=folder.stage_path(CARELOGS),
        receipts=get_receipt_times(folder.csv_records(CARELOGS)),
    )
    return job.catch_up(stream_file_listing(spark, landing_dir))


STREAM_CARELOG_EXPORTS_SQL = f"FROM {sql.loaded_from_csv('carelog_csv', CARELOGS)}"


def stream_upsert_carelogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed records into the carelog staging table, quarantining invalid records."""
    folder = DataFolder(spark, data_dir)
    job_path = scratch_path(spark, "stream")
    job = stage.RecordLoader(
        spark, job_path, CARELOGS, start_from=folder.stage_path(CARELOGS)
    )
    return job.catch_up(folder.raw_stream(CARELOGS))


STREAM_UPSERT_CARELOGS_SQL = f"FROM {_STREAMED_STAGE}"


def stream_weekly_overtime(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Update overtime weeks incrementally; late-arriving corrections can also retract a week."""
    folder = DataFolder(spark, data_dir)
    job_path = scratch_path(spark, "stream")
    job = totals.WeeklyOvertime(spark, job_path, folder.stage_path(CARELOGS), policy)
    return job.catch_up(folder.raw_stream(CARELOGS))


STREAM_WEEKLY_OVERTIME_SQL = f"""
    SELECT caregiver_id, week_start, total / {sql.MINUTE} AS mins
    FROM {sql.weeks_of(_STREAMED_STAGE)} WHERE total > {sql.OVERTIME}"""


def stream_reliability_by_caregiver(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Update the reliability mart incrementally using the latest version of each visit."""
    job = totals.CaregiverReliability(spark, scratch_path(spark, "stream"), policy)
    return job.catch_up(DataFolder(spark, data_dir).raw_stream(CARELOGS))


STREAM_RELIABILITY_BY_CAREGIVER_SQL = f"""
    WITH last_versions AS (
        SELECT *, received_at AS _ingested_at FROM {_SOUND_CARELOGS}
        QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY carelog_id)
    )
    SELECT caregiver_id, {sql.RELIABILITY} FROM {sql.logs_of("last_versions")}
    WHERE caregiver_id IS NOT NULL GROUP BY ALL"""


def stream_load_monitor(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Count accepted, null-key, invalid and late rows in the carelog feed by day and agency."""
    job = totals.LoadMonitor(spark, scratch_path(spark, "stream"), policy)
    return job.catch_up(DataFolder(spark, data_dir).raw_stream(CARELOGS))


STREAM_LOAD_MONITOR_SQL = f"""
    SELECT {sql.utc(sql.utc("received_at") + "::DATE::TIMESTAMP")} AS window_start, agency_id,
        count(carelog_id) AS accepted, count(*) - count(carelog_id) AS skipped,
        count(carelog_id) FILTER (is_bad) AS bad_rows,
        count(carelog_id) FILTER (
            epoch_us(received_at) - epoch_us(clock_out_actual_datetime) > 48 * {sql.HOUR}
        ) AS late_rows
    FROM {sql.cast_records("carelog_feed", CARELOGS)} GROUP BY ALL"""


def stream_unknown_caregivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag visits whose caregiver record has not arrived in time, which would block the model."""
    folder = DataFolder(spark, data_dir)
    events_df = alerts.union_caregiver_events(
        folder.raw_stream(CARELOGS), folder.raw_stream(CAREGIVERS)
    )
    job = alerts.UnknownCaregivers(
        spark, scratch_path(spark, "stream"), folder.stage(CAREGIVERS)
    )
    return job.catch_up(events_df)


STREAM_UNKNOWN_CAREGIVERS_SQL = f"""
    SELECT v.arrival_no, carelog_id, v.caregiver_id, v.received_at
    FROM {_SOUND_CARELOGS} AS v
    ANTI JOIN stage_caregivers AS staged ON staged.caregiver_id = v.caregiver_id
    ANTI JOIN {sql.valid_records("caregiver_feed", CAREGIVERS)} AS sent
        ON sent.caregiver_id = v.caregiver_id
        AND epoch_us(sent.received_at) <= epoch_us(v.received_at) + 48 * {sql.HOUR}
    WHERE v.caregiver_id IS NOT NULL"""


def stream_unclosed_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag visits with no clock-out received within 48 hours of receiving the clock-in."""
    job = alerts.UnclosedVisits(spark, scratch_path(spark, "stream"))
    return job.catch_up(DataFolder(spark, data_dir).raw_stream(CARELOGS))


STREAM_UNCLOSED_VISITS_SQL = f"""
    SELECT carelog_id, caregiver_id, in_at, received_at AS opened_at, closed_at
    FROM (
        SELECT *, clock_in_actual_datetime AS in_at, max(received_at) OVER () AS feed_time,
            min(received_at) FILTER (clock_out_actual_datetime IS NOT NULL) OVER log AS closed_at,
            min(arrival_no) FILTER (in_at IS NOT NULL AND clock_out_actual_datetime IS NULL)
                OVER log AS opening_no
        FROM {_SOUND_CARELOGS} WINDOW log AS (PARTITION BY carelog_id)
    )
    WHERE arrival_no = opening_no
        AND epoch_us(least(closed_at, feed_time)) > epoch_us(received_at) + 48 * {sql.HOUR}"""
