"""Queries that read, validate and load exports."""

from pyspark.sql import DataFrame, SparkSession

from hearthlog.ingest import cleaning, csv_records, feed_reports
from hearthlog.ingest.stage_table import StageTable
from hearthlog.operators.frames import union_with_label
from hearthlog.operators.upsert import BY_ARRIVAL
from hearthlog.plans import stage_load
from hearthlog.plans.reconciliation import reconcile_load
from hearthlog.plans.resumable_load import load_with_ledger
from hearthlog.policy import STANDARD, Policy
from hearthlog.queries import sql_parts as sql
from hearthlog.queries.inputs import restore_export_files, stage_after_load
from hearthlog.schemas import CAREGIVERS, CARELOGS, FEEDS, Feed
from hearthlog.sources.data_folder import DataFolder
from hearthlog.sources.export_names import by_folder_number, extract_folder_number
from hearthlog.sources.filesystem import Folder
from hearthlog.sources.scratch import scratch_path
from hearthlog.sources.table_set import TableSet


def _open_working_stage(
    folder: DataFolder, feed: Feed, root: str | None = None
) -> StageTable:
    root = root or scratch_path(folder.spark, "stage")
    return stage_load.open_stage(
        folder.spark, root, feed, start_from=folder.stage_path(feed)
    )


def _read_csv(folder: DataFolder, feed: Feed) -> DataFrame:
    audit_tables = TableSet(folder.spark, scratch_path(folder.spark, "csv"))
    return stage_load.extract_fields(folder.csv_records(feed), feed, audit_tables)


def read_caregiver_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read well-formed caregiver records as raw strings, regardless of each file's column order.

    Values are returned as received, without casting or cleaning. Malformed records are logged.
    """
    return _read_csv(DataFolder(spark, data_dir), CAREGIVERS)


READ_CAREGIVER_CSV_SQL = (
    f"SELECT * EXCLUDE (received_at) FROM {sql.csv_fields('caregiver_csv', CAREGIVERS)}"
)


def read_carelog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read well-formed visit records as raw strings, regardless of each file's column order.

    Values are returned as received, without casting or cleaning. Malformed records are logged.
    """
    return _read_csv(DataFolder(spark, data_dir), CARELOGS)


READ_CARELOG_CSV_SQL = (
    f"SELECT * EXCLUDE (received_at) FROM {sql.csv_fields('carelog_csv', CARELOGS)}"
)


def audit_export_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns, extra columns and malformed record counts for each CSV export.

    Run this before a load: a column dropped or renamed upstream would silently become null.
    """
    folder = DataFolder(spark, data_dir)
    audits = {
        feed.name: csv_records.audit_layouts(folder.csv_records(feed), feed)
        for feed in FEEDS
    }
    return union_with_label(audits, "feed")


AUDIT_EXPORT_LAYOUT_SQL = sql.union_all(
    f"""
    SELECT '{feed.name}' AS feed, export_id, count(*) - 1 AS n_records,
        count(*) FILTER (is_malformed AND NOT is_header) AS n_malformed,
        min(record_no) FILTER (is_malformed AND NOT is_header) AS first_malformed,
        CASE WHEN names IS NOT NULL THEN coalesce(array_to_string(
            [n FOR n IN {sorted(feed.fields)} IF NOT list_contains(names, n)], ','), '')
        END AS missing_columns,
        CASE WHEN names IS NOT NULL THEN coalesce(array_to_string(
            [n FOR n IN list_sort(list_distinct(names)) IF n NOT IN {tuple(feed.fields)}], ','), '')
        END AS extra_columns
    FROM {sql.split_csv(table)} GROUP BY export_id, names"""
    for table, feed in sql.CSV_TABLES.items()
)


def malformed_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the position and parse error of each malformed CSV record, to report to the sender."""
    folder = DataFolder(spark, data_dir)

    def find_malformed(feed: Feed) -> DataFrame:
        return csv_records.get_malformed_records(
            csv_records.parse_records(folder.csv_records(feed), feed)
        )

    return union_with_label({feed.name: find_malformed(feed) for feed in FEEDS}, "feed")


_DEFECT = """CASE
    WHEN names IS NULL THEN 'broken quoting in the header'
    WHEN cells IS NULL THEN 'broken quoting'
    WHEN is_malformed THEN len(cells) || ' fields where the header has ' || len(names) END"""
MALFORMED_CSV_RECORDS_SQL = sql.union_all(
    f"""
    SELECT '{feed.name}' AS feed, export_id, record_no, {_DEFECT} AS defect
    FROM {sql.split_csv(table)} WHERE is_malformed"""
    for table, feed in sql.CSV_TABLES.items()
)


def export_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV export would load and, if not, the first rejection reason."""
    folder = DataFolder(spark, data_dir)

    def validate_exports(feed: Feed) -> DataFrame:
        parsed = csv_records.parse_records(folder.csv_records(feed), feed)
        return stage_load.compute_export_verdicts(
            cleaning.cast_fields(parsed, feed), feed
        )

    return union_with_label(
        {feed.name: validate_exports(feed) for feed in FEEDS}, "feed"
    )


EXPORT_VERDICTS_SQL = sql.union_all(f"""
    SELECT '{feed.name}' AS feed, export_id, count(problem) = 0 AS loaded,
        count(row_key) AS accepted,
        count(*) FILTER (row_key IS NULL AND NOT is_header AND NOT is_malformed) AS skipped,
        count(*) FILTER (is_malformed) AS malformed, count(bad_value) AS bad_rows,
        first('record ' || record_no || ': ' || problem ORDER BY problem IS NULL, record_no)
            AS reason
    FROM (
        SELECT *, coalesce({_DEFECT}, bad_value) AS problem
        FROM {sql.split_csv(table)} LEFT JOIN (
            SELECT export_id, record_no, {sql.null_if_missing(feed.key)} AS row_key, CASE
                {" ".join(f"WHEN {is_bad} THEN 'bad {name}'" for name, is_bad in sql.bad_value_conditions(feed).items())}
                END AS bad_value
            FROM {sql.csv_fields(table, feed)} WHERE row_key IS NOT NULL
        ) USING (export_id, record_no)
    ) GROUP BY export_id""" for table, feed in sql.CSV_TABLES.items())


def clean_caregiver_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast the caregiver records that have a key, flagging those with invalid dates."""
    return cleaning.clean_records(
        DataFolder(spark, data_dir).raw(CAREGIVERS), CAREGIVERS
    )


CLEAN_CAREGIVER_FEED_SQL = f"FROM {sql.cast_records('caregiver_feed', CAREGIVERS)} WHERE caregiver_id IS NOT NULL"


def clean_carelog_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and cast the visit records that have a key, flagging those with invalid values."""
    return cleaning.clean_records(DataFolder(spark, data_dir).raw(CARELOGS), CARELOGS)


CLEAN_CARELOG_FEED_SQL = (
    f"FROM {sql.cast_records('carelog_feed', CARELOGS)} WHERE carelog_id IS NOT NULL"
)


def feed_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw values of invalid dates, timestamps and counts in the incoming feeds.

    A single violation rejects its entire export, so these should be reported to the sender.
    """
    folder = DataFolder(spark, data_dir)
    return union_with_label(
        {f.name: feed_reports.find_type_violations(folder.raw(f), f) for f in FEEDS},
        "feed",
    )


FEED_TYPE_VIOLATIONS_SQL = sql.union_all(
    f"""
    SELECT '{feed.name}' AS feed, arrival_no, '{name}' AS column_name, export_id,
        {sql.null_if_missing(feed.key)} AS row_key, {name} AS raw_value
    FROM {table} WHERE row_key IS NOT NULL AND {is_bad}"""
    for table, feed in sql.RAW_TABLES.items()
    for name, is_bad in sql.bad_value_conditions(feed).items()
)


def feed_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load, reporting each export's outcome and record counts with and without a key."""
    folder = DataFolder(spark, data_dir)
    return union_with_label(
        {f.name: feed_reports.build_load_report(folder.raw(f), f) for f in FEEDS},
        "feed",
    )


FEED_LOAD_REPORT_SQL = sql.union_all(
    f"""
    SELECT '{feed.name}' AS feed, export_id, count({feed.key}) AS accepted,
        count(*) - accepted AS skipped, count(DISTINCT {feed.key}) AS distinct_keys,
        count({feed.key}) FILTER (is_bad) AS bad_rows, bad_rows = 0 AS loaded
    FROM {sql.cast_records(table, feed)} GROUP BY export_id"""
    for table, feed in sql.RAW_TABLES.items()
)


def upsert_caregivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw caregiver records from all valid exports and return the written stage table.

    Each account takes all fields from its latest record and keeps its original ingestion time.
    """
    folder = DataFolder(spark, data_dir)
    return stage_load.load_raw_records(
        folder.raw(CAREGIVERS), _open_working_stage(folder, CAREGIVERS)
    )


UPSERT_CAREGIVERS_SQL = f"FROM {sql.UPSERTED_CAREGIVERS}"


def upsert_carelogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw visit records from all valid exports and return the written stage table.

    Each log takes all fields from its latest record and keeps its original ingestion time.
    """
    folder = DataFolder(spark, data_dir)
    return stage_load.load_raw_records(
        folder.raw(CARELOGS), _open_working_stage(folder, CARELOGS)
    )


UPSERT_CARELOGS_SQL = f"FROM {sql.UPSERTED_CARELOGS}"


def carelog_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming visit log as inserted, updated or unchanged, listing changed columns.

    The stage table keeps only the latest state, so this log explains changes in reported figures.
    """
    folder = DataFolder(spark, data_dir)
    records = cleaning.get_loadable_records(folder.raw(CARELOGS), CARELOGS)
    return feed_reports.build_change_log(
        folder.stage(CARELOGS), records, CARELOGS, BY_ARRIVAL
    )


_DIFFERING_FIELDS = ", ".join(
    f"CASE WHEN sent.{name} IS DISTINCT FROM staged.{name} THEN '{name}' END"
    for name in sorted(CARELOGS.attributes)
)
CARELOG_CHANGE_LOG_SQL = f"""
    SELECT carelog_id, times_sent,
        CASE WHEN differing IS NULL THEN 'inserted' WHEN differing = '' THEN 'unchanged'
            ELSE 'updated' END AS change_kind,
        nullif(differing, '') AS changed_columns
    FROM (
        SELECT sent.carelog_id, count(*) OVER log AS times_sent,
            CASE WHEN staged.carelog_id IS NOT NULL THEN concat_ws(',', {_DIFFERING_FIELDS})
            END AS differing
        FROM {sql.loadable("carelog_feed", CARELOGS)} AS sent
        LEFT JOIN stage_carelogs AS staged ON staged.carelog_id = sent.carelog_id
        WINDOW log AS (PARTITION BY sent.carelog_id)
        QUALIFY arrival_no = max(arrival_no) OVER log
    )"""


def _load_csv(folder: DataFolder, feed: Feed) -> DataFrame:
    stage = _open_working_stage(folder, feed)
    stage_load.load_exports(folder.csv_records(feed), stage)
    return stage.read()


def load_caregiver_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each caregiver CSV export atomically and return the written stage table."""
    return _load_csv(DataFolder(spark, data_dir), CAREGIVERS)


LOAD_CAREGIVER_EXPORTS_SQL = f"FROM {sql.loaded_from_csv('caregiver_csv', CAREGIVERS)}"


def load_carelog_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each visit-log CSV export atomically and return the written stage table."""
    return _load_csv(DataFolder(spark, data_dir), CARELOGS)


LOAD_CARELOG_EXPORTS_SQL = f"FROM {sql.loaded_from_csv('carelog_csv', CARELOGS)}"


def initial_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds' CSV folders into new stage tables and return the file and row counts."""
    landing_dirs = restore_export_files(DataFolder(spark, data_dir), FEEDS)
    return stage_load.load_folders(spark, *landing_dirs, scratch_path(spark, "stage"))


INITIAL_STAGE_LOAD_SQL = sql.union_all(f"""
    WITH verdicts AS (FROM ({EXPORT_VERDICTS_SQL}) WHERE feed = '{feed.name}')
    SELECT '{feed.name}' AS feed, count(*) FILTER (loaded) AS files_loaded,
        count(*) FILTER (NOT loaded) AS files_rejected,
        coalesce(sum(accepted) FILTER (loaded), 0)::BIGINT AS accepted,
        coalesce(sum(skipped) FILTER (loaded), 0)::BIGINT AS skipped,
        (SELECT count(DISTINCT {sql.null_if_missing(feed.key)}) FROM {sql.csv_fields(table, feed)}
            WHERE export_id IN (SELECT export_id FROM verdicts WHERE loaded)) AS stage_rows
    FROM verdicts""" for table, feed in sql.CSV_TABLES.items())


def load_listed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports from an explicit list, ordered newest to oldest.

    Return one row per export with whether it loaded, the number of staged rows it was the last to
    write, and the exit status that the ``load`` command would return.
    """
    folder = DataFolder(spark, data_dir)
    newest_first = [
        sorted(
            Folder(spark, landing_dir).matching("export_id=*"),
            key=by_folder_number,
            reverse=True,
        )
        for landing_dir in restore_export_files(folder, FEEDS)
    ]
    stage_paths = {feed.name: folder.stage_path(feed) for feed in FEEDS}
    root = scratch_path(spark, "stage")
    load_results = stage_load.load_listed_files(spark, *newest_first, root, stage_paths)
    export_id = extract_folder_number("path").alias("export_id")
    return load_results.select(
        "feed", export_id, "list_no", "loaded", "winning_rows", "exit_status"
    )


_OLDEST_LOADED_EXPORT_PER_KEY = sql.union_all(
    f"""
    SELECT feed, min(export_id) AS export_id, {sql.null_if_missing(feed.key)} AS row_key
    FROM {sql.csv_fields(table, feed)} JOIN verdicts USING (export_id)
    WHERE feed = '{feed.name}' AND loaded GROUP BY ALL"""
    for table, feed in sql.CSV_TABLES.items()
)
LOAD_LISTED_EXPORTS_SQL = f"""
    WITH verdicts AS ({EXPORT_VERDICTS_SQL})
    SELECT feed, export_id, row_number() OVER (ORDER BY feed, export_id DESC) AS list_no, loaded,
        count(row_key) AS winning_rows, (bool_or(NOT loaded) OVER ())::INT AS exit_status
    FROM verdicts LEFT JOIN ({_OLDEST_LOADED_EXPORT_PER_KEY}) USING (feed, export_id)
    GROUP BY feed, export_id, loaded"""


def reconcile_visit_records(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Report each incoming visit record's final classification or the reason it was dropped.

    The job fails if the retained records do not reconcile with the loaded stage table's row count.
    """
    folder = DataFolder(spark, data_dir)
    caregivers, carelogs = (stage_after_load(folder, feed) for feed in FEEDS)
    raw_df = folder.raw(CARELOGS)
    root = scratch_path(spark, "fates")
    return reconcile_load(
        raw_df, caregivers, folder.stage(CARELOGS), carelogs, root, policy
    )


RECONCILE_VISIT_RECORDS_SQL = f"""
    WITH records AS (
        SELECT *,
            bool_or(is_bad AND carelog_id IS NOT NULL) OVER (PARTITION BY export_id) AS is_rejected,
            epoch_us(clock_out_actual_datetime) - epoch_us(clock_in_actual_datetime) AS worked
        FROM {sql.cast_records("carelog_feed", CARELOGS)}
    ), placed AS (
        SELECT *,
            max(arrival_no) FILTER (NOT is_rejected) OVER (PARTITION BY carelog_id) AS last_no,
            caregiver_id IN (SELECT caregiver_id FROM {sql.UPSERTED_CAREGIVERS}) AS is_known
        FROM records
    )
    SELECT arrival_no, export_id, carelog_id,
        CASE WHEN is_rejected THEN 'rejected' WHEN carelog_id IS NULL THEN 'keyless'
            WHEN last_no > arrival_no THEN 'superseded'
            WHEN caregiver_id IS NULL THEN 'no_caregiver'
            WHEN NOT is_known THEN 'unknown_caregiver'
            WHEN worked >= 5 * {sql.MINUTE} THEN 'completed' ELSE 'not_completed' END AS fate,
        CASE fate WHEN 'superseded' THEN last_no END AS superseded_by
    FROM placed"""


def resume_stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load half of the visit exports, resume in a second run, and return the load ledger.

    The second run relies only on state persisted by the first, simulating crash recovery.
    """
    folder = DataFolder(spark, data_dir)
    root = scratch_path(spark, "stage")
    raw_df = folder.raw(CARELOGS)
    first_run_limit = max(raw_df.select("export_id").distinct().count() // 2, 1)
    load_with_ledger(
        raw_df, _open_working_stage(folder, CARELOGS, root), max_exports=first_run_limit
    )
    return load_with_ledger(raw_df, _open_working_stage(folder, CARELOGS, root))


RESUME_STAGE_LOAD_SQL = f"""
    WITH sent AS (
        SELECT DISTINCT export_id, carelog_id FROM {sql.loadable("carelog_feed", CARELOGS)}
    ), judged AS (
        SELECT export_id, carelog_id IN (SELECT carelog_id FROM stage_carelogs)
            OR export_id > min(export_id) OVER (PARTITION BY carelog_id) AS was_staged
        FROM sent
    )
    SELECT *, ((SELECT count(*) FROM stage_carelogs)
        + sum(inserted) OVER (ORDER BY export_id))::BIGINT AS stage_rows
    FROM (
        SELECT export_id, loaded, count(*) FILTER (NOT was_staged) AS inserted,
            count(*) FILTER (was_staged) AS updated
        FROM ({FEED_LOAD_REPORT_SQL}) LEFT JOIN judged USING (export_id)
        WHERE feed = 'carelogs' GROUP BY ALL
    )"""
