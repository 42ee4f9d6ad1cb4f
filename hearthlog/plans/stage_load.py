"""Load exports into the stage tables, accepting or rejecting each export atomically."""

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    min_by,
    when,
    zeroifnull,
)

from hearthlog.ingest.cleaning import get_loadable_records, cast_fields
from hearthlog.ingest.csv_records import (
    IS_READABLE,
    resolve_header_layouts,
    get_malformed_records,
    parse_records,
    get_well_formed_records,
)
from hearthlog.ingest.stage_table import StageTable
from hearthlog.operators.frames import union_with_label
from hearthlog.operators.skew import skew_join
from hearthlog.operators.upsert import BY_ARRIVAL, BY_FILE
from hearthlog.plans.support import log_findings, run_concurrently
from hearthlog.schemas import (
    CAREGIVERS,
    CARELOGS,
    FEEDS,
    FLAG,
    ISO_UTC,
    NUMBER,
    TEXT,
    Feed,
    Notation,
    schema,
)
from hearthlog.sources.export_files import (
    FILE_LISTING_SCHEMA,
    Paths,
    as_path_list,
    list_files,
    read_export_files,
)
from hearthlog.sources.scratch import materialize, scratch_scope
from hearthlog.sources.table_set import TableSet

log = logging.getLogger(__name__)

# Audit tables stored alongside each stage table.
VERDICTS = "export_verdicts"
MALFORMED = "malformed_records"
LAST_LISTED = "last_listed_files"
_READ_FILES = "bulk_loaded_files"

_VERDICT_SCHEMA = schema(
    export_id=NUMBER,
    loaded=FLAG,
    accepted=NUMBER,
    skipped=NUMBER,
    malformed=NUMBER,
    bad_rows=NUMBER,
    reason=TEXT,
    path=TEXT,
    list_no=NUMBER,
)


class ExportValidation(NamedTuple):
    """Typed ``records`` with non-null keys from valid exports, and per-export ``verdicts``."""

    records: DataFrame
    verdicts: DataFrame


def stage_folder(root: str, feed: Feed) -> str:
    """Return a feed's stage path under ``root``. Feeds are stored and committed separately."""
    return f"{root}/{feed.name}"


def open_stage(
    spark: SparkSession, root: str, feed: Feed, start_from: str | None = None
) -> StageTable:
    """Open a feed's stage table under ``root``."""
    return StageTable(TableSet(spark, stage_folder(root, feed)), feed, start_from)


def extract_fields(records: DataFrame, feed: Feed, tables: TableSet) -> DataFrame:
    """Return the string fields of well-formed CSV records; store and log malformed records."""
    parsed = parse_records(records, feed)
    malformed = tables.replace(MALFORMED, get_malformed_records(parsed))
    tables.commit()
    log_findings(
        log, f"malformed {feed.name} record", malformed, f"{MALFORMED} in {tables.root}"
    )
    return get_well_formed_records(parsed, feed)


def compute_export_verdicts(typed_records: DataFrame, feed: Feed) -> DataFrame:
    """Aggregate typed CSV records into counts, load status and rejection reason per export.

    An export is rejected if any record is malformed, or has a non-null key and an invalid value.
    ``reason`` describes the first such record.
    """
    has_key = isnotnull(feed.key)
    is_invalid = has_key & col("is_bad")
    value_error = expr("concat('bad ', get(bad_values, 0).column_name)")
    error = coalesce("defect", when(is_invalid, value_error))
    reason = concat(lit("record "), "record_no", lit(": "), error)
    return typed_records.groupBy("export_id").agg(
        (count(error) == 0).alias("loaded"),
        count_if(has_key).alias("accepted"),
        count_if(~has_key & expr(IS_READABLE)).alias("skipped"),
        count("defect").alias("malformed"),
        count_if(is_invalid).alias("bad_rows"),
        min_by(reason, when(isnotnull(error), col("record_no"))).alias("reason"),
    )


def check_exports(records: DataFrame, feed: Feed) -> DataFrame:
    """Dry-run a load of CSV records, returning each export's verdict and header mismatches."""
    verdicts = compute_export_verdicts(
        cast_fields(parse_records(records, feed), feed), feed
    )
    headers = resolve_header_layouts(records, feed).select(
        "export_id", "missing_columns", "extra_columns"
    )
    return verdicts.join(headers, "export_id")


def read_verdict_history(stage: StageTable) -> DataFrame:
    """Read the export verdicts from all CSV loads into a stage table."""
    stage.tables.declare(VERDICTS, _VERDICT_SCHEMA)
    return stage.tables.read(VERDICTS)


def read_processed_files(stage: StageTable) -> DataFrame:
    """Return the files already processed for a stage table, as ``FILE_LISTING_SCHEMA`` rows."""
    stage.tables.declare(_READ_FILES, FILE_LISTING_SCHEMA)
    return stage.tables.read(_READ_FILES)


def validate_exports(
    records: DataFrame, stage: StageTable, exports: DataFrame | None = None
) -> ExportValidation:
    """Validate CSV records, add the verdicts to the stage's next commit, and log rejections.

    If the ``exports`` of an ``ExportBatch`` are provided, each verdict includes its source file.
    """
    feed, tables = stage.feed, stage.tables
    typed_records = materialize(cast_fields(parse_records(records, feed), feed))
    verdicts = compute_export_verdicts(typed_records, feed)
    tables.declare(VERDICTS, _VERDICT_SCHEMA)
    verdicts = tables.append(
        VERDICTS, verdicts.join(exports, "export_id") if exports else verdicts
    )
    rejected = verdicts.filter("NOT loaded")
    reasons = rejected.select("path" if exports else "export_id", "reason")
    log_findings(
        log, f"rejected {feed.name} export", reasons, f"{VERDICTS} in {tables.root}"
    )
    keyed_records = typed_records.filter(isnotnull(feed.key))
    rejected_ids = rejected.select("export_id")
    return ExportValidation(
        skew_join(keyed_records, rejected_ids, ["export_id"], "record_no", "left_anti"),
        verdicts,
    )


def validate_files(paths: Paths, stage: StageTable) -> ExportValidation:
    """Run ``validate_exports`` on files or folders and record the files as processed."""
    spark = stage.tables.spark
    stage.tables.append(_READ_FILES, list_files(spark, paths), fold=DataFrame.distinct)
    batch = read_export_files(spark, paths)
    return validate_exports(batch.records, stage, batch.exports)


def load_exports(records: DataFrame, stage: StageTable) -> DataFrame:
    """Upsert CSV records into a stage table and commit. The upsert is idempotent.

    Returns one row with file counts, record counts for the loaded files, and the stage row count.
    """
    with scratch_scope(records.sparkSession):
        return _load_validated(validate_exports(records, stage), stage)


def load_raw_records(raw_records: DataFrame, stage: StageTable) -> DataFrame:
    """Upsert records already split into string fields, commit, and return the updated stage."""
    with scratch_scope(raw_records.sparkSession):
        stage.upsert(get_loadable_records(raw_records, stage.feed), BY_ARRIVAL)
    stage.tables.commit()
    return stage.read()


def load_folders(
    spark: SparkSession,
    caregiver_paths: Paths,
    carelog_paths: Paths,
    root: str,
    start_from: Mapping[str, str] | None = None,
    notation: Notation = ISO_UTC,
) -> DataFrame:
    """Load both feeds' CSV files into the stage under ``root`` and return counts per feed.

    Each feed accepts a file, a folder, or a list of them applied in order. A missing stage table
    is created empty, or initialized from the Parquet path that ``start_from`` maps to the feed's
    name.
    """
    paths = {CAREGIVERS.name: caregiver_paths, CARELOGS.name: carelog_paths}
    return _load_both_feeds(
        spark, paths, root, start_from or {}, notation, _load_validated
    )


def load_listed_files(
    spark: SparkSession,
    caregiver_paths: Paths,
    carelog_paths: Paths,
    root: str,
    start_from: Mapping[str, str] | None = None,
    notation: Notation = ISO_UTC,
) -> DataFrame:
    """Load files as in ``load_folders``, but return one row per export instead of per feed.

    ``list_no`` is the export's position in the concatenated path lists. ``loaded`` and ``reason``
    are its verdict, and ``winning_rows`` counts the staged rows whose latest record it supplied.
    ``exit_status`` is 1 on all rows if any export was rejected, and 0 otherwise.
    """

    def load_with_results(screening: ExportValidation, stage: StageTable) -> DataFrame:
        latest_exports = screening.records.groupBy(stage.feed.key).agg(
            F.max("export_id")
        )
        latest_counts = (
            latest_exports.toDF("key", "export_id").groupBy("export_id").count()
        )
        results = stage.tables.replace(
            LAST_LISTED, screening.verdicts.join(latest_counts, "export_id", "left")
        )
        _load_validated(screening, stage)
        return results

    paths = {CAREGIVERS.name: caregiver_paths, CARELOGS.name: carelog_paths}
    results = _load_both_feeds(
        spark, paths, root, start_from or {}, notation, load_with_results
    )
    list_offset = when(col("feed") == CARELOGS.name, len(as_path_list(caregiver_paths)))
    return results.select(
        "feed",
        "path",
        (col("list_no") + list_offset.otherwise(0)).alias("list_no"),
        "loaded",
        "reason",
        zeroifnull("count").alias("winning_rows"),
        results.selectExpr("int(bool_or(NOT loaded))").scalar().alias("exit_status"),
    )


def _load_both_feeds(
    spark: SparkSession,
    paths: Mapping[str, Paths],
    root: str,
    start_from: Mapping[str, str],
    notation: Notation,
    load_fn: Callable[[ExportValidation, StageTable], DataFrame],
) -> DataFrame:
    def load_feed(feed: Feed) -> DataFrame:
        stage = open_stage(
            spark, root, feed.written_in(notation), start_from.get(feed.name)
        )
        with scratch_scope(spark):
            return load_fn(validate_files(paths[feed.name], stage), stage)

    return union_with_label(
        dict(zip(paths, run_concurrently(spark, load_feed, FEEDS))), "feed"
    )


def _load_validated(screening: ExportValidation, stage: StageTable) -> DataFrame:
    counts = screening.verdicts.selectExpr(
        "count_if(loaded) AS files_loaded",
        "count_if(NOT loaded) AS files_rejected",
        "zeroifnull(sum(accepted) FILTER (WHERE loaded)) AS accepted",
        "zeroifnull(sum(skipped) FILTER (WHERE loaded)) AS skipped",
    )
    totals = counts.first()
    if totals.accepted:
        stage.upsert(screening.records, BY_FILE)
    stage.tables.commit()
    log.info("loaded %s: %s", stage.feed.name, totals.asDict())
    return counts.withColumn("stage_rows", stage.read().selectExpr("count(*)").scalar())
