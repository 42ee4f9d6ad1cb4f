"""Streaming upserts into a stage table from a landing directory or a stream of records.

Each batch writes only the keys it contains. The ordering value of the latest record is stored with
each key, so batches can arrive out of order.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, coalesce, col, expr, struct

from hearthlog.ingest.cleaning import get_invalid_records, get_valid_records
from hearthlog.ingest.stage_table import StageTable
from hearthlog.operators.frames import create_summary_table
from hearthlog.operators.keyed import filter_by_batch_keys
from hearthlog.operators.upsert import BY_ARRIVAL, BY_FILE_NAME
from hearthlog.plans.stage_load import (
    read_processed_files,
    read_verdict_history,
    validate_files,
)
from hearthlog.plans.support import log_findings
from hearthlog.schemas import NUMBER, TEXT, Feed, schema
from hearthlog.sources.export_files import FILE_LISTING_SCHEMA
from hearthlog.sources.export_names import (
    get_export_path,
    is_completion_marker,
    natural_sort_key,
)
from hearthlog.sources.table_set import TableSet
from hearthlog.streaming.job import StreamJob

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine"
LATE_PART_FILES_TABLE = "late_pieces"


@dataclass(frozen=True)
class _StageJob(StreamJob):
    feed: Feed
    start_from: str | None = None

    def prepare(self, tables: TableSet) -> None:
        StageTable(tables, self.feed, self.start_from)

    def result(self, tables: TableSet) -> DataFrame:
        return StageTable(tables, self.feed).read()


@dataclass(frozen=True)
class ExportLoader(_StageJob):
    """Load each export from ``stream_file_listing`` atomically and record its validation result.

    Exports are ordered by name, regardless of arrival time. A multipart export is loaded when its
    completion marker arrives. Part files that arrive after that are logged and recorded in
    ``LATE_PART_FILES_TABLE``; a new marker then reloads the export. Files already processed by a
    bulk load are skipped, so the job can continue where one left off.

    ``receipts`` optionally supplies record receipt times, as returned by
    ``export_files.get_receipt_times``.
    """

    receipts: DataFrame | None = None

    def apply(self, tables: TableSet, batch_df: DataFrame) -> None:
        stage = StageTable(tables, self.feed)
        processed_df = filter_by_batch_keys(
            read_processed_files(stage), batch_df, "path"
        )
        # Safe to collect: a batch lists at most ``files_per_batch`` files.
        new_files = (
            batch_df.join(processed_df, FILE_LISTING_SCHEMA.fieldNames(), "left_anti")
            .withColumns(
                {"export": get_export_path("path"), "name": get_export_path("name")}
            )
            .withColumn(
                "completes", is_completion_marker("path") | expr("export = path")
            )
            .collect()
        )
        names_by_path = {file.export: file.name for file in new_files if file.completes}
        if part_files := [
            file for file in new_files if file.export not in names_by_path
        ]:
            self._report_late(stage, part_files)
        if names_by_path:
            self._load(stage, names_by_path)

    def _load(self, stage: StageTable, names_by_path: dict[str, str]) -> None:
        records_df, validation_df = validate_files(list(names_by_path), stage)
        indexed_names = enumerate(names_by_path.values(), 1)
        names_df = create_summary_table(
            self.spark, indexed_names, schema(list_no=NUMBER, name=TEXT)
        )
        sort_keys_df = validation_df.join(names_df, "list_no").select(
            "export_id", "name", natural_sort_key("name").alias("name_place")
        )
        records_df = records_df.join(broadcast(sort_keys_df), "export_id")
        if self.receipts is not None:
            batch_receipts_df = self.receipts.filter(
                col("name").isin(*names_by_path.values())
            )
            logged_times_df = batch_receipts_df.withColumnRenamed(
                "received_at", "logged_at"
            )
            records_df = records_df.join(
                logged_times_df, ["name", "record_no"], "left"
            ).withColumn("received_at", coalesce("logged_at", "received_at"))
        stage.merge(records_df, BY_FILE_NAME)

    def _report_late(self, stage: StageTable, part_files: list[Row]) -> None:
        rows = [(file.export, file.path) for file in part_files]
        part_files_df = create_summary_table(
            self.spark, rows, schema(path=TEXT, piece=TEXT)
        )
        late_df = part_files_df.join(read_verdict_history(stage), "path", "left_semi")
        location = f"{LATE_PART_FILES_TABLE} in {stage.tables.root}"
        description = "piece landed after its export was read"
        log_findings(
            log,
            description,
            stage.tables.append(LATE_PART_FILES_TABLE, late_df),
            location,
        )


@dataclass(frozen=True)
class RecordLoader(_StageJob):
    """Upsert individual raw records, writing invalid ones unchanged to ``QUARANTINE_TABLE``."""

    def apply(self, tables: TableSet, batch_df: DataFrame) -> None:
        invalid_df = get_invalid_records(
            batch_df.withColumn("as_sent", struct("*")), self.feed
        )
        bad_columns = col("bad_values.column_name").alias("bad_columns")
        tables.append(QUARANTINE_TABLE, invalid_df.select("as_sent.*", bad_columns))
        StageTable(tables, self.feed).merge(
            get_valid_records(batch_df, self.feed), BY_ARRIVAL
        )
