"""Resumable batch load that applies each export exactly once, even if interrupted."""

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from hearthlog.ingest.cleaning import clean_records
from hearthlog.ingest.stage_table import StageTable
from hearthlog.operators.frames import create_summary_table
from hearthlog.operators.keyed import filter_by_batch_keys
from hearthlog.operators.running import sum_before
from hearthlog.operators.skew import skew_join
from hearthlog.operators.upsert import BY_EXPORT
from hearthlog.schemas import FLAG, NUMBER, schema
from hearthlog.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

LEDGER = "load_ledger"
LEDGER_SCHEMA = schema(
    export_id=NUMBER, loaded=FLAG, inserted=NUMBER, updated=NUMBER, stage_rows=NUMBER
)
_LAST_COUNT = f"{LEDGER}.last_count"


def load_with_ledger(
    raw: DataFrame,
    stage: StageTable,
    exports_per_commit: int = 1000,
    max_exports: int | None = None,
) -> DataFrame:
    """Load exports not yet recorded in the ledger, in ascending order, and return the ledger.

    Each batch of exports is committed atomically with its ledger rows, so an interrupted run leaves
    no export partially applied and loses at most one batch of work. Each batch writes only its own
    keys; the stage table is rewritten once at the end. ``max_exports`` limits the number of exports
    per run, e.g. to fit a maintenance window.

    For each export, the ledger records whether it was ``loaded``, the number of distinct keys
    ``inserted`` and ``updated``, and the resulting stage row count (``stage_rows``).
    """
    feed, tables = stage.feed, stage.tables
    tables.declare(LEDGER, LEDGER_SCHEMA)
    with scratch_scope(raw.sparkSession):
        exports = raw.select("export_id").distinct()
        pending = materialize(
            exports.join(tables.read(LEDGER), "export_id", "left_anti")
        )
        to_load = (
            pending
            if max_exports is None
            else pending.orderBy("export_id").limit(max_exports)
        )
        incoming = skew_join(raw, to_load, ["export_id"], "arrival_no", "left_semi")
        records = materialize(
            clean_records(incoming, feed).sortWithinPartitions("export_id")
        )
        entries = _build_ledger_entries(to_load, records, stage)
        while batch := entries.orderBy("export_id").take(exports_per_commit):
            _commit_group(batch, records, stage)
            entries = entries.filter(col("export_id") > batch[-1].export_id)
        if max_exports is None or pending.count() < max_exports:
            stage.settle()
            tables.commit()
    return tables.read(LEDGER)


def _build_ledger_entries(
    exports: DataFrame, records: DataFrame, stage: StageTable
) -> DataFrame:
    """Compute ledger rows as if exports were applied in order, scanning the staged keys once."""
    key = stage.feed.key
    invalid = records.filter("is_bad").selectExpr("export_id", "false AS loaded")
    rejected_exports = materialize(invalid.distinct())
    accepted = skew_join(
        records, rejected_exports, ["export_id"], "arrival_no", "left_anti"
    )
    first_exports = materialize(
        accepted.groupBy(key).agg(F.min("export_id").alias("export_id"))
    )
    existing_keys = filter_by_batch_keys(
        stage.stored_versions().select(key), first_exports, key
    )
    inserts_by_export = first_exports.join(existing_keys, key, "left_anti").groupBy(
        "export_id"
    )
    key_counts = accepted.groupBy("export_id").agg(count_distinct(key).alias("keys"))
    counts = materialize(
        exports.join(rejected_exports, "export_id", "left")
        .join(inserts_by_export.agg(count("*").alias("inserted")), "export_id", "left")
        .join(key_counts, "export_id", "left")
        .fillna({"loaded": True, "inserted": 0, "keys": 0})
        .withColumn("run", lit(True))
    )
    return materialize(
        sum_before(
            counts, ["run"], ["export_id"], inserted_before=col("inserted")
        ).selectExpr(
            "export_id",
            "loaded",
            "inserted",
            "keys - inserted AS updated",
            f"{_stage_row_count(stage)} + inserted_before + inserted AS stage_rows",
        )
    )


def _stage_row_count(stage: StageTable) -> int:
    """Return the ledger's cached row count, or recount if another job has changed the table."""
    version, n_rows = stage.tables.properties.get(_LAST_COUNT, (None, None))
    return n_rows if version == stage.tables.version else stage.read().count()


def _commit_group(entries: list[Row], records: DataFrame, stage: StageTable) -> None:
    tables = stage.tables
    first = entries[0]
    last = entries[-1]
    rejected_ids = [entry.export_id for entry in entries if not entry.loaded]
    batch_records = records.filter(
        col("export_id").between(first.export_id, last.export_id)
    )
    stage.merge(batch_records.filter(~col("export_id").isin(rejected_ids)), BY_EXPORT)
    tables.append(LEDGER, create_summary_table(tables.spark, entries, LEDGER_SCHEMA))
    tables.properties[_LAST_COUNT] = (tables.version + 1, last.stage_rows)
    tables.commit()
    log.info(
        "finished %s exports %d to %d", stage.feed.name, first.export_id, last.export_id
    )
