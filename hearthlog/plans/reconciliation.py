"""Record-level reconciliation of delivered visits, from source export to the marts."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from hearthlog.functions import visits as V
from hearthlog.ingest.cleaning import cast_fields
from hearthlog.model.entities import with_model_names
from hearthlog.operators.skew import skew_join
from hearthlog.policy import STANDARD, Policy
from hearthlog.schemas import CARELOGS
from hearthlog.sources.scratch import materialize, scratch_scope
from hearthlog.sources.table_set import TableSet

log = logging.getLogger(__name__)

OUTCOMES = "record_fates"
OUTCOME_COUNTS = "fate_counts"
# Outcomes of records that are loaded into the stage table.
SURVIVING_OUTCOMES = ("no_caregiver", "unknown_caregiver", "completed", "not_completed")


class ReconciliationError(RuntimeError):
    """The stage table's row count after a load does not match the expected count."""


def classify_record_outcomes(
    raw: DataFrame, caregivers: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Label each raw visit record with its load outcome (``fate``), using the first matching rule.

    A record is dropped if its export is ``rejected``, it is ``keyless``, or it is ``superseded`` by
    a later record (identified by ``superseded_by``). Otherwise it is staged and classified as
    ``no_caregiver``, ``unknown_caregiver``, ``completed`` or ``not_completed``.
    """
    records = materialize(
        with_model_names(cast_fields(raw, CARELOGS)).select(
            "arrival_no",
            "export_id",
            "carelog_id",
            "caregiver_id",
            "is_bad",
            V.is_completed(policy).alias("is_completed"),
        )
    )
    keyed_records = records.filter("carelog_id IS NOT NULL")
    invalid = keyed_records.filter("is_bad").selectExpr("export_id", "true AS rejected")
    rejected_exports = materialize(invalid.distinct())
    latest_arrivals = materialize(
        skew_join(
            keyed_records, rejected_exports, ["export_id"], "arrival_no", "left_anti"
        )
        .groupBy("carelog_id")
        .agg(F.max("arrival_no").alias("last_no"))
    )
    known_caregivers = materialize(
        caregivers.selectExpr("caregiver_id", "true AS is_known")
    )
    for lookup in (rejected_exports, latest_arrivals, known_caregivers):
        records = skew_join(records, lookup, lookup.columns[:1], "arrival_no", "left")
    outcome_sql = """CASE WHEN rejected THEN 'rejected'
        WHEN carelog_id IS NULL THEN 'keyless'
        WHEN arrival_no < last_no THEN 'superseded'
        WHEN caregiver_id IS NULL THEN 'no_caregiver'
        WHEN is_known IS NULL THEN 'unknown_caregiver'
        WHEN is_completed THEN 'completed'
        ELSE 'not_completed' END"""
    return records.withColumn("fate", expr(outcome_sql)).selectExpr(
        "arrival_no",
        "export_id",
        "carelog_id",
        "fate",
        "if(fate = 'superseded', last_no, NULL) AS superseded_by",
    )


def reconcile_load(
    raw: DataFrame,
    caregivers: DataFrame,
    stage_before: DataFrame,
    stage_after: DataFrame,
    root: str,
    policy: Policy = STANDARD,
) -> DataFrame:
    """Write a load's record outcomes and their counts per export, and return the outcomes.

    Raises ``ReconciliationError`` unless the surviving records plus the unchanged staged rows add
    up to the row count of ``stage_after``. Both tables are written even if this check fails, to
    help with debugging.
    """
    tables = TableSet(raw.sparkSession, root)
    with scratch_scope(raw.sparkSession):
        outcomes = tables.replace(
            OUTCOMES, classify_record_outcomes(raw, caregivers, policy)
        )
    counts_by_export = outcomes.groupBy("export_id", "fate").agg(
        count("*").alias("n_records")
    )
    counts = tables.replace(OUTCOME_COUNTS, counts_by_export)
    tables.commit()
    totals = dict(counts.groupBy("fate").sum("n_records").collect())
    log.info(
        "fates of the visit records: %s; per export in %s of %s",
        totals,
        OUTCOME_COUNTS,
        root,
    )

    surviving_records = outcomes.filter(col("fate").isin(*SURVIVING_OUTCOMES))
    n_surviving = sum(totals.get(outcome, 0) for outcome in SURVIVING_OUTCOMES)
    n_unchanged = stage_before.join(
        surviving_records, CARELOGS.key, "left_anti"
    ).count()
    if n_surviving + n_unchanged != (n_staged := stage_after.count()):
        raise ReconciliationError(
            f"{n_surviving} surviving and {n_unchanged} untouched logs, but {n_staged} staged"
        )
    return outcomes
