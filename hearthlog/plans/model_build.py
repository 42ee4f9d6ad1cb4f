"""Build the model from the stage tables and publish it only if its key constraints hold."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthlog.model.entities import build_caregiver_table, build_visit_table
from hearthlog.model.integrity import find_model_violations, find_violating_rows
from hearthlog.model.lookups import build_all_lookups, diff_lookups, merge_lookup
from hearthlog.operators.frames import create_summary_table, union_all
from hearthlog.plans.support import log_findings, run_concurrently
from hearthlog.schemas import (
    CAREGIVERS,
    CARELOGS,
    FLAG,
    MODEL_SCHEMAS,
    NUMBER,
    TEXT,
    schema,
)
from hearthlog.sources.scratch import materialize, materialize_with_count
from hearthlog.sources.table_set import TableSet

log = logging.getLogger(__name__)

VIOLATIONS = "violations"


@dataclass(frozen=True)
class ModelBuild:
    """Per-table counts of rows built (``rows``) and rows failing key checks (``violations``)."""

    rows: Mapping[str, int]
    violations: Mapping[str, int]

    @property
    def published(self) -> bool:
        """Whether the build has replaced the previous model."""
        return not any(self.violations.values())

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return a build summary with one row per model table."""
        rows = [
            (name, n, self.violations[name], self.published)
            for name, n in self.rows.items()
        ]
        summary_schema = schema(
            table_name=TEXT, n_rows=NUMBER, n_violations=NUMBER, published=FLAG
        )
        return create_summary_table(spark, rows, summary_schema)


def blocked_build_root(root: str) -> str:
    """Return the path of the table set with diagnostics for the model's last blocked build."""
    return f"{root}/blocked"


def build_model_tables(
    caregivers: DataFrame, carelogs: DataFrame
) -> dict[str, DataFrame]:
    """Build the nine model tables from the two stage tables, keyed by table name."""
    lookups = build_all_lookups(caregivers, carelogs)
    return {
        **lookups,
        "model_caregiver": build_caregiver_table(caregivers, lookups),
        "model_carevisit": build_visit_table(carelogs),
    }


def rebuild_model(caregivers: DataFrame, carelogs: DataFrame, root: str) -> ModelBuild:
    """Write all nine tables, validate key constraints on the written data, and publish atomically.

    If a constraint is violated, readers keep the previous model. The violating values and rows are
    logged and stored under ``blocked_build_root``: values as ``violations``, and rows under the
    name of their source table.
    """
    spark = caregivers.sparkSession
    stage_tables = {CAREGIVERS.stage_name: caregivers, CARELOGS.stage_name: carelogs}
    log.info("building the model from %s", count_table_rows(stage_tables))

    tables = TableSet(spark, root)
    model = _write_all(tables, build_model_tables(caregivers, carelogs))
    violations, n_invalid_values = materialize_with_count(find_model_violations(model))
    violation_counts = dict.fromkeys(model, 0)
    if n_invalid_values:
        violation_counts |= _report_blocked_build(
            spark, root, violations, find_violating_rows(model, violations)
        )
    else:
        tables.commit()
    build = ModelBuild(count_table_rows(model), violation_counts)
    log.info(
        "%s the model: %s", "published" if build.published else "withheld", build.rows
    )
    return build


def refresh_model(caregivers: DataFrame, carelogs: DataFrame, root: str) -> DataFrame:
    """Run ``rebuild_model`` and report each table's published row count before and after."""
    spark = caregivers.sparkSession
    before = published_row_counts(spark, root)
    build = rebuild_model(caregivers, carelogs, root)
    after = published_row_counts(spark, root)
    rows = [
        (t, before.get(t), n, build.published, after.get(t))
        for t, n in build.rows.items()
    ]
    summary_schema = schema(
        table_name=TEXT,
        rows_before=NUMBER,
        rows_built=NUMBER,
        refreshed=FLAG,
        rows_after=NUMBER,
    )
    return create_summary_table(spark, rows, summary_schema)


def merge_lookups(caregivers: DataFrame, carelogs: DataFrame, root: str) -> DataFrame:
    """Merge staged IDs, labels and location names into the lookup tables under ``root``.

    No rows are deleted and no statuses are renumbered, so previously assigned IDs stay valid.
    Returns every key with its merge result: ``added``, ``kept`` or ``unused``.
    """
    spark = caregivers.sparkSession
    tables = TableSet(spark, root)
    # Materialize the few distinct organisations so the care logs are scanned only once.
    organisations = materialize(
        carelogs.select("franchisor_id", "agency_id").distinct()
    )
    new = build_all_lookups(caregivers, organisations)
    if tables.version == 0:
        existing = {name: df.limit(0) for name, df in new.items()}
        new = _write_all(tables, new)
    else:
        existing = {name: tables.read(name) for name in new}
        _write_all(
            tables,
            {name: merge_lookup(name, existing[name], new[name]) for name in new},
        )
    tables.commit()
    return diff_lookups(existing, new)


def published_row_counts(spark: SparkSession, root: str) -> dict[str, int]:
    """Return the row count of each published model table, or an empty dict if there are none."""
    tables = TableSet(spark, root)
    return count_table_rows(
        {name: tables.read(name) for name in MODEL_SCHEMAS if name in tables}
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each table in a single job."""
    tagged = [
        df.select(lit(i).alias("table_no")) for i, df in enumerate(tables.values())
    ]
    counts = (
        dict(union_all(tagged).groupBy("table_no").count().collect()) if tagged else {}
    )
    return {name: counts.get(i, 0) for i, name in enumerate(tables)}


def _write_all(tables: TableSet, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    def write_table(name: str) -> DataFrame:
        return tables.replace(name, dfs[name].to(MODEL_SCHEMAS[name]))

    return dict(zip(dfs, run_concurrently(tables.spark, write_table, dfs)))


def _report_blocked_build(
    spark: SparkSession,
    root: str,
    violations: DataFrame,
    violating_rows: Mapping[str, DataFrame],
) -> dict[str, int]:
    report = TableSet(spark, blocked_build_root(root))
    for name in MODEL_SCHEMAS:
        report.forget(name)
    report.replace(VIOLATIONS, violations)
    written = {name: report.replace(name, df) for name, df in violating_rows.items()}
    report.commit()
    for name, df in written.items():
        ids = df.select(df.columns[:2])
        log_findings(
            log, f"{name} row blocks publishing", ids, f"{name} in {report.root}"
        )
    return count_table_rows(written)
