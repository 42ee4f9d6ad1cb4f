"""Publish marts and export reports from staging tables or end to end from CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from hearthlog.operators.frames import create_summary_table
from hearthlog.plans import publishing
from hearthlog.plans.catalog_model import CatalogModel, catalog_control_totals
from hearthlog.plans.support import run_concurrently
from hearthlog.plans.warehouse import Warehouse
from hearthlog.policy import STANDARD, Policy
from hearthlog.queries import marts, reports
from hearthlog.queries import sql_parts as sql
from hearthlog.queries.ingest import load_caregiver_exports, load_carelog_exports
from hearthlog.queries.inputs import restore_export_files, staged_caregivers, visits
from hearthlog.queries.model import REBUILD_MODEL_SQL, TABLE_ROW_COUNTS_SQL
from hearthlog.schemas import CAREGIVERS, CARELOGS, FEEDS
from hearthlog.sources.data_folder import DataFolder
from hearthlog.sources.scratch import scratch_path
from hearthlog.sources.table_set import TableSet


def _control_totals_sql(label: str, outputs: dict[str, tuple[str, str]]) -> str:
    return sql.union_all(
        f"""SELECT '{name}' AS {label}, count(*) AS n_rows,
            coalesce(sum({control_expr}), 0)::DOUBLE AS control_total FROM ({query})"""
        for name, (query, control_expr) in outputs.items()
    )


def publish_marts(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Write the visit table, create the seven mart views and return counts and control totals."""
    model = TableSet(spark, scratch_path(spark, "model"))
    model.replace("model_carevisit", visits(spark, data_dir))
    model.commit()
    return publishing.publish_marts(spark, model.root, policy)


PUBLISH_MARTS_SQL = _control_totals_sql(
    "mart_name",
    {
        "mart_visit_base": (marts.MART_VISIT_BASE_SQL, "late_by_mins"),
        "mart_completed_visits": (marts.MART_COMPLETED_VISITS_SQL, "actual_mins"),
        "mart_reliability_by_caregiver": (
            marts.MART_RELIABILITY_BY_CAREGIVER_SQL,
            "reliability_issue_rate",
        ),
        "mart_duration_stats": (marts.MART_DURATION_STATS_SQL, "p90_mins"),
        "mart_duration_outliers": (marts.MART_DURATION_OUTLIERS_SQL, "actual_mins"),
        "mart_documentation_consistency": (
            marts.MART_DOCUMENTATION_CONSISTENCY_SQL,
            "median_chars",
        ),
        "mart_overtime_by_week": (marts.MART_OVERTIME_BY_WEEK_SQL, "mins"),
    },
)


def export_reports(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Write the ten standard reports as CSV and return the files' row counts and control totals."""
    caregivers_df = staged_caregivers(spark, data_dir)
    output_path = scratch_path(spark, "reports")
    return publishing.export_reports(
        visits(spark, data_dir), caregivers_df, output_path, policy
    )


EXPORT_REPORTS_SQL = _control_totals_sql(
    "report_name",
    {
        "top_caregivers": (reports.TOP_CAREGIVERS_SQL, "completed"),
        "reliability_issues": (reports.RELIABILITY_ISSUES_SQL, "issue_rate_pct"),
        "duration_summary": (marts.MART_DURATION_STATS_SQL, "avg_mins"),
        "duration_outliers": (marts.MART_DURATION_OUTLIERS_SQL, "actual_mins"),
        "detailed_documenters": (reports.DETAILED_DOCUMENTERS_SQL, "detailed_pct"),
        "invalid_clock_times": (
            reports.INVALID_CLOCK_TIMES_SQL,
            f"(epoch_us(in_at) - epoch_us(out_at)) / {sql.MINUTE}",
        ),
        "extreme_overtime_weeks": (reports.EXTREME_OVERTIME_WEEKS_SQL, "hours"),
        "overtime_by_caregiver": (reports.OVERTIME_BY_CAREGIVER_SQL, "weeks_overtime"),
        "overtime_by_agency": (reports.OVERTIME_BY_AGENCY_SQL, "ot_hours_sum"),
        "shift_overtime_profile": (reports.SHIFT_OVERTIME_PROFILE_SQL, "visits"),
    },
)


def exports_to_reports(
    spark: SparkSession, data_dir: str, policy: Policy = STANDARD
) -> DataFrame:
    """Run the pipeline from CSV exports to saved reports and return metrics for each output."""
    folder = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"), policy)
    stage_paths = {feed.name: folder.stage_path(feed) for feed in FEEDS}
    return warehouse.run(*restore_export_files(folder, FEEDS), start_from=stage_paths)


EXPORTS_TO_REPORTS_SQL = "FROM " + sql.replace_stage_tables(
    f"""
    WITH built AS ({REBUILD_MODEL_SQL})
    FROM (
        SELECT 'stage' AS layer, table_name AS output_name, n_rows, NULL::DOUBLE AS control_total
        FROM ({TABLE_ROW_COUNTS_SQL}) WHERE table_name LIKE 'stage%'
        UNION ALL SELECT 'model', table_name, n_rows, NULL FROM built
        UNION ALL SELECT 'mart', * FROM ({PUBLISH_MARTS_SQL})
        UNION ALL SELECT 'report', * FROM ({EXPORT_REPORTS_SQL})
    ) WHERE layer = 'stage' OR (SELECT bool_and(published) FROM built)""",
    sql.loaded_from_csv("caregiver_csv", CAREGIVERS),
    sql.loaded_from_csv("carelog_csv", CARELOGS),
)


def catalog_warehouse(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = STANDARD,
    namespace: str = "hearthlog_trial",
) -> DataFrame:
    """Publish the model and marts to the catalog and return metrics before and after a load.

    Metrics are read from a separate session. The namespace's tables start empty, and their files
    are kept for the lifetime of the application.
    """
    folder = DataFolder(spark, data_dir)
    catalog = CatalogModel(spark, namespace, scratch_path(spark, "model"))
    catalog.define(policy)

    def rebuild_and_collect_metrics(
        stage_dfs: list[DataFrame], suffix: str
    ) -> DataFrame:
        catalog.rebuild(*stage_dfs)
        metrics_df = catalog_control_totals(spark.newSession(), namespace)
        snapshot_df = create_summary_table(
            spark, metrics_df.collect(), metrics_df.schema
        )
        return snapshot_df.toDF(
            "layer", "object_name", f"rows_{suffix}", f"total_{suffix}"
        )

    before_df = rebuild_and_collect_metrics(
        [folder.stage(feed) for feed in FEEDS], "before"
    )
    loaders = (load_caregiver_exports, load_carelog_exports)
    loaded_dfs = run_concurrently(
        spark, lambda loader: loader(spark, data_dir), loaders
    )
    after_df = rebuild_and_collect_metrics(loaded_dfs, "after")
    return before_df.join(after_df, ["object_name", "layer"]).select(
        "object_name",
        "layer",
        "rows_before",
        "rows_after",
        "total_before",
        "total_after",
    )


_CATALOG_FIGURES = f"""
    WITH built AS ({REBUILD_MODEL_SQL})
    SELECT *, (SELECT bool_and(published) FROM built) AS published FROM (
        SELECT table_name AS object_name, 'model' AS layer, n_rows, NULL::DOUBLE AS total FROM built
        UNION ALL SELECT mart_name, 'mart', n_rows, control_total FROM ({PUBLISH_MARTS_SQL})
    )"""
_NO_ROWS = [f"(FROM {feed.stage_name} LIMIT 0)" for feed in FEEDS]
_LOADED = [sql.loaded_from_csv(table, feed) for table, feed in sql.CSV_TABLES.items()]
CATALOG_WAREHOUSE_SQL = f"""
    SELECT object_name, layer,
        arg_max(n_rows, step) FILTER (step < 2) AS rows_before, arg_max(n_rows, step) AS rows_after,
        arg_max(total, step) FILTER (step < 2) AS total_before, arg_max(total, step) AS total_after
    FROM (
        SELECT 0 AS step, * FROM {sql.replace_stage_tables(_CATALOG_FIGURES, *_NO_ROWS)}
        UNION ALL SELECT 1, * FROM ({_CATALOG_FIGURES})
        UNION ALL SELECT 2, * FROM {sql.replace_stage_tables(_CATALOG_FIGURES, *_LOADED)}
    )
    WHERE published GROUP BY ALL"""
