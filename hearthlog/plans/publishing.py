"""Publish marts and reports, with row counts and control totals for downstream validation."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from hearthlog.analytics import marts, reports
from hearthlog.operators.frames import union_with_label
from hearthlog.plans.support import run_concurrently
from hearthlog.policy import STANDARD, Policy
from hearthlog.sources.filesystem import Folder
from hearthlog.sources.scratch import materialize, scratch_scope
from hearthlog.sources.table_set import CSV_WITH_HEADER, TableSet

log = logging.getLogger(__name__)

# The column summed to compute each mart's control total.
MART_CONTROLS = {
    "mart_visit_base": "late_by_mins",
    "mart_completed_visits": "actual_mins",
    "mart_reliability_by_caregiver": "reliability_issue_rate",
    "mart_duration_stats": "p90_mins",
    "mart_duration_outliers": "actual_mins",
    "mart_documentation_consistency": "median_chars",
    "mart_overtime_by_week": "mins",
}

# The SQL expression summed to compute each report's control total.
REPORT_CONTROLS = {
    "top_caregivers": "completed",
    "reliability_issues": "issue_rate_pct",
    "duration_summary": "avg_mins",
    "duration_outliers": "actual_mins",
    "detailed_documenters": "detailed_pct",
    "invalid_clock_times": "(unix_micros(in_at) - unix_micros(out_at)) / 60e6",
    "extreme_overtime_weeks": "hours",
    "overtime_by_caregiver": "weeks_overtime",
    "overtime_by_agency": "ot_hours_sum",
    "shift_overtime_profile": "visits",
}

# Spark and Hadoop ignore files and directories whose names start with an underscore.
REPLACED_EDITIONS = "_replaced"
_SCHEMA_FILE = "_schema.json"

Summaries = Mapping[str, DataFrame]

_SUMMARIES = {
    "mart_reliability_by_caregiver": marts.reliability_by_caregiver,
    "mart_duration_stats": marts.duration_stats,
    "mart_duration_outliers": marts.duration_outliers,
    "mart_documentation_consistency": marts.documentation_consistency,
    "overtime_weeks": marts.overtime_weeks,
}
_SHARED_BY_REPORTS = ("mart_reliability_by_caregiver", "overtime_weeks")


def publish_marts(
    spark: SparkSession,
    model_root: str,
    policy: Policy = STANDARD,
    summaries: Summaries | None = None,
) -> DataFrame:
    """Register the seven marts as temporary views over the published ``model_carevisit``.

    Existing views with the same names are replaced. Returns each view's row count and control
    total. For marts included in ``summaries``, these are computed from the materialized data.
    """
    visits = TableSet(spark, model_root).read("model_carevisit")
    for name, build_mart in marts.MARTS.items():
        build_mart(visits, policy).createOrReplaceTempView(name)
    materialized = summaries or {}
    return mart_control_totals(
        {name: materialized.get(name) or spark.table(name) for name in marts.MARTS}
    )


def mart_control_totals(mart_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``mart_name``, ``n_rows`` and ``control_total`` for each mart."""
    return _control_totals(mart_dfs, MART_CONTROLS, "mart_name")


def materialize_summaries(
    visits: DataFrame,
    policy: Policy = STANDARD,
    names: Sequence[str] = tuple(_SUMMARIES),
) -> Summaries:
    """Materialize small, expensive summary tables once so that several outputs can reuse them."""

    def materialize_summary(name: str) -> DataFrame:
        return materialize(_SUMMARIES[name](visits, policy))

    return dict(
        zip(names, run_concurrently(visits.sparkSession, materialize_summary, names))
    )


def export_reports(
    visits: DataFrame,
    caregivers: DataFrame,
    root: str,
    policy: Policy = STANDARD,
    summaries: Summaries | None = None,
) -> DataFrame:
    """Write the ten reports to ``<root>/<report>/`` as CSV with headers, preserving row order.

    All reports are written to a temporary directory first; any failure there aborts the export and
    leaves existing output unchanged. They then replace the previous reports, which are archived
    under ``REPLACED_EDITIONS``. Returns each report's row count and control total, computed from
    the written files.
    """
    spark = visits.sparkSession
    folder = Folder(spark, root)
    with scratch_scope(spark), folder.temporary_subfolder("_draft") as tmp_dir:
        shared_summaries = summaries or materialize_summaries(
            visits, policy, _SHARED_BY_REPORTS
        )
        builders = _standard_report_builders(
            visits, caregivers, policy, shared_summaries
        )

        def write_report(name: str) -> None:
            df = builders[name]()
            df.write.save(
                f"{tmp_dir}/{name}",
                format=CSV_WITH_HEADER.name,
                **CSV_WITH_HEADER.options,
            )
            folder.create_text(f"{tmp_dir}/{name}/{_SCHEMA_FILE}", df.schema.json())

        run_concurrently(spark, write_report, builders)
        archive_dir = f"{REPLACED_EDITIONS}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
        for name in builders:
            if folder.exists(name):
                folder.move(name, f"{archive_dir}/{name}")
            folder.move(f"{tmp_dir}/{name}", name)
            log.info("saved %s/%s", folder.uri, name)
    saved_reports = {
        name: _read_saved_report(spark, folder, name) for name in REPORT_CONTROLS
    }
    return _control_totals(saved_reports, REPORT_CONTROLS, "report_name")


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a saved report with its original schema and row order."""
    df = _read_saved_report(spark, Folder(spark, root), name)
    position = struct("_metadata.file_name", monotonically_increasing_id())
    return df.withColumn("_place", position).orderBy("_place").drop("_place")


def _read_saved_report(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    if not folder.exists(f"{name}/{_SCHEMA_FILE}"):
        raise LookupError(f"{folder.uri} holds no report {name}")
    schema = StructType.fromJson(json.loads(folder.read_text(f"{name}/{_SCHEMA_FILE}")))
    reader = spark.read.options(
        **CSV_WITH_HEADER.options, **CSV_WITH_HEADER.read_options
    )
    return reader.load(f"{folder.uri}/{name}", CSV_WITH_HEADER.name, schema)


def _standard_report_builders(
    visits: DataFrame, caregivers: DataFrame, policy: Policy, summaries: Summaries
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each report, reusing materialized summaries where available."""

    def get_summary(name: str) -> DataFrame:
        return summaries.get(name) or _SUMMARIES[name](visits, policy)

    reliability, weeks = map(get_summary, _SHARED_BY_REPORTS)
    return {
        "top_caregivers": partial(reports.top_caregivers, reliability),
        "reliability_issues": partial(reports.reliability_issues, reliability, policy),
        "duration_summary": partial(get_summary, "mart_duration_stats"),
        "duration_outliers": lambda: reports.duration_outliers(
            get_summary("mart_duration_outliers")
        ),
        "detailed_documenters": lambda: reports.detailed_documenters(
            get_summary("mart_documentation_consistency"), policy
        ),
        "invalid_clock_times": partial(reports.invalid_clock_times, visits),
        "extreme_overtime_weeks": partial(
            reports.extreme_overtime_weeks, weeks, policy
        ),
        "overtime_by_caregiver": partial(reports.overtime_by_caregiver, weeks, policy),
        "overtime_by_agency": partial(
            reports.overtime_by_agency, weeks, caregivers, policy
        ),
        "shift_overtime_profile": partial(
            reports.shift_overtime_profile, visits, policy
        ),
    }


def _control_totals(
    tables: Mapping[str, DataFrame], control_exprs: Mapping[str, str], label_col: str
) -> DataFrame:
    totals = {
        name: df.agg(
            count("*").alias("n_rows"),
            zeroifnull(F.sum(expr(control_exprs[name])))
            .cast("double")
            .alias("control_total"),
        )
        for name, df in tables.items()
    }
    return union_with_label(totals, label_col)
