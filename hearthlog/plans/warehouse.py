"""The stage, model and report layers under one root folder, and the steps that populate them."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from hearthlog.operators.frames import row_counts, union_with_label
from hearthlog.plans import model_build, publishing, stage_load
from hearthlog.plans.catalog_model import CatalogModel
from hearthlog.policy import STANDARD, Policy
from hearthlog.schemas import FEEDS, ISO_UTC, MODEL_SCHEMAS, Feed, Notation
from hearthlog.sources.export_files import Paths, stream_file_listing
from hearthlog.sources.filesystem import Folder
from hearthlog.sources.table_set import TableSet
from hearthlog.streaming.stage import ExportLoader

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Warehouse:
    """The tables under ``root``. Each step commits independently and is safe to rerun.

    Attributes:
        policy: Business rules used by the marts and reports.
        notation: Date and time formats used in the exports.
        namespace: Optional catalog namespace for the model and its marts.
    """

    spark: SparkSession
    root: str
    policy: Policy = STANDARD
    notation: Notation = ISO_UTC
    namespace: str | None = None

    @property
    def stage_root(self) -> str:
        """Root path of the stage tables and export verdicts."""
        return f"{self.root}/stage"

    @property
    def model_root(self) -> str:
        """Root path of the nine model tables."""
        return f"{self.root}/model"

    @property
    def reports_root(self) -> str:
        """Root path of the saved reports."""
        return f"{self.root}/reports"

    def exists(self) -> bool:
        """Return whether anything has been staged under ``root``."""
        return Folder(self.spark, self.stage_root).exists()

    def stage(self, feed: Feed) -> DataFrame:
        """Read a feed's stage table, which is empty before the first load."""
        return stage_load.open_stage(self.spark, self.stage_root, feed).read()

    def verdicts(self) -> DataFrame:
        """Return the ``feed``, record counts and any rejection reason for each submitted export."""
        stages = [
            stage_load.open_stage(self.spark, self.stage_root, feed) for feed in FEEDS
        ]
        return union_with_label(
            {
                stage.feed.name: stage_load.read_verdict_history(stage)
                for stage in stages
            },
            "feed",
        )

    def model(self) -> dict[str, DataFrame]:
        """Return the published model tables by name, all from the same build."""
        tables = TableSet(self.spark, self.model_root)
        return {name: tables.read(name) for name in MODEL_SCHEMAS}

    def report(self, name: str) -> DataFrame:
        """Read a report from the latest complete edition, preserving its row order."""
        return publishing.read_report(self.spark, self.reports_root, name)

    def load(
        self,
        caregiver_paths: Paths,
        carelog_paths: Paths,
        start_from: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Load the CSV exports of both feeds into the stage; see ``stage_load.load_folders``."""
        return stage_load.load_folders(
            self.spark,
            caregiver_paths,
            carelog_paths,
            self.stage_root,
            start_from,
            self.notation,
        )

    def load_listed(
        self,
        caregiver_paths: Paths,
        carelog_paths: Paths,
        start_from: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Load both feeds and return per-export results; see ``stage_load.load_listed_files``."""
        return stage_load.load_listed_files(
            self.spark,
            caregiver_paths,
            carelog_paths,
            self.stage_root,
            start_from,
            self.notation,
        )

    def watch(
        self, feed: Feed, folder: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that loads new exports from a folder; see ``StreamJob.start``."""
        root = stage_load.stage_folder(self.stage_root, feed)
        job = ExportLoader(self.spark, root, feed.written_in(self.notation))
        return job.start(stream_file_listing(self.spark, folder), trigger_interval)

    def settle(self) -> None:
        """Compact the batches loaded by ``watch`` into the stage tables to speed up reads."""
        for feed in FEEDS:
            stage = stage_load.open_stage(self.spark, self.stage_root, feed)
            stage.settle()
            stage.tables.commit()

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and failed jobs. Delete them only while no job runs."""
        roots = [stage_load.stage_folder(self.stage_root, feed) for feed in FEEDS]
        roots += [self.model_root, model_build.blocked_build_root(self.model_root)]
        table_paths = [
            path
            for root in roots
            for path in TableSet(self.spark, root).unused_folders()
        ]
        editions_glob = f"{publishing.REPLACED_EDITIONS}/*"
        return table_paths + Folder(self.spark, self.reports_root).matching(
            editions_glob
        )

    def register(self) -> None:
        """Register the model and marts in ``namespace``. Call again after a policy change."""
        if not self.namespace:
            raise ValueError("the warehouse has no namespace")
        CatalogModel(self.spark, self.namespace, self.model_root).define(self.policy)

    def rebuild_model(self) -> model_build.ModelBuild:
        """Rebuild the model from the stage, publishing it only if its key checks pass."""
        stage_tables = map(self.stage, FEEDS)
        if self.namespace:
            if not self.spark.catalog.tableExists(
                f"{self.namespace}.mart_overtime_by_week"
            ):
                self.register()
            build = CatalogModel(self.spark, self.namespace, self.model_root).rebuild(
                *stage_tables
            )
        else:
            build = model_build.rebuild_model(*stage_tables, self.model_root)
        if not build.published:
            details_path = model_build.blocked_build_root(self.model_root)
            log.error("the model failed its key checks, see %s", details_path)
        return build

    def export_reports(
        self, summaries: publishing.Summaries | None = None
    ) -> DataFrame:
        """Export the ten reports from the published model; see ``publishing.export_reports``."""
        model = TableSet(self.spark, self.model_root)
        visits = model.read("model_carevisit")
        caregivers = model.read("model_caregiver")
        return publishing.export_reports(
            visits, caregivers, self.reports_root, self.policy, summaries
        )

    def create_views(self) -> None:
        """Create temp views for the stage and verdicts, plus the model and marts if published."""
        for feed in FEEDS:
            self.stage(feed).createOrReplaceTempView(feed.stage_name)
        self.verdicts().createOrReplaceTempView(stage_load.VERDICTS)
        if TableSet(self.spark, self.model_root).version:
            for name, table in self.model().items():
                table.createOrReplaceTempView(name)
            publishing.publish_marts(self.spark, self.model_root, self.policy)

    def run(
        self,
        caregiver_paths: Paths,
        carelog_paths: Paths,
        start_from: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Run the pipeline from CSV exports to saved reports; return one metrics row per output.

        Rejected exports do not stop the run. If the model fails its key checks, the run stops,
        returns only the stage metrics, and leaves the previous model and reports in place. To
        recover from an interrupted run, rerun it.
        """
        self.load(caregiver_paths, carelog_paths, start_from)
        null_total = lit(None).cast("double")
        stage_counts = row_counts({feed.stage_name: self.stage(feed) for feed in FEEDS})
        layers = {"stage": stage_counts.select("*", null_total)}
        build = self.rebuild_model()
        if build.published:
            layers["model"] = build.summary(self.spark).select(
                "table_name", "n_rows", null_total
            )
            visits = TableSet(self.spark, self.model_root).read("model_carevisit")
            summaries = publishing.materialize_summaries(visits, self.policy)
            layers["mart"] = publishing.publish_marts(
                self.spark, self.model_root, self.policy, summaries
            )
            layers["report"] = self.export_reports(summaries)
        columns = ("output_name", "n_rows", "control_total")
        return union_with_label(
            {layer: metrics.toDF(*columns) for layer, metrics in layers.items()},
            "layer",
        )
