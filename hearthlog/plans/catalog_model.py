"""Register the model and its marts in the catalog so they can be queried without storage paths."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthlog.analytics.mart_views import build_mart_queries
from hearthlog.operators.frames import row_counts, union_with_label
from hearthlog.plans import model_build
from hearthlog.plans.publishing import MART_CONTROLS, mart_control_totals
from hearthlog.policy import STANDARD, Policy
from hearthlog.schemas import MODEL_SCHEMAS
from hearthlog.sources.filesystem import Folder
from hearthlog.sources.table_set import TableSet


@dataclass(frozen=True)
class CatalogModel:
    """Nine external tables and seven views in a ``namespace`` of the session's catalog.

    The tables point to the model directories under ``root``. A refresh updates the table locations
    without copying data or redefining the views. Locations are updated one table at a time, and a
    session that has already read a table needs ``REFRESH TABLE`` to see its new location.
    """

    spark: SparkSession
    namespace: str
    root: str

    def define(self, policy: Policy = STANDARD) -> None:
        """Create missing catalog objects, update table locations, and replace the mart views."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}")
        for name, path in self._locations().items():
            self.spark.sql(
                f"""CREATE TABLE IF NOT EXISTS {self.namespace}.{name}
                ({MODEL_SCHEMAS[name].toDDL()}) USING parquet LOCATION :path""",
                args={"path": path},
            )
        self._follow_model()
        for name, query in build_mart_queries(
            f"{self.namespace}.model_carevisit", policy
        ).items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.namespace}.{name} AS {query}")

    def rebuild(
        self, caregivers: DataFrame, carelogs: DataFrame
    ) -> model_build.ModelBuild:
        """Run ``model_build.rebuild_model`` and update table locations only if it publishes."""
        build = model_build.rebuild_model(caregivers, carelogs, self.root)
        if build.published:
            self._follow_model()
        return build

    def _follow_model(self) -> None:
        for name, path in self._locations().items():
            statement = f"ALTER TABLE {self.namespace}.{name} SET LOCATION :path"
            self.spark.sql(statement, args={"path": path})

    def _locations(self) -> dict[str, str]:
        """Return each table's latest published location, or an empty directory if unpublished."""
        model = TableSet(self.spark, self.root)
        folder = Folder(self.spark, self.root)
        return {
            name: (
                model.paths(name)[0]
                if name in model
                else folder.subfolder(f"{name}/empty")
            )
            for name in MODEL_SCHEMAS
        }


def catalog_control_totals(spark: SparkSession, namespace: str) -> DataFrame:
    """Return ``layer``, ``object_name``, ``n_rows`` and ``control_total`` per catalog object."""
    model_counts = row_counts(
        {name: spark.table(f"{namespace}.{name}") for name in MODEL_SCHEMAS}
    )
    totals = {
        "model": model_counts.withColumn("control_total", lit(None).cast("double")),
        "mart": mart_control_totals(
            {name: spark.table(f"{namespace}.{name}") for name in MART_CONTROLS}
        ),
    }
    columns = ("object_name", "n_rows", "control_total")
    return union_with_label(
        {layer: df.toDF(*columns) for layer, df in totals.items()}, "layer"
    )
