"""Bucketed Parquet folders, which Spark can join on the bucket key without a shuffle.

Spark only supports bucketing through its catalog, so each folder is temporarily registered as an
external table while it is written or opened.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


class BucketSpec(NamedTuple):
    """A layout that hash-partitions rows by ``key`` into ``n_buckets`` buckets."""

    key: str
    n_buckets: int

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket."""
        return df.repartition(self.n_buckets, self.key)

    def write(self, df: DataFrame, path: str) -> None:
        """Write to a new folder. Call ``gather`` first, or every task writes to every bucket."""
        with _temporary_table_name(df.sparkSession) as table:
            writer = df.write.bucketBy(self.n_buckets, self.key)
            writer.saveAsTable(table, format="parquet", path=path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a folder that was written with this bucket spec."""
        with _temporary_table_name(spark) as table:
            spark.sql(
                f"""CREATE TABLE {table} ({schema.toDDL()}) USING parquet
                CLUSTERED BY (`{self.key}`) INTO {self.n_buckets} BUCKETS LOCATION :path""",
                args={"path": path},
            )
            return spark.table(table)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"hearthlog_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
