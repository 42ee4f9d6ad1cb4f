"""A folder of input tables, each a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hearthlog.schemas import CAREGIVERS, CARELOGS, CSV_RECORDS, Feed

_RAW_TABLES = {CAREGIVERS.name: "caregiver_feed", CARELOGS.name: "carelog_feed"}
_CSV_TABLES = {CAREGIVERS.name: "caregiver_csv", CARELOGS.name: "carelog_csv"}


@dataclass(frozen=True)
class DataFolder:
    """Reader for the stage tables and the incoming records to be loaded into them."""

    spark: SparkSession
    path: str

    def stage_path(self, feed: Feed) -> str:
        """Return the path of a feed's stage table."""
        return f"{self.path}/{feed.stage_name}.parquet"

    def stage(self, feed: Feed) -> DataFrame:
        """Read the stage table produced by previous loads, with one typed row per key."""
        return self.spark.read.schema(feed.stage_schema).parquet(self.stage_path(feed))

    def raw(self, feed: Feed) -> DataFrame:
        """Read new records, already split into string fields and sequenced by ``arrival_no``."""
        path = f"{self.path}/{_RAW_TABLES[feed.name]}.parquet"
        return self.spark.read.schema(feed.raw_schema).parquet(path)

    def raw_stream(self, feed: Feed, files_per_batch: int = 1000) -> DataFrame:
        """Read the raw table as a stream that processes each file once."""
        # A glob pattern lets the streaming source accept a single file as well as a directory.
        pattern = f"{self.path}/{{{_RAW_TABLES[feed.name]}.parquet}}"
        reader = self.spark.readStream.schema(feed.raw_schema)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)

    def csv_records(self, feed: Feed) -> DataFrame:
        """Read new exports as archived CSV text, one row per header or record."""
        path = f"{self.path}/{_CSV_TABLES[feed.name]}.parquet"
        return self.spark.read.schema(CSV_RECORDS).parquet(path)
