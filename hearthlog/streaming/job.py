"""Base class for streaming jobs that apply each micro-batch to stored tables exactly once.

Corrections arrive months late and must not be dropped, so no watermark could safely evict entries
from the state store. Jobs therefore keep state in tables on shared storage, not on the executors.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthlog.sources.scratch import scratch_scope
from hearthlog.sources.table_set import TableSet


@dataclass(frozen=True)
class StreamJob(ABC):
    """A job that incrementally updates the tables under ``root`` and resumes from them on restart.

    The batch ID is committed together with the batch's writes. If Spark replays that batch after
    a failure, the replay is detected and skipped.
    """

    spark: SparkSession
    root: str

    @abstractmethod
    def prepare(self, tables: TableSet) -> None:
        """Create the job's tables if they do not exist."""

    @abstractmethod
    def apply(self, tables: TableSet, batch_df: DataFrame) -> None:
        """Update the tables with one micro-batch."""

    @abstractmethod
    def result(self, tables: TableSet) -> DataFrame:
        """Build the job's output from its tables."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``).

        Without an interval, process the available input and stop.
        """
        tables = TableSet(self.spark, self.root)
        self.prepare(tables)
        tables.commit()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{tables.root}/_progress/{self._name}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all pending input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to call while the job runs."""
        return self.result(TableSet(self.spark, self.root))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply and commit a micro-batch, skipping it if it is already committed."""
        tables = TableSet(self.spark, self.root)
        last_batch_property = f"{self._name}.last_batch"
        if batch_id > tables.properties.get(last_batch_property, -1):
            with scratch_scope(self.spark):
                self.apply(tables, batch_df)
            tables.properties[last_batch_property] = batch_id
            tables.commit()

    @property
    def _name(self) -> str:
        return type(self).__name__
