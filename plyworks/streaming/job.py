"""Base class for streaming jobs, with their shared table directory, checkpoint and state store configuration."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plyworks.runtime.folders import literal
from plyworks.runtime.session import configured
from plyworks.schemas import INPUT_TABLES

# Corrections can arrive years late, so no watermark evicts state. Use RocksDB to keep it on disk instead of the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """A job that updates tables incrementally and resumes from its checkpoint when restarted on the same directory."""

    # Input tables consumed as streams, in the order of the arguments to ``writer``.
    FEEDS: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the query over the input streams and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def feed(self, name: str, input_dir: str) -> DataFrame:
        """Read the named input table as a file stream from ``input_dir``."""
        return self.spark.readStream.schema(INPUT_TABLES[name]).parquet(
            literal(input_dir)
        )

    def deliver(self, df: DataFrame, input_dir: str) -> None:
        """Append rows to ``input_dir`` in the format that ``feed`` reads."""
        df.write.mode("append").parquet(input_dir)

    def watch(
        self,
        landing_dir: str,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the job, streaming each input from ``<landing_dir>/<feed>``."""
        streams = [self.feed(name, f"{landing_dir}/{name}") for name in self.FEEDS]
        return self.start(*streams, every=every, state_partitions=state_partitions)

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the job on streams from any source.

        ``every`` is a trigger interval such as ``"1 minute"``; without it, the job processes available data and stops.
        ``state_partitions`` applies only to the first run and defaults to the session's shuffle partition count.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.writer(*streams)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(state_partitions)}
            if state_partitions
            else {}
        )
        with configured(self.spark, STATE_SETTINGS | shuffle_settings):
            return writer.start()
