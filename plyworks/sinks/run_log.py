"""Append-only log of job runs, used by schedulers to check job status."""

import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from plyworks.runtime.folders import exists, literal
from plyworks.runtime.session import create_local_df
from plyworks.schemas import JOB_RUNS
from plyworks.sinks.metric_store import Connector

SUCCEEDED = "succeeded"
FAILED = "failed"


@dataclass(frozen=True)
class RunRecord:
    """A single job attempt. Times are epoch milliseconds; ``error_text`` is empty if and only if it succeeded."""

    job_id: str
    corpus_id: str
    job_type: str
    status: str
    spark_application: str
    started_at_ms: int
    finished_at_ms: int
    error_text: str


class RunLog:
    """Run records stored as Parquet, optionally mirrored to the ``jobs`` collection of an external store."""

    def __init__(
        self, spark: SparkSession, folder: str, mirror: Connector | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.mirror = mirror

    def read(self) -> DataFrame:
        if not exists(self.spark, self.folder):
            return create_local_df(self.spark, [], JOB_RUNS)
        return (
            self.spark.read.schema(JOB_RUNS)
            .parquet(literal(self.folder))
            .select(JOB_RUNS.names)
        )

    def append(self, records: DataFrame) -> None:
        """Append records to a unique subdirectory to avoid conflicts between concurrent writers."""
        records.write.parquet(f"{self.folder}/entry=run-{uuid.uuid4().hex}")
        if self.mirror:
            self.mirror.write(records, "jobs", "append")

    def record(self, records: Iterable[RunRecord]) -> None:
        """Append a small batch of records as a single file so that the write is atomic."""
        self.append(
            create_local_df(self.spark, map(asdict, records), JOB_RUNS).coalesce(1)
        )
