"""Backfill a streaming job's tables from historical data before it goes live.

Rows are assigned to batches by hash, so they arrive in no particular order. Each batch is processed by a
separate run, which keeps micro-batches small and resumes from the checkpoint like a normal restart.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plyworks.runtime.session import limit_listing_parallelism, run_concurrently
from plyworks.sources.tables import TableReader
from plyworks.streaming.job import StreamingJob

DEFAULT_NUM_BATCHES = 3


def backfill(
    job: StreamingJob,
    tables: TableReader,
    deliveries: int = DEFAULT_NUM_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Replay a new job's input tables through its ``inbox`` directory in ``deliveries`` batches and return its result.

    ``state_partitions`` can't be changed later, so size it for the live stream. It defaults to the session's
    shuffle partition count.
    """
    inbox_dir = f"{job.folder}/inbox"
    history_by_path = {
        f"{inbox_dir}/{table_name}": getattr(tables, table_name)
        for table_name in job.FEEDS
    }
    for batch_id in range(deliveries):
        batch_by_path = {
            path: df.filter(_assign_batch(df, deliveries) == batch_id)
            for path, df in history_by_path.items()
        }
        run_concurrently(
            job.spark,
            [partial(job.deliver, df, path) for path, df in batch_by_path.items()],
        )
        with limit_listing_parallelism(job.spark):
            job.watch(inbox_dir, state_partitions=state_partitions).awaitTermination()
    return job.result()


def _assign_batch(df: DataFrame, deliveries: int) -> Column:
    return F.pmod(F.xxhash64(*df.columns), deliveries)
