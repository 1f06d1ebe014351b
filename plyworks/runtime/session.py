"""Spark session configuration and helpers."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# Inputs below these sizes count as small. Text has a higher threshold because it costs far more to process per byte.
SMALL_INPUT_BYTES_PER_CORE = 2 * 2**20
SMALL_TEXT_BYTES_PER_CORE = 16 * 2**20

# When true, every input is planned as a large one, so that tests on small data exercise the production query plans.
ALWAYS_LARGE_SETTING = "spark.plyworks.planForLargeInputs"

# With the default value, Spark launches one task per file or folder just to list them.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# Maximum open file writers per task, unless the session overrides it. Each writer buffers one row group.
MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 64
_PLANNED_WRITE_SETTING = "spark.sql.optimizer.plannedWrite.enabled"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs and concurrent metrics repeatedly generate the same code; these let Spark reuse it from the cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results don't depend on them, so any session works."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit parallel file listing to one task per core."""
    return configured(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    )


@contextmanager
def writing_unsorted(spark: SparkSession) -> Iterator[None]:
    """Temporarily use concurrent file writers instead of sorting rows by partition before writing.

    A task that reaches the open file limit sorts its remaining rows. Planned writes are disabled: they drop their sort
    before choosing a writer, so a write in another thread would fail if this context exited between the two steps.
    """
    max_open_files = spark.conf.get(MAX_OPEN_FILES_SETTING, None) or str(MAX_OPEN_FILES)
    with configured(spark, {_PLANNED_WRITE_SETTING: "false"}), configured(
        spark, {MAX_OPEN_FILES_SETTING: max_open_files}
    ):
        yield


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which the user is expected to tune for their data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if auto-broadcast is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources from plan statistics, without running a job."""
    if df.sparkSession.conf.get(ALWAYS_LARGE_SETTING, "false") == "true":
        return sys.maxsize
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def choose_partition_count(df: DataFrame) -> int:
    """Size an uncoalesced shuffle by its input: at least one partition per core, capped at the session's setting."""
    spark = df.sparkSession
    partitions_by_size = estimate_input_bytes(df) // SMALL_INPUT_BYTES_PER_CORE
    return min(
        max(partitions_by_size, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )


def repartition_if_small(
    df: DataFrame,
    keys: Sequence[str],
    small_bytes_per_core: int = SMALL_INPUT_BYTES_PER_CORE,
) -> DataFrame:
    """Repartition a small input by key across all cores, since its scan has too few splits. Leave large inputs as is."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *keys)
        if estimate_input_bytes(df) < cores * small_bytes_per_core
        else df
    )


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Convert job arguments or local records to a DataFrame whose exact size is known to the optimizer."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Results are returned in input order. If any action fails, the first failure is raised once all have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
