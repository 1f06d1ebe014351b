"""Input-based task sizing, so that larger inputs use more tasks rather than more memory per task."""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from plyworks.runtime.session import configured, get_shuffle_partitions

# Target compressed input size per task. Position data expands about 15x when grouped or sorted.
TASK_BYTES = 16 * 2**20

# A shuffle creates one block per map/reduce task pair, so beyond this limit the bytes per task grow instead.
MAX_TASKS = 4096

_PARTITION_COUNT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

_lock = Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_conf_overrides: defaultdict[SparkSession, ExitStack] = defaultdict(ExitStack)


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate how many tasks keep each within its target input size, regardless of the session's shuffle partitions."""
    return _compute_task_sizing(rows)[0]


@contextmanager
def tasks_sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily size scan and shuffle partitions for the sources of ``rows``, keeping any finer existing settings.

    This uses session settings because a ``repartition`` would run before partial aggregation and send all rows of a
    hot key to one task. Contexts may overlap across threads: the finest partitioning applies until the last one exits.
    """
    spark, (num_tasks, bytes_per_task) = rows.sparkSession, _compute_task_sizing(rows)
    try:
        with _lock:
            _active_context_counts[spark] += 1
            _conf_overrides[spark].enter_context(
                configured(
                    spark, _build_partition_overrides(spark, num_tasks, bytes_per_task)
                )
            )
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _conf_overrides.pop(spark).close()


def _compute_task_sizing(rows: DataFrame) -> tuple[int, int]:
    """Return the task count and bytes per task. Sources without reliable size statistics, such as RDDs, are ignored."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    relations = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().endswith("Relation")
    )
    sizes = (int(str(relation.stats().sizeInBytes())) for relation in relations)
    total_bytes = sum(size for size in sizes if size < sys.maxsize)
    bytes_per_task = max(TASK_BYTES, total_bytes // MAX_TASKS + 1)
    return total_bytes // bytes_per_task + 1, bytes_per_task


def _build_partition_overrides(
    spark: SparkSession, tasks: int, share: int
) -> dict[str, str]:
    """Build config overrides for ``tasks`` tasks of ``share`` bytes each, or none if session parallelism is sufficient."""
    if tasks <= min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    ):
        return {}
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    count_overrides = {
        key: str(max(tasks, int(count)))
        for key in _PARTITION_COUNT_SETTINGS
        if (count := spark.conf.get(key))
    }
    return count_overrides | {
        key: str(min(share, parse_bytes(spark.conf.get(key))))
        for key in _PARTITION_SIZE_SETTINGS
    }
