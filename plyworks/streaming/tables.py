"""Keyed merge-on-read Parquet tables whose update cost scales with batch size rather than table size.

Each micro-batch overwrites its own directory with its changes, so replaying a batch after a restart is
idempotent. Reads merge the changes, starting from the latest periodic snapshot of the merged table.
Files are sorted by a hash bucket of the first key column, so lookups can use Parquet page indexes to skip
pages that don't contain the requested buckets.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plyworks.runtime.folders import exists, hadoop_path, literal, glob_paths
from plyworks.runtime.session import create_local_df
from plyworks.schemas import INT, LONG, schema

BATCHES_PER_SNAPSHOT = 64

_NUM_BUCKETS = 2**20
# Above this many buckets, pruning would skip little data, so lookups fall back to a full table scan.
_MAX_LISTED_BUCKETS = 20_000
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


class ChangelogTable(ABC):
    """A table with one row per key, stored as a log of per-batch changes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_schema: StructType,
        key: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.columns = table_schema
        self.key = list(key)
        self.values = [name for name in table_schema.names if name not in key]
        self.batches_per_snapshot = batches_per_snapshot
        self._bucket = f"pmod(hash({self.key[0]}), {_NUM_BUCKETS}) AS bucket"
        self._made: dict[str, int] = {}

    @abstractmethod
    def _fold(self, changes_df: DataFrame) -> DataFrame:
        """Merge change records, each tagged with its ``batch_id``, into one row per key."""

    def write(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's changes and return them as read back from storage."""
        if (
            batch_id
            and batch_id % self.batches_per_snapshot == 0
            and not self._has_snapshot(batch_id - 1)
        ):
            self._write(self.read(before=batch_id), batch_id - 1, "snapshot")
            self._release(before=batch_id - 1 - self.batches_per_snapshot)
        return self._write(changes_df, batch_id, "changes")

    def read(
        self, before: int | None = None, having: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``.

        ``having`` filters rows with a semi join on its columns, which must include the first key column.
        """
        batch_dirs = self._current_folders(before)
        if not batch_dirs:
            return create_local_df(self.spark, [], self.columns)
        changes_df = self.spark.read.schema(
            schema(self.columns, batch_id=LONG, bucket=INT)
        ).parquet(*batch_dirs)
        if having is not None:
            buckets = (
                having.selectExpr(self._bucket)
                .distinct()
                .limit(_MAX_LISTED_BUCKETS + 1)
                .toArrow()["bucket"]
            )
            if len(buckets) <= _MAX_LISTED_BUCKETS:
                changes_df = changes_df.filter(
                    f"bucket IN ({', '.join(map(str, buckets.to_pylist() or [-1]))})"
                )
            changes_df = changes_df.join(having, having.columns, "left_semi")
        return self._fold(changes_df).select(self.columns.names)

    def _part(self, batch_id: int, kind: str) -> str:
        return f"{self.folder}/{batch_id:010}-{kind}"

    def _has_snapshot(self, batch_id: int) -> bool:
        return exists(self.spark, f"{self._part(batch_id, 'snapshot')}/_SUCCESS")

    def _write(self, df: DataFrame, batch_id: int, kind: str) -> DataFrame:
        batch_dir = self._part(batch_id, kind)
        if not exists(self.spark, batch_dir):
            self._made[batch_dir] = batch_id
        bucketed_df = df.selectExpr(
            *self.columns.names, f"{batch_id}L AS batch_id", self._bucket
        )
        output_df = (
            bucketed_df.repartitionByRange("bucket", *self.key)
            if kind == "snapshot"
            else bucketed_df
        )
        output_df.sortWithinPartitions("bucket").write.mode("overwrite").options(
            **_SMALL_PAGE_OPTIONS
        ).parquet(batch_dir)
        return self.spark.read.schema(self.columns).parquet(literal(batch_dir))

    def _release(self, before: int) -> None:
        """Delete directories created by this run that predate the second-latest snapshot, as no reader needs them."""
        for batch_dir in [
            batch_dir for batch_dir, batch_id in self._made.items() if batch_id < before
        ]:
            file_system, path = hadoop_path(self.spark, batch_dir)
            file_system.delete(path, True)
            del self._made[batch_dir]

    def _current_folders(self, before: int | None) -> list[str]:
        batch_dirs = []
        for marker in sorted(glob_paths(self.spark, self.folder, "[0-9]*/_SUCCESS")):
            batch_dir, batch_id, kind = re.fullmatch(
                r"(.*/(\d+)-(\w+))/_SUCCESS", marker
            ).groups()
            if before is None or int(batch_id) < before:
                batch_dirs = (
                    [batch_dir] if kind == "snapshot" else [*batch_dirs, batch_dir]
                )
        return list(map(literal, batch_dirs))


class UpsertTable(ChangelogTable):
    """A table where each change upserts the full row for its key."""

    def _fold(self, changes_df: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*self.values), "batch_id").alias("latest")
        return changes_df.groupBy(*self.key).agg(latest).select(*self.key, "latest.*")


class TotalsTable(ChangelogTable):
    """A table that sums signed deltas per key. Rows whose first value column sums to 0 are dropped."""

    def _fold(self, changes_df: DataFrame) -> DataFrame:
        totals_df = changes_df.groupBy(*self.key).agg(
            *(F.expr(f"sum({name}) AS {name}") for name in self.values)
        )
        return totals_df.filter(f"{self.values[0]} != 0")


class FactTable(ChangelogTable):
    """An append-only set of rows without nulls, keyed on all columns. Each is stored by the first batch to see it."""

    def __init__(
        self, spark: SparkSession, folder: str, table_schema: StructType
    ) -> None:
        super().__init__(spark, folder, table_schema, table_schema.names)

    def add(self, df: DataFrame, existing_df: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the distinct rows not in ``existing_df``, deduplicating map-side before the shuffle."""
        return self.write(
            df.select(self.key).distinct().join(existing_df, self.key, "left_anti"),
            batch_id,
        )

    def _fold(self, changes_df: DataFrame) -> DataFrame:
        return changes_df
