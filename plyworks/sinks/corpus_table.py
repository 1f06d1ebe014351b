"""Partitioned Parquet tables that hold multiple corpora and support per-corpus overwrites."""

import re
from collections.abc import Iterable, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plyworks.runtime.folders import (
    exists,
    find_first_match,
    literal,
    make_dirs,
    glob_paths,
    rename,
)
from plyworks.runtime.session import (
    create_local_df,
    run_concurrently,
    choose_partition_count,
)
from plyworks.runtime.workspace import PARQUET_OPTIONS
from plyworks.schemas import STRING, schema

# Spark's partition path encoding: the characters it escapes and its placeholder for null or empty values.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Months are free text from uploads. Values that aren't valid directory names go to a fallback partition,
# with the original value preserved in a data column.
_FALLBACK_MONTH_PARTITION = "other"
_MAX_MONTH_BYTES = 64
_ORIGINAL_MONTH_COLUMN = "odd_year_month"

_TASKS_PER_WRITER = 16


def collect_corpus_ids(df: DataFrame) -> list[str]:
    """Collect the sorted, distinct corpus IDs. Each is a partition, so the result is as small as a directory listing."""
    return sorted(row.corpus_id for row in df.select("corpus_id").distinct().collect())


def folder_value(name: str) -> Column:
    """Return the partition value for a column, mapping path-unsafe months to the fallback partition."""
    if name != "year_month":
        return F.col(name)
    needs_fallback = (F.octet_length(name) > _MAX_MONTH_BYTES) | F.col(name).contains(
        "\0"
    )
    return (
        F.when(needs_fallback, _FALLBACK_MONTH_PARTITION)
        .otherwise(F.col(name))
        .alias(name)
    )


def parse_partition_values(path: str) -> dict[str, str]:
    """Parse partition values from a file path relative to the table root. Missing values become ``''``."""
    segments = (segment.partition("=") for segment in path.split("/")[:-1])
    return {
        name: "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
        for name, _, value in segments
    }


def repartition_for_write(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Repartition so that each output partition gets a few large files instead of one small file per task.

    The key is salted by groups of adjacent input partitions, so a skewed partition still gets many writers.
    """
    salt = F.expr(f"spark_partition_id() DIV {_TASKS_PER_WRITER}")
    return (
        df.withColumn("writer", salt)
        .repartition(choose_partition_count(df), *partition_columns, "writer")
        .drop("writer")
    )


def overwrite_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), dynamic: bool = False
) -> None:
    """Overwrite a Parquet directory or, if ``dynamic``, only the partitions present in ``df``."""
    if "year_month" in partition_by:
        partition_month = folder_value("year_month")
        df = df.withColumns(
            {
                _ORIGINAL_MONTH_COLUMN: F.nullif(F.col("year_month"), partition_month),
                "year_month": partition_month,
            }
        )
    options = PARQUET_OPTIONS | {
        "partitionOverwriteMode": "dynamic" if dynamic else "static"
    }
    df.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(
        folder
    )


def overwrite_with_nothing(spark: SparkSession, folder: str) -> None:
    """Truncate a directory by writing an empty table. Partitioning stops Spark from writing an empty data file."""
    overwrite_parquet(spark.range(0).selectExpr("id", "id AS part"), folder, ["part"])


def read_folders(
    spark: SparkSession, base_path: str, paths: Sequence[str], table_schema: StructType
) -> DataFrame:
    """Read the given directories of a partitioned table, restoring original months in the fallback partition.

    Filters on ``year_month`` prune partitions only if the table has no fallback partition.
    """
    if not paths:
        return create_local_df(spark, [], table_schema)
    fallback_glob = f"{{year_month={_FALLBACK_MONTH_PARTITION},*/year_month={_FALLBACK_MONTH_PARTITION}}}"
    has_fallback = "year_month" in table_schema.names and find_first_match(
        spark, base_path, fallback_glob
    )
    read_schema = (
        schema(table_schema, **{_ORIGINAL_MONTH_COLUMN: STRING})
        if has_fallback
        else table_schema
    )
    df = (
        spark.read.schema(read_schema)
        .option("basePath", base_path)
        .parquet(*map(literal, paths))
    )
    return (
        df.withColumn("year_month", F.coalesce(_ORIGINAL_MONTH_COLUMN, "year_month"))
        if has_fallback
        else df
    )


class CorpusTable:
    """A partitioned table. Per-corpus reads and overwrites require ``corpus_id`` as the first partition column."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition_columns: Sequence[str] = ("corpus_id",),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.partition_columns = list(partition_columns)

    def corpus_folder(self, corpus_id: str) -> str:
        if self.partition_columns[0] != "corpus_id":
            raise ValueError(
                f"{self.folder} pools its corpora, so it can only be used whole"
            )
        return self.partition_folder(corpus_id)

    def partition_folder(self, *values: str) -> str:
        """Return the partition path for the given values of the leading partition columns."""
        escaped = (
            _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
            or _HIVE_DEFAULT_PARTITION
            for value in values
        )
        return "/".join(
            [
                self.folder,
                *(
                    f"{name}={value}"
                    for name, value in zip(self.partition_columns, escaped)
                ),
            ]
        )

    def folders(self, corpus_ids: Iterable[str] | None) -> list[str]:
        """Return the partition paths of the given corpora, or the table root if ``corpus_ids`` is None."""
        return (
            [self.folder]
            if corpus_ids is None
            else [
                self.corpus_folder(corpus_id) for corpus_id in sorted(set(corpus_ids))
            ]
        )

    def read(self, corpus_ids: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or the given corpora without listing the others. Missing paths yield no rows."""
        return self._read(self.folders(corpus_ids))

    def read_partitions(self, partitions: Iterable[Sequence[str]]) -> DataFrame:
        return self._read([self.partition_folder(*values) for values in partitions])

    def overwrite(self, df: DataFrame, corpus_ids: Iterable[str] | None = None) -> None:
        """Overwrite the given corpora, or the whole table, clearing any stale subpartitions."""
        if corpus_ids is None:
            overwrite_parquet(df, self.folder, self.partition_columns)
        else:
            self._replace(df, self.folders(corpus_ids), self.partition_columns[1:])

    def replace(self, df: DataFrame, partitions: Iterable[Sequence[str]]) -> None:
        """Overwrite the given partitions. The old files stay readable until the new ones are complete."""
        self._replace(df, [self.partition_folder(*values) for values in partitions], [])

    def take_over(
        self, staging_table: "CorpusTable", corpus_ids: Iterable[str] | None = None
    ) -> None:
        """Overwrite the given corpora, or the whole table, by moving in staged files from the same file system."""

        def move_staged_files(source_dir: str, target_dir: str) -> None:
            if exists(self.spark, target_dir):
                overwrite_with_nothing(self.spark, target_dir)
                for path in glob_paths(self.spark, source_dir, "[^_.]*"):
                    rename(self.spark, path, f"{target_dir}/{path.rpartition('/')[2]}")
            elif exists(self.spark, source_dir):
                rename(self.spark, source_dir, target_dir)

        if corpus_ids is not None:
            make_dirs(self.spark, self.folder)
        dir_pairs = zip(staging_table.folders(corpus_ids), self.folders(corpus_ids))
        run_concurrently(
            self.spark,
            [
                partial(move_staged_files, source_dir, target_dir)
                for source_dir, target_dir in dir_pairs
            ],
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        existing_paths = [path for path in paths if exists(self.spark, path)]
        partition_exprs = {
            name: f"nvl({name}, '') AS {name}" for name in self.partition_columns
        }
        df = read_folders(self.spark, self.folder, existing_paths, self.schema)
        return df.selectExpr(
            *(partition_exprs.get(name, name) for name in self.schema.names)
        )

    def _replace(
        self, df: DataFrame, paths: Sequence[str], subpartition_columns: Sequence[str]
    ) -> None:
        """Run a dynamic overwrite, then truncate target partitions that got no rows, since Spark leaves those intact."""
        partition_paths = paths if exists(self.spark, self.folder) else []
        for column in subpartition_columns:
            partition_paths = [
                child
                for path in partition_paths
                for child in glob_paths(self.spark, path, f"{column}=*")
            ]
        old_files = {
            path: find_first_match(self.spark, path, "part-*")
            for path in partition_paths
        }
        overwrite_parquet(df, self.folder, self.partition_columns, dynamic=True)
        stale_paths = [
            path
            for path, file in old_files.items()
            if file and exists(self.spark, file)
        ]
        run_concurrently(
            self.spark,
            [partial(overwrite_with_nothing, self.spark, path) for path in stale_paths],
        )
