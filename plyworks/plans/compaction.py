"""Compact a Parquet table's small files into fewer, larger ones without changing its rows.

New files are staged in a hidden folder inside the table and committed one partition at a time. A manifest is written
before each commit so that the next run can recover an interrupted one. Appends are safe between runs, but not
during one, and an interrupted run must be retried before the table is read or overwritten.
"""

import json
import math
import re
from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.runtime.folders import exists, literal, glob_paths, qualify_path, rename
from plyworks.runtime.session import (
    MAX_OPEN_FILES,
    limit_listing_parallelism,
    create_local_df,
    run_concurrently,
    get_shuffle_partitions,
    writing_unsorted,
)
from plyworks.runtime.stores import ArrowFileSystems
from plyworks.runtime.workspace import PARQUET_OPTIONS
from plyworks.schemas import LONG, STRING, schema
from plyworks.sinks.corpus_table import overwrite_with_nothing

TARGET_FILE_BYTES = 128 * 2**20

_STAGING_DIR = "_compacting"
_MANIFEST_FILE = "_replaces.json"
_BATCH_ID_PATTERN = re.compile(r"\Abatch_id=(\d+)/")
_PLAN_SCHEMA = schema(file=STRING, group=LONG, outputs=LONG)
_ROWS_TOGETHER = 1000
# Output files are hash-partitioned across tasks, so the average must stay well below a task's open file limit.
_FILES_PER_TASK = MAX_OPEN_FILES // 2
# Small files shrink when merged, so a partition may need fewer files than planned.
_MAX_PASSES = 3


def list_data_files(spark: SparkSession, table: str) -> dict[str, int]:
    """Return the size of each data file, keyed by its path relative to the table root."""
    table = qualify_path(spark, table)
    listing = ArrowFileSystems.of(spark).files(table) if exists(spark, table) else []
    file_sizes = {
        location.removeprefix(f"{table}/"): size for location, size in listing
    }
    return {
        path: size
        for path, size in file_sizes.items()
        if not re.search(r"(\A|/)[_.]", path)
    }


def compact_table(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> int:
    """Compact each partition into the fewest files of the target size. Return the number of partitions rewritten.

    Partitions that are already compact are skipped. In a streaming ingestion table, matching partitions of all
    batches are merged into the earliest; the latest batch is skipped, since the stream may rewrite it.
    """
    table = qualify_path(spark, table)
    rewritten_partitions = set()
    _commit_staged_files(spark, table)
    for _ in range(_MAX_PASSES):
        groups = _find_groups_to_compact(list_data_files(spark, table), target_bytes)
        if not groups:
            break
        _stage_compacted_files(spark, table, list(groups.values()), target_bytes)
        filesystems = ArrowFileSystems.of(spark)
        for group_id, files in enumerate(groups.values()):
            filesystems.write(
                f"{table}/{_STAGING_DIR}/group={group_id}/{_MANIFEST_FILE}",
                json.dumps(list(files)).encode(),
            )
        _commit_staged_files(spark, table)
        rewritten_partitions.update(groups)
    return len(rewritten_partitions)


def _parse_batch_id(path: str) -> int:
    return int(match[1]) if (match := _BATCH_ID_PATTERN.match(path)) else -1


def _folder(path: str) -> str:
    return path.rpartition("/")[0]


def _find_groups_to_compact(
    file_sizes: dict[str, int], target_bytes: int
) -> dict[str, dict[str, int]]:
    """Group files by partition, earliest batch first, keeping groups with a small average size or an oversized file."""
    latest_batch_id = max(map(_parse_batch_id, file_sizes), default=-1)
    groups = defaultdict(dict)
    for path in sorted(file_sizes, key=_parse_batch_id):
        if not _folder(path):
            raise ValueError(
                f"expected a table of partition folders, found the file {path}"
            )
        if not 0 <= latest_batch_id == _parse_batch_id(path):
            groups[_folder(_BATCH_ID_PATTERN.sub("", path))][path] = file_sizes[path]

    def needs_compaction(sizes: list[int]) -> bool:
        return max(sizes) > 2 * target_bytes or (
            len(sizes) > 1 and 3 * sum(sizes) < len(sizes) * target_bytes
        )

    return {
        folder: group
        for folder, group in groups.items()
        if needs_compaction(list(group.values()))
    }


def _stage_compacted_files(
    spark: SparkSession, table: str, groups: list[dict[str, int]], target_bytes: int
) -> None:
    """Rewrite all groups to the staging folder in one job. Partition values remain in the folder names only.

    Rows are written unsorted, because decompressing one file's rows for a sort would take many times the target size.
    """
    output_counts = [
        max(1, math.ceil(sum(files.values()) / target_bytes)) for files in groups
    ]
    plan = [
        {
            "file": re.sub(r"\A[^/]*/+", "", f"{table}/{path}"),
            "group": group_id,
            "outputs": output_counts[group_id],
        }
        for group_id, files in enumerate(groups)
        for path in files
    ]
    with limit_listing_parallelism(spark):
        folders = {
            literal(f"{table}/{_folder(path)}") for files in groups for path in files
        }
        df = spark.read.options(recursiveFileLookup=True, mergeSchema=True).parquet(
            *folders
        )
    tasks_by_size = sum(sum(files.values()) for files in groups) // target_bytes
    num_tasks = max(
        get_shuffle_partitions(spark),
        tasks_by_size,
        math.ceil(sum(output_counts) / _FILES_PER_TASK),
    )
    repartitioned_df = _assign_output_files(
        df, create_local_df(spark, plan, _PLAN_SCHEMA)
    ).repartition(num_tasks, "group", "output")
    writer = (
        repartitioned_df.select("row.*", "group", "output")
        .write.partitionBy("group", "output")
        .mode("overwrite")
    )
    with writing_unsorted(spark):
        writer.options(partitionOverwriteMode="static", **PARQUET_OPTIONS).parquet(
            f"{table}/{_STAGING_DIR}"
        )


def _assign_output_files(df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Assign each ``row`` a ``group`` and ``output`` file, keeping adjacent rows together for better compression."""
    with_source_df = df.selectExpr(
        "struct(*) AS row",
        r"regexp_replace(url_decode(replace(_metadata.file_path, '+', '%2B')), '\\A[^/]*/+', '') AS file",
        f"_metadata.row_index DIV {_ROWS_TOGETHER} AS stretch",
    )
    return with_source_df.join(F.broadcast(plan_df), "file", "left").selectExpr(
        "row",
        "nvl(group, raise_error(file || ' was added during compaction')) AS group",
        "pmod(hash(file) + stretch, outputs) AS output",
    )


def _commit_staged_files(spark: SparkSession, table: str) -> None:
    """Commit every staged group that has a manifest. Each step is idempotent, so a run can resume from any point."""
    filesystems = ArrowFileSystems.of(spark)
    files_by_folder = defaultdict(set)
    for path in list_data_files(spark, table):
        files_by_folder[_folder(path)].add(path)

    def commit_group(group_folder: str) -> None:
        if not exists(spark, f"{group_folder}/{_MANIFEST_FILE}"):
            return
        source_files = json.loads(
            filesystems.mapped(f"{group_folder}/{_MANIFEST_FILE}").to_pybytes()
        )
        folders_to_clear = {
            _folder(path)
            for path in source_files
            if path in files_by_folder[_folder(path)]
        }
        current_files = set().union(
            *(files_by_folder[folder] for folder in folders_to_clear)
        )
        if current_files > set(source_files):
            return
        if not current_files <= set(source_files):
            raise RuntimeError(
                f"{table} was appended to after a compaction had stopped halfway through {group_folder}"
            )
        for folder in folders_to_clear:
            overwrite_with_nothing(spark, f"{table}/{folder}")
        for file in glob_paths(spark, group_folder, "output=*/part-*"):
            name = re.sub(r"(?s).*/output=(\d+)/part-", r"part-\1-", file)
            rename(spark, file, f"{table}/{_folder(source_files[0])}/{name}")

    pending_folders = {
        _folder(_folder(file))
        for file in glob_paths(
            spark, f"{table}/{_STAGING_DIR}", "group=*/output=*/part-*"
        )
    }
    run_concurrently(
        spark, [partial(commit_group, group_folder) for group_folder in pending_folders]
    )
