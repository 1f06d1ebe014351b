"""Scratch directories and lineage truncation in the checkpoint directory shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from plyworks.runtime.folders import hadoop_path, literal, qualify_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Moves compress so well that a default-sized row group would put millions of rows in a single task.
PARQUET_OPTIONS = {"parquet.block.row.count.limit": "200000"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured in ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory deleted on process exit.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_process_temp_dir().name


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="plyworks-", ignore_cleanup_errors=True)


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return qualify_path(
        spark, f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
    )


def new_application_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path for data backing a lazy DataFrame. It is deleted when the application exits."""
    return f"{_get_application_root(spark, get_checkpoint_dir(spark))}/{label}-{uuid.uuid4().hex}"


@cache
def _get_application_root(spark: SparkSession, shared: str) -> str:
    root = qualify_path(spark, f"{shared}/application-{uuid.uuid4().hex}")
    file_system, path = hadoop_path(spark, root)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return root


@contextmanager
def scratch_folder(
    spark: SparkSession, label: str, inside: str | None = None
) -> Iterator[str]:
    """Yield a unique path, under the checkpoint directory by default, and delete it on exit, even on failure."""
    scratch_dir = qualify_path(
        spark, f"{inside or get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"
    )
    try:
        yield scratch_dir
    finally:
        _remove_application_dir(spark, scratch_dir)


@contextmanager
def marked_until_done(spark: SparkSession, marks: Sequence[str]) -> Iterator[None]:
    """Create empty marker files and delete them only if the block succeeds."""
    marker_paths = [hadoop_path(spark, marker) for marker in marks]
    for file_system, path in marker_paths:
        file_system.create(path, True).close()
    yield
    for file_system, path in marker_paths:
        file_system.delete(path, False)


def _remove_application_dir(spark: SparkSession, directory: str) -> None:
    file_system, path = hadoop_path(spark, directory)
    file_system.delete(path, True)


def materialize(rows: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    This truncates lineage, protects against executor loss and gives the optimizer accurate size statistics.
    Unless a new ``output_dir`` is given, the data goes in the checkpoint directory and is deleted on application exit.
    """
    output_dir = output_dir or new_application_dir(rows.sparkSession, "step")
    rows.write.options(**PARQUET_OPTIONS).parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(output_dir))


class IterationState:
    """State of an iterative computation. Each step materializes the new state, then deletes the previous one."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        previous_dir, self._folder = self._folder, new_application_dir(
            rows.sparkSession, "step"
        )
        materialized_df = materialize(rows, self._folder)
        if previous_dir:
            _remove_application_dir(rows.sparkSession, previous_dir)
        return materialized_df


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions in the block. Spark recomputes partitions on executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
